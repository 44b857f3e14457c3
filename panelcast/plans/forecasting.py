"""Forecasting jobs over the published monthly series: the recursive
one-step forecaster, per-horizon direct models, a multi-output network,
their backtests, scores and importances, and the validation report.

Fitted models live in a registry under the shared folder, keyed by input
and settings: a job fits a model once, saves it with its metadata, and
later jobs load it instead of refitting.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import settings as S
from panelcast.operators.boosting import TreeModel, spread
from panelcast.operators.evaluate import format_importances as _format_importances
from panelcast.operators.evaluate import rollup, score
from panelcast.operators.models import (
    epoch_losses, fit_many, fit_pipeline, gbt, holdout_curve, importances, least_squares, network_outputs, predict, recursive_steps,
    FIT_TASKS, WEIGHT, scaling_stats, standardize, train_network, weight_rows, weights_from_rows, weights_from_table, weights_table,
)
from panelcast.operators.panel import number_rows
from panelcast.operators.series import SERIES, category_codes, months_back, series_codes, series_window
from panelcast.plans.incidents import build_monthly_panel
from panelcast.plans.published import counts, forecast_origins, history_windows, lag_matrix, lags_and_leads
from panelcast.session import work_path
from panelcast.sources.persist import load_model, read_meta, save_model, write_meta
from panelcast.sources.tables import read_monthly_counts

RECURSIVE_FEATURES = [f"lag_{k}" for k in range(1, S.LAGS + 1)] + ["series_code", "year", "month"]
DIRECT_FEATURES = ["year", "month", "ward", "category_code", "delta_count", "count_0"]
TARGETS = [f"count_{h}" for h in range(1, S.HORIZONS + 1)]


def gbt_settings(trees: int = S.GBT_TREES, depth: int = S.GBT_DEPTH, step: float = S.GBT_STEP,
                 subsample: float = S.GBT_SUBSAMPLE, feature_subset: str = S.GBT_FEATURE_SUBSET,
                 seed: int = S.SEED) -> dict:
    return dict(trees=trees, depth=depth, step=step, subsample=subsample, feature_subset=feature_subset, seed=seed)


def model_home(spark: SparkSession, source: str, name: str, settings: dict) -> str:
    """Where a model with these settings and training data is kept. Changed
    data leads to another place, so an outdated model is never loaded."""
    table = read_monthly_counts(spark, source)
    rows = table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    settings = {**settings, "tasks": FIT_TASKS, "data": [str(x) for x in rows]}
    digest = hashlib.md5(json.dumps(settings, sort_keys=True).encode()).hexdigest()[:10]
    return work_path(spark, source, "models", f"{name}-{digest}")


# ----------------------------------------------------------- recursive

def fit_forecaster(train: DataFrame, codes: DataFrame, home: str, regressor, keys: Sequence[str] = SERIES,
                   settings: dict | None = None, ahead: DataFrame | None = None):
    """Fit a one-step ``regressor`` on ``train`` (the recursive features and
    ``label``), save it under ``home`` with its feature order, lag count and
    series codes, check that the saved model predicts the same, and return
    the fitted one. Its forecasts of the rows ``ahead`` are saved beside it
    as ``first_forecasts``, so that later jobs can compare with them; the check
    then uses these rows, else those of ``train``."""
    spark = train.sparkSession
    model = fit_pipeline(train.select(*RECURSIVE_FEATURES, "label"), RECURSIVE_FEATURES, regressor)
    meta = {"kind": "recursive", "features": RECURSIVE_FEATURES, "lags": S.LAGS, "keys": list(keys),
            "tasks": FIT_TASKS, "settings": settings or {}}
    tables = {"series_codes": codes}
    if ahead is not None:
        tables["first_forecasts"] = predict(model, ahead, "before").select(*keys, "origin", "before")
    save_model(spark, model, home, meta, tables)
    check_same_predictions(model, load_model(spark, home)[0], (spread(train) if ahead is None else ahead).select(*RECURSIVE_FEATURES))
    return model


def boosted_trees(**gbt_kw):
    return gbt(**gbt_settings(**gbt_kw))


def recursive_forecaster(spark: SparkSession, source: str, cutoff: dt.date = S.CUTOFF, **gbt_kw):
    """The recursive forecaster for ``source``: loaded from the registry
    when saved before, else fitted on the lag matrix and saved."""
    settings = {**gbt_settings(**gbt_kw), "cutoff": cutoff.isoformat(), "lags": S.LAGS}
    home = model_home(spark, source, "recursive", settings)
    if read_meta(spark, home) is not None:
        return load_model(spark, home)[0], home
    codes = series_codes(read_monthly_counts(spark, source))
    train = lag_matrix(counts(spark, source), codes, cutoff)
    ahead = first_steps(spark, source, codes)
    return fit_forecaster(train, codes, home, boosted_trees(**gbt_kw), settings=settings, ahead=ahead), home


def first_steps(spark: SparkSession, source: str, codes: DataFrame) -> DataFrame:
    """Features of the month after every forecast origin, for the series with
    a complete history there."""
    windows = history_windows(counts(spark, source), forecast_origins(spark, source)).where(F.col("complete"))
    target = F.add_months("origin", 1)
    return spread(windows.join(codes, list(SERIES)).select(
        *SERIES, "origin", "series_code", *[F.col("history")[S.LAGS - k].alias(f"lag_{k}") for k in range(1, S.LAGS + 1)],
        F.year(target).alias("year"), F.month(target).alias("month")))


def check_same_predictions(a, b, rows: DataFrame) -> None:
    """Fail when two models disagree on any of ``rows``, or hold different trees."""
    if isinstance(a, TreeModel) and not a.same_trees(b):
        raise AssertionError("the reloaded model has other trees")
    pa = predict(a, rows.withColumn("_id", F.monotonically_increasing_id()), "_a")
    both = predict(b, pa, "_b")
    worst = both.agg(F.max(F.abs(F.col("_a") - F.col("_b")))).first()[0]
    if worst not in (None, 0.0):
        raise AssertionError(f"reloaded model differs by {worst}")


def recursive_importances(spark: SparkSession, source: str) -> DataFrame:
    model, _ = recursive_forecaster(spark, source)
    return importances(spark, model, RECURSIVE_FEATURES)


def fit_recursive_forecaster(spark: SparkSession, source: str) -> DataFrame:
    return recursive_importances(spark, source)


def feature_importance_ranking(spark: SparkSession, source: str) -> DataFrame:
    imp = recursive_importances(spark, source)
    # Nine rows, one per feature.
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def format_importances(spark: SparkSession, source: str) -> DataFrame:
    return _format_importances(feature_importance_ranking(spark, source))


def backtest(spark: SparkSession, source: str, model=None, home: str | None = None) -> DataFrame:
    """Rolling-origin forecasts 1..4 months ahead from every validate and
    forecast origin, feeding predictions back as lags, without refitting."""
    if model is None:
        model, home = recursive_forecaster(spark, source)
    codes = spark.read.parquet(f"{home}/series_codes")
    windows = history_windows(counts(spark, source), forecast_origins(spark, source))
    windows = windows.join(codes, list(SERIES))
    return recursive_steps(model, windows, S.LAGS, S.HORIZONS, SERIES)


def backtest_recursive_forecaster(spark: SparkSession, source: str) -> DataFrame:
    return backtest(spark, source)


def compare_regressors(spark: SparkSession, source: str, **gbt_kw) -> DataFrame:
    """Backtest scores of boosted trees and of least squares, fitted on the
    same rows, with the better one at each horizon marked."""
    trees, home = recursive_forecaster(spark, source, **gbt_kw)
    codes = spark.read.parquet(f"{home}/series_codes")
    train = lag_matrix(counts(spark, source), codes)
    linear = fit_forecaster(train, codes, work_path(spark, source, "models", "recursive-linear"), least_squares())
    table = None
    for name, model in {"boosted_trees": trees, "linear": linear}.items():
        pairs = actual_pairs(backtest(spark, source, model, home), counts(spark, source))
        scores = score(pairs, ["horizon"], "actual", "prediction").select(F.lit(name).alias("regressor"), "horizon", "n", "mae", "rmse", "r2")
        table = scores if table is None else table.unionByName(scores)
    better = Window.partitionBy("horizon").orderBy("mae", "regressor")  # two rows a horizon
    return table.withColumn("best", F.row_number().over(better) == 1)


def actual_pairs(forecasts: DataFrame, c: DataFrame) -> DataFrame:
    actual = c.select(*SERIES, F.col("period").alias("target_period"), F.col("count_0").cast("double").alias("actual"))
    return forecasts.join(actual, [*SERIES, "target_period"], "left")


def train_and_validate_recursive(spark: SparkSession, source: str) -> DataFrame:
    """End to end: fit (or load) the forecaster, backtest it, write the
    forecasts, scores and importances, and return the scores."""
    model, home = recursive_forecaster(spark, source)
    fc_path = work_path(spark, source, "recursive_backtest")
    backtest(spark, source, model, home).write.mode("overwrite").parquet(fc_path)
    forecasts = spark.read.parquet(fc_path)
    scores = score(actual_pairs(forecasts, counts(spark, source)), ["horizon"], "actual", "prediction")
    scores = scores.select("horizon", "n", "mae", "rmse", "r2")
    scores.write.mode("overwrite").parquet(work_path(spark, source, "recursive_scores"))
    importances(spark, model, RECURSIVE_FEATURES).write.mode("overwrite").parquet(
        work_path(spark, source, "recursive_importances"))
    return spark.read.parquet(work_path(spark, source, "recursive_scores"))


PANEL_SERIES = ("ward", "primary_type")


def panel_lags(panel: DataFrame) -> DataFrame:
    """The panel's rows with the counts of the ``LAGS`` calendar months before
    as lag_1, lag_2 and so on; a month that the panel lacks is null."""
    lags = {f"lag_{k}": months_back("count_0", k, PANEL_SERIES).cast("double") for k in range(1, S.LAGS + 1)}
    return panel.select(*PANEL_SERIES, "period", "split", "count_0").withColumns(lags)


def panel_training_rows(panel: DataFrame, codes: DataFrame) -> DataFrame:
    """One-step training rows of the months labelled ``train``."""
    rows = panel_lags(panel).where(F.col("split") == "train").withColumn("label", F.col("count_0").cast("double"))
    rows = rows.dropna(subset=[*[f"lag_{k}" for k in range(1, S.LAGS + 1)], "label"]).join(codes, list(PANEL_SERIES))
    return rows.select(F.year("period").alias("year"), F.month("period").alias("month"),
                       *[c for c in [*RECURSIVE_FEATURES, "label"] if c not in ("year", "month")])


def panel_forecasts(panel: DataFrame, model, codes: DataFrame) -> DataFrame:
    """Forecasts 1..``HORIZONS`` months ahead of every validate and forecast
    month of the panel, beside the actual counts. An origin whose last
    ``LAGS`` calendar months are not all in the panel gets nulls."""
    rows = panel_lags(panel).where(F.col("split").isin("validate", "forecast"))
    history = F.array(*[F.col(f"lag_{k}") for k in range(S.LAGS - 1, 0, -1)], F.col("count_0").cast("double"))
    windows = rows.select(*PANEL_SERIES, F.col("period").alias("origin"), "split", history.alias("history"))
    windows = windows.withColumn("complete", F.forall("history", lambda x: x.isNotNull())).join(codes, list(PANEL_SERIES))
    steps = recursive_steps(model, windows, S.LAGS, S.HORIZONS, PANEL_SERIES)
    actual = panel.select(*PANEL_SERIES, F.col("period").alias("target_period"), F.col("count_0").alias("actual"))
    return steps.join(actual, [*PANEL_SERIES, "target_period"], "left").select(
        *PANEL_SERIES, "origin", "horizon", "target_period", "actual", "prediction")


def forecast_from_incident_feed(spark: SparkSession, source: str, regressor=None) -> DataFrame:
    """The whole run on a raw incident feed: write the monthly panel, fit and
    save one model for all its series, forecast, write the scores of the
    validate origins per horizon, and return the forecasts."""
    panel = build_monthly_panel(spark, source)
    codes = series_codes(panel, PANEL_SERIES)
    model = fit_forecaster(panel_training_rows(panel, codes), codes, work_path(spark, source, "models", "panel"),
                           regressor or boosted_trees(), PANEL_SERIES)
    path = work_path(spark, source, "panel_forecasts")
    panel_forecasts(panel, model, codes).write.mode("overwrite").parquet(path)
    forecasts = spark.read.parquet(path)
    validate = panel.where(F.col("split") == "validate").select(F.col("period").alias("origin")).distinct()
    scores = score(forecasts.join(F.broadcast(validate), "origin"), ["horizon"], "actual", "prediction")  # a few months
    scores.write.mode("overwrite").parquet(work_path(spark, source, "panel_forecast_scores"))
    return forecasts


def save_and_reload_forecaster(spark: SparkSession, source: str, origin: dt.date = dt.date(2025, 2, 1)) -> DataFrame:
    """Step-1 forecasts from ``origin``: those that the fitted model made
    before it was saved, and those of the model loaded in another session."""
    _, home = recursive_forecaster(spark, source)
    reloaded, meta = load_model(spark.newSession(), home)
    if meta["features"] != RECURSIVE_FEATURES or meta["lags"] != S.LAGS:
        raise ValueError(f"the model under {home} was saved with other features")
    rows = first_steps(spark, source, spark.read.parquet(f"{home}/series_codes"))
    after = predict(reloaded, rows.where(F.col("origin") == F.lit(origin)), "after")
    before = spark.read.parquet(f"{home}/first_forecasts")
    return before.join(after, [*SERIES, "origin"]).select(*SERIES, "before", "after")


# -------------------------------------------------------------- direct

def direct_panel(spark: SparkSession, source: str) -> DataFrame:
    """Series x month rows with the origin-month features and the four
    targets. Category codes cover all rows in ascending text order."""
    c = counts(spark, source)
    w = series_window()
    rows = c.select(*SERIES, "period", F.col("count_0"),
                    (F.col("count_0") - F.lag("count_0", 1).over(w)).alias("delta_count"),
                    *[F.lead("count_0", h).over(w).alias(f"count_{h}") for h in range(1, S.HORIZONS + 1)])
    codes = category_codes(read_monthly_counts(spark, source))
    # One row per category.
    rows = rows.join(F.broadcast(codes), "primary_type")
    return rows.select(*SERIES, "period", F.year("period").alias("year"), F.month("period").alias("month"),
                       "category_code", "delta_count", "count_0", *TARGETS)


def _present(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def direct_job(panel: DataFrame, horizon: int, **gbt_kw) -> tuple:
    """What to fit for one horizon: the rows with all features and the count
    so many months later, cut to these columns, and the boosted trees."""
    target = f"count_{horizon}"
    train = panel.where(_present([*DIRECT_FEATURES, target])).select(*DIRECT_FEATURES, F.col(target).cast("double").alias(target))
    return train, DIRECT_FEATURES, gbt(label=target, **gbt_settings(**gbt_kw))


def leak_free_scores(panel: DataFrame, cutoff: dt.date, last: dt.date, **gbt_kw) -> DataFrame:
    """Scores of the direct models fitted on origins before ``cutoff``, with
    and without those whose target month lies past it.

    Both score the same pairs: origins from the cutoff on with target months
    up to ``last``. A plain fit has seen counts of the months that it is
    scored on; a purged one depends on nothing from the cutoff on."""
    panel = panel.checkpoint()
    cases = [(purged, h) for purged in (False, True) for h in range(1, S.HORIZONS + 1)]
    before = {(purged, h): panel.where((F.add_months("period", h) if purged else F.col("period")) < F.lit(cutoff))
              .where(F.col("period") < F.lit(cutoff)) for purged, h in cases}
    jobs = {case: direct_job(before[case], case[1], **gbt_kw) for case in cases}
    models, table = fit_many(jobs), None
    for purged, h in cases:
        held = panel.where((F.col("period") >= F.lit(cutoff)) & (F.add_months("period", h) <= F.lit(last)) & _present(DIRECT_FEATURES))
        pairs = predict(models[purged, h], spread(held), "prediction").withColumn("actual", F.col(f"count_{h}"))
        named = score(pairs.withColumns({"purged": F.lit(purged), "horizon": F.lit(h)}), ["purged", "horizon"])
        scores = jobs[purged, h][0].agg(F.count("*").alias("train_rows")).join(F.broadcast(named))  # one row each
        table = scores if table is None else table.unionByName(scores)
    return table.select("purged", "horizon", "train_rows", "n", "mae", "rmse", "r2")


def leak_free_direct_scores(spark: SparkSession, source: str, cutoff: dt.date = dt.date(2024, 7, 1),
                            last: dt.date = dt.date(2025, 2, 1), **gbt_kw) -> DataFrame:
    return leak_free_scores(direct_panel(spark, source), cutoff, last, **gbt_kw)


def direct_models(spark: SparkSession, source: str, cutoff: dt.date = S.CUTOFF, **gbt_kw) -> tuple[dict, str]:
    """One boosted model per horizon on the origin-month features, trained
    concurrently and kept in the registry."""
    settings = {**gbt_settings(**gbt_kw), "cutoff": cutoff.isoformat()}
    home = model_home(spark, source, "direct", settings)
    if read_meta(spark, f"{home}/h{S.HORIZONS}") is not None:
        return {h: load_model(spark, f"{home}/h{h}")[0] for h in range(1, S.HORIZONS + 1)}, home
    panel = direct_panel(spark, source).where(F.col("period") < F.lit(cutoff)).checkpoint()
    models = fit_many({h: direct_job(panel, h, **gbt_kw) for h in range(1, S.HORIZONS + 1)})
    for h, m in models.items():
        save_model(spark, m, f"{home}/h{h}", {"kind": "direct", "horizon": h, "features": DIRECT_FEATURES,
                                               "settings": settings})
    return models, home


def importance_matrix(spark: SparkSession, models: dict, features: Sequence[str]) -> DataFrame:
    columns = [models[h].importances().tolist() for h in range(1, S.HORIZONS + 1)]
    rows = list(zip(features, *columns))
    cols = ", ".join(f"h{h} double" for h in range(1, S.HORIZONS + 1))
    return spark.createDataFrame(rows, f"feature string, {cols}")


def direct_validation_predictions(spark: SparkSession, source: str, models: dict,
                                  cutoff: dt.date = S.CUTOFF) -> DataFrame:
    rows = spread(direct_panel(spark, source).where((F.col("period") >= F.lit(cutoff)) & _present(DIRECT_FEATURES)))
    for h in range(1, S.HORIZONS + 1):
        rows = predict(models[h], rows, f"count_{h}_pred")
    return rows


def holdout_losses(spark: SparkSession, source: str, models: dict, cutoff: dt.date = S.CUTOFF) -> DataFrame:
    held = direct_panel(spark, source).where(F.col("period") >= F.lit(cutoff)).checkpoint()  # all horizons read it
    rows = []
    for h in range(1, S.HORIZONS + 1):
        part = held.where(_present([*DIRECT_FEATURES, f"count_{h}"])).withColumn(
            f"count_{h}", F.col(f"count_{h}").cast("double"))
        for i, v in enumerate(holdout_curve(models[h], part, f"count_{h}")):
            rows.append((h, i + 1, v))
    return spark.createDataFrame(rows, "horizon int, round int, rmse double")


def fit_direct_horizon_models(spark: SparkSession, source: str) -> DataFrame:
    """Fit (or load) the four direct models; write validate-row predictions
    and held-out loss per round; return the importance matrix."""
    models, home = direct_models(spark, source)
    direct_validation_predictions(spark, source, models).write.mode("overwrite").parquet(
        work_path(spark, source, "direct_predictions"))
    holdout_losses(spark, source, models).write.mode("overwrite").parquet(work_path(spark, source, "direct_holdout"))
    return importance_matrix(spark, models, DIRECT_FEATURES)


def holdout_loss_curve(spark: SparkSession, source: str) -> DataFrame:
    models, _ = direct_models(spark, source)
    return holdout_losses(spark, source, models)


def direct_model_validation_scores(spark: SparkSession, source: str) -> DataFrame:
    models, _ = direct_models(spark, source)
    preds = direct_validation_predictions(spark, source, models)
    long = preds.select(F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"count_{h}").cast("double").alias("actual"),
                 F.col(f"count_{h}_pred").alias("prediction")) for h in range(1, S.HORIZONS + 1)])).alias("_e"))
    scores = score(long.select("_e.*"), ["horizon"])
    return scores.select("horizon", F.concat(F.lit("direct_"), F.col("horizon").cast("string")).alias("model"),
                         "n", "mae", "rmse", "r2")


# ------------------------------------------------------------ scaling

SCALED = DIRECT_FEATURES + TARGETS


def complete_before(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    return panel.where((F.col("period") < F.lit(cutoff)) & _present(SCALED))


def scaling_rows(spark: SparkSession, source: str, cutoff: dt.date = S.CUTOFF) -> DataFrame:
    return complete_before(direct_panel(spark, source), cutoff)


def scaling_table(spark: SparkSession, source: str) -> DataFrame:
    return scaling_stats(scaling_rows(spark, source), SCALED)


def save_scaling_stats(spark: SparkSession, source: str) -> DataFrame:
    """Write the statistics table and the category code table; return the
    statistics."""
    path = work_path(spark, source, "scaling_stats")
    scaling_table(spark, source).write.mode("overwrite").parquet(path)
    category_codes(read_monthly_counts(spark, source)).write.mode("overwrite").parquet(
        work_path(spark, source, "category_codes"))
    return spark.read.parquet(path)


def _stats_dict(stats: DataFrame) -> dict:
    # Ten rows: one (mean, scale) per scaled column.
    return {r["column_name"]: (r["mean"], r["scale"]) for r in stats.collect()}


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    stats = _stats_dict(scaling_table(spark, source))
    rows = standardize(direct_panel(spark, source), stats, ["count_0", "delta_count"])
    m, s = stats["count_0"]
    return rows.select(*SERIES, "period", "z_count_0", "z_delta_count",
                       (F.col("z_count_0") * F.lit(s) + F.lit(m)).alias("roundtrip_count_0"))


# ------------------------------------------------------------ network

def network(spark: SparkSession, source: str, hidden: int = S.NN_HIDDEN, epochs: int = S.NN_EPOCHS,
            batch: int = S.NN_BATCH, seed: int = S.SEED, cutoff: dt.date = S.CUTOFF,
            shards: int = S.NN_SHARDS) -> tuple[dict, dict, str]:
    """The multi-output network and its scaling statistics, from the
    registry or trained data-parallel and saved with the category codes and the
    weights after every epoch. There are ``shards`` parts, or more for large
    tables, so that a part's rows and the time of an epoch stay bounded."""
    settings = dict(hidden=hidden, epochs=epochs, batch=batch, seed=seed, cutoff=cutoff.isoformat(), shards=shards, shard_rows=S.NN_SHARD_ROWS)
    home = model_home(spark, source, "network", settings)
    if read_meta(spark, home) is not None:
        return (weights_from_table(spark.read.parquet(f"{home}/weights")),
                _stats_dict(spark.read.parquet(f"{home}/scaling")), home)
    panel = direct_panel(spark, source).checkpoint()
    scaling_stats(complete_before(panel, S.CUTOFF), SCALED).write.mode("overwrite").parquet(f"{home}/scaling")
    stats = _stats_dict(spark.read.parquet(f"{home}/scaling"))
    train = standardize(complete_before(panel, cutoff), stats, SCALED)
    shards = max(shards, math.ceil(train.count() / S.NN_SHARD_ROWS))
    weights = train_network(train, [f"z_{c}" for c in DIRECT_FEATURES], [f"z_{c}" for c in TARGETS],
                            hidden, epochs, batch, seed, shards=shards, epochs_seen=(seen := []))
    stages = [(*row, epoch) for epoch, w in enumerate(seen, start=1) for row in weight_rows(w)]
    spark.createDataFrame(stages, f"{WEIGHT}, epoch int").coalesce(1).write.mode("overwrite").parquet(f"{home}/epochs")
    weights_table(spark, weights).write.mode("overwrite").parquet(f"{home}/weights")
    category_codes(read_monthly_counts(spark, source)).write.mode("overwrite").parquet(f"{home}/category_codes")
    write_meta(spark, home, {"kind": "network", "inputs": DIRECT_FEATURES, "outputs": TARGETS,
                             "settings": settings})
    return weights, stats, home


def network_predictions(rows: DataFrame, weights: dict, stats: dict) -> DataFrame:
    """Scale, forward pass, unscale: count_h_pred for every row, computed
    by column expressions."""
    z = [(F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in DIRECT_FEATURES]
    outs = network_outputs(weights, z)
    preds = [(o * F.lit(stats[t][1]) + F.lit(stats[t][0])).alias(f"{t}_pred") for o, t in zip(outs, TARGETS)]
    return rows.select("*", *preds)


def network_validation_rows(spark: SparkSession, source: str, cutoff: dt.date = S.CUTOFF) -> DataFrame:
    weights, stats, _ = network(spark, source)
    rows = direct_panel(spark, source).where((F.col("period") >= F.lit(cutoff)) & _present(DIRECT_FEATURES))
    return network_predictions(rows, weights, stats)


def fit_multi_output_network(spark: SparkSession, source: str) -> DataFrame:
    path = work_path(spark, source, "network_predictions")
    network_validation_rows(spark, source).select(
        *SERIES, "period", *[f"{t}_pred" for t in TARGETS]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _horizon_pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"count_{h}").cast("double").alias("actual"),
                 F.col(f"count_{h}_pred").alias("prediction")) for h in range(1, S.HORIZONS + 1)])).alias("_e")
    ).select("_e.*")


def network_validation_scores(spark: SparkSession, source: str) -> DataFrame:
    return score(_horizon_pairs(network_validation_rows(spark, source)), ["horizon"]).select(
        "horizon", "n", "mae", "rmse", "r2")


def network_loss_per_epoch(spark: SparkSession, source: str, cutoff: dt.date = S.CUTOFF) -> DataFrame:
    """Loss of the network after each epoch and for each horizon, in scaled
    units, on its training rows and on the origins from ``cutoff`` on."""
    _, stats, home = network(spark, source, cutoff=cutoff)
    saved = spark.read.parquet(f"{home}/epochs").toPandas()  # some hundred numbers an epoch
    seen = [weights_from_rows(w) for _, w in saved.groupby("epoch")]
    held = F.col("period") >= F.lit(cutoff)
    rows = direct_panel(spark, source).where(F.when(held, _present(DIRECT_FEATURES)).otherwise(_present(SCALED)))
    rows = standardize(spread(rows.select(held.alias("held"), *SCALED)), stats, SCALED)
    losses = epoch_losses(rows, [f"z_{c}" for c in DIRECT_FEATURES], [f"z_{c}" for c in TARGETS], seen, "held")

    def only(held: bool, value: str):
        return F.max(F.when(F.col("held") == held, F.col(value)))

    return losses.groupBy("epoch", F.col("output").alias("horizon")).agg(
        F.coalesce(only(False, "n"), F.lit(0)).alias("train_rows"), only(False, "mse").alias("train_mse"),
        F.coalesce(only(True, "n"), F.lit(0)).alias("heldout_rows"), only(True, "mse").alias("heldout_mse"),
        only(True, "mae").alias("heldout_mae"))


def permutation_importance(spark: SparkSession, source: str, seed: int = S.SEED) -> DataFrame:
    """MAE lost per horizon when one input of the network is shuffled across
    validate rows. The shuffle pairs row i of one seeded hash order with row
    i of another, so every value moves and the column's values are kept."""
    weights, stats, _ = network(spark, source)
    rows = direct_panel(spark, source).where(
        (F.col("period") >= F.lit(S.CUTOFF)) & _present(DIRECT_FEATURES)).checkpoint()
    base = score(_horizon_pairs(network_predictions(rows, weights, stats)), ["horizon"]).select(
        "horizon", F.col("mae").alias("baseline_mae"))
    keyed = number_rows(rows, [*SERIES, "period"], "_i", seed=seed, shuffled=True)
    out = None
    for f in DIRECT_FEATURES:
        donor = number_rows(rows.select(*SERIES, "period", f), [*SERIES, "period"], "_i", seed=seed + 1,
                            shuffled=True)
        shuffled = keyed.drop(f).join(donor.select("_i", f), "_i")
        sc = score(_horizon_pairs(network_predictions(shuffled, weights, stats)), ["horizon"]).select(
            "horizon", F.lit(f).alias("feature"), F.col("mae").alias("permuted_mae"))
        out = sc if out is None else out.unionByName(sc)
    return out.join(base, "horizon").select("feature", "horizon", "baseline_mae", "permuted_mae",
                                            (F.col("permuted_mae") - F.col("baseline_mae")).alias("mae_increase"))


# ------------------------------------------------------------ baseline

def last_value_baseline_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores of repeating the origin month's count, per horizon."""
    c = counts(spark, source)
    rows = lags_and_leads(c).join(F.broadcast(forecast_origins(spark, source).select(
        F.col("origin").alias("period"))), "period")
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"count_{h}").cast("double").alias("actual"),
                 F.col("count_0").cast("double").alias("prediction")) for h in range(1, S.HORIZONS + 1)]))
        .alias("_e")).select("_e.*")
    return score(pairs, ["horizon"]).select("horizon", "n", "mae", "rmse", "r2")


def fit_direct_neural_baseline_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores of the last-value forecast, the direct models and the network
    side by side, per horizon, on the same validate rows."""
    models, _ = direct_models(spark, source)
    network_rows = network_validation_rows(spark, source)
    last = F.col("count_0").cast("double")
    forecasts = {
        "last_value": network_rows.withColumns({f"{t}_pred": last for t in TARGETS}),
        "direct": direct_validation_predictions(spark, source, models),
        "network": network_rows,
    }
    table = None
    for name, rows in forecasts.items():
        scores = score(_horizon_pairs(rows), ["horizon"])
        named = scores.select("horizon", "n", *[F.col(m).alias(f"{name}_{m}") for m in ("mae", "rmse", "r2")])
        table = named if table is None else table.join(named.drop("n"), "horizon")
    return table


# ------------------------------------------------------------ report

def validation_report(spark: SparkSession, source: str, incidents_source: str | None = None,
                      category: str = "THEFT") -> DataFrame:
    """Validation report job: backtest scores, importances, category and
    ward rollups of the backtest with Poisson error bars, the last-value
    baseline and, when an incident feed is given, last-month density of one
    category. Writes each section and returns (section, rows, path)."""
    from panelcast.plans import explore
    scores = train_and_validate_recursive(spark, source)
    forecasts = spark.read.parquet(work_path(spark, source, "recursive_backtest"))
    wide = forecasts.groupBy(*SERIES, F.col("origin").alias("period")).agg(*[
        F.max(F.when(F.col("horizon") == h, F.col("prediction"))).alias(f"count_{h}_pred")
        for h in range(1, S.HORIZONS + 1)])
    attached = lags_and_leads(counts(spark, source)).join(wide, [*SERIES, "period"])
    sections = {
        "scores": scores,
        "importances": feature_importance_ranking(spark, source),
        "baseline": last_value_baseline_scores(spark, source),
        "category_rollup": rollup(attached, ("city_id", "primary_type")),
        "ward_rollup": rollup(attached, ("city_id", "ward")),
    }
    feed_dir = incidents_source or source
    sections["recent_density"] = explore.recent_category_density(spark, feed_dir, category)
    index = None
    for name, df in sections.items():
        path = work_path(spark, source, "validation_report", name)
        df.write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("section"), "rows", F.lit(path).alias("path"))
        index = part if index is None else index.unionByName(part)
    return index
