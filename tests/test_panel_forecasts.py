"""Forecasts from the prepared monthly panel, and the comparison of
regressors, against plain Python and NumPy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.models import epoch_losses, least_squares, train_network
from panelcast.operators.series import series_codes
from panelcast.plans import forecasting, published
from panelcast.sources.tables import read_monthly_counts


def months(first, n):
    return [dt.date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1) for k in range(n)]


@pytest.fixture(scope="module")
def panel(spark):
    """Made-up counts of two series over 20 months without the twelfth."""
    rng = np.random.default_rng(1)
    calendar = months(dt.date(2023, 11, 1), 20)
    del calendar[11]
    split = {m: "validate" if m >= dt.date(2025, 1, 1) else "train" for m in calendar}
    rows = [(w, "THEFT", m, int(rng.integers(0, 50)), split[m]) for w in (1, 2) for m in calendar]
    return spark.createDataFrame(rows, "ward int, primary_type string, period date, count_0 long, split string")


def test_lags_go_by_the_calendar(panel):
    known = {(r["ward"], r["period"]): r["count_0"] for r in panel.collect()}
    for r in forecasting.panel_lags(panel).collect():
        for k in range(1, 7):
            index = r["period"].year * 12 + r["period"].month - 1 - k
            assert r[f"lag_{k}"] == known.get((r["ward"], dt.date(index // 12, index % 12 + 1, 1)))


def test_missing_months_train_nothing_and_forecast_nothing(spark, panel, tmp_path):
    codes = series_codes(panel, forecasting.PANEL_SERIES)
    train = forecasting.panel_training_rows(panel, codes)
    # Months 7 to 11 and, after the gap, none before 2025 have six months behind them.
    assert train.count() == 2 * 5
    model = forecasting.fit_forecaster(train, codes, str(tmp_path / "model"), least_squares(), forecasting.PANEL_SERIES)
    rows = forecasting.panel_forecasts(panel, model, codes).collect()
    assert len(rows) == 2 * 6 * 4
    whole = dt.date(2025, 4, 1)  # six months after the missing one
    assert all((r["prediction"] is None) == (r["origin"] < whole) for r in rows)
    actual = {(r["ward"], r["period"]): r["count_0"] for r in panel.collect()}
    assert all(r["actual"] == actual.get((r["ward"], r["target_period"])) for r in rows)


def test_whole_run_from_the_feed(spark, sf001):
    forecasts = forecasting.forecast_from_incident_feed(spark, sf001, least_squares()).toPandas()
    panel = spark.read.parquet(forecasting.work_path(spark, sf001, "monthly_panel"))
    origins = panel.where("split IN ('validate', 'forecast')")
    assert len(forecasts) == 4 * origins.count() and not forecasts.duplicated(["ward", "primary_type", "origin", "horizon"]).any()
    assert np.isfinite(forecasts.prediction).all()
    scores = spark.read.parquet(forecasting.work_path(spark, sf001, "panel_forecast_scores")).toPandas().set_index("horizon")
    first = panel.where("split = 'validate'").agg(F.collect_set("period")).first()[0]
    for horizon, rows in forecasts[forecasts.origin.isin(first)].dropna().groupby("horizon"):
        assert scores.mae[horizon] == pytest.approx((rows.actual - rows.prediction).abs().mean())


def test_linear_scores_equal_numpy(spark, sf001):
    table = forecasting.compare_regressors(spark, sf001, trees=3).toPandas()
    codes = series_codes(read_monthly_counts(spark, sf001))
    train = published.lag_matrix(published.counts(spark, sf001), codes).toPandas()
    columns = forecasting.RECURSIVE_FEATURES
    design = np.column_stack([train[columns].to_numpy(float), np.ones(len(train))])
    weights = np.linalg.lstsq(design, train.label.to_numpy(float), rcond=None)[0]
    origins = published.forecast_origins(spark, sf001)
    windows = published.history_windows(published.counts(spark, sf001), origins).where("complete").join(codes, list(published.SERIES)).collect()
    actual = {tuple(r[k] for k in (*published.SERIES, "period")): r["count_0"] for r in published.counts(spark, sf001).collect()}
    errors = {h: [] for h in range(1, 5)}
    for r in windows:
        lags = r["history"][::-1]
        for h, month in enumerate(months(r["origin"], 5)[1:], start=1):
            guess = float(np.dot(weights, [*lags, r["series_code"], month.year, month.month, 1]))
            lags = [guess, *lags[:-1]]
            count = actual.get((*(r[k] for k in published.SERIES), month))
            if count is not None:
                errors[h].append(count - guess)
    linear = table[table.regressor == "linear"].set_index("horizon")
    assert {h: len(e) for h, e in errors.items() if e} == linear.n.to_dict()
    for h in linear.index:
        assert linear.mae[h] == pytest.approx(np.abs(errors[h]).mean(), rel=1e-4)
        assert linear.rmse[h] == pytest.approx(np.sqrt(np.square(errors[h]).mean()), rel=1e-4)
    best = table[table.best].set_index("horizon").mae
    assert best.to_dict() == table.groupby("horizon").mae.min().to_dict()


def test_reloaded_forecaster_equals_the_fitted_one(spark, sf001, monkeypatch):
    monkeypatch.setattr(forecasting, "gbt_settings", lambda **kw: dict(trees=3, depth=3, step=0.1, subsample=0.8, feature_subset="0.8", seed=1))
    rows = forecasting.save_and_reload_forecaster(spark, sf001).toPandas()
    assert len(rows) > 10 and (rows.before == rows.after).all() and rows.before.nunique() > 3


def test_purged_scores_ignore_later_counts(spark, sf001):
    """Counts from the cutoff on are made up anew; a purged model must not
    change, so its forecasts of the same features stay the same."""
    cutoff, last = dt.date(2024, 7, 1), dt.date(2025, 2, 1)
    panel = forecasting.direct_panel(spark, sf001)
    later = panel.withColumns({f"count_{h}": F.when(F.add_months("period", h) >= F.lit(cutoff), F.lit(h * 10))
                              .otherwise(F.col(f"count_{h}")).cast("long") for h in range(1, 5)})
    fits = [forecasting.direct_job(p.where(F.add_months("period", 2) < F.lit(cutoff)), 2, trees=3) for p in (panel, later)]
    assert [sorted(t.collect()) for t, _, _ in fits[:1]] == [sorted(t.collect()) for t, _, _ in fits[1:]]
    table = forecasting.leak_free_scores(panel, cutoff, last, trees=3).toPandas().set_index(["purged", "horizon"])
    rows = panel.toPandas().dropna(subset=forecasting.DIRECT_FEATURES)
    month = rows.period.map(lambda d: d.year * 12 + d.month)
    for h in range(1, 5):
        known = rows[f"count_{h}"].notna()
        start, end = cutoff.year * 12 + cutoff.month, last.year * 12 + last.month
        assert table.train_rows[False, h] == (known & (month < start)).sum()
        assert table.train_rows[True, h] == (known & (month + h < start)).sum()
        assert table.n[False, h] == table.n[True, h] == (known & (month >= start) & (month + h <= end)).sum()


def test_losses_per_epoch_equal_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(400, 4))
    values[::7, 3] = np.nan
    held = np.arange(400) % 3 == 0
    rows = [(bool(h), *[None if np.isnan(x) else float(x) for x in v]) for h, v in zip(held, values)]
    frame = spark.createDataFrame(rows, "held boolean, a double, b double, y double, z double")
    seen = []
    train_network(frame.dropna(), ["a", "b"], ["y", "z"], hidden=5, epochs=3, batch=32, seed=1, epochs_seen=seen)
    losses = {(r["epoch"], r["output"], r["held"]): r for r in epoch_losses(frame, ["a", "b"], ["y", "z"], seen, "held").collect()}
    assert len(losses) == 3 * 2 * 2
    for (epoch, output, part), r in losses.items():
        w = seen[epoch - 1]
        guess = np.maximum(values[:, :2] @ w["w1"] + w["b1"], 0) @ w["w2"] + w["b2"]
        e = (guess[:, output - 1] - values[:, output + 1])[held == part]
        e = e[~np.isnan(e)]
        assert (r["n"], r["mse"], r["mae"]) == (len(e), pytest.approx((e * e).mean()), pytest.approx(np.abs(e).mean()))


def test_network_learns_over_its_epochs(spark, sf001):
    losses = forecasting.network_loss_per_epoch(spark, sf001).toPandas()
    assert len(losses) == 40 * 4 and (losses[losses.horizon > 2].heldout_rows == 0).all()
    first, last = (losses[losses.epoch == e].train_mse.mean() for e in (1, 40))
    assert last < 0.9 * first
    scored = losses[losses.horizon <= 2]
    assert (scored.heldout_mae ** 2 <= scored.heldout_mse + 1e-12).all()


def test_horizons_share_their_held_out_rows(spark, sf001, monkeypatch):
    """The series are not put together anew for each horizon's losses."""
    plans = []
    monkeypatch.setattr(forecasting, "holdout_curve", lambda model, rows, label: plans.append(
        rows._jdf.queryExecution().optimizedPlan().toString()) or [0.0])
    forecasting.holdout_losses(spark, sf001, dict.fromkeys(range(1, 5)))
    assert len(plans) == 4 and not any("Window" in p for p in plans)


def test_epoch_losses_read_the_series_once(spark, sf001, monkeypatch):
    """Besides the reading that the network is trained from."""
    calls, panel = [], forecasting.direct_panel
    monkeypatch.setattr(forecasting, "direct_panel", lambda *a: calls.append(panel(*a)) or calls[-1])
    forecasting.network_loss_per_epoch(spark, sf001, cutoff=dt.date(2024, 12, 1)).collect()
    assert len(calls) == 2


def test_large_tables_train_the_network_in_more_parts(spark, sf001, monkeypatch):
    parts = []

    def stop(*args, shards, **kw):
        parts.append(shards)
        raise InterruptedError

    monkeypatch.setattr(forecasting, "train_network", stop)
    monkeypatch.setattr(forecasting.S, "NN_SHARD_ROWS", 100)
    with pytest.raises(InterruptedError):
        forecasting.network(spark, sf001)
    assert parts == [-(-forecasting.scaling_rows(spark, sf001).count() // 100)] and parts[0] > 4
