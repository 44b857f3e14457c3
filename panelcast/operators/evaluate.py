"""Forecast scoring: error metrics per group, positive pairs, quantile
bands, rollups with Poisson error bars and display formatting.

Every metric is one grouped aggregate with map-side partial aggregation:
sums, counts and a population variance, so a group of any size is scored
without collecting it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import fixed_decimals_3, shortest_text_cut5
from panelcast.operators.stats import exact_quantiles


def score(pairs: DataFrame, group: Sequence[str], actual: str = "actual", pred: str = "prediction") -> DataFrame:
    """Per group: n, MAE, RMSE and R-squared = 1 - SSE/SST over pairs with
    both values present. R-squared is null below two pairs; with a constant
    actual (SST = 0) it is 1 for an exact fit and 0 otherwise."""
    both = pairs.where(F.col(actual).isNotNull() & F.col(pred).isNotNull())
    e = F.col(pred).cast("double") - F.col(actual).cast("double")
    agg = both.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col(actual).cast("double")) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return agg.select(*group, "n", "mae", "rmse", r2.alias("r2"))


def series_errors(pairs: DataFrame, keys: Sequence[str], actual: str = "actual", pred: str = "prediction") -> DataFrame:
    """Per series: pairs, mean absolute error, mean signed error and the
    total of actuals."""
    both = pairs.where(F.col(actual).isNotNull() & F.col(pred).isNotNull())
    e = F.col(pred) - F.col(actual)
    return both.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"),
        F.sum(F.col(actual).cast("double")).alias("total_actual"))


def positive_pairs(pairs: DataFrame, actual: str = "actual", pred: str = "prediction") -> DataFrame:
    """Pairs where both values exist and are above zero."""
    return pairs.where((F.col(actual) > 0) & (F.col(pred) > 0))


def quantile_band(pairs: DataFrame, group: str, value: str, lo: float = 0.1, hi: float = 0.9,
                  name: str = "band") -> DataFrame:
    """Label each row 'middle' when ``value`` lies within the group's [lo, hi]
    quantiles (linear interpolation, bounds inclusive), else 'outer'."""
    q = exact_quantiles(pairs, group, value, [lo, hi])
    bounds = q.groupBy(group).agg(F.max(F.when(F.col("p") == lo, F.col("q"))).alias("_lo"),
                                  F.max(F.when(F.col("p") == hi, F.col("q"))).alias("_hi"))
    # One row per group (horizon).
    out = pairs.join(F.broadcast(bounds), group, "left")
    band = F.when(F.col(value).between(F.col("_lo"), F.col("_hi")), "middle").otherwise("outer")
    return out.withColumn(name, band).drop("_lo", "_hi")


def rollup(attached: DataFrame, group: Sequence[str], origin: str = "period", horizons: int = 4) -> DataFrame:
    """Per (group, origin, horizon): actuals and forecasts summed over the
    rest of the key (an all-null sum is 0), shown at the month predicted,
    with Poisson error bars actual -/+ sqrt(actual)."""
    long = attached.select(*group, F.col(origin).alias("origin"), F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"count_{h}").cast("double").alias("a"),
                 F.col(f"count_{h}_pred").cast("double").alias("p")) for h in range(1, horizons + 1)
    ])).alias("_h")).select(*group, "origin", "_h.*")
    agg = long.groupBy(*group, "origin", "horizon").agg(
        F.coalesce(F.sum("a"), F.lit(0.0)).alias("actual"), F.coalesce(F.sum("p"), F.lit(0.0)).alias("predicted"))
    return agg.select(*group, "origin", "horizon", F.add_months("origin", F.col("horizon")).alias("target_period"),
                      "actual", "predicted", (F.col("actual") - F.sqrt("actual")).alias("lower"),
                      (F.col("actual") + F.sqrt("actual")).alias("upper"))


def format_scores(scores: DataFrame, horizon: str = "horizon") -> DataFrame:
    """Display text: 't+N months' labels and metrics with exactly three
    decimals (an empty text for a null metric)."""
    return scores.select(
        F.concat(F.lit("t+"), F.col(horizon).cast("string"), F.lit(" months")).alias("label"),
        fixed_decimals_3("mae").alias("mae"), fixed_decimals_3("rmse").alias("rmse"),
        fixed_decimals_3("r2").alias("r2"), F.col("n").cast("string").alias("n"))


def format_importances(importances: DataFrame) -> DataFrame:
    """Each importance as its shortest round-tripping text, cut (not
    rounded) to five characters."""
    return importances.select("feature", shortest_text_cut5("importance").alias("importance_text"))
