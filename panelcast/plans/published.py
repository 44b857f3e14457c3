"""Queries over the published monthly aggregates (``monthly_counts``):
latest revisions, contiguous series with lags and leads, split labels,
calendars, codes, gap audits, dense panels and fixed-model forecasts.

Series ``counts`` below always means: the latest revision per (series,
month), every month of the table's range, absent months 0 and published
nulls kept as nulls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import settings as S
from panelcast.functions.text import series_id
from panelcast.operators.panel import split_labels
from panelcast.operators.series import (
    SERIES, category_codes, contiguous_counts, dense_by_group, gap_report, latest_revisions, partition_by_series,
    series_codes, series_window,
)
from panelcast.sources.tables import read_monthly_counts


def latest(spark: SparkSession, source: str, count_name: str | None = None) -> DataFrame:
    """Latest revision per (series, month), partitioned by series."""
    mc = partition_by_series(read_monthly_counts(spark, source))
    return latest_revisions(mc, count_name=count_name)


def counts(spark: SparkSession, source: str) -> DataFrame:
    """Contiguous series counts (see module docstring)."""
    return contiguous_counts(latest(spark, source))


def latest_revision_counts(spark: SparkSession, source: str) -> DataFrame:
    return latest(spark, source, count_name="revisions").select(
        *SERIES, "period", "incident_count", "arrest_rate", "domestic_rate", "latitude", "longitude",
        "revised_at", "revisions")


def lags_and_leads(c: DataFrame, horizons: int = S.HORIZONS) -> DataFrame:
    w = series_window()
    prev = F.lag("count_0", 1).over(w)
    cols = [*SERIES, "period", "count_0", prev.alias("count_previous"),
            (F.col("count_0") - prev).alias("delta_count")]
    cols += [F.lead("count_0", h).over(w).alias(f"count_{h}") for h in range(1, horizons + 1)]
    return c.select(*cols)


def series_lags_and_leads(spark: SparkSession, source: str) -> DataFrame:
    return lags_and_leads(counts(spark, source))


def period_splits(spark: SparkSession, source: str, cutoff: dt.date = S.CUTOFF) -> DataFrame:
    """Split label of every distinct period of the table."""
    return split_labels(read_monthly_counts(spark, source).select("period"), cutoff)


def assign_time_splits(spark: SparkSession, source: str, cutoff: dt.date = S.CUTOFF) -> DataFrame:
    rows = read_monthly_counts(spark, source).groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
    # Distinct months of the table: one row per month of history.
    return rows.join(F.broadcast(period_splits(spark, source, cutoff)), "period").select("period", "split", "rows")


def forecast_origins(spark: SparkSession, source: str, cutoff: dt.date = S.CUTOFF) -> DataFrame:
    return (period_splits(spark, source, cutoff).where(F.col("split").isin("validate", "forecast"))
            .select(F.col("period").alias("origin"), "split"))


def future_calendar(origins: DataFrame, steps: int = S.HORIZONS) -> DataFrame:
    """Per origin and step 1..steps: the target month and its year and month."""
    out = origins.select("origin", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    out = out.withColumn("target_period", F.add_months("origin", F.col("step")))
    return out.select("origin", "step", "target_period", F.year("target_period").alias("year"),
                      F.month("target_period").alias("month"))


def future_calendar_exog(spark: SparkSession, source: str) -> DataFrame:
    return future_calendar(forecast_origins(spark, source))


def align_contiguous_calendar(spark: SparkSession, source: str) -> DataFrame:
    c = contiguous_counts(latest(spark, source), absent=None, out="incident_count")
    return c.select(*SERIES, "period", "incident_count", (~F.col("observed")).alias("filled"))


def series_identifiers(spark: SparkSession, source: str) -> DataFrame:
    keys = read_monthly_counts(spark, source).select(*SERIES).distinct()
    return keys.withColumn("series_id", series_id("ward", "primary_type"))


def ordinal_encode_series(spark: SparkSession, source: str) -> DataFrame:
    mc = read_monthly_counts(spark, source)
    cats = category_codes(mc).select(F.lit("category").alias("kind"), F.col("primary_type").alias("label"),
                                     F.col("category_code").alias("code"))
    series = series_codes(mc).select(
        F.lit("series").alias("kind"),
        F.concat_ws("|", F.col("city_id").cast("string"), F.col("ward").cast("string"), "primary_type").alias("label"),
        F.col("series_code").alias("code"))
    return cats.unionByName(series)


def split_count_totals(spark: SparkSession, source: str, cutoff: dt.date = S.CUTOFF,
                       merge: dict | None = None) -> DataFrame:
    """Per (city, month): the month's split and the sum of published counts.
    ``merge`` relabels splits, e.g. ``{"test": "train"}``."""
    totals = latest(spark, source).groupBy("city_id", "period").agg(
        F.coalesce(F.sum("incident_count"), F.lit(0)).cast("bigint").alias("total"))
    labels = period_splits(spark, source, cutoff)
    if merge:
        lab = F.col("split")
        for old, new in merge.items():
            lab = F.when(F.col("split") == old, new).otherwise(lab)
        labels = labels.withColumn("split", lab)
    # Distinct months of the table: one row per month of history.
    return totals.join(F.broadcast(labels), "period").select("city_id", "period", "split", "total")


def pivot_series_wide(spark: SparkSession, source: str, n_series: int = 5) -> DataFrame:
    """One row per month; column s_i holds series i's count, for the first
    ``n_series`` series in key order."""
    lat = latest(spark, source)
    first = series_codes(read_monthly_counts(spark, source)).where(F.col("series_code") < n_series)
    # At most n_series rows.
    chosen = lat.join(F.broadcast(first), list(SERIES))
    wide = chosen.groupBy("period").agg(*[
        F.max(F.when(F.col("series_code") == i, F.col("incident_count"))).alias(f"s{i + 1}")
        for i in range(n_series)])
    periods = read_monthly_counts(spark, source).select("period").distinct()
    return periods.join(wide, "period", "left").select("period", *[f"s{i + 1}" for i in range(n_series)])


def series_gap_report(spark: SparkSession, source: str) -> DataFrame:
    return gap_report(latest(spark, source))


def dense_city_panel(spark: SparkSession, source: str) -> DataFrame:
    return dense_by_group(latest(spark, source))


def approx_count_quantiles_by_category(spark: SparkSession, source: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of published counts per
    category (Greenwald-Khanna sketch, map-side partial aggregation), with
    the exact number of values."""
    vals = latest(spark, source).where(F.col("incident_count").isNotNull())
    return vals.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("incident_count", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"),
    ).select("primary_type", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                    for i, name in enumerate(["p25", "p50", "p75", "p90"])])


# ------------------------------------------------- lag features, windows

LAG_COLUMNS = [f"lag_{k}" for k in range(1, S.LAGS + 1)]


def lag_matrix(c: DataFrame, codes: DataFrame, cutoff: dt.date = S.CUTOFF, lags: int = S.LAGS) -> DataFrame:
    """Training rows of a one-step model: label count(t), features
    count(t-1)..count(t-lags) as doubles, series code, year and month of t,
    for months before ``cutoff`` with all of them present."""
    w = series_window()
    lag_cols = [F.lag("count_0", k).over(w).cast("double").alias(f"lag_{k}") for k in range(1, lags + 1)]
    rows = c.select(*SERIES, "period", *lag_cols, F.col("count_0").cast("double").alias("label"))
    rows = rows.where(F.col("period") < F.lit(cutoff)).dropna(subset=[*[f"lag_{k}" for k in range(1, lags + 1)], "label"])
    return (rows.join(codes, list(SERIES))
            .select(*SERIES, "period", *[f"lag_{k}" for k in range(1, lags + 1)], "series_code",
                    F.year("period").alias("year"), F.month("period").alias("month"), "label"))


def lag_feature_matrix(spark: SparkSession, source: str) -> DataFrame:
    mc = read_monthly_counts(spark, source)
    return lag_matrix(counts(spark, source), series_codes(mc))


def history_windows(c: DataFrame, origins: DataFrame, lags: int = S.LAGS) -> DataFrame:
    """At each origin, the last ``lags`` counts of every series, oldest
    first, origin month included; nulls stay as elements. Windows are built
    over whole series before the origins are picked, so early history is
    never lost. Origins are months: a small table, broadcast."""
    w = series_window()
    hist = F.array(*[F.lag("count_0", k).over(w).cast("double") for k in range(lags - 1, 0, -1)],
                   F.col("count_0").cast("double"))
    rows = c.select(*SERIES, "period", hist.alias("history"))
    picked = rows.join(F.broadcast(origins.select(F.col("origin").alias("period"))), "period")
    return picked.select(*SERIES, F.col("period").alias("origin"), "history",
                         F.forall("history", lambda x: x.isNotNull()).alias("complete"))


def origin_history_windows(spark: SparkSession, source: str) -> DataFrame:
    return history_windows(counts(spark, source), forecast_origins(spark, source))


def fixed_linear_model(weights: dict, month_weight: float = 0.0, intercept: float = 0.0):
    """A stand-in one-step model: prediction = intercept + sum of
    weight * lag + month_weight * month of the predicted month."""
    def predict(lag_cols: list, month_col):
        expr = F.lit(intercept)
        for k, wgt in weights.items():
            expr = expr + F.lit(wgt) * lag_cols[k - 1]
        return expr + F.lit(month_weight) * month_col
    return predict


def recursive_forecast(windows: DataFrame, predict, steps: int = S.HORIZONS, lags: int = S.LAGS) -> DataFrame:
    """Four-step recursive forecasts from history windows: step 1 uses the
    window, each later step drops the oldest lag and puts the previous
    prediction in lag_1. Each step is a column expression over the prior
    step's columns, so the whole recursion is one narrow projection.
    Incomplete windows give null predictions."""
    lag_cols = [F.when(F.col("complete"), F.col("history")[lags - k]) for k in range(1, lags + 1)]
    preds = []
    cur = lag_cols
    out = windows
    for s in range(1, steps + 1):
        month = F.month(F.add_months("origin", s))
        name = f"_p{s}"
        out = out.withColumn(name, predict(cur, month))
        preds.append(name)
        cur = [F.col(name)] + cur[:-1]
    long = out.select(*SERIES, "origin", F.explode(F.arrays_zip(
        F.sequence(F.lit(1), F.lit(steps)).alias("horizon"),
        F.array(*[F.col(p) for p in preds]).alias("prediction"))).alias("_z"))
    return long.select(*SERIES, "origin", F.col("_z.horizon").alias("horizon"),
                       F.add_months("origin", F.col("_z.horizon")).alias("target_period"),
                       F.col("_z.prediction").cast("double").alias("prediction"))


def recursive_forecast_fixed_model(spark: SparkSession, source: str) -> DataFrame:
    model = fixed_linear_model({1: 0.5, 2: 0.3, 6: 0.2}, month_weight=0.01)
    return recursive_forecast(origin_history_windows(spark, source), model)


# ----------------------------------------------------- oracle SQL (DuckDB)

LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER k AS revisions,
           row_number() OVER (k ORDER BY revised_at DESC, incident_count DESC NULLS LAST,
             arrest_rate DESC NULLS LAST, domestic_rate DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST) AS rn
    FROM monthly_counts WINDOW k AS (PARTITION BY city_id, ward, primary_type, period)) WHERE rn = 1)
"""

COUNTS_CTE = LATEST_CTE + """,
cal AS (
  SELECT s.city_id, s.ward, s.primary_type,
         CAST(unnest(generate_series((SELECT min(period) FROM monthly_counts),
                                     (SELECT max(period) FROM monthly_counts), INTERVAL 1 MONTH)) AS DATE) AS period
  FROM (SELECT DISTINCT city_id, ward, primary_type FROM monthly_counts) s),
counts AS (
  SELECT cal.city_id, cal.ward, cal.primary_type, cal.period,
         CASE WHEN l.period IS NULL THEN 0 ELSE l.incident_count END AS count_0, l.period IS NOT NULL AS observed
  FROM cal LEFT JOIN latest l USING (city_id, ward, primary_type, period))
"""

LATEST_REVISION_COUNTS_SQL = f"""
WITH {LATEST_CTE}
SELECT city_id, ward, primary_type, period, incident_count, arrest_rate, domestic_rate, latitude, longitude,
       revised_at, revisions FROM latest
"""

SERIES_LAGS_AND_LEADS_SQL = f"""
WITH {COUNTS_CTE}
SELECT city_id, ward, primary_type, period, count_0, lag(count_0) OVER w AS count_previous,
       count_0 - lag(count_0) OVER w AS delta_count,
       lead(count_0, 1) OVER w AS count_1, lead(count_0, 2) OVER w AS count_2,
       lead(count_0, 3) OVER w AS count_3, lead(count_0, 4) OVER w AS count_4
FROM counts WINDOW w AS (PARTITION BY city_id, ward, primary_type ORDER BY period)
"""

PERIOD_SPLITS_CTE = """
periods AS (SELECT period FROM monthly_counts),
splits AS (
  SELECT period, CASE WHEN period = (SELECT max(period) FROM periods) THEN 'incomplete'
                      WHEN period = (SELECT max(period) FROM periods
                                     WHERE period < (SELECT max(period) FROM periods)) THEN 'forecast'
                      WHEN period < DATE '2025-01-01' THEN 'train' ELSE 'validate' END AS split
  FROM (SELECT DISTINCT period FROM periods))
"""

ASSIGN_TIME_SPLITS_SQL = f"""
WITH {PERIOD_SPLITS_CTE}
SELECT s.period, s.split, count(*) AS rows FROM splits s JOIN monthly_counts m USING (period) GROUP BY ALL
"""

FORECAST_ORIGINS_SQL = f"""
WITH {PERIOD_SPLITS_CTE}
SELECT period AS origin, split FROM splits WHERE split IN ('validate', 'forecast')
"""

FUTURE_CALENDAR_EXOG_SQL = f"""
WITH {PERIOD_SPLITS_CTE},
o AS (SELECT period AS origin FROM splits WHERE split IN ('validate', 'forecast')),
st AS (SELECT CAST(unnest(range(1, 5)) AS INTEGER) AS step)
SELECT origin, step, CAST(origin + step * INTERVAL 1 MONTH AS DATE) AS target_period,
       CAST(year(origin + step * INTERVAL 1 MONTH) AS INTEGER) AS year,
       CAST(month(origin + step * INTERVAL 1 MONTH) AS INTEGER) AS month
FROM o CROSS JOIN st
"""

ALIGN_CONTIGUOUS_CALENDAR_SQL = f"""
WITH {COUNTS_CTE}
SELECT c.city_id, c.ward, c.primary_type, c.period, l.incident_count, l.period IS NULL AS filled
FROM cal c LEFT JOIN latest l USING (city_id, ward, primary_type, period)
"""

SERIES_IDENTIFIERS_SQL = """
SELECT DISTINCT city_id, ward, primary_type,
       'w' || CASE WHEN ward BETWEEN 0 AND 9 THEN '0' || CAST(ward AS VARCHAR) ELSE CAST(ward AS VARCHAR) END
           || '_' || replace(primary_type, ' ', '_') AS series_id
FROM monthly_counts
"""

ORDINAL_ENCODE_SERIES_SQL = """
SELECT 'category' AS kind, primary_type AS label,
       CAST(row_number() OVER (ORDER BY primary_type) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT primary_type FROM monthly_counts WHERE primary_type IS NOT NULL)
UNION ALL
SELECT 'series', CAST(city_id AS VARCHAR) || '|' || CAST(ward AS VARCHAR) || '|' || primary_type,
       CAST(row_number() OVER (ORDER BY city_id, ward, primary_type) - 1 AS INTEGER)
FROM (SELECT DISTINCT city_id, ward, primary_type FROM monthly_counts)
"""

SPLIT_COUNT_TOTALS_SQL = f"""
WITH {LATEST_CTE}, {PERIOD_SPLITS_CTE}
SELECT l.city_id, l.period, s.split, CAST(coalesce(sum(l.incident_count), 0) AS BIGINT) AS total
FROM latest l JOIN splits s USING (period) GROUP BY ALL
"""

PIVOT_SERIES_WIDE_SQL = f"""
WITH {LATEST_CTE},
first5 AS (SELECT city_id, ward, primary_type,
                  row_number() OVER (ORDER BY city_id, ward, primary_type) AS i
           FROM (SELECT DISTINCT city_id, ward, primary_type FROM monthly_counts)
           QUALIFY i <= 5),
v AS (SELECT l.period, f.i, l.incident_count FROM latest l JOIN first5 f USING (city_id, ward, primary_type))
SELECT p.period,
  max(incident_count) FILTER (WHERE i = 1) AS s1, max(incident_count) FILTER (WHERE i = 2) AS s2,
  max(incident_count) FILTER (WHERE i = 3) AS s3, max(incident_count) FILTER (WHERE i = 4) AS s4,
  max(incident_count) FILTER (WHERE i = 5) AS s5
FROM (SELECT DISTINCT period FROM monthly_counts) p LEFT JOIN v USING (period) GROUP BY p.period
"""

SERIES_GAP_REPORT_SQL = f"""
WITH {LATEST_CTE}
SELECT city_id, ward, primary_type, min(period) AS first_period, max(period) AS last_period,
       count(DISTINCT period) AS months_present,
       CAST(date_diff('month', min(period), max(period)) + 1 - count(DISTINCT period) AS BIGINT) AS gaps,
       count(*) FILTER (WHERE incident_count IS NULL) AS null_counts,
       CAST(coalesce(sum(incident_count), 0) AS BIGINT) AS total
FROM latest GROUP BY ALL
"""

DENSE_CITY_PANEL_SQL = f"""
WITH {LATEST_CTE},
g AS (SELECT w.city_id, w.ward, t.primary_type, p.period
      FROM (SELECT DISTINCT city_id, ward FROM latest) w
      JOIN (SELECT DISTINCT city_id, primary_type FROM latest) t USING (city_id)
      CROSS JOIN (SELECT DISTINCT period FROM latest) p)
SELECT g.city_id, g.ward, g.primary_type, g.period,
       CASE WHEN l.period IS NULL THEN 0 ELSE l.incident_count END AS incident_count,
       l.period IS NOT NULL AS observed
FROM g LEFT JOIN latest l USING (city_id, ward, primary_type, period)
"""

SERIES_CODES_CTE = """
codes AS (SELECT city_id, ward, primary_type,
                 CAST(row_number() OVER (ORDER BY city_id, ward, primary_type) - 1 AS INTEGER) AS series_code
          FROM (SELECT DISTINCT city_id, ward, primary_type FROM monthly_counts))
"""

LAG_FEATURE_MATRIX_SQL = f"""
WITH {COUNTS_CTE}, {SERIES_CODES_CTE},
l AS (SELECT city_id, ward, primary_type, period,
        CAST(lag(count_0, 1) OVER w AS DOUBLE) AS lag_1, CAST(lag(count_0, 2) OVER w AS DOUBLE) AS lag_2,
        CAST(lag(count_0, 3) OVER w AS DOUBLE) AS lag_3, CAST(lag(count_0, 4) OVER w AS DOUBLE) AS lag_4,
        CAST(lag(count_0, 5) OVER w AS DOUBLE) AS lag_5, CAST(lag(count_0, 6) OVER w AS DOUBLE) AS lag_6,
        CAST(count_0 AS DOUBLE) AS label
      FROM counts WINDOW w AS (PARTITION BY city_id, ward, primary_type ORDER BY period))
SELECT l.city_id, l.ward, l.primary_type, l.period, lag_1, lag_2, lag_3, lag_4, lag_5, lag_6, c.series_code,
       CAST(year(l.period) AS INTEGER) AS year, CAST(month(l.period) AS INTEGER) AS month, label
FROM l JOIN codes c USING (city_id, ward, primary_type)
WHERE l.period < DATE '2025-01-01' AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
  AND lag_4 IS NOT NULL AND lag_5 IS NOT NULL AND lag_6 IS NOT NULL AND label IS NOT NULL
"""

WINDOWS_CTE = f"""
{COUNTS_CTE}, {PERIOD_SPLITS_CTE},
hw AS (SELECT city_id, ward, primary_type, period AS origin,
         [CAST(lag(count_0, 5) OVER w AS DOUBLE), CAST(lag(count_0, 4) OVER w AS DOUBLE),
          CAST(lag(count_0, 3) OVER w AS DOUBLE), CAST(lag(count_0, 2) OVER w AS DOUBLE),
          CAST(lag(count_0, 1) OVER w AS DOUBLE), CAST(count_0 AS DOUBLE)] AS history
       FROM counts WINDOW w AS (PARTITION BY city_id, ward, primary_type ORDER BY period)),
win AS (SELECT *, (history[1] IS NOT NULL AND history[2] IS NOT NULL AND history[3] IS NOT NULL
                     AND history[4] IS NOT NULL AND history[5] IS NOT NULL AND history[6] IS NOT NULL) AS complete
        FROM hw
        WHERE origin IN (SELECT period FROM splits WHERE split IN ('validate', 'forecast')))
"""

ORIGIN_HISTORY_WINDOWS_SQL = f"WITH {WINDOWS_CTE} SELECT * FROM win"

RECURSIVE_FORECAST_FIXED_MODEL_SQL = f"""
WITH {WINDOWS_CTE},
s1 AS (SELECT *, CASE WHEN complete THEN history[6] END AS l1, CASE WHEN complete THEN history[5] END AS l2,
              CASE WHEN complete THEN history[4] END AS l3, CASE WHEN complete THEN history[3] END AS l4,
              CASE WHEN complete THEN history[2] END AS l5, CASE WHEN complete THEN history[1] END AS l6
       FROM win),
p1 AS (SELECT *, 0.0 + 0.5 * l1 + 0.3 * l2 + 0.2 * l6 + 0.01 * month(origin + INTERVAL 1 MONTH) AS p1 FROM s1),
p2 AS (SELECT *, 0.0 + 0.5 * p1 + 0.3 * l1 + 0.2 * l5 + 0.01 * month(origin + INTERVAL 2 MONTH) AS p2 FROM p1),
p3 AS (SELECT *, 0.0 + 0.5 * p2 + 0.3 * p1 + 0.2 * l4 + 0.01 * month(origin + INTERVAL 3 MONTH) AS p3 FROM p2),
p4 AS (SELECT *, 0.0 + 0.5 * p3 + 0.3 * p2 + 0.2 * l3 + 0.01 * month(origin + INTERVAL 4 MONTH) AS p4 FROM p3)
SELECT city_id, ward, primary_type, origin, h.horizon,
       CAST(origin + h.horizon * INTERVAL 1 MONTH AS DATE) AS target_period,
       CAST(CASE h.horizon WHEN 1 THEN p1 WHEN 2 THEN p2 WHEN 3 THEN p3 ELSE p4 END AS DOUBLE) AS prediction
FROM p4 CROSS JOIN (SELECT CAST(unnest(range(1, 5)) AS INTEGER) AS horizon) h
"""
