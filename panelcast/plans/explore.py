"""Exploration and data-quality queries over the raw feed and the clean
incident table: shape, nulls, rule checks, arrival delays, frequencies,
time buckets, spatial grids and samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import settings as S
from panelcast.functions.text import canonical_category, single_line
from panelcast.functions.timefns import month_start, ntz_literal
from panelcast.operators.filters import calendar_month, exclude_values, last_complete_month, lookback_filter, sample_n
from panelcast.operators.geo import grid_histogram, map_points
from panelcast.operators.panel import top_k_values, value_counts
from panelcast.operators.resample import resample
from panelcast.operators.stats import describe_columns, null_counts, table_shape, time_range
from panelcast.plans.incidents import CLEAN_INCIDENTS_CTE, incidents
from panelcast.session import work_path
from panelcast.sources.tables import read_incident_feed

BOX = dict(lon_range=(S.LON_MIN, S.LON_MAX), lat_range=(S.LAT_MIN, S.LAT_MAX), edges=S.GRID_EDGES)


# ------------------------------------------------------------ raw feed

def table_shape_profile(spark: SparkSession, source: str) -> DataFrame:
    return table_shape(spark, read_incident_feed(spark, source))


def null_counts_per_column(spark: SparkSession, source: str) -> DataFrame:
    return null_counts(read_incident_feed(spark, source))


def quality_rules(as_of: dt.datetime = S.AS_OF, window_start: dt.datetime = S.WINDOW_START,
                  ward_range: tuple[int, int] = (1, 50)) -> dict:
    """Named row-level rules; a row fails a rule when its expression is true."""
    ts, ward = F.col("occurred_at"), F.col("ward")
    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        "null_occurred_at": ts.isNull(),
        "year_mismatch": F.col("year").isNotNull() & ts.isNotNull() & (F.col("year") != F.year(ts)),
        "future_occurred_at": ts >= ntz_literal(as_of),
        "before_window": ts < ntz_literal(window_start),
        "null_ward": ward.isNull(),
        "ward_out_of_range": ~ward.between(*ward_range),
        "outside_box": lat.isNotNull() & lon.isNotNull()
        & (~lat.between(S.LAT_MIN, S.LAT_MAX) | ~lon.between(S.LON_MIN, S.LON_MAX)),
        "category_not_canonical": F.col("primary_type").isNotNull()
        & (F.col("primary_type") != canonical_category("primary_type")),
    }


def quality_checks(feed: DataFrame, rules: dict) -> DataFrame:
    """Rows failing each rule and their share of all rows, in one pass."""
    agg = feed.agg(F.count(F.lit(1)).alias("_total"),
                   *[F.count_if(F.coalesce(expr, F.lit(False))).alias(name) for name, expr in rules.items()])
    pairs = ", ".join(f"'{n}', `{n}`" for n in rules)
    return agg.selectExpr("_total", f"stack({len(rules)}, {pairs}) as (check_name, failing)").select(
        "check_name", "failing",
        F.when(F.col("_total") > 0, F.col("failing") / F.col("_total")).alias("share"))


def incident_quality_checks(spark: SparkSession, source: str) -> DataFrame:
    return quality_checks(read_incident_feed(spark, source), quality_rules())


DELAY_BANDS = (("negative", 0), ("under_1d", 1), ("under_7d", 7), ("under_30d", 30))


def late_arrivals(feed: DataFrame, occurred: str = "occurred_at", fetched: str = "fetched_at") -> DataFrame:
    """Rows per (arrival month, delay band) with the greatest delay in whole
    days, truncated toward zero."""
    delay = F.expr(f"timestampdiff(MICROSECOND, {occurred}, {fetched})")
    day_us = 86_400_000_000
    band = F.when(F.col("_d") < 0, "negative")
    for name, days in DELAY_BANDS[1:]:
        band = band.when(F.col("_d") < days * day_us, name)
    band = band.otherwise("over_30d")
    return (feed.where(F.col(occurred).isNotNull()).withColumn("_d", delay)
            .groupBy(month_start(fetched).alias("arrival_month"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max("_d").alias("_max"))
            .select("arrival_month", "band", "rows", (F.col("_max") / day_us).cast("bigint").alias("max_delay_days")))


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    return late_arrivals(read_incident_feed(spark, source))


def clean_text_newlines(spark: SparkSession, source: str) -> DataFrame:
    """Every feed row with its text columns made single-line."""
    feed = read_incident_feed(spark, source)
    text_cols = [f.name for f in feed.schema.fields if f.dataType.simpleString() == "string"]
    cleaned = feed.select(*[single_line(c).alias(c) if c in text_cols else F.col(c) for c in feed.columns])
    return cleaned.select("incident_id", "updated_on", "fetched_at", "primary_type", "description",
                          "location_description", "block")


def exclude_denied_categories(spark: SparkSession, source: str) -> DataFrame:
    feed = read_incident_feed(spark, source)
    return exclude_values(feed, "primary_type", S.DENY_LIST).select("incident_id", "primary_type", "updated_on",
                                                                    "fetched_at")


def lookback_filter_incidents(spark: SparkSession, source: str) -> DataFrame:
    feed = read_incident_feed(spark, source)
    return lookback_filter(feed, "occurred_at", S.AS_OF, S.LOOKBACK_DAYS, S.WINDOW_START).select(
        "incident_id", "occurred_at", "updated_on", "fetched_at")


def incident_time_range(spark: SparkSession, source: str) -> DataFrame:
    raw = time_range(read_incident_feed(spark, source), "occurred_at", "raw")
    return raw.unionByName(time_range(incidents(spark, source, ["occurred_at"]), "occurred_at", "clean"))


# --------------------------------------------------------- clean table

def category_shares(clean: DataFrame) -> DataFrame:
    """Incidents of each category and their share of all categorised ones."""
    counts = value_counts(clean, "primary_type", "incidents")
    total = counts.agg(F.sum("incidents")).scalar()
    return counts.select("primary_type", "incidents", (F.col("incidents") / total).alias("share"))


def category_frequencies(spark: SparkSession, source: str) -> DataFrame:
    return category_shares(incidents(spark, source, ["primary_type"]))


def ward_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Incidents of each ward that has any."""
    return value_counts(incidents(spark, source, ["ward"]), "ward", "incidents")


def top_categories(spark: SparkSession, source: str, k: int = S.TOP_K) -> DataFrame:
    return top_k_values(incidents(spark, source, ["primary_type"]), "primary_type", k, "incidents")


def top_group(df: DataFrame, key: str, count_name: str = "total") -> DataFrame:
    """The ``key`` value with the most rows (ties to the smallest) and that count."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.desc(count_name), F.asc(key)).limit(1)


def top_ward_for_category(spark: SparkSession, source: str, category: str = "THEFT") -> DataFrame:
    rows = incidents(spark, source, ["primary_type", "ward"]).where(F.col("primary_type") == category)
    return top_group(rows, "ward", "total")


def describe_incident_columns(spark: SparkSession, source: str) -> DataFrame:
    return describe_columns(incidents(spark, source))


def daily_incident_counts(spark: SparkSession, source: str) -> DataFrame:
    return resample(incidents(spark, source, ["occurred_at"]), "occurred_at", "day")


def weekly_incident_counts(spark: SparkSession, source: str) -> DataFrame:
    return resample(incidents(spark, source, ["occurred_at"]), "occurred_at", "week")


def monthly_incident_counts(spark: SparkSession, source: str) -> DataFrame:
    return resample(incidents(spark, source, ["occurred_at"]), "occurred_at", "month")


def ward_months(clean: DataFrame, category: str) -> DataFrame:
    """Monthly incidents of one category in each ward."""
    rows = clean.where((F.col("primary_type") == category) & F.col("ward").isNotNull())
    return resample(rows, "occurred_at", "month", keys=("ward",))


def ward_monthly_counts_by_category(spark: SparkSession, source: str, category: str = "THEFT") -> DataFrame:
    return ward_months(incidents(spark, source, ["occurred_at", "primary_type", "ward"]), category)


# Clean-table columns of the located-incident queries.
LOCATED = ("occurred_at", "primary_type", "latitude", "longitude")


def last_complete_month_incidents(spark: SparkSession, source: str) -> DataFrame:
    rows = last_complete_month(incidents(spark, source, LOCATED), "occurred_at", inclusive_end=True)
    return rows.select("incident_id", "occurred_at", "primary_type", "latitude", "longitude")


def calendar_month_incidents(spark: SparkSession, source: str, year: int = 2024, month: int = 12) -> DataFrame:
    return calendar_month(incidents(spark, source, ["occurred_at", "primary_type", "ward"]), "occurred_at", year, month).select(
        "incident_id", "occurred_at", "primary_type", "ward")


def spatial_grid_histogram(spark: SparkSession, source: str) -> DataFrame:
    return grid_histogram(incidents(spark, source, ["latitude", "longitude"]), "longitude", "latitude", **BOX)


def recent_category_density(spark: SparkSession, source: str, category: str = "THEFT") -> DataFrame:
    rows = last_complete_month_incidents(spark, source).where(F.col("primary_type") == category)
    return grid_histogram(rows, "longitude", "latitude", log_counts=False, **BOX)


def located_sample(clean: DataFrame, n: int = 10000, seed: int = S.SEED, ref_lat: float = S.REF_LAT) -> DataFrame:
    """A seeded sample of ``n`` located incidents as map points."""
    located = clean.dropna(subset=["latitude", "longitude", "ward"])
    return map_points(sample_n(located, n, "incident_id", seed), "longitude", "latitude", ref_lat).select(
        "incident_id", "x", "y", "ward", "aspect")


def sample_located_points(spark: SparkSession, source: str) -> DataFrame:
    return located_sample(incidents(spark, source, ["latitude", "longitude", "ward"]))


def head_earliest_incidents(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    first = incidents(spark, source, ["occurred_at", "primary_type", "ward"]).orderBy("occurred_at", "incident_id").limit(n)
    # At most n rows after the limit.
    w = Window.orderBy("occurred_at", "incident_id")
    return first.select(F.row_number().over(w).cast("int").alias("rank"), "incident_id", "occurred_at",
                        "primary_type", "ward")


def explore_incidents_report(spark: SparkSession, source: str) -> DataFrame:
    """Exploration job: writes each section of the profile of the clean
    incident table under the shared folder and returns an index of
    (section, rows, path). Versions are resolved once: every section reads
    the clean table that the job writes first."""
    clean_path = work_path(spark, source, "explore", "clean_incidents")
    incidents(spark, source).write.mode("overwrite").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    raw_range = time_range(read_incident_feed(spark, source), "occurred_at", "raw")
    sections = {
        "shape": table_shape(spark, clean),
        "describe": describe_columns(clean),
        "nulls": null_counts(clean),
        "time_range": raw_range.unionByName(time_range(clean, "occurred_at", "clean")),
        "daily": resample(clean, "occurred_at", "day"),
        "weekly": resample(clean, "occurred_at", "week"),
        "monthly": resample(clean, "occurred_at", "month"),
        "category_frequencies": category_shares(clean),
        "ward_frequencies": value_counts(clean, "ward", "incidents"),
        "location_frequencies": value_counts(clean, "location_description", "incidents"),
        "ward_monthly_theft": ward_months(clean, "THEFT"),
        "located_sample": located_sample(clean),
        "spatial_grid": grid_histogram(clean, "longitude", "latitude", **BOX),
    }
    index = []
    for name, df in sections.items():
        path = work_path(spark, source, "explore", name)
        df.write.mode("overwrite").parquet(path)
        index.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("section"), "rows", F.lit(path).alias("path")))
    out = index[0]
    for part in index[1:]:
        out = out.unionByName(part)
    return out


# ----------------------------------------------------- oracle SQL (DuckDB)

NULL_COUNTS_PER_COLUMN_SQL = """
SELECT column_name, nulls FROM (
  SELECT count(*) FILTER (WHERE incident_id IS NULL) AS incident_id,
         count(*) FILTER (WHERE case_number IS NULL) AS case_number,
         count(*) FILTER (WHERE occurred_at IS NULL) AS occurred_at,
         count(*) FILTER (WHERE block IS NULL) AS block,
         count(*) FILTER (WHERE iucr IS NULL) AS iucr,
         count(*) FILTER (WHERE primary_type IS NULL) AS primary_type,
         count(*) FILTER (WHERE description IS NULL) AS description,
         count(*) FILTER (WHERE location_description IS NULL) AS location_description,
         count(*) FILTER (WHERE arrest IS NULL) AS arrest,
         count(*) FILTER (WHERE domestic IS NULL) AS domestic,
         count(*) FILTER (WHERE beat IS NULL) AS beat,
         count(*) FILTER (WHERE district IS NULL) AS district,
         count(*) FILTER (WHERE ward IS NULL) AS ward,
         count(*) FILTER (WHERE community_area IS NULL) AS community_area,
         count(*) FILTER (WHERE fbi_code IS NULL) AS fbi_code,
         count(*) FILTER (WHERE year IS NULL) AS year,
         count(*) FILTER (WHERE latitude IS NULL) AS latitude,
         count(*) FILTER (WHERE longitude IS NULL) AS longitude,
         count(*) FILTER (WHERE location IS NULL) AS location,
         count(*) FILTER (WHERE updated_on IS NULL) AS updated_on,
         count(*) FILTER (WHERE fetched_at IS NULL) AS fetched_at
  FROM incident_feed) UNPIVOT (nulls FOR column_name IN (COLUMNS(*)))
"""

INCIDENT_QUALITY_CHECKS_SQL = """
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE occurred_at IS NULL) AS null_occurred_at,
    count(*) FILTER (WHERE year IS NOT NULL AND occurred_at IS NOT NULL AND year <> year(occurred_at)) AS year_mismatch,
    count(*) FILTER (WHERE occurred_at >= TIMESTAMP '2025-03-05') AS future_occurred_at,
    count(*) FILTER (WHERE occurred_at < TIMESTAMP '2021-03-05') AS before_window,
    count(*) FILTER (WHERE ward IS NULL) AS null_ward,
    count(*) FILTER (WHERE ward NOT BETWEEN 1 AND 50) AS ward_out_of_range,
    count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND
      (latitude NOT BETWEEN 41.65 AND 42.05 OR longitude NOT BETWEEN -87.85 AND -87.5)) AS outside_box,
    count(*) FILTER (WHERE primary_type IS NOT NULL AND primary_type <> upper(trim(primary_type)))
      AS category_not_canonical
  FROM incident_feed)
SELECT check_name, failing, failing / total AS share
FROM c UNPIVOT (failing FOR check_name IN (null_occurred_at, year_mismatch, future_occurred_at, before_window,
                                           null_ward, ward_out_of_range, outside_box, category_not_canonical))
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS arrival_month,
         epoch_us(fetched_at) - epoch_us(occurred_at) AS dl
  FROM incident_feed WHERE occurred_at IS NOT NULL)
SELECT arrival_month,
       CASE WHEN dl < 0 THEN 'negative' WHEN dl < 86400000000 THEN 'under_1d'
            WHEN dl < 7 * 86400000000 THEN 'under_7d' WHEN dl < 30 * 86400000000 THEN 'under_30d'
            ELSE 'over_30d' END AS band,
       count(*) AS rows, CAST(trunc(max(dl) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM d GROUP BY ALL
"""

CLEAN_TEXT_NEWLINES_SQL = """
SELECT incident_id, updated_on, fetched_at,
  translate(replace(primary_type, chr(13) || chr(10), ' '), chr(13) || chr(10), '  ') AS primary_type,
  translate(replace(description, chr(13) || chr(10), ' '), chr(13) || chr(10), '  ') AS description,
  translate(replace(location_description, chr(13) || chr(10), ' '), chr(13) || chr(10), '  ') AS location_description,
  translate(replace(block, chr(13) || chr(10), ' '), chr(13) || chr(10), '  ') AS block
FROM incident_feed
"""

EXCLUDE_DENIED_CATEGORIES_SQL = """
SELECT incident_id, primary_type, updated_on, fetched_at FROM incident_feed
WHERE primary_type IS NULL OR primary_type NOT IN
  ('CRIMINAL SEXUAL ASSAULT', 'OFFENSE INVOLVING CHILDREN', 'SEX OFFENSE', 'PROSTITUTION')
"""

LOOKBACK_FILTER_INCIDENTS_SQL = """
SELECT incident_id, occurred_at, updated_on, fetched_at FROM incident_feed
WHERE occurred_at >= TIMESTAMP '2021-03-05 00:00:00' AND occurred_at < TIMESTAMP '2025-03-05 00:00:00'
"""

INCIDENT_TIME_RANGE_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}
SELECT 'raw' AS scope, min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS rows
FROM incident_feed WHERE occurred_at IS NOT NULL
UNION ALL
SELECT 'clean', min(occurred_at), max(occurred_at), count(*) FROM clean
"""

CATEGORY_FREQUENCIES_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}
SELECT primary_type, count(*) AS incidents,
       count(*) / sum(count(*)) OVER () AS share
FROM clean WHERE primary_type IS NOT NULL GROUP BY primary_type
"""

WARD_FREQUENCIES_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}
SELECT ward, count(*) AS incidents FROM clean WHERE ward IS NOT NULL GROUP BY ward
"""

TOP_WARD_FOR_CATEGORY_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}
SELECT ward, count(*) AS total FROM clean WHERE primary_type = 'THEFT' AND ward IS NOT NULL
GROUP BY ward ORDER BY total DESC, ward LIMIT 1
"""

DAILY_INCIDENT_COUNTS_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE},
c AS (SELECT CAST(occurred_at AS DATE) AS day, count(*) AS n FROM clean GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT s.day, coalesce(c.n, 0) AS incidents FROM s LEFT JOIN c USING (day)
"""

WEEKLY_INCIDENT_COUNTS_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE},
c AS (SELECT CAST(CAST(occurred_at AS DATE) + (7 - isodow(occurred_at)) * INTERVAL 1 DAY AS DATE) AS week_end,
             count(*) AS n FROM clean GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM c)
SELECT s.week_end, coalesce(c.n, 0) AS incidents FROM s LEFT JOIN c USING (week_end)
"""

MONTHLY_INCIDENT_COUNTS_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE},
c AS (SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS period, count(*) AS n FROM clean GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period FROM c)
SELECT s.period, coalesce(c.n, 0) AS incidents FROM s LEFT JOIN c USING (period)
"""

WARD_MONTHLY_COUNTS_BY_CATEGORY_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE},
c AS (SELECT ward, CAST(date_trunc('month', occurred_at) AS DATE) AS period, count(*) AS n
      FROM clean WHERE primary_type = 'THEFT' AND ward IS NOT NULL GROUP BY 1, 2),
s AS (SELECT ward, CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
      FROM c GROUP BY ward)
SELECT s.ward, s.period, coalesce(c.n, 0) AS incidents FROM s LEFT JOIN c USING (ward, period)
"""

LAST_MONTH_CTE = """
located AS (SELECT * FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
lastm AS (
  SELECT incident_id, occurred_at, primary_type, latitude, longitude FROM located
  WHERE occurred_at >= (SELECT date_trunc('month', max(occurred_at)) - INTERVAL 1 MONTH FROM located)
    AND occurred_at <= (SELECT date_trunc('month', max(occurred_at)) FROM located))
"""

LAST_COMPLETE_MONTH_INCIDENTS_SQL = f"WITH {CLEAN_INCIDENTS_CTE}, {LAST_MONTH_CTE} SELECT * FROM lastm"

CALENDAR_MONTH_INCIDENTS_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}
SELECT incident_id, occurred_at, primary_type, ward FROM clean
WHERE occurred_at >= TIMESTAMP '2024-12-01' AND occurred_at < TIMESTAMP '2025-01-01'
"""

GRID_BINS_CTE = """
bins AS (
  SELECT CAST(least(floor((longitude - -87.85) / ((-87.5 - -87.85) / 79)), 78) AS INTEGER) AS ix,
         CAST(least(floor((latitude - 41.65) / ((42.05 - 41.65) / 79)), 78) AS INTEGER) AS iy
  FROM pts
  WHERE longitude BETWEEN -87.85 AND -87.5 AND latitude BETWEEN 41.65 AND 42.05)
"""

SPATIAL_GRID_HISTOGRAM_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE},
pts AS (SELECT latitude, longitude FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
{GRID_BINS_CTE}
SELECT ix, iy, -87.85 + (ix + 0.5) * ((-87.5 - -87.85) / 79) AS lon_center,
       41.65 + (iy + 0.5) * ((42.05 - 41.65) / 79) AS lat_center, count(*) AS count, log10(count(*)) AS log10_count
FROM bins GROUP BY ix, iy
"""

RECENT_CATEGORY_DENSITY_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}, {LAST_MONTH_CTE},
pts AS (SELECT latitude, longitude FROM lastm WHERE primary_type = 'THEFT'),
{GRID_BINS_CTE}
SELECT ix, iy, -87.85 + (ix + 0.5) * ((-87.5 - -87.85) / 79) AS lon_center,
       41.65 + (iy + 0.5) * ((42.05 - 41.65) / 79) AS lat_center, count(*) AS count
FROM bins GROUP BY ix, iy
"""

SAMPLE_LOCATED_POINTS_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE},
h AS (SELECT *, CAST(('0x' || substr(md5('42:' || CAST(incident_id AS VARCHAR)), 1, 15)) AS BIGINT) AS hh
      FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND ward IS NOT NULL)
SELECT incident_id, -longitude AS x, latitude AS y, ward, 1 / cos(radians(41.85)) AS aspect
FROM h ORDER BY hh, incident_id LIMIT 10000
"""

HEAD_EARLIEST_INCIDENTS_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY occurred_at, incident_id) AS INTEGER) AS rank,
       incident_id, occurred_at, primary_type, ward
FROM clean ORDER BY occurred_at, incident_id LIMIT 5
"""

def _describe_sql() -> str:
    numeric = ["incident_id", "beat", "district", "ward", "community_area", "year", "latitude", "longitude"]
    textual = ["case_number", "block", "iucr", "primary_type", "description", "location_description", "arrest",
               "domestic", "fbi_code"]
    parts = [f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min,
  quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
  CAST(max({c}) AS DOUBLE) AS max, CAST(NULL AS BIGINT) AS unique, CAST(NULL AS VARCHAR) AS top,
  CAST(NULL AS BIGINT) AS freq FROM clean""" for c in numeric]
    parts += [f"""SELECT '{c}', count({c}), NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(DISTINCT {c}),
  (SELECT CAST({c} AS VARCHAR) FROM clean WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
  (SELECT count(*) FROM clean WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1)
  FROM clean""" for c in textual]
    return f"WITH {CLEAN_INCIDENTS_CTE}\n" + "\nUNION ALL\n".join(parts)


# Summary of each non-time column of the clean table.
DESCRIBE_COLUMNS_SQL = _describe_sql()

TABLE_SHAPE_PROFILE_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      ELSE 'struct<latitude:double,longitude:double>' END AS data_type,
       (SELECT count(*) FROM incident_feed) AS rows
FROM duckdb_columns() WHERE table_name = 'incident_feed'
"""
