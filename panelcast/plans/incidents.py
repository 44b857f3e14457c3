"""Incident jobs: the clean incident table, the supervised monthly panel and
the small queries built on them.

``clean_incidents`` is the single definition of "current incidents": the
latest version of each incident, inside the lookback window, deny-listed
categories removed, free text made single-line.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import settings as S
from panelcast.functions.text import single_line
from panelcast.functions.timefns import lookback_start, ntz_literal
from panelcast.operators.filters import exclude_values, lookback_filter
from panelcast.operators.panel import (
    add_lags_leads, aggregate_cells, assign_split, densify, hot_deck_impute, top_k_cells, top_k_values,
)
from panelcast.operators.versions import latest_version, latest_version_columns, ranked_row
from panelcast.session import shared_dir, work_path
from panelcast.sources.tables import read_incident_feed

CLEAN_COLUMNS = [
    "incident_id", "case_number", "occurred_at", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward", "community_area", "fbi_code",
    "year", "latitude", "longitude", "updated_on",
]
TEXT_CLEANED = ("description", "location_description")


def _shape_clean(df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    return df.select(*[single_line(c).alias(c) if c in TEXT_CLEANED else F.col(c) for c in columns])


def clean_incidents(feed: DataFrame, as_of: dt.datetime = S.AS_OF, since: dt.datetime | None = S.WINDOW_START,
                    days: int = S.LOOKBACK_DAYS, deny: Sequence[str] = S.DENY_LIST,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of each incident, kept when it occurred inside the
    history window and its category is not deny-listed. The window opens at
    ``since``, or ``days`` before ``as_of`` when ``since`` is None.

    With ``columns``, only those columns of the clean table are returned,
    and the feed scan reads little more than them (see
    ``latest_version_columns``); the rows are the same."""
    if columns is None:
        current = latest_version(feed, "incident_id")
        out_cols = CLEAN_COLUMNS
    else:
        out_cols = [c for c in CLEAN_COLUMNS if c in set(columns) | {"incident_id"}]
        needed = [c for c in CLEAN_COLUMNS if c in set(out_cols) | {"occurred_at", "primary_type"}]
        current = latest_version_columns(feed, needed, "incident_id")
    kept = exclude_values(lookback_filter(current, "occurred_at", as_of, days, since), "primary_type", deny)
    return _shape_clean(kept, out_cols)


def run_ingest(spark: SparkSession, feed: DataFrame, out_path: str, as_of: dt.datetime = S.AS_OF,
               since: dt.datetime | None = S.WINDOW_START, days: int = S.LOOKBACK_DAYS,
               deny: Sequence[str] = S.DENY_LIST) -> dict:
    """Write the clean incident table to ``out_path`` (replacing it) and
    return the row counters of the run.

    The current-version frame is persisted so the table write and the
    counter aggregate share one pass over the feed; a lost executor only
    recomputes its own partitions.
    """
    current = (feed.groupBy("incident_id")
               .agg(F.max(ranked_row(feed.columns)).alias("_v"), F.count(F.lit(1)).alias("_rows"))
               .select(*[F.col(f"_v.{c}").alias(c) for c in feed.columns], "_rows"))
    lo = ntz_literal(since if since is not None else lookback_start(as_of, days))
    inside = (F.col("occurred_at").isNotNull() & (F.col("occurred_at") >= lo)
              & (F.col("occurred_at") < ntz_literal(as_of)))
    denied = F.coalesce(F.col("primary_type").isin(list(deny)), F.lit(False))
    flagged = current.withColumn("_inside", inside).withColumn("_denied", denied)
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _shape_clean(flagged.where(F.col("_inside") & ~F.col("_denied"))).write.mode("overwrite").parquet(out_path)
        c = flagged.agg(
            F.sum("_rows").alias("rows_read"),
            F.count(F.lit(1)).alias("incidents"),
            F.sum(F.when(~F.col("_inside"), 1).otherwise(0)).alias("outside_window"),
            F.sum(F.when(F.col("_inside") & F.col("_denied"), 1).otherwise(0)).alias("deny_listed"),
        ).first()
    finally:
        flagged.unpersist()
    read = int(c["rows_read"] or 0)
    incidents = int(c["incidents"] or 0)
    return {
        "rows_read": read,
        "superseded": read - incidents,
        "outside_window": int(c["outside_window"] or 0),
        "deny_listed": int(c["deny_listed"] or 0),
        "written": incidents - int(c["outside_window"] or 0) - int(c["deny_listed"] or 0),
    }


def ingest_incident_feed(spark: SparkSession, source: str, **params) -> DataFrame:
    """Ingest job: feed to clean incident table, written under the shared
    folder beside its row counters; returns the written table."""
    out = work_path(spark, source, "clean_incidents")
    counters = run_ingest(spark, read_incident_feed(spark, source), out, **params)
    spark.createDataFrame([counters]).write.mode("overwrite").json(work_path(spark, source, "clean_incidents_counters"))
    return spark.read.parquet(out)


def incidents(spark: SparkSession, source: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean incident table as a plan over the feed; ``columns`` cuts
    it (and the scan) to what a query reads."""
    return clean_incidents(read_incident_feed(spark, source), columns=columns)


# Clean-table columns the monthly panel reads.
PANEL_INPUT = ("occurred_at", "primary_type", "ward", "arrest", "domestic", "latitude", "longitude")


# ---------------------------------------------------------------- panel

PANEL_COLUMNS = [
    "period", "year", "month", "ward", "primary_type", "latitude", "longitude", "delta_count", "count_0",
    "count_1", "count_2", "count_3", "count_4", "split",
]


def cell_aggregates(clean: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """Top-``k`` category incidents aggregated per (period, ward, category).

    One pass over the clean table: every row goes into a cell (null keys
    too), and the cells, bounded by months x wards x categories, are
    checkpointed to the shared folder. The top ``k`` categories are then
    found from the cell totals, and the grid, split and lag steps read the
    checkpoint instead of rescanning the feed."""
    shared_dir(clean.sparkSession)
    every = aggregate_cells(clean, keep_null_keys=True).checkpoint(eager=True)
    return top_k_cells(every, "primary_type", k).where(F.col("period").isNotNull() & F.col("ward").isNotNull())


def dense_grid(cells: DataFrame) -> DataFrame:
    """Cell aggregates padded to observed periods x wards x categories."""
    grid = densify(cells, ("period", "ward", "primary_type"), {"count_0": 0})
    return grid.select(
        "period", F.year("period").alias("year"), F.month("period").alias("month"), "ward", "primary_type",
        "arrest_rate", "domestic_rate", "latitude", "longitude", F.col("count_0").cast("bigint").alias("count_0"),
    )


def impute_coordinates(grid: DataFrame, seed: int = S.SEED) -> DataFrame:
    """Hot-deck fill of the panel coordinates. The grid is checkpointed to
    the shared folder first: imputation reads it several times per column,
    and a cut lineage keeps both the plan and any recomputation small."""
    grid = grid.checkpoint(eager=True)
    return hot_deck_impute(grid, ("latitude", "longitude"), ("period", "ward", "primary_type"), seed)


def supervised_panel(clean: DataFrame, k: int = S.TOP_K, cutoff: dt.date = S.CUTOFF,
                     horizons: int = S.HORIZONS, seed: int = S.SEED, impute: bool = True) -> DataFrame:
    """Incidents to the supervised monthly panel.

    Shifts are positional over observed periods; each series' first period
    only feeds the first change and is then removed. ``impute=False`` skips
    the coordinate fill for consumers that do not read coordinates.
    """
    grid = dense_grid(cell_aggregates(clean, k))
    if impute:
        grid = impute_coordinates(grid, seed)
    shifted = add_lags_leads(grid, ("ward", "primary_type"), "period", "count_0", horizons)
    labelled = assign_split(shifted, cutoff)
    return labelled.where(F.col("count_previous").isNotNull()).select(*PANEL_COLUMNS)


def build_monthly_panel(spark: SparkSession, source: str, **params) -> DataFrame:
    """Panel job: writes the supervised panel and returns it."""
    out = work_path(spark, source, "monthly_panel")
    supervised_panel(incidents(spark, source, PANEL_INPUT), **params).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def monthly_cell_aggregates(spark: SparkSession, source: str) -> DataFrame:
    return cell_aggregates(incidents(spark, source, PANEL_INPUT))


def densify_panel_grid(spark: SparkSession, source: str) -> DataFrame:
    return dense_grid(cell_aggregates(incidents(spark, source, PANEL_INPUT)))


def hot_deck_impute_coordinates(spark: SparkSession, source: str, seed: int = S.SEED) -> DataFrame:
    grid = dense_grid(cell_aggregates(incidents(spark, source, PANEL_INPUT)))
    return impute_coordinates(grid, seed).select("period", "ward", "primary_type", "latitude", "longitude", "count_0")


def split_row_counts(spark: SparkSession, source: str) -> DataFrame:
    panel = supervised_panel(incidents(spark, source, PANEL_INPUT), impute=False)
    return panel.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("count_0").alias("total_count"))


# ----------------------------------------------------- oracle SQL (DuckDB)

# Latest version per incident: greatest (updated_on, fetched_at), ties between
# different rows broken by the greatest remaining row, as a CTE named `cur`.
CURRENT_VERSION_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY
      updated_on DESC, fetched_at DESC, occurred_at DESC NULLS LAST, primary_type DESC NULLS LAST,
      ward DESC NULLS LAST, arrest DESC NULLS LAST, domestic DESC NULLS LAST, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST, case_number DESC NULLS LAST, block DESC NULLS LAST, iucr DESC NULLS LAST,
      description DESC NULLS LAST, location_description DESC NULLS LAST, beat DESC NULLS LAST,
      district DESC NULLS LAST, community_area DESC NULLS LAST, fbi_code DESC NULLS LAST, year DESC NULLS LAST,
      location DESC NULLS LAST) AS rn
    FROM incident_feed) WHERE rn = 1)
"""

# Current incidents over the feed, as a CTE named `clean`.
CLEAN_INCIDENTS_CTE = CURRENT_VERSION_CTE + """,
clean AS (
  SELECT incident_id, case_number, occurred_at, block, iucr, primary_type,
         translate(replace(description, chr(13) || chr(10), ' '), chr(13) || chr(10), '  ') AS description,
         translate(replace(location_description, chr(13) || chr(10), ' '), chr(13) || chr(10), '  ')
           AS location_description,
         arrest, domestic, beat, district, ward, community_area, fbi_code, year, latitude, longitude, updated_on
  FROM cur
  WHERE occurred_at >= TIMESTAMP '2021-03-05 00:00:00' AND occurred_at < TIMESTAMP '2025-03-05 00:00:00'
    AND (primary_type IS NULL OR primary_type NOT IN
         ('CRIMINAL SEXUAL ASSAULT', 'OFFENSE INVOLVING CHILDREN', 'SEX OFFENSE', 'PROSTITUTION')))
"""

INGEST_INCIDENT_FEED_SQL = f"WITH {CLEAN_INCIDENTS_CTE} SELECT * FROM clean"

TOP_CATEGORIES_CTE = """
topk AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, primary_type) AS INTEGER) AS rank,
         primary_type, count(*) AS incidents
  FROM clean WHERE primary_type IS NOT NULL GROUP BY primary_type
  ORDER BY incidents DESC, primary_type LIMIT 20)
"""

TOP_CATEGORIES_SQL = f"WITH {CLEAN_INCIDENTS_CTE}, {TOP_CATEGORIES_CTE} SELECT * FROM topk"

CELLS_CTE = """
cells AS (
  SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS period, ward, primary_type,
         avg(CAST(arrest AS DOUBLE)) AS arrest_rate, avg(CAST(domestic AS DOUBLE)) AS domestic_rate,
         avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS count_0
  FROM clean WHERE ward IS NOT NULL AND primary_type IN (SELECT primary_type FROM topk)
  GROUP BY ALL)
"""

MONTHLY_CELL_AGGREGATES_SQL = f"WITH {CLEAN_INCIDENTS_CTE}, {TOP_CATEGORIES_CTE}, {CELLS_CTE} SELECT * FROM cells"

GRID_CTE = """
grid AS (
  SELECT p.period, CAST(year(p.period) AS INTEGER) AS year, CAST(month(p.period) AS INTEGER) AS month,
         w.ward, t.primary_type, c.arrest_rate, c.domestic_rate, c.latitude, c.longitude,
         coalesce(c.count_0, 0) AS count_0
  FROM (SELECT DISTINCT period FROM cells) p CROSS JOIN (SELECT DISTINCT ward FROM cells) w
  CROSS JOIN (SELECT DISTINCT primary_type FROM cells) t
  LEFT JOIN cells c ON c.period = p.period AND c.ward = w.ward AND c.primary_type = t.primary_type)
"""

DENSIFY_PANEL_GRID_SQL = f"WITH {CLEAN_INCIDENTS_CTE}, {TOP_CATEGORIES_CTE}, {CELLS_CTE}, {GRID_CTE} SELECT * FROM grid"

# Split labels from the two latest periods of a relation `periods(period)`.
SPLITS_CTE = """
splits AS (
  SELECT period, CASE WHEN period = (SELECT max(period) FROM periods) THEN 'incomplete'
                      WHEN period = (SELECT max(period) FROM periods
                                     WHERE period < (SELECT max(period) FROM periods)) THEN 'forecast'
                      WHEN period < DATE '2025-01-01' THEN 'train' ELSE 'validate' END AS split
  FROM (SELECT DISTINCT period FROM periods))
"""

SHIFTED_CTE = """
shifted AS (
  SELECT *, count_0 - lag(count_0) OVER s AS delta_count,
         lead(count_0, 1) OVER s AS count_1, lead(count_0, 2) OVER s AS count_2,
         lead(count_0, 3) OVER s AS count_3, lead(count_0, 4) OVER s AS count_4,
         row_number() OVER s AS pos
  FROM grid WINDOW s AS (PARTITION BY ward, primary_type ORDER BY period)),
periods AS (SELECT period FROM grid)
"""

# The panel without the two imputed coordinate columns, whose draws are
# random by design; their own checks are property tests.
PANEL_CORE_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}, {TOP_CATEGORIES_CTE}, {CELLS_CTE}, {GRID_CTE}, {SHIFTED_CTE}, {SPLITS_CTE}
SELECT s.period, s.year, s.month, s.ward, s.primary_type, s.delta_count, s.count_0,
       s.count_1, s.count_2, s.count_3, s.count_4, sp.split
FROM shifted s JOIN splits sp USING (period) WHERE s.pos > 1
"""

SPLIT_ROW_COUNTS_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}, {TOP_CATEGORIES_CTE}, {CELLS_CTE}, {GRID_CTE}, {SHIFTED_CTE}, {SPLITS_CTE}
SELECT sp.split, count(*) AS rows, CAST(sum(s.count_0) AS BIGINT) AS total_count
FROM shifted s JOIN splits sp USING (period) WHERE s.pos > 1 GROUP BY sp.split
"""

# Hot-deck fill of both coordinates, reproducing the keyed draws: donors of a
# column are numbered by (hash bucket of the key, key); a missing value takes
# donor number stable_hash(seed, column, key) mod donors.
IMPUTED_CTE = """
hk AS (SELECT *, CAST(('0x' || substr(md5('42:' || CAST(period AS VARCHAR) || ':' || CAST(ward AS VARCHAR) || ':'
                  || primary_type), 1, 15)) AS BIGINT) % 64 AS b FROM grid),
lat_d AS (SELECT latitude AS v, row_number() OVER (ORDER BY b, period, ward, primary_type) - 1 AS i
          FROM hk WHERE latitude IS NOT NULL),
lon_d AS (SELECT longitude AS v, row_number() OVER (ORDER BY b, period, ward, primary_type) - 1 AS i
          FROM hk WHERE longitude IS NOT NULL),
draws AS (SELECT g.*,
  CAST(('0x' || substr(md5('42:latitude:' || CAST(period AS VARCHAR) || ':' || CAST(ward AS VARCHAR) || ':'
        || primary_type), 1, 15)) AS BIGINT) % (SELECT count(*) FROM lat_d) AS lat_i,
  CAST(('0x' || substr(md5('42:longitude:' || CAST(period AS VARCHAR) || ':' || CAST(ward AS VARCHAR) || ':'
        || primary_type), 1, 15)) AS BIGINT) % (SELECT count(*) FROM lon_d) AS lon_i
  FROM grid g),
imputed AS (SELECT d.* EXCLUDE (latitude, longitude, lat_i, lon_i),
                   coalesce(d.latitude, la.v) AS latitude, coalesce(d.longitude, lo.v) AS longitude
            FROM draws d LEFT JOIN lat_d la ON d.latitude IS NULL AND la.i = d.lat_i
            LEFT JOIN lon_d lo ON d.longitude IS NULL AND lo.i = d.lon_i)
"""

HOT_DECK_IMPUTE_COORDINATES_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}, {TOP_CATEGORIES_CTE}, {CELLS_CTE}, {GRID_CTE}, {IMPUTED_CTE}
SELECT period, ward, primary_type, latitude, longitude, count_0 FROM imputed
"""

BUILD_MONTHLY_PANEL_SQL = f"""
WITH {CLEAN_INCIDENTS_CTE}, {TOP_CATEGORIES_CTE}, {CELLS_CTE}, {GRID_CTE}, {IMPUTED_CTE}, {SHIFTED_CTE}, {SPLITS_CTE}
SELECT s.period, s.year, s.month, s.ward, s.primary_type, i.latitude, i.longitude, s.delta_count, s.count_0,
       s.count_1, s.count_2, s.count_3, s.count_4, sp.split
FROM shifted s JOIN splits sp USING (period) JOIN imputed i USING (period, ward, primary_type) WHERE s.pos > 1
"""
