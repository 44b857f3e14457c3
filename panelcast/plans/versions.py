"""Incident versions: a resumable batch merge into a keyed table, the
version-change audit and approximate feed statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import settings as S
from panelcast.functions.timefns import month_start, ntz_literal
from panelcast.operators.approx import approx_distinct, heavy_hitters
from panelcast.operators.versions import ranked_row, version_changes
from panelcast.plans.incidents import CURRENT_VERSION_CTE
from panelcast.session import work_path
from panelcast.sources.keyed import KeyedTable, merge_batch
from panelcast.sources.tables import read_incident_feed

UPSERT_COLUMNS = ["incident_id", "primary_type", "ward", "arrest", "occurred_at", "updated_on", "fetched_at",
                  "versions_seen"]


def batch_bounds(feed: DataFrame, fetched: str = "fetched_at", unit: str = "year") -> list:
    """First and last fetch time of each batch (one unit of arrival time), in
    order: a handful of rows."""
    label = F.date_trunc(unit, F.col(fetched))
    spans = feed.groupBy(label.alias("b")).agg(F.min(fetched).alias("first"), F.max(fetched).alias("last"))
    return [(r["first"], r["last"]) for r in spans.orderBy("b").collect()]


def upsert_in_batches(spark: SparkSession, feed: DataFrame, target: str, unit: str = "year",
                      key: str = "incident_id") -> DataFrame:
    """Apply the feed to the keyed table at ``target`` in fetch-time order,
    one batch per ``unit`` of arrival time, and return the table.

    A later run starts at the last fetch time that was applied, that time
    included: rows that arrived with it since are merged, and those applied
    before change nothing. An empty feed leaves an empty table."""
    table = KeyedTable(spark, target, key)
    rest = feed if table.upto is None else feed.where(F.col("fetched_at") >= ntz_literal(table.upto))
    for first, last in batch_bounds(rest, unit=unit):
        table.merge(table.next_batch(), rest.where(F.col("fetched_at").between(ntz_literal(first), ntz_literal(last))), last)
    current = table.current()
    return merge_batch(None, feed.limit(0), key) if current is None else current


def upsert_incident_versions(spark: SparkSession, source: str, unit: str = "year") -> DataFrame:
    target = work_path(spark, source, f"incident_upsert_{unit}")
    out = upsert_in_batches(spark, read_incident_feed(spark, source), target, unit)
    return out.select(*UPSERT_COLUMNS)


def incident_version_changes(spark: SparkSession, source: str) -> DataFrame:
    return version_changes(read_incident_feed(spark, source))


def approx_distinct_incidents_by_ward_month(spark: SparkSession, source: str) -> DataFrame:
    feed = read_incident_feed(spark, source).where(F.col("occurred_at").isNotNull() & F.col("ward").isNotNull())
    rows = feed.select("ward", month_start("occurred_at").alias("period"), "incident_id")
    out = approx_distinct(rows, ("ward", "period"), "incident_id")
    return out.select("ward", "period", F.col("approx").alias("incidents"), "rows")


def approx_top_categories(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    top = heavy_hitters(read_incident_feed(spark, source), "primary_type", k)
    # At most k rows.
    w = Window.orderBy(F.desc("estimate"), F.asc("primary_type"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "primary_type", "estimate")


def count_restatements(feed: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Monthly (ward, category) counts that differ between what was known at
    two times: each run sees the rows fetched before it, and of these the
    current version of each incident.

    One aggregate by incident finds both versions, so the feed is read and
    shuffled once."""
    row = ranked_row(("occurred_at", "primary_type", "ward"))
    fetched = F.col("fetched_at")
    known = feed.where(fetched < ntz_literal(after)).groupBy("incident_id").agg(
        F.max(F.when(fetched < ntz_literal(before), row)).alias("_before"), F.max(row).alias("_after"))
    versions = known.select(F.posexplode(F.array("_before", "_after")).alias("_run", "_v")).select("_run", "_v.*")
    placed = versions.dropna(subset=["occurred_at", "ward", "primary_type"])
    cells = placed.groupBy(month_start("occurred_at").alias("period"), "ward", "primary_type").agg(
        F.count_if(F.col("_run") == 0).alias("count_before"), F.count_if(F.col("_run") == 1).alias("count_after"))
    change = F.col("count_after") - F.col("count_before")
    return cells.withColumn("change", change).where(F.col("change") != 0)


def monthly_count_restatements(spark: SparkSession, source: str, before: dt.datetime = dt.datetime(2025, 2, 5),
                               after: dt.datetime = S.AS_OF) -> DataFrame:
    return count_restatements(read_incident_feed(spark, source), before, after)


# ----------------------------------------------------- oracle SQL (DuckDB)

MONTHLY_COUNT_RESTATEMENTS_SQL = """
WITH runs(run, run_at) AS (VALUES (0, TIMESTAMP '2025-02-05'), (1, TIMESTAMP '2025-03-05')),
known AS (
  SELECT run, occurred_at, primary_type, ward, row_number() OVER (PARTITION BY run, incident_id ORDER BY
    updated_on DESC, fetched_at DESC, occurred_at DESC NULLS LAST, primary_type DESC NULLS LAST,
    ward DESC NULLS LAST) AS rn
  FROM incident_feed JOIN runs ON fetched_at < run_at),
cells AS (
  SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS period, ward, primary_type,
         count(*) FILTER (WHERE run = 0) AS count_before, count(*) FILTER (WHERE run = 1) AS count_after
  FROM known WHERE rn = 1 AND occurred_at IS NOT NULL AND ward IS NOT NULL AND primary_type IS NOT NULL
  GROUP BY ALL)
SELECT *, count_after - count_before AS change FROM cells WHERE count_after <> count_before
"""

UPSERT_INCIDENT_VERSIONS_SQL = f"""
WITH {CURRENT_VERSION_CTE},
seen AS (SELECT incident_id, count(*) AS versions_seen FROM (SELECT DISTINCT * FROM incident_feed) GROUP BY 1)
SELECT incident_id, primary_type, ward, arrest, occurred_at, updated_on, fetched_at, versions_seen
FROM cur JOIN seen USING (incident_id)
"""

INCIDENT_VERSION_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM incident_feed),
r AS (SELECT *, count(*) OVER (PARTITION BY incident_id) AS versions,
        row_number() OVER (PARTITION BY incident_id ORDER BY updated_on, fetched_at, occurred_at NULLS FIRST, primary_type NULLS FIRST, ward NULLS FIRST,
          arrest NULLS FIRST, domestic NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
          case_number NULLS FIRST, block NULLS FIRST, iucr NULLS FIRST, description NULLS FIRST,
          location_description NULLS FIRST, beat NULLS FIRST, district NULLS FIRST, community_area NULLS FIRST,
          fbi_code NULLS FIRST, year NULLS FIRST, location NULLS FIRST) AS fr,
        row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC, fetched_at DESC, occurred_at DESC NULLS LAST, primary_type DESC NULLS LAST,
          ward DESC NULLS LAST, arrest DESC NULLS LAST, domestic DESC NULLS LAST, latitude DESC NULLS LAST,
          longitude DESC NULLS LAST, case_number DESC NULLS LAST, block DESC NULLS LAST, iucr DESC NULLS LAST,
          description DESC NULLS LAST, location_description DESC NULLS LAST, beat DESC NULLS LAST,
          district DESC NULLS LAST, community_area DESC NULLS LAST, fbi_code DESC NULLS LAST, year DESC NULLS LAST,
          location DESC NULLS LAST) AS lr
      FROM d)
SELECT f.incident_id, f.versions,
       f.primary_type IS DISTINCT FROM l.primary_type AS changed_primary_type,
       f.ward IS DISTINCT FROM l.ward AS changed_ward,
       f.arrest IS DISTINCT FROM l.arrest AS changed_arrest,
       f.updated_on AS first_updated_on, l.updated_on AS latest_updated_on
FROM r f JOIN r l ON f.incident_id = l.incident_id AND f.fr = 1 AND l.lr = 1
WHERE f.versions >= 2
"""

# Exact values: the approximate queries must lie within their stated error
# of these.
DISTINCT_INCIDENTS_BY_WARD_MONTH_EXACT_SQL = """
SELECT ward, CAST(date_trunc('month', occurred_at) AS DATE) AS period, count(DISTINCT incident_id) AS incidents,
       count(*) AS rows
FROM incident_feed WHERE occurred_at IS NOT NULL AND ward IS NOT NULL GROUP BY ALL
"""

CATEGORY_COUNTS_EXACT_SQL = """
SELECT primary_type, count(*) AS true_count FROM incident_feed WHERE primary_type IS NOT NULL GROUP BY 1
"""
