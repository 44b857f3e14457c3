"""Explicit schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# One row per delivered incident record, in arrival order.
INCIDENT_FEED = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", T.IntegerType()),
    T.StructField("district", T.IntegerType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("community_area", T.IntegerType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", LOCATION),
    T.StructField("updated_on", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# One row per raw record of the paged JSON feed.
FEED_RECORDS = T.StructType([
    T.StructField("record_seq", T.LongType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# Published monthly aggregates per (city, ward, category), with revisions.
MONTHLY_COUNTS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("incident_count", T.LongType()),
    T.StructField("arrest_rate", T.DoubleType()),
    T.StructField("domestic_rate", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("revised_at", T.TimestampNTZType()),
])

# Saved forecasts per series, model, origin and horizon, with re-runs.
FORECAST_STORE = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("origin", T.DateType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Page requests of a feed fetched in time slices.
FEED_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("since", T.TimestampNTZType()),
    T.StructField("until", T.TimestampNTZType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("page_no", T.LongType()),
])

SCHEMAS = {
    "feed_requests": FEED_REQUESTS,
    "incident_feed": INCIDENT_FEED,
    "feed_records": FEED_RECORDS,
    "monthly_counts": MONTHLY_COUNTS,
    "forecast_store": FORECAST_STORE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_incident_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_feed")


def read_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_records")


def read_feed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_requests")


def read_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monthly_counts")


def read_forecast_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_store")
