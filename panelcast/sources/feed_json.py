"""Parsing the raw JSON feed into typed incident rows.

Payload values arrive as JSON strings, numbers or booleans; every key is
read as text against an explicit schema (the JSON reader keeps a number's
or boolean's literal text in a string field) and then converted with
``try_cast``, so one bad value nulls that value instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.timefns import parse_iso_timestamp

PAYLOAD_KEYS = (
    "id", "case_number", "date", "block", "iucr", "primary_type", "description", "location_description",
    "arrest", "domestic", "beat", "district", "ward", "community_area", "fbi_code", "year", "updated_on",
    "latitude", "longitude", "location",
)
PAYLOAD_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in PAYLOAD_KEYS])

WHOLE_NUMBER = r"^-?\d+(\.0+)?$"


def whole_number(text: Column, to: str = "bigint") -> Column:
    """Integral text ('12' or '12.0') to an integer type; other text to null."""
    return F.when(text.rlike(WHOLE_NUMBER), F.regexp_extract(text, r"^(-?\d+)", 1).try_cast(to))


def flag(text: Column) -> Column:
    """JSON true/false or the text 'true'/'false' to BOOLEAN."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def with_payload(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``_j`` (parsed payload struct) and ``reason``: null for a valid
    payload, else 'empty', 'malformed', 'bad_id' or 'bad_date', the first
    that applies."""
    p = F.col(payload)
    # As the only element of an array, the payload must be one whole value:
    # trailing white space is fine, anything else after the object is not.
    alone = F.from_json(F.concat(F.lit("["), p, F.lit("]")), T.ArrayType(T.StringType()))
    is_object = F.coalesce((F.size(alone) == 1) & p.rlike(r"^\s*\{"), F.lit(False))
    j = F.from_json(p, PAYLOAD_SCHEMA)
    out = records.withColumn("_j", F.when(is_object, j))
    reason = (F.when(p.isNull() | p.rlike(r"^\s*$"), "empty")
              .when(~is_object, "malformed")
              .when(whole_number(F.col("_j.id")).isNull(), "bad_id")
              .when(parse_iso_timestamp(F.col("_j.date")).isNull(), "bad_date"))
    return out.withColumn("reason", reason)


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Valid payloads as typed incident rows (one per record)."""
    def j(k: str) -> Column:
        return F.col(f"_j.{k}")
    return parsed.where(F.col("reason").isNull()).select(
        whole_number(j("id")).alias("incident_id"),
        j("case_number").alias("case_number"),
        parse_iso_timestamp(j("date")).alias("occurred_at"),
        j("primary_type").alias("primary_type"),
        j("description").alias("description"),
        flag(j("arrest")).alias("arrest"),
        flag(j("domestic")).alias("domestic"),
        j("ward").try_cast("double").try_cast("int").alias("ward"),
        j("beat").try_cast("double").try_cast("int").alias("beat"),
        j("district").try_cast("double").try_cast("int").alias("district"),
        j("community_area").try_cast("double").try_cast("int").alias("community_area"),
        j("year").try_cast("double").try_cast("int").alias("year"),
        j("latitude").try_cast("double").alias("latitude"),
        j("longitude").try_cast("double").alias("longitude"),
        parse_iso_timestamp(j("updated_on")).alias("updated_on"),
        F.col("record_seq"),
    )


def first_per_id(rows: DataFrame, key: str = "incident_id", order: str = "record_seq") -> DataFrame:
    """One row per ``key``: the one with the smallest ``order``."""
    rest = [c for c in rows.columns if c not in (key, order)]
    agg = rows.groupBy(key).agg(F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_v"))
    return agg.select(key, *[F.col(f"_v.{c}").alias(c) for c in rest], F.col(f"_v.{order}").alias(order))
