"""Edge cases of feed payloads, CSV files, repeated merges and shuffles. All
rows are made up for the tests, some of them broken on purpose."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.operators.panel import number_rows
from panelcast.plans.versions import upsert_in_batches
from panelcast.sources.feed_json import with_payload


def test_payload_must_be_one_object(spark):
    whole = '{"id": "1", "date": "2024-01-01T00:00:00.000"}'
    cases = {whole: None, whole + "\n": None, whole + "\t ": None, whole + " junk}": "malformed", whole[:-1]: "malformed",
             "[1]": "malformed", whole + "," + whole: "malformed", " ": "empty", "": "empty"}
    rows = with_payload(spark.createDataFrame([(k,) for k in cases], "payload string"))
    assert {r["payload"]: r["reason"] for r in rows.select("payload", "reason").collect()} == cases


def test_later_deliveries_of_a_year_are_merged(spark, tmp_path):
    def row(i, month, ward):
        at = dt.datetime(2024, month, 1)
        return i, ward, at, at

    kind = "incident_id long, ward int, updated_on timestamp_ntz, fetched_at timestamp_ntz"
    early, late = [row(1, 1, 5), row(2, 2, 6)], [row(1, 3, 7), row(3, 3, 8)]
    upsert_in_batches(spark, spark.createDataFrame(early, kind), str(tmp_path / "twice"))
    twice = upsert_in_batches(spark, spark.createDataFrame(early + late, kind), str(tmp_path / "twice"))
    again = upsert_in_batches(spark, spark.createDataFrame(early + late, kind), str(tmp_path / "twice"))
    once = upsert_in_batches(spark, spark.createDataFrame(early + late, kind), str(tmp_path / "once"))
    assert sorted(twice.collect()) == sorted(again.collect()) == sorted(once.collect())
    assert {r["incident_id"]: (r["ward"], r["versions_seen"]) for r in once.collect()} == {1: (7, 2), 2: (6, 1), 3: (8, 1)}


def test_shuffled_numbers_part_similar_rows(spark):
    rows = spark.range(100_000)
    a = number_rows(rows, ["id"], "i", seed=1, shuffled=True)
    b = number_rows(rows.withColumnRenamed("id", "other"), ["other"], "i", seed=2, shuffled=True)
    both = a.join(b, "i")
    size, distinct, corr = both.agg(F.count("*"), F.count_distinct("other"), F.corr("id", "other")).first()
    assert size == distinct == 100_000
    assert abs(corr) < 0.02
