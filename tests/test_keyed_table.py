"""Merging deliveries into a keyed table, in batch runs and streams that stop
and start again. All deliveries are made up for the tests."""

import datetime as dt
import os

import pytest

from panelcast.plans.versions import upsert_in_batches
from panelcast.sources import keyed

KIND = ("incident_id long, primary_type string, ward int, arrest boolean, occurred_at timestamp_ntz, "
        "updated_on timestamp_ntz, fetched_at timestamp_ntz")
DAY = [dt.datetime(2024, 1, 1) + dt.timedelta(days=k) for k in range(400)]


def delivery(key, ward, day, occurred=0):
    return key, "THEFT", ward, False, DAY[occurred], DAY[day], DAY[day]


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.startswith("part-") and f.endswith(".parquet")}


def wards(table):
    return {r["incident_id"]: (r["ward"], r["versions_seen"]) for r in table.collect()}


def test_merge_rewrites_only_touched_parts(spark, tmp_path):
    root = str(tmp_path / "table")
    table = keyed.KeyedTable(spark, root)
    table.merge(0, spark.createDataFrame([delivery(k, 1, 1) for k in range(500)], KIND))
    first = files(root)
    assert len(first) == keyed.PARTS
    table.merge(1, spark.createDataFrame([delivery(7, 2, 2)], KIND))
    second = files(root)
    assert first < second and len(second - first) == 1
    table.merge(2, spark.createDataFrame([delivery(7, 3, 3)], KIND))
    assert len(files(root)) == len(second)  # the version before the last two is gone
    assert wards(table.current()) == {k: (1, 1) for k in range(500)} | {7: (3, 3)}


def test_batch_merged_again_changes_nothing(spark, tmp_path):
    rows = [spark.createDataFrame([delivery(1, w, w), delivery(w + 1, w, w)], KIND) for w in (1, 2, 3)]
    table = keyed.KeyedTable(spark, str(tmp_path / "table"))
    for number, batch in enumerate(rows):
        table.merge(number, batch)
    want = wards(table.current())
    again = keyed.KeyedTable(spark, str(tmp_path / "table"))  # as a run that stopped before it noted the last batch
    again.merge(2, rows[2])
    assert wards(again.current()) == want == {1: (3, 3), 2: (1, 1), 3: (2, 1), 4: (3, 1)}


def test_stopped_merge_leaves_the_table(spark, tmp_path, monkeypatch):
    table = keyed.KeyedTable(spark, str(tmp_path / "table"))
    table.merge(0, spark.createDataFrame([delivery(1, 1, 1)], KIND))
    later = spark.createDataFrame([delivery(1, 2, 2), delivery(2, 2, 2)], KIND)
    monkeypatch.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        table.merge(1, later)  # the parts are written, the commit is not
    monkeypatch.undo()
    resumed = keyed.KeyedTable(spark, str(tmp_path / "table"))
    assert wards(resumed.current()) == {1: (1, 1)}
    resumed.merge(resumed.next_batch(), later)
    assert wards(resumed.current()) == {1: (2, 2), 2: (2, 1)}


def test_rows_with_the_last_fetch_time_are_not_lost(spark, tmp_path):
    root, early = str(tmp_path / "table"), [delivery(1, 1, 1), delivery(2, 1, 9)]
    upsert_in_batches(spark, spark.createDataFrame(early, KIND), root)
    out = upsert_in_batches(spark, spark.createDataFrame([*early, delivery(3, 1, 9), delivery(2, 1, 9)], KIND), root)
    assert wards(out) == {1: (1, 1), 2: (1, 1), 3: (1, 1)}
    empty = upsert_in_batches(spark, spark.createDataFrame([], KIND), str(tmp_path / "empty"))
    assert empty.count() == 0 and "versions_seen" in empty.columns


def land(spark, folder, rows):
    spark.createDataFrame(rows, KIND).coalesce(1).write.mode("append").parquet(folder)


def test_large_parts_are_not_rewritten_with_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_ROWS", 0)
    monkeypatch.setattr(keyed, "MOST_FILES", 3)
    table, written = keyed.KeyedTable(spark, str(tmp_path / "table"), parts=1), []
    for number in range(5):
        rows = [delivery(k, number, number) for k in (0, 100 + number, 100 + number)]
        _, own = table.merge(number, spark.createDataFrame(rows, KIND))
        written.append(own.count())
    assert written == [2, 2, 2, 5, 2]  # the fourth batch takes in the three files before it
    again = keyed.KeyedTable(spark, str(tmp_path / "table"))
    assert wards(again.current()) == {0: (4, 5)} | {100 + k: (k, 1) for k in range(5)}
