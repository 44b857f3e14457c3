"""The pruned current-version pick equals the whole-row pick, including
keys whose newest rows tie on the version order but differ."""

from __future__ import annotations

import datetime as dt

from panelcast.operators.versions import latest_version, latest_version_columns
from panelcast.plans.versions import count_restatements

T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
SCHEMA = "incident_id bigint, a string, b int, note string, updated_on timestamp, fetched_at timestamp"
# Made up for the test: copies, a later version, a tie that differs only
# outside the chosen columns, a tie that differs inside them, and nulls.
ROWS = [
    (1, "x", 1, "n1", T0, T0), (1, "x", 1, "n1", T0, T0),
    (2, "x", 1, "old", T0, T0), (2, "y", 2, "new", T1, T1),
    (3, "x", 1, "p", T1, T1), (3, "x", 1, "q", T1, T1),
    (4, "x", 1, "z", T1, T1), (4, "y", None, "a", T1, T1),
    (5, None, None, None, T0, T1),
]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in ["incident_id", *cols]) for r in df.collect())


def test_pruned_pick_equals_whole_row_pick(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    whole = latest_version(df, "incident_id")
    for cols in (["a"], ["a", "b"], ["b"], ["note", "a"]):
        assert _rows(latest_version_columns(df, cols), cols) == _rows(whole, cols)


def test_pruned_pick_without_disputes(spark):
    df = spark.createDataFrame([r for r in ROWS if r[0] in (1, 2, 5)], SCHEMA)
    got = _rows(latest_version_columns(df, ["a", "b"]), ["a", "b"])
    assert got == [(1, "x", 1), (2, "y", 2), (5, None, None)]


def test_restated_counts_follow_each_runs_current_version(spark):
    """Made up for the test: incident 1 moves to another ward between the runs,
    2 arrives in between, 3 stays and 4 arrives too late for both."""
    schema = "incident_id bigint, occurred_at timestamp_ntz, primary_type string, ward int, updated_on timestamp_ntz, fetched_at timestamp_ntz"
    late = dt.datetime(2024, 6, 1)
    feed = spark.createDataFrame([(1, T0, "x", 1, T0, T0), (1, T0, "x", 2, T1, T1), (2, T0, "x", 2, T1, T1),
                                  (3, T0, "x", 3, T0, T0), (3, T0, "x", 3, T0, T0), (4, T0, "x", 1, late, late)], schema)
    got = count_restatements(feed, dt.datetime(2024, 1, 15), dt.datetime(2024, 3, 1))
    month = T0.date()
    assert sorted(map(tuple, got.collect())) == [(month, 1, "x", 1, 0, -1), (month, 2, "x", 0, 2, 2)]
