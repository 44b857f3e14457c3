"""The paged feed reader against a brute-force filter of the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import tempfile
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.sources.paged import HttpJsonFetcher, read_paged, time_slices, to_payload

T0 = dt.datetime(2024, 1, 1)


@dataclass
class TableFetcher:
    """Pages served from a stored Parquet snapshot of the feed: rows with
    ``lo <= ts < hi`` (the time filter is pushed into the Parquet scan), in a
    stable (time, id, file order) sort, ``limit`` at a time. The cursor is the
    number of the slice's rows already returned, so exact duplicate rows are
    each returned once."""

    path: str
    ts_field: str = "occurred_at"
    id_field: str = "incident_id"

    def __call__(self, lo: dt.datetime, hi: dt.datetime, after: Any, limit: int) -> tuple[list[dict], Any]:
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        data = ds.dataset(self.path, format="parquet")
        ts = ds.field(self.ts_field)
        rows = data.to_table(filter=(ts >= pc.scalar(lo)) & (ts < pc.scalar(hi)))
        order = pc.sort_indices(rows, sort_keys=[(self.ts_field, "ascending"), (self.id_field, "ascending")],
                                null_placement="at_end")
        offset = after or 0
        page = rows.take(order).slice(offset, limit).to_pylist()
        return page, offset + len(page)


def feed_rows() -> list[dict]:
    """Small made-up incident rows: many rows tied on one time (across page
    edges), exact duplicates, null times and ids, and rows on the window and
    slice edges."""
    rows = []
    for i in range(7):
        rows.append({"incident_id": 100 + i, "occurred_at": T0 + dt.timedelta(hours=5), "ward": i})
    dup = {"incident_id": 200, "occurred_at": T0 + dt.timedelta(hours=30), "ward": 1}
    rows += [dict(dup), dict(dup), dict(dup)]
    rows.append({"incident_id": None, "occurred_at": T0 + dt.timedelta(hours=30), "ward": None})
    rows.append({"incident_id": 300, "occurred_at": None, "ward": 3})
    rows.append({"incident_id": 301, "occurred_at": T0, "ward": 4})  # on the window start: kept
    rows.append({"incident_id": 302, "occurred_at": T0 + dt.timedelta(days=3), "ward": 5})  # on the end: dropped
    rows.append({"incident_id": 303, "occurred_at": T0 + dt.timedelta(days=1), "ward": 6})  # on a slice edge
    for i in range(5):
        rows.append({"incident_id": 400 + i, "occurred_at": T0 + dt.timedelta(hours=50, minutes=i), "ward": 7})
    return rows


@pytest.fixture(scope="module")
def feed_path():
    folder = tempfile.mkdtemp(prefix="paged-feed-", dir="/tmp")
    schema = pa.schema([("incident_id", pa.int64()), ("occurred_at", pa.timestamp("us")), ("ward", pa.int32())])
    path = os.path.join(folder, "feed.parquet")
    pq.write_table(pa.Table.from_pylist(feed_rows(), schema=schema), path)
    return path


def expected(lo: dt.datetime, hi: dt.datetime) -> collections.Counter:
    return collections.Counter(to_payload(r) for r in feed_rows()
                               if r["occurred_at"] is not None and lo <= r["occurred_at"] < hi)


@pytest.mark.parametrize("page_size,slices", [(1, 1), (2, 3), (3, 7), (50, 2)])
def test_every_record_once(spark, feed_path, page_size, slices):
    until = T0 + dt.timedelta(days=3)
    df = read_paged(spark, TableFetcher(feed_path), T0, until, page_size=page_size, slices=slices)
    rows = df.collect()
    assert collections.Counter(r.payload for r in rows) == expected(T0, until)
    per_page = collections.Counter((r.slice_no, r.page_no) for r in rows)
    assert max(per_page.values()) <= page_size
    positions = collections.defaultdict(list)
    for r in rows:
        positions[(r.slice_no, r.page_no)].append(r.record_no)
    assert all(sorted(v) == list(range(len(v))) for v in positions.values())


def test_window_inside_history(spark, feed_path):
    lo, hi = T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=50, minutes=2)
    df = read_paged(spark, TableFetcher(feed_path), lo, hi, page_size=2, slices=4)
    assert collections.Counter(r.payload for r in df.collect()) == expected(lo, hi)


def test_given_slices(spark, feed_path):
    """Uneven bounds, the last of them past the window's end."""
    edges = [T0, T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=6), T0 + dt.timedelta(days=9)]
    until = T0 + dt.timedelta(days=3)
    df = read_paged(spark, TableFetcher(feed_path), T0, until, page_size=3, slices=list(zip(edges[:-1], edges[1:])))
    assert collections.Counter(r.payload for r in df.collect()) == expected(T0, until)


def test_empty_window(spark, feed_path):
    assert read_paged(spark, TableFetcher(feed_path), T0, T0, page_size=2, slices=4).count() == 0


def test_payload_is_json_with_iso_times():
    record = json.loads(to_payload({"id": 1, "date": dt.datetime(2024, 2, 3, 4, 5, 6)}))
    assert record == {"id": 1, "date": "2024-02-03T04:05:06.000"}


def test_slices_cover_the_window():
    since, until = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 0, 0, 0, 7)
    parts = time_slices(since, until, 5)
    assert parts[0][0] == since and parts[-1][1] == until
    assert all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
    assert time_slices(until, since, 5) == []


def test_keyset_condition_starts_after_the_last_pair():
    fetch = HttpJsonFetcher("https://example.invalid/feed.json")
    first = fetch._where(dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), None)
    assert first == "date >= '2024-01-01T00:00:00.000' AND date < '2024-02-01T00:00:00.000'"
    nxt = fetch._where(dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), ("2024-01-05T00:00:00.000", "77"))
    assert nxt.endswith("AND (date > '2024-01-05T00:00:00.000' OR (date = '2024-01-05T00:00:00.000' AND id > '77'))")
