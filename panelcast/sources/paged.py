"""Parallel reader for a paged JSON feed.

The feed answers "records with ``since <= time < until``, in a fixed order,
at most ``limit`` of them, after this cursor". Instead of one serial loop
over the whole history, ``read_paged`` splits ``[since, until)`` into
half-open time slices. Each slice is one input partition of a Python data
source, so the pages of different slices are fetched by different tasks in
parallel, and paging within a slice runs on the executor that owns it. A
slice ends at its first short page; a failed request fails the task, and
Spark retries it from the slice's first page, so a lost executor costs one
slice, never the whole read.

A fetcher is any picklable callable ``fetch(lo, hi, after, limit) ->
(records, cursor)``: ``records`` are JSON-ready dicts in the feed's order,
``cursor`` is passed back as ``after`` for the next page (``None`` on the
first). ``HttpJsonFetcher`` queries a live API (keyset paging on time and
record id, so records tied on time never repeat or vanish at page edges).
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import urllib.parse
import urllib.request
from dataclasses import dataclass
from typing import Any, Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SIZE = 50_000  # records per request, the feed's page size
REQUEST_TIMEOUT = 120  # seconds per request

PAGED_SCHEMA = "slice_no int, page_no bigint, record_no int, fetched_at timestamp_ntz, payload string"

_SOURCE_IDS = itertools.count()

Fetch = Callable[[dt.datetime, dt.datetime, Any, int], "tuple[list[dict], Any]"]


def _iso(value: Any) -> Any:
    if isinstance(value, dt.datetime):
        return value.isoformat(timespec="milliseconds")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def to_payload(record: dict) -> str:
    """One record as JSON text, times as ISO-8601 with milliseconds."""
    return json.dumps({k: _iso(v) for k, v in record.items()}, ensure_ascii=False)


def time_slices(since: dt.datetime, until: dt.datetime, slices: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """``slices`` half-open intervals of equal length covering ``[since, until)``."""
    if until <= since:
        return []
    step = (until - since) / slices
    edges = [since + step * i for i in range(slices)] + [until]
    return [(lo, hi) for lo, hi in zip(edges[:-1], edges[1:]) if hi > lo]


@dataclass
class HttpJsonFetcher:
    """Pages of a JSON query API that takes filter, order and limit
    parameters. Records tied on ``ts_field`` are ordered by ``id_field``
    (unique per record), and the next page starts strictly after the last
    (time, id) pair seen: keyset paging, stable under ties."""

    url: str
    ts_field: str = "date"
    id_field: str = "id"
    timeout: int = REQUEST_TIMEOUT
    app_token: str | None = None

    def _where(self, lo: dt.datetime, hi: dt.datetime, after: tuple | None) -> str:
        ts, rid = self.ts_field, self.id_field
        cond = f"{ts} >= '{_iso(lo)}' AND {ts} < '{_iso(hi)}'"
        if after is not None:
            a_ts, a_id = after
            cond += f" AND ({ts} > '{a_ts}' OR ({ts} = '{a_ts}' AND {rid} > '{a_id}'))"
        return cond

    def __call__(self, lo: dt.datetime, hi: dt.datetime, after: Any, limit: int) -> tuple[list[dict], Any]:
        params = {"$where": self._where(lo, hi, after), "$order": f"{self.ts_field}, {self.id_field}",
                  "$limit": str(limit)}
        request = urllib.request.Request(f"{self.url}?{urllib.parse.urlencode(params)}")
        if self.app_token:
            request.add_header("X-App-Token", self.app_token)
        # urlopen raises on an HTTP error status, which fails the task.
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            records = json.loads(response.read().decode("utf-8"))
        cursor = (records[-1][self.ts_field], records[-1][self.id_field]) if records else after
        return records, cursor


class _Slice(InputPartition):
    def __init__(self, slice_no: int, lo: dt.datetime, hi: dt.datetime):
        super().__init__(slice_no)
        self.slice_no, self.lo, self.hi = slice_no, lo, hi


def paged_source(fetch: Fetch) -> type[DataSource]:
    """A data source class bound to ``fetch``, under a name of its own; the
    class travels to the executors with the fetcher inside it."""
    source_name = f"paged_feed_{next(_SOURCE_IDS)}"

    class PagedFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return PAGED_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            opts = self.options
            bounds = [(dt.datetime.fromisoformat(lo), dt.datetime.fromisoformat(hi)) for lo, hi in json.loads(opts["slices"])]
            return PagedReader(bounds, int(opts["page_size"]))

    class PagedReader(DataSourceReader):
        def __init__(self, bounds: list[tuple[dt.datetime, dt.datetime]], page_size: int):
            self.bounds, self.page_size = bounds, page_size

        def partitions(self) -> list[InputPartition]:
            # An empty window is one empty slice: a scan needs a partition.
            return [_Slice(i, lo, hi) for i, (lo, hi) in enumerate(self.bounds or [(dt.datetime.min, dt.datetime.min)])]

        def read(self, partition: _Slice) -> Iterator[tuple]:
            if partition.hi <= partition.lo:
                return
            after, page_no = None, 0
            while True:
                records, after = fetch(partition.lo, partition.hi, after, self.page_size)
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                for i, record in enumerate(records):
                    yield partition.slice_no, page_no, i, fetched, to_payload(record)
                if len(records) < self.page_size:
                    return
                page_no += 1

    return PagedFeed


def read_paged(spark: SparkSession, fetch: Fetch, since: dt.datetime, until: dt.datetime,
               page_size: int = PAGE_SIZE, slices: int | list[tuple[dt.datetime, dt.datetime]] | None = None) -> DataFrame:
    """Every feed record with ``since <= time < until``, one row per record:
    its slice, page, position in the page, fetch time and JSON payload.

    ``slices`` defaults to four per core of the session, so the fetch
    parallelism follows the cluster; more slices mean shorter serial page
    chains per task. Give their bounds instead of a number to split busy
    periods, for example those of ``balanced_slices`` over the last fetch.
    """
    if page_size < 1:
        raise ValueError("page_size must be positive")
    if not isinstance(slices, list):
        slices = time_slices(since, until, slices or 4 * spark.sparkContext.defaultParallelism)
    bounds = [(max(lo, since).isoformat(), min(hi, until).isoformat()) for lo, hi in slices]
    source = paged_source(fetch)
    spark.dataSource.register(source)
    return (spark.read.format(source.name())
            .option("slices", json.dumps(bounds)).option("page_size", str(page_size)).load())
