"""A table with one row per key, kept as files that merges rewrite in part.

Keys are dealt to a fixed number of parts by hash. Merging a batch adds a file
to each part that holds its keys. It takes in the part's small files, and all of
them when there are many; larger ones stay as they are, so a row is not written
again with every batch. Reading the table merges what several files say about a
key. After its files, a merge writes a commit that names the current files of
every part. A run that stops before the commit leaves the table as it was, and
the same batch merged again gives the same result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.versions import VERSION_ORDER, ranked_row

PARTS = 64
#: A merge rewrites files with up to so many rows, and every file of a part that
#: has so many files.
SMALL_ROWS, MOST_FILES = 10_000, 8


def _merged(rows: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per key of (keys, _v, _hash, _seen): the greatest ``_v``, and the
    different hashes of single rows and of rows merged before."""
    seen = F.array_distinct(F.concat(F.collect_set("_hash"), F.flatten(F.collect_list("_seen"))))
    out = rows.groupBy(*keys).agg(F.max("_v").alias("_v"), seen.alias("versions"))
    return out.select(*[F.col(f"_v.{c}").alias(c) for c in cols], "versions", F.size("versions").cast("bigint").alias("versions_seen"),
                      *keys[1:])


def _rows(batch: DataFrame | None, stored: DataFrame | None, cols: Sequence[str], key: str,
          order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Rows of a batch, stored rows or both, as ``_merged`` takes them."""
    row, empty = ranked_row(cols, tuple(order)).alias("_v"), F.lit(None)
    parts = []
    if batch is not None:
        parts.append(batch.select(key, row, F.xxhash64(*cols).alias("_hash"), empty.cast("array<bigint>").alias("_seen")))
    if stored is not None:
        parts.append(stored.select(key, row, empty.cast("bigint").alias("_hash"), F.col("versions").alias("_seen")))
    return reduce(DataFrame.unionByName, parts)


def merge_batch(current: DataFrame | None, batch: DataFrame, key: str = "incident_id",
                order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Merge one batch of deliveries into the current keyed table.

    Per key the winning row is the greatest (order, rest of row) over the
    stored row and the batch. ``versions`` holds a hash of each distinct row
    delivered so far and ``versions_seen`` counts them, so a row that is
    merged again changes nothing."""
    return _merged(_rows(batch, current, batch.columns, key, order), batch.columns, [key])


class KeyedTable:
    """The table under ``root``. Batches are numbered upwards from 0."""

    COMMIT = "batch long, upto timestamp_ntz, parts int, files map<string,array<struct<batch:bigint,rows:bigint>>>"

    def __init__(self, spark: SparkSession, root: str, key: str = "incident_id", parts: int = PARTS):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self._own: set[tuple[int, int]] = set()
        try:
            # Tables of earlier releases name one version of each part.
            rows = spark.read.schema(f"{self.COMMIT}, versions map<string,bigint>").json(f"{self.root}/_commits/*").collect()
        except AnalysisException:
            rows = []
        #: For each batch, the files of every part after it: (batch that wrote it, rows at most).
        self.commits: dict[int, dict[int, list[tuple[int, int]]]] = {
            r["batch"]: {int(p): [tuple(f) for f in files] for p, files in (r["files"] or {}).items()}
            | {int(p): [(v, 0)] for p, v in (r["versions"] or {}).items()} for r in rows}
        last = max(rows, key=lambda r: r["batch"], default=None)
        self.parts = last["parts"] if last else parts
        #: The latest arrival time that the last batch covers, if it named one.
        self.upto: dt.datetime | None = last["upto"] if last else None

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def _path(self, part: int, version: int) -> str:
        return f"{self.root}/v{version:08d}/part={part}"

    def _read(self, files: dict[int, list[tuple[int, int]]]) -> DataFrame | None:
        paths = [self._path(p, version) for p, own in sorted(files.items()) for version, _ in own]
        return self.spark.read.parquet(*paths) if paths else None

    def current(self) -> DataFrame | None:
        """The whole table, or None before the first row."""
        files = self.commits[max(self.commits)] if self.commits else {}
        rows = self._read(files)
        if all(len(own) == 1 for own in files.values()):
            return rows
        cols = [c for c in rows.columns if c not in ("versions", "versions_seen")]
        return _merged(_rows(None, rows, cols, self.key), cols, [self.key])

    def next_batch(self) -> int:
        return max(self.commits, default=-1) + 1

    def merge(self, number: int, batch: DataFrame, upto: dt.datetime | None = None) -> tuple[DataFrame | None, DataFrame | None]:
        """Merge ``batch`` as batch ``number`` into what the batches before it
        left. Returns the stored rows of the parts that it touches, and the rows
        that it wrote. Either may hold a key more than once; its greatest row
        over both is the current one."""
        known = self.commits[max(b for b in self.commits if b < number)] if any(b < number for b in self.commits) else {}
        touched = {r[0]: r[1] for r in batch.groupBy(self.part()).count().collect()}  # at most ``parts`` numbers
        before = {p: known[p] for p in touched if p in known}
        taken = {p: [f for f in files if f[1] <= SMALL_ROWS or len(files) >= MOST_FILES] for p, files in before.items()}
        if touched:
            rows = _rows(batch, self._read(taken), batch.columns, self.key).withColumn("part", self.part())
            merged = _merged(rows.repartition(len(touched), "part"), batch.columns, [self.key, "part"])
            merged.write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/v{number:08d}")
            self._own |= {(p, number) for p in touched}
        written = {p: [(number, n + sum(rows for _, rows in taken.get(p, [])))] for p, n in touched.items()}
        files = known | {p: [f for f in before.get(p, []) if f not in taken[p]] + own for p, own in written.items()}
        row = (number, upto, self.parts, {str(p): own for p, own in files.items()})
        (self.spark.createDataFrame([row], self.COMMIT)
         .coalesce(1).write.mode("overwrite").json(f"{self.root}/_commits/{number:08d}"))
        self.commits[number], self.upto = files, upto
        self._delete_old({(p, version) for state in (known, files) for p, own in state.items() for version, _ in own})
        return self._read(before), self._read(written)

    def _delete_old(self, used: set[tuple[int, int]]) -> None:
        """Delete files that this object wrote and that neither the last
        commit nor the one before it names."""
        context = self.spark.sparkContext
        for part, version in self._own - used:
            path = context._jvm.org.apache.hadoop.fs.Path(self._path(part, version))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        self._own &= used
