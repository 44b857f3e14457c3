"""Versioned result tables driven by micro-batch ids.

Micro-batch ``n`` reads the latest version committed before ``n``, writes
version ``n`` and then its commit record. Replaying batch ``n`` after a
failure rewrites version ``n`` from the same inputs, so the sink is
idempotent and the result does not depend on where a run stopped."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[int]:
        try:
            rows = self.spark.read.schema("batch long").json(f"{self.root}/_commits/*").collect()
        except AnalysisException:
            return []
        return sorted({int(r["batch"]) for r in rows})

    def latest_before(self, batch: int) -> int | None:
        earlier = [b for b in self._committed() if b < batch]
        return earlier[-1] if earlier else None

    def read(self, version: int | None) -> DataFrame | None:
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v{version:08d}")

    def write(self, batch: int, df: DataFrame) -> DataFrame:
        path = f"{self.root}/v{batch:08d}"
        df.write.mode("overwrite").parquet(path)
        (self.spark.createDataFrame([(batch,)], "batch long").coalesce(1)
         .write.mode("overwrite").json(f"{self.root}/_commits/{batch:08d}"))
        return self.spark.read.parquet(path)

    def current(self) -> DataFrame | None:
        done = self._committed()
        return self.read(done[-1]) if done else None
