"""Intermediate tables and files in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Where this process has written the tables that it still uses.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new path for this job's own files, under ``spark.checkpoint.dir``.

    The folder's address keeps its scheme, so any store that Spark can write
    to will do. Nothing is created yet.
    """
    top = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not top:
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    return f"{top.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def saved(table: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from the files: what was computed is not computed
    again, and a lost executor costs only its own unfinished tasks. The
    shuffle files behind the table are deleted once it is written.
    """
    spark = table.sparkSession
    path, before = shared_folder(spark, job), spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        table.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_CLEANUP, before)
    written = spark.read.schema(table.schema).parquet(path)
    _written[written] = path
    return written


def forget(*tables: DataFrame) -> None:
    """Delete the files of tables that ``saved`` returned and that nothing
    reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
