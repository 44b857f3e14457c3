"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "panelcast", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the UI is off because jobs run unattended.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and stream checkpoints below it
    and cut long lineages with ``checkpoint()`` there. When the session
    names none, a folder under the SQL warehouse (shared storage on a
    cluster) is used and registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_panelcast_shared"
    if path.startswith("file:"):
        path = path[len("file:"):]
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, source: str, *parts: str) -> str:
    """A job output path under the shared folder, keyed by the input folder.

    Outputs of different inputs never collide, and reruns over the same
    input overwrite their own outputs.
    """
    key = os.path.basename(source.rstrip("/")) + "-" + hashlib.md5(source.encode()).hexdigest()[:8]
    return "/".join([shared_dir(spark), "panelcast", key, *parts])
