"""Saving and loading fitted models with the metadata needed to use them:
feature order, lag count and code tables, all as Spark-written files under
one folder, readable from any node."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.boosting import TREE, TreeModel


def save_model(spark: SparkSession, model: TreeModel | PipelineModel, path: str, meta: dict,
               tables: dict[str, DataFrame] | None = None) -> None:
    """Write the model, then its code tables, then the metadata record; the
    metadata is written last and marks the folder complete."""
    if isinstance(model, TreeModel):
        spark.createDataFrame(model.trees, TREE).write.mode("overwrite").parquet(f"{path}/model")
        meta = {**meta, "trees_on": model.features}
    else:
        model.write().overwrite().save(f"{path}/model")
    for name, df in (tables or {}).items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
    write_meta(spark, path, meta)


def write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    (spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").coalesce(1)
     .write.mode("overwrite").text(f"{path}/meta"))


def read_meta(spark: SparkSession, path: str) -> dict | None:
    try:
        rows = spark.read.text(f"{path}/meta").collect()
    except AnalysisException:
        return None
    return json.loads(rows[0][0]) if rows else None


def load_model(spark: SparkSession, path: str) -> tuple[TreeModel | PipelineModel, dict]:
    meta = read_meta(spark, path)
    if meta is None:
        raise FileNotFoundError(f"no complete model under {path}")
    if "trees_on" in meta:
        return TreeModel(spark.read.parquet(f"{path}/model").toPandas(), meta["trees_on"]), meta
    return PipelineModel.load(f"{path}/model"), meta
