"""Sketch aggregates against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.operators.approx import approx_distinct, heavy_hitters


def test_distinct_is_exact_for_small_groups_and_close_for_large(spark):
    sizes = {1: 1, 2: 99, 3: 20_000}
    rows = spark.range(40_000).select(F.explode(F.array(*map(F.lit, sizes))).alias("g"), "id")
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("g")]
    got = {r["g"]: r for r in approx_distinct(rows.select("g", (F.col("id") % size).alias("v")), ["g"], "v").collect()}
    assert (got[1]["approx"], got[2]["approx"]) == (1, 99)
    assert abs(got[3]["approx"] - 20_000) < 1_000 and got[3]["rows"] == 40_000


def test_heavy_hitters_ignore_nulls(spark):
    rows = spark.range(10_000).select(F.when((F.col("id") % 10).between(3, 8), F.concat(F.lit("v"), F.col("id") % 10 % 4)).alias("v"))
    assert {r["v"]: r["estimate"] for r in heavy_hitters(rows, "v", 2).collect()} == {"v3": 2_000, "v0": 2_000}
    assert heavy_hitters(rows.limit(0), "v").count() == 0
