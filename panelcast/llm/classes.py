"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import saved


#: An id with more links than this is a hub, unless that makes over HUBS of them.
HUB, HUBS = 100_000, 100_000


def _joined_to_least(links: DataFrame, least: DataFrame, hub: int | None) -> DataFrame:
    """Each link with the ``least`` of its a.

    A hub's links stay where they are and its row is sent to them; only the
    other links are sorted by their a. Without ``hub`` there are no hubs.
    """
    if hub is None:
        return links.join(least, "a")
    hubs = F.broadcast(least.filter(F.col("n") > hub))
    rest = links.join(hubs, "a", "left_anti").join(least.filter(F.col("n") <= hub), "a")
    return links.join(hubs, "a").unionByName(rest)


def connected(links: DataFrame) -> DataFrame:
    """(id, root) for every linked id; the root is the smallest id reached.

    ``links`` has the columns a and b. Every step links the larger neighbours
    of each id to its smallest one, then the smaller ones, until all links
    lead to roots. Each step is saved, so none is computed again, and no task
    holds all neighbours of a hub. The number of links never grows.
    """
    links = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    ends = 2 * links.count()
    hub = max(HUB, ends // HUBS) if ends > HUB else None
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("n"))
        larger = _joined_to_least(both, least, hub).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(larger.filter("a != b").distinct(), "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        smaller = _joined_to_least(links, least, hub).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(smaller.union(least.select("a", "least")).filter("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots)
