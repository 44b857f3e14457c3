"""Benchmark decontamination: short test items inside long documents.

MinHash works one-sidedly here. An item's signature holds its smallest shingle
hashes, a random sample of its shingles. A document that contains the item
contains most of that sample, however long the document is, so one document
shingle found in a signature makes the pair a candidate. Items are partitioned
by size: the signature grows until fewer than one contained item in a million
can be missed, and the smallest items keep every shingle. Candidates are then
verified by exact shingle containment. An item of fewer words than a shingle
is one short shingle, which is looked up among the documents' runs of as many
words.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.shingles import SIZE, shingle_hashes, word_list
from panelcast.llm.storage import saved
from panelcast.llm.tables import read

CONTAINED, MISSED = 0.8, 1e-6
#: Signatures of at most so many hashes are broadcast; more are joined by key.
BROADCAST_HASHES = 500_000


def signatures(items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(item_id, shingle): each item's signature, by its size partition.

    A contained item misses at most ``1 - contained`` of its n shingles. A
    sample of k misses all of them with a probability of about that share to
    the power k, less for small items, where the sample is a larger part.
    """
    most = math.ceil(math.log(MISSED) / math.log(1 - contained))
    size = F.when(F.size("shingles") <= 2 * most, F.ceil((1 - contained) * F.size("shingles")) + 1).otherwise(most)
    return items.select("item_id", F.explode(F.slice(F.array_sort("shingles"), 1, F.least(size, F.lit(most)).cast("int"))).alias("shingle"))


def find_items(documents: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, item_id, containment) for every item that a document holds.

    Null and empty texts contain nothing and are contained in nothing.
    Repeated items each give their own row.
    """
    items = items.select("item_id", "text").distinct()
    items = items.select("item_id", F.size(word_list(F.col("text"))).alias("words"), F.array_distinct(shingle_hashes("text")).alias("shingles"))
    items = saved(items, "test-items").filter("words > 0")
    short = [r["words"] for r in items.filter(F.col("words") < SIZE).select("words").distinct().collect()]
    runs = F.concat(shingle_hashes("text"), *[shingle_hashes("text", n) for n in sorted(short)])
    probes = signatures(items, contained)
    if probes.count() <= BROADCAST_HASHES:
        probes = F.broadcast(probes)
    texts = documents.select("doc_id", "text")
    hashes = texts.select("doc_id", F.explode_outer(runs).alias("shingle"))
    candidates = saved(hashes.join(probes, "shingle").select("doc_id", "item_id").distinct(), "candidates")
    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id").select("doc_id", runs.alias("whole"))
    pairs = suspects.join(candidates, "doc_id").join(items, "item_id")
    share = F.size(F.array_intersect("shingles", "whole")) / F.size("shingles")
    return pairs.select("doc_id", "item_id", share.alias("containment")).filter(F.col("containment") >= contained)


def without_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    found = saved(find_items(documents, items).select("doc_id").distinct(), "leaks")
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every test item of the folder's benchmark found in its documents."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
