"""Stupid-backoff language-model scores from counts over all documents.

The count tables are partitioned by n-gram hash. Documents are grouped in
blocks; each block sends its distinct n-grams, packed in arrays, to the shards
that count them, and the totals come back in the same order to be joined to
the block's n-grams and summed for each document. A hot n-gram is one entry
for each block, and every group has a bounded size.

A document is scored against all the others: its own n-grams are taken off
the counts first. Without that no n-gram would ever back off.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.packed import from_planes, planes
from panelcast.llm.tables import read
from panelcast.llm.words import ngrams, slices, split_words

ORDER, BACKOFF = 3, 0.4
#: Words in a block of documents, and distinct n-grams of blocks in a shard.
BLOCK_WORDS, SHARD_NGRAMS = 1_000_000, 4_000_000
#: N-grams are told apart by so many bits of their hashes. Even among ten
#: trillion different ones, only one in 7,000 shares its count with another.
KEY_BITS = 56


def _codes(texts: pa.Array, order: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each length, the keys of the n-grams in order, and their texts."""
    words, codes, owners = split_words(texts), [], []
    for n in range(1, order + 1):
        hashes, owner = ngrams(words, n)
        codes.append(hashes >> np.uint64(64 - KEY_BITS))
        owners.append(owner)
    return codes, owners


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each new value starts in sorted values."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(new)


def _counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ordered = np.sort(codes)
    first = _runs(ordered)
    return ordered[first], np.diff(np.append(first, len(ordered)))


def _own_counts(entries: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in its own text."""
    order = np.lexsort((owner, entries))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(entries[order]) != 0) | (np.diff(owner[order]) != 0)
    sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
    out = np.empty(len(order), np.int64)
    out[order] = np.repeat(sizes, sizes)
    return out


def backoff_scores(counts: list[np.ndarray], owners: list[np.ndarray], texts: int, others: np.ndarray) -> np.ndarray:
    """Summed log scores of each text.

    ``counts[n - 1]`` has the count of each n-gram in the other texts, in
    order of position, and ``others`` the number of words in them.
    """
    order, size = len(counts), len(counts[0])
    starts = np.searchsorted(owners[0], np.arange(texts))
    place = np.arange(size) - starts[owners[0]]  # of each word in its text
    # An unseen word counts as half an occurrence.
    score = np.maximum(counts[0], 0.5) / np.maximum(others[owners[0]], 1)
    for n in range(2, order + 1):
        ends = np.flatnonzero(place >= n - 1)  # words that end an n-gram
        context = np.zeros(size, np.int64)
        context[np.flatnonzero(place >= n - 2)] = counts[n - 2]
        before = context[ends - 1]
        seen = (counts[n - 1] > 0) & (before > 0)
        score[ends] = np.where(seen, counts[n - 1] / np.maximum(before, 1), BACKOFF * score[ends])
    return np.bincount(owners[0], np.log(score), minlength=texts)


def _packed(counts: np.ndarray) -> bytes:
    """32-bit counts, first all lowest bytes and so on: most of the higher
    ones are zero, which shuffles compress away."""
    return np.minimum(counts, 0xFFFFFFFF).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(parts: list[bytes]) -> np.ndarray:
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *(np.frombuffer(p, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0] for p in parts)])


def _word_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_pydict({"n": [len(split_words(batch["text"]).hashes)]})


def score_documents(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, words, log_score, mean_log_score) for every document.

    Null and empty texts have no words, a score of 0 and a null mean.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = texts.select("text").mapInArrow(_word_count, "n long").agg(F.sum("n")).first()[0] or 0
    blocks = math.ceil(total / BLOCK_WORDS) or 1
    shards = math.ceil(order * total / SHARD_NGRAMS) or 1
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def collect(group: pa.Table) -> pa.Table:
        codes, _ = _codes(group["text"].combine_chunks(), order)
        codes, counts = _counted(np.concatenate(codes))
        cuts = np.searchsorted(codes, np.array([(k << KEY_BITS) // shards for k in range(shards + 1)], np.uint64))
        rows = [
            {"block": group["block"][0].as_py(), "shard": k, "ngrams": planes(np.diff(codes[a:b], prepend=np.uint64(0))), "counts": _packed(counts[a:b])}
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b
        ]
        return pa.Table.from_pylist(rows, schema=_COUNTED)

    def add_up(group: pa.Table) -> pa.Table:
        parts = [np.cumsum(from_planes(x, "<u8"), dtype=np.uint64) for x in group["ngrams"].to_pylist()]
        counts = _unpacked(group["counts"].to_pylist())
        joined = np.concatenate(parts)
        sort = np.argsort(joined, kind="stable")
        first = _runs(joined[sort])
        sums = np.add.reduceat(counts[sort], first)
        totals = np.empty(len(joined), np.int64)
        totals[sort] = np.repeat(sums, np.diff(np.append(first, len(joined))))
        ends = np.cumsum([len(p) for p in parts])[:-1]
        packed = [_packed(x) for x in np.split(totals, ends)]
        return pa.table({"block": group["block"], "shard": group["shard"], "totals": pa.array(packed, pa.binary())})

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        codes, owners = _codes(group["text"].combine_chunks(), order)
        known, _ = _counted(np.concatenate(codes))
        totals = _unpacked(answers.sort_by("shard")["totals"].to_pylist())
        counts = []
        for own, owner in zip(codes, owners, strict=True):
            entries = np.searchsorted(known, own)
            counts.append(totals[entries] - _own_counts(entries, owner))
        words = np.bincount(owners[0], minlength=len(group))
        sums = backoff_scores(counts, owners, len(group), total - words)
        means = np.divide(sums, words, out=np.full(len(words), np.nan), where=words > 0)
        if not len(words):
            return pa.Table.from_pylist([], schema=_SCORED)
        return pa.table({"doc_id": group["doc_id"], "words": words, "log_score": sums, "mean_log_score": pa.array(means, from_pandas=True)})

    counted = blocked.groupBy("block").applyInArrow(collect, "block long, shard long, ngrams binary, counts binary")
    answers = counted.groupBy("shard").applyInArrow(add_up, "block long, shard long, totals binary")
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, words long, log_score double, mean_log_score double"
    )


_SCORED = pa.schema([("doc_id", pa.int64()), ("words", pa.int64()), ("log_score", pa.float64()), ("mean_log_score", pa.float64())])
_COUNTED = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("ngrams", pa.binary()), ("counts", pa.binary())])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document against all others."""
    return score_documents(read(spark, folder, "documents"))
