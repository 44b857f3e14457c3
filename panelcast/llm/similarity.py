"""Chosen-path join: documents whose five-word shingles overlap.

Equal texts are joined first and stand for one another from then on. Each text
becomes a fixed number of sampled tokens, the smallest values of its shingles
under as many hash functions; two texts share a token as often as their
Jaccard similarity says. A run then sends every text down a path: each step
samples one token of those that have come the same way, and texts part unless
they share it. Small buckets are compared by brute force, larger ones go on
splitting, and runs are repeated until the target recall. Texts of buckets
that were split take more runs, as longer paths part similar texts more often.

What the runs find are candidates. Exact shingle sets decide every link, in
blocks of bounded size, so that no pair of texts is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.classes import connected
from panelcast.llm.storage import saved
from panelcast.llm.tables import read
from panelcast.llm.words import PRIME, mix, shingles, slices, split_words

SIMILAR, RECALL = 0.8, 0.999
#: Sampled tokens of a text, and steps before the first buckets.
TOKENS, STEPS = 64, 3
#: Texts compared at once by brute force, and further splits of larger buckets.
BUCKET, SPLITS = 256, 3
#: Share of equal tokens that makes a candidate: four deviations below SIMILAR.
CANDIDATE = SIMILAR - 4 * math.sqrt(SIMILAR * (1 - SIMILAR) / TOKENS)
_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(PRIME)) | np.uint64(1)


def runs_needed(steps: int, recall: float, similar: float = SIMILAR) -> int:
    """Runs after which a pair of just that similarity has met in a bucket.

    The share of its TOKENS that are equal varies around the similarity.
    """
    equal = np.arange(TOKENS + 1)
    chance = np.array([math.comb(TOKENS, k) for k in equal], float) * similar**equal * (1 - similar) ** (TOKENS - equal)
    runs = 1
    while chance @ (1 - (equal / TOKENS) ** steps) ** runs > 1 - recall:
        runs += 1
    return runs


#: Runs of all texts, and of those whose buckets were split. A pair can be
#: missed by either, so each may miss half of what the target allows.
RUNS, SPLIT_RUNS = (runs_needed(steps, (1 + RECALL) / 2) for steps in (STEPS, STEPS + SPLITS))


def sampled_tokens(texts: pa.Array) -> np.ndarray:
    """One row of TOKENS values for each text; texts without words get none,
    which is a row of zeros."""
    hashes, owner = shingles(split_words(texts))
    out = np.zeros((len(texts), TOKENS), np.uint32)
    if len(hashes):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        for k, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat((hashes ^ (hashes >> np.uint64(29))) * seed, first)
            out[owner[first], k] = mix(least) >> np.uint64(32)
    return out


def _step(paths: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Go one token on: which one depends on the path so far."""
    which = (mix(paths) % np.uint64(TOKENS)).astype(np.int64)
    value = np.take_along_axis(tokens, which[:, None], 1)[:, 0].astype(np.uint64)
    return mix(paths * np.uint64(PRIME) + value + np.uint64(1))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _starts(runs: range, steps: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _matrix(batch["tokens"])
            for run in runs:
                paths = np.full(len(batch), run + 1, np.uint64)
                for _ in range(steps):
                    paths = _step(paths, tokens)
                yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), batch["id"], batch["tokens"]], ["path", "id", "tokens"])

    return start


def _further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            paths = _step(batch["path"].to_numpy().view(np.uint64), _matrix(batch["tokens"]))
            yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), batch["id"], batch["tokens"]], ["path", "id", "tokens"])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of n items is linked to, over any steps."""
    roots = np.arange(n)
    while len(a):
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
        if (roots == before).all():
            break
    return roots


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Brute force in buckets that arrive in order of their paths."""
    paths, ids, tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, TOKENS), np.uint32)

    def links(until: int) -> pa.RecordBatch:
        a, b, offset = [], [], 1
        while len(near := np.flatnonzero(paths[offset:until] == paths[: until - offset] if offset < until else [])):
            alike = (tokens[near] == tokens[near + offset]).mean(axis=1) >= CANDIDATE
            a.append(near[alike])
            b.append(near[alike] + offset)
            offset += 1
        roots = _roots(until, np.concatenate([*a, np.zeros(0, np.int64)]), np.concatenate([*b, np.zeros(0, np.int64)]))
        linked = np.flatnonzero(roots != np.arange(until))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])

    for batch in batches:
        if not len(batch):
            continue
        paths = np.concatenate([paths, batch["path"].to_numpy()])
        ids = np.concatenate([ids, batch["id"].to_numpy()])
        tokens = np.concatenate([tokens, _matrix(batch["tokens"])])
        until = int(np.searchsorted(paths, paths[-1]))
        yield links(until)
        paths, ids, tokens = paths[until:], ids[until:], tokens[until:]
    yield links(len(paths))


def _compared(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links inside the small buckets, and the rows of the large ones."""
    sizes = rows.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("first")).filter("n > 1")
    met = saved(rows.join(sizes, "path"), "buckets")
    small = met.filter(F.col("n") <= BUCKET).select("path", "id", "tokens").repartition("path").sortWithinPartitions("path")
    return small.mapInArrow(_compare, "a long, b long"), met.filter(F.col("n") > BUCKET)


def candidates(texts: DataFrame) -> DataFrame:
    """Links (a, b) between texts (id, tokens) that may be similar."""
    schema = "path long, id long, tokens binary"
    found, large = _compared(texts.mapInArrow(_starts(range(RUNS), STEPS), schema))
    if large.isEmpty():
        return found
    again = texts.join(large.select("id").distinct(), "id", "left_semi").select("id", "tokens")
    for split in range(1, SPLITS + 1):
        rows = large.select("path", "id", "tokens").mapInArrow(_further, schema)
        if split == SPLITS:  # the further runs go all the way at once
            rows = rows.union(again.mapInArrow(_starts(range(RUNS, SPLIT_RUNS), STEPS + SPLITS), schema))
        links, large = _compared(saved(rows, "paths"))
        found = found.union(links)
    # Still together: texts that share this many tokens are near copies.
    return found.union(large.select("id", "first"))


def _shared(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Common shingles of each pair of texts, and each text's own number."""
    hashes, owner = shingles(split_words(texts))
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    sizes = np.bincount(owner, minlength=len(texts))
    column = np.cumsum(np.diff(hashes, prepend=~hashes[:1]) != 0) - 1
    common = np.zeros((len(texts), len(texts)), np.float32)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [lo, lo + 4096]))
        held = np.zeros((len(texts), 4096), np.float32)
        held[owner[part], column[part] - lo] = 1
        common += held @ held.T
    return common, sizes


def _verify(group: pa.Table) -> pa.Table:
    """Exact links in one block or between two: (id, links, root).

    A text that came once for each row that repeats it is taken once.
    """
    group = group.take(np.unique(group["id"].to_numpy(), return_index=True)[1])
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    common, sizes = _shared(group["text"].combine_chunks())
    linked = common >= SIMILAR * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    linked &= common > 0
    np.fill_diagonal(linked, False)
    block = group["block"].to_numpy()
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]  # the others are counted in their own block
    roots = _roots(len(ids), *np.nonzero(linked))
    return pa.table({"id": ids, "links": linked @ copies, "root": ids[roots]})


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _linked(documents: DataFrame) -> DataFrame:
    """The columns of ``link_similar``, each text's digest and its class's root.

    A text goes by the smallest doc_id that has it. Where an id stands for
    several texts, the others go by numbers made from their digests, so that
    unlike texts of one id stay apart.
    """
    texts = documents.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("digest", _text_digest())

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = sampled_tokens(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], pa.array([row.tobytes() for row in tokens], pa.binary())], ["doc_id", "digest", "tokens"])

    signed = saved(keyed.mapInArrow(sample, "doc_id long, digest binary, tokens binary"), "sampled-tokens")
    equal = signed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("tokens").alias("tokens"), F.count("*").alias("copies"))
    several = signed.groupBy("doc_id").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).filter("least != most")
    equal = equal.join(several.select(F.col("doc_id").alias("first"), "least"), "first", "left")
    number = F.xxhash64("digest").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    equal = saved(equal.withColumn("id", F.when(F.col("digest") != F.col("least"), number).otherwise(F.col("first"))).drop("least"), "equal-texts")
    nothing = F.lit(bytes(4 * TOKENS))
    maybe = connected(candidates(equal.filter(F.col("tokens") != nothing).select("id", "tokens")))

    blocks = maybe.groupBy("root").agg(F.ceil(F.count("*") / BUCKET).alias("blocks"))
    members = maybe.join(blocks, "root").join(equal.select("id", "first", "digest", "copies"), "id")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    held = members.join(keyed.withColumnRenamed("doc_id", "first"), ["first", "digest"])
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = held.select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "text")
    checked = saved(pairs.groupBy("root", "i", "j").applyInArrow(_verify, "id long, links long, root long"), "checked-links")

    classes = connected(checked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("id").agg(F.sum("links").alias("links"))
    texts = equal.drop("tokens").join(classes, "id", "left").join(links, "id", "left").withColumn("root", F.coalesce("root", "id"))
    numbered = texts.filter("id != first").groupBy("root").agg(F.min("first").alias("other"))
    texts = texts.join(numbered, "root", "left").select(
        "digest", "root", F.least("root", "other").alias("class_id"), F.col("first").alias("text_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return signed.select("doc_id", "digest").join(texts, "digest")


def link_similar(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, text_id) for every document.

    ``class_id`` is the smallest doc_id among all documents that are connected
    by links, ``text_id`` the smallest with an equal text, and ``n_links``
    counts the other documents of equal text or similarity 0.8 or more. Null
    texts count as empty. Texts without words link only to equal ones.
    Documents without an id are left out, as no link could name them; rows
    that repeat an id count as documents of their own.
    """
    return _linked(documents).select("doc_id", "class_id", "n_links", "text_id")


def keep_one(documents: DataFrame) -> DataFrame:
    """One document of each class of similar ones, with all its columns.

    The smallest doc_id stays. Of rows that repeat it with equal or similar
    texts one stays; an id's unlike texts are judged apart. Documents without
    an id are kept.
    """
    linked = saved(_linked(documents).select("doc_id", "digest", "root", "class_id"), "linked-documents")
    key = ["doc_id", "_text_digest"]
    linked = linked.withColumnRenamed("digest", "_text_digest")
    rows = documents.withColumn("_text_digest", _text_digest())
    kept = rows.join(linked.filter("doc_id != class_id").select(*key), key, "left_anti")
    first = linked.filter("doc_id = class_id")
    repeated = first.groupBy("doc_id", "root").agg(F.count("*").alias("n"), F.min("_text_digest").alias("_text_digest")).filter("n > 1")
    if not repeated.isEmpty():
        once = kept.join(repeated.select(*key), key, "left_semi").dropDuplicates(key)
        others = first.join(repeated.select("doc_id", "root"), ["doc_id", "root"], "left_semi").select(*key)
        kept = kept.join(others, key, "left_anti").unionByName(once)
    return kept.select(*documents.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class and number of links of every document in the folder."""
    return link_similar(read(spark, folder, "documents"))
