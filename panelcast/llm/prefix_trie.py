"""Trie of conversations by their shared first turns.

It shows how many tokens a model need not read again when conversations with
a common beginning are batched together.

Conversations are sorted as sequences of turn ids and dealt out in ranges, so
that those with a common beginning lie side by side. Each range is a matrix of
turn ids, padded where conversations end. A node starts wherever a column or
one before it changes, and ``reduceat`` sums up each depth's nodes. Nodes that
hold the first or the last conversation of a range may go on in the next one;
only these are put together afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import saved
from panelcast.llm.words import PRIME, mix

#: Turns in a range of conversations, about; columns of the matrix at a time.
RANGE_TURNS, COLUMNS = 500_000, 16
_PAD = np.iinfo(np.int64).min


@dataclass
class Level:
    """The nodes of one depth, in order; ``parent`` is a place in the level
    above, and ``ends`` are the places and ids of conversations that end."""

    key: np.ndarray
    parent: np.ndarray
    conv_id: np.ndarray
    n_convs: np.ndarray
    words: np.ndarray
    edge: np.ndarray
    ends: tuple[np.ndarray, np.ndarray]
    n_children: np.ndarray = field(default_factory=lambda: np.zeros(0))
    n_leaves: np.ndarray = field(default_factory=lambda: np.zeros(0))
    saved: np.ndarray = field(default_factory=lambda: np.zeros(0))


def levels_of(conv: np.ndarray, sizes: np.ndarray, turns: np.ndarray, words: np.ndarray) -> list[Level]:
    """The nodes of conversations given as flat turn ids, from the root on."""
    starts = np.cumsum(sizes) - sizes
    ended, rows = np.sort(conv[sizes == 0]), np.flatnonzero(sizes > 0)
    nothing, node = np.zeros(1, np.int64), np.zeros(len(rows), np.int64)
    root = Level(np.zeros(1, np.uint64), nothing, conv.min(keepdims=True), nothing + len(conv), nothing, np.ones(1, bool), (np.zeros(len(ended), np.int64), ended))
    levels, done = [root], 0
    first_open, last_open = len(ended) == 0, len(rows) > 0  # whether the range's first and last conversation go on
    while len(rows):
        inside = done + np.arange(COLUMNS) < sizes[rows][:, None]
        matrix = np.full(inside.shape, _PAD)
        matrix[inside] = turns[(starts[rows][:, None] + done + np.arange(COLUMNS))[inside]]
        order = np.lexsort((conv[rows], *matrix.T[::-1], node))
        rows, node, inside, matrix = rows[order], node[order], inside[order], matrix[order]
        change = np.diff(node, prepend=-1) != 0
        for column in range(COLUMNS):
            change[1:] |= matrix[1:, column] != matrix[:-1, column]
            here = np.flatnonzero(inside[:, column])
            if not len(here):
                break
            depth = done + column + 1
            new = change[here]
            first = np.flatnonzero(new)
            top, parent = here[first], node[here[first]]
            node[here] = np.cumsum(new) - 1
            ids, at = conv[rows[here]], starts[rows[top]] + depth - 1
            ends = sizes[rows[here]] == depth
            edge, n_convs = np.zeros(len(first), bool), np.diff(first, append=len(here))
            edge[0], edge[-1] = first_open, last_open or (first_open and len(first) == 1)
            n_ended = np.bincount(node[here][ends], minlength=len(first))
            first_open, last_open = first_open and n_ended[0] == 0, last_open and n_ended[-1] < n_convs[-1]
            key = mix(levels[-1].key[parent] * np.uint64(PRIME) + turns[at].view(np.uint64))
            levels.append(Level(key, parent, np.minimum.reduceat(ids, first), n_convs, words[at], edge, (node[here][ends], ids[ends])))
        going_on = sizes[rows] > done + COLUMNS
        rows, node, done = rows[going_on], node[going_on], done + COLUMNS
    return levels


def add_up(levels: list[Level]) -> None:
    """Fill in the sums over subtrees, from the leaves up.

    Edge nodes get only the sums of those children that are not at an edge.
    """
    below = None
    for level in reversed(levels):
        n = len(level.key)
        level.n_children = level.n_leaves = level.saved = np.zeros(n, np.int64)
        if below is not None:
            own = ~below.edge
            parent = below.parent[own]
            level.n_children = np.bincount(parent, minlength=n)
            level.n_leaves, level.saved = np.zeros(n, np.int64), np.zeros(n, np.int64)
            np.add.at(level.n_leaves, parent, below.n_leaves[own])
            np.add.at(level.saved, parent, below.saved[own])
        inner = ~level.edge
        level.n_leaves = level.n_leaves + (inner & (level.n_children == 0))
        level.saved = level.saved + np.where(inner, (level.n_convs - 1) * level.words, 0)
        below = level


_NODES = pa.schema([
    *((x, pa.int64()) for x in ("range", "depth", "key", "parent", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")),
    ("edge", pa.bool_()), ("parent_edge", pa.bool_()), ("path", pa.list_(pa.int64())), ("ends", pa.string()), ("first_end", pa.int64()),
])
_KIND = ", ".join(f"`{x}` long" for x in _NODES.names[:11]) + ", edge boolean, parent_edge boolean, path array<long>, ends string, first_end long"


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of conversations.

    Edge nodes carry the keys from the root down to them, and instead of the
    digest of the ids that end there, the ids themselves.
    """
    table = pa.Table.from_batches(list(batches), _PATHS)
    if not len(table):
        return
    turns, words = (table[x].combine_chunks() for x in ("turns", "words"))
    sizes = pc.list_value_length(turns).to_numpy()
    levels = levels_of(table["conv_id"].to_numpy(), sizes, turns.flatten().to_numpy(), words.flatten().to_numpy())
    add_up(levels)
    number, nobody = TaskContext.get().partitionId(), hashlib.sha256().hexdigest()
    paths: dict[int, list[int]] = {}
    for depth, level in enumerate(levels):
        n = len(level.key)
        above = levels[max(0, depth - 1)]
        keys, above_keys = level.key.view(np.int64), above.key.view(np.int64)[level.parent]
        at_edge = np.flatnonzero(level.edge).tolist()
        paths = {k: [*(paths[int(level.parent[k])] if depth else []), int(keys[k])] for k in at_edge}
        ends, first_end = [nobody] * n, np.zeros(n, np.int64)
        owner, ids = level.ends
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(owner)], strict=False):
            node, text = int(owner[a]), ",".join(map(str, ids[a:b].tolist()))
            ends[node], first_end[node] = text if level.edge[node] else hashlib.sha256(text.encode()).hexdigest(), ids[a]
        for k in set(at_edge) - set(owner.tolist()):
            ends[k] = None
        for lo in range(0, n, 10_000):
            part = slice(lo, lo + 10_000)
            size = len(keys[part])
            columns = [np.full(size, number), np.full(size, depth), keys[part], above_keys[part], level.conv_id[part], above.conv_id[level.parent][part]]
            columns += [level.n_convs[part], level.n_children[part], level.n_leaves[part], level.saved[part], level.words[part]]
            columns += [level.edge[part], (above.edge[level.parent] & (depth > 0))[part], [paths.get(k) for k in range(lo, lo + size)], ends[part], first_end[part]]
            yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(columns, _NODES, strict=True)], schema=_NODES)


_PATHS = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.int64())), ("words", pa.list_(pa.int64()))])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each key, joined by commas; rows come sorted,
    and no more than one batch of them is held."""
    last, digest = None, hashlib.sha256()
    for batch in batches:
        out: list[tuple[int, str]] = []
        for key, text in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if key != last:
                if last is not None:
                    out.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in out], pa.int64()), pa.array([d for _, d in out], pa.string())], ["key", "digest"])
    if last is not None:
        yield pa.RecordBatch.from_pydict({"key": [last], "digest": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each different beginning of conversations, from the empty
    one (depth 0) to whole ones.

    ``conversations`` has the columns conv_id and turns, an array of structs
    (role, text) in order. Null roles and texts count as empty, null turns as
    none; rows without an id are left out, and an id that comes twice counts
    twice. No conversations make no nodes.

    conv_id is the smallest member's, parent_conv_id that of the node above.
    n_convs counts members, n_children nodes right below, n_leaves childless
    nodes in the subtree. saved_tokens sums up, over the subtree, the words
    of each node's last text that all members but one needn't read again.
    ends_sha256 is the digest of the ids of members that end at the node.

    Turns are told apart by 64-bit hashes. The ids that end at one node are
    hashed in order, so one task reads them, in pieces and without keeping
    them.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    text = lambda turn: F.coalesce(turn["text"], F.lit(""))
    paths = saved(conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda t: F.greatest(F.xxhash64(F.coalesce(t["role"], F.lit("")), text(t)), F.lit(int(_PAD) + 1))).alias("turns"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")).alias("words"),
    ), "turn-ids")
    n_turns = paths.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_turns / RANGE_TURNS))
    nodes = saved(paths.repartitionByRange(ranges, "turns", "conv_id").mapInArrow(_range_nodes, _KIND), "trie-nodes")

    edge = nodes.filter("edge")
    joined = edge.groupBy("depth", "key", "parent").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.first("words").alias("words"), F.first("path").alias("path"),
    )
    joined = saved(joined, "edge-nodes")
    children = joined.filter("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("more"))
    joined = joined.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    sums = joined.select(
        F.explode("path").alias("key"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    ).groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    pieces = edge.filter("ends IS NOT NULL").select("key", "first_end", "range", "ends").repartition("key").sortWithinPartitions("key", "first_end", "range")
    digests = pieces.select("key", "ends").mapInArrow(_digests, "key long, digest string")
    above = joined.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = joined.drop("n_leaves", "saved_tokens").join(sums, "key").join(digests, "key", "left").join(above, "parent", "left")
    whole = whole.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    whole = whole.select(*columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

    inner = nodes.filter("NOT edge")
    # A range asks only for its own edge nodes, so no key has more rows than a range.
    tops = edge.select("range", F.col("key").alias("parent")).join(above, "parent")
    under = inner.filter("parent_edge").drop("parent_conv_id").join(tops, ["range", "parent"])
    inner = inner.filter("NOT parent_edge").unionByName(under).select(*columns, F.col("ends").alias("ends_sha256"))
    return whole.unionByName(inner)
