"""The trie of conversations against a plain one. All turns are made up for
the test."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from panelcast.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, source string"


def plain_trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    rows, leaves, saved = [], {}, {}
    for path in sorted(members, key=len, reverse=True):
        below, ids = children[path], members[path]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[k] for k in below) or 1
        saved[path] = sum(saved[k] for k in below) + (len(ids) - 1) * words
        if path:
            children[path[:-1]].append(path)
        above = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        rows.append((min(ids), len(path), above, len(ids), len(below), leaves[path], saved[path], digest))
    return rows


def compare(spark, conversations):
    table = spark.createDataFrame([(c, t, "x") for c, t in conversations], SCHEMA)
    got = [tuple(r) for r in prefix_trie.prefix_trie(table).collect()]
    assert sorted(got, key=str) == sorted(plain_trie(conversations), key=str)


def test_nodes_equal_a_plain_trie(spark):
    """Copies, common beginnings, empty and null turns, and conversations of
    more turns than the matrix has columns."""
    rng = np.random.default_rng(7)
    texts = ["hello", "how are\tyou", None, "", "fine \x0b thanks"]
    conversations = [
        (int(k), [("user" if i % 2 else None, texts[rng.integers(0, 5) if rng.random() < 0.1 else i % 3]) for i in range(rng.integers(0, 40))])
        for k in rng.permutation(600)
    ]
    compare(spark, conversations + [(k, [("user", "again"), ("assistant", "yes")]) for k in range(600, 900)] + [(900, None), (901, [])])


def test_few_or_no_conversations(spark):
    compare(spark, [(5, [])])
    compare(spark, [(5, [("user", "a b")]), (3, [("user", "a b")])])
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
