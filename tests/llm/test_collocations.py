"""Phrases against plain counting in SQL. All texts are made up for the test."""

import duckdb
import numpy as np
import pyarrow as pa

from panelcast.llm import collocations


def test_phrases_equal_plain_counts(spark, monkeypatch):
    """Repeated words, odd white space, marks inside words, other letters'
    capitals, null columns, one very long text and blocks of a few texts."""
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 20_000)
    rng = np.random.default_rng(2)
    words = np.array(["the", "The", "of", "New", "york", "ÉCOLE", "école", "d'or", "a\xa0b", "x", "<b>"])
    odds = np.array([20, 9, 15, 5, 5, 3, 3, 2, 2, 30, 1]) / 95
    marks = np.array([" ", "  ", "\t", ". ", ",", "\n", " \x0b", "?!"])
    texts = ["".join(a + b for a, b in zip(rng.choice(words, n, p=odds), rng.choice(marks, n, p=[0.7, 0.1, 0.05, 0.05, 0.04, 0.03, 0.02, 0.01]), strict=True))
             for n in [*rng.integers(0, 60, 900), 30_000]]
    texts += ["new york new york new york"] * 50 + [None, "", " ", ".,"]
    langs = [[None, "en", "fr", "en", "en"][k % 5] for k in range(len(texts))]
    documents = pa.table({"lang": langs, "text": texts, "phrase": texts})
    got = [tuple(r) for r in collocations.collocations(spark.createDataFrame(documents)).collect()]
    want = duckdb.connect().sql(collocations.COLLOCATIONS_SQL).fetchall()
    assert len(want) > 300 and sorted(got) == sorted(want)
    assert collocations.collocations(spark.createDataFrame(documents).limit(0)).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(3)
    left = np.concatenate([rng.integers(0, 100, 50_000), rng.integers(0, 1 << 33, 3_000)])
    right = np.concatenate([rng.integers(0, 100, 50_000), rng.integers(0, 1 << 30, 3_000)])
    a, b, n = collocations.count_pairs(left, right)
    pairs, counts = np.unique(np.stack([left, right]), axis=1, return_counts=True)
    want = sorted((*p, c) for p, c in zip(pairs.T.tolist(), counts.tolist(), strict=True))
    assert sorted(zip(a.tolist(), b.tolist(), n.tolist(), strict=True)) == want
