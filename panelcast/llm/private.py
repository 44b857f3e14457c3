"""Personal data: patterns, and a skip-chain conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. The field labels what they miss. Its nodes are a document's words
that hold a digit or an at sign. Neighbouring words share a potential, and so
do distant ones that are the same or have the same digits. Loopy belief
propagation passes messages along both kinds of links, so that a number named
in full once is recognised wherever the document repeats a part of it.

Weights are fitted piece by piece on what the patterns find: a softmax
regression for single words, and label counts for the two kinds of links.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read
from panelcast.llm.words import slices

KINDS = ["email", "ip", "card", "phone"]
#: The fit reads at most so many documents of at most so many characters.
SAMPLE_ROWS, SAMPLE_CHARS = 4000, 20_000
ROUNDS, CERTAIN = 10, 0.9
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_TELLING = re.compile("[0-9@]")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its check.

    The time is linear in the text's length, whatever it holds.
    """
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        before = text[end:at][::-1]
        size = _LOCAL.match(before).end()
        if size and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            out.append(("email", at - size, end))
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


@dataclass
class Graph:
    """Nodes of several documents with features, labels and links."""

    spans: list[tuple[int, int, int]]
    features: np.ndarray
    labels: np.ndarray
    near: np.ndarray
    far: np.ndarray


def _shape(word: str) -> list[float]:
    digits = sum(map(str.isdigit, word))
    letters = sum(map(str.isalpha, word))
    return [
        1, "@" in word, word.startswith("+"), "(" in word, "-" in word, word.count(".") == 3, word.count(".") in (1, 2),
        letters > 0, letters > digits, *(digits == k for k in range(1, 8)), 8 <= digits < 12, 12 <= digits < 20, digits >= 20,
        "=" in word or '"' in word or "/" in word,
    ]


def build_graph(texts: list[str], base: list[list[Span]]) -> Graph:
    """The words that hold a digit or an at sign, labelled by the patterns.

    No part of a text is searched twice, so the time is linear in its length.
    """
    spans, shapes, labels, near, far = [], [], [], [], []
    for doc, (text, found) in enumerate(zip(texts, base, strict=True)):
        last, seen, k = None, {}, 0
        at = _TELLING.search(text)
        while at:
            before = last[1] if last else 0
            start = max(before, *(text.rfind(c, before, at.start()) + 1 for c in " \t\n\r"))
            word = _WORD.match(text, start) or _WORD.search(text, start)
            start, end = word.span()
            while k < len(found) and found[k][2] <= start:
                k += 1
            inside = next((s for s in found[k : k + 4] if s[1] < end and s[2] > start), None)
            node = len(spans)
            spans.append((doc, start, end))
            shapes.append(_shape(word[0]))
            labels.append(KINDS.index(inside[0]) + 1 if inside else 0)
            if last and text[last[1] : start].isspace() and start - last[1] == 1:
                near.append((node - 1, node))
            digits = re.sub("[^0-9]", "", word[0])
            keys = {re.sub(r"^\W+|\W+$", "", word[0]).lower()} | ({digits} if len(digits) >= 6 else set())
            for other in {seen[key] for key in keys if len(key) > 2 and key in seen}:
                far.append((other, node))
            seen.update(dict.fromkeys(keys, node))
            last = start, end
            at = _TELLING.search(text, end)
    links = [np.array(x, np.int64).reshape(-1, 2) for x in (near, far)]
    return Graph(spans, np.array(shapes, float).reshape(-1, len(_shape(""))), np.array(labels, np.int64), *links)


@dataclass
class Field:
    unary: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def label(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Each node's likeliest label and its probability.

        What the patterns found is given; messages settle the rest.
        """
        own = graph.features @ self.unary
        given = graph.labels > 0
        own[given] = np.where(np.arange(own.shape[1]) == graph.labels[given][:, None], 0.0, -20.0)
        a = np.concatenate([graph.near[:, 0], graph.near[:, 1], graph.far[:, 0], graph.far[:, 1]])
        b = np.concatenate([graph.near[:, 1], graph.near[:, 0], graph.far[:, 1], graph.far[:, 0]])
        n, m = len(graph.near), len(graph.far)
        back = np.concatenate([np.arange(n) + n, np.arange(n), 2 * n + m + np.arange(m), 2 * n + np.arange(m)])
        shared = np.concatenate([np.repeat(p[None], k, axis=0) for p, k in ((self.near, n), (self.near.T, n), (self.far, m), (self.far.T, m))])
        messages = np.zeros((len(a), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, b, messages)
            sent = (belief[a] - messages[back])[:, :, None] + shared
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        belief = own
        np.add.at(belief, b, messages)
        p = np.exp(belief - belief.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        return p.argmax(axis=1), p.max(axis=1)


def fit_field(texts: list[str]) -> Field:
    """Fit the three kinds of potentials to what the patterns find."""
    graph = build_graph(texts, [pattern_spans(t) for t in texts])
    count, x, y = len(KINDS) + 1, graph.features, graph.labels
    if not len(y):
        return Field(np.zeros((len(_shape("")), count)), np.zeros((count, count)), np.zeros((count, count)))
    want, w = np.eye(count)[y], np.zeros((x.shape[1], count))
    for _ in range(2000):
        p = np.exp(x @ w - (x @ w).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        w += 0.5 * (x.T @ (want - p) / len(x) - 1e-4 * w)

    def shared(links: np.ndarray) -> np.ndarray:
        both = np.ones((count, count))
        np.add.at(both, (y[links[:, 0]], y[links[:, 1]]), 1)
        both /= both.sum()
        return np.log(both) - np.log(both.sum(axis=1, keepdims=True)) - np.log(both.sum(axis=0, keepdims=True))

    return Field(w, shared(graph.near), shared(graph.far))


def find_spans(texts: list[str], field: Field) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text by start; those of the patterns are ``base``."""
    base = [pattern_spans(t) if _TELLING.search(t) else [] for t in texts]
    out = [[(*span, True) for span in found] for found in base]
    graph = build_graph(texts, base)
    if len(graph.spans):
        labels, sure = field.label(graph)
        touching = {int(b) for a, b in graph.near if labels[a] == labels[b]}
        for node in np.flatnonzero((labels > 0) & (graph.labels == 0) & (sure >= CERTAIN)):
            doc, start, end = graph.spans[node]
            word = texts[doc][start:end]
            start, end = start + len(word) - len(word.lstrip("\"'<[{,;:!?*#$%&|")), end - len(word) + len(word.rstrip("\"'>]},.;:!?*#$%&|"))
            kind, found = KINDS[labels[node] - 1], out[doc]
            if int(node) in touching and found and not found[-1][3] and found[-1][0] == kind and start - found[-1][2] == 1:
                found[-1] = (kind, found[-1][1], end, False)
            elif start < end:
                found.append((kind, start, end, False))
    return [sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))) for found in out]


def fitted_field(documents: DataFrame) -> Field:
    """The field of a fixed, hash-ordered sample of documents with digits.

    Only as large a share of their hashes is looked at as twice the sample
    needs, so the rows sorted don't grow with the table.
    """
    telling = documents.filter(F.col("text").rlike("[0-9@]") & (F.length("text") <= SAMPLE_CHARS))
    share = min(1.0, 2 * SAMPLE_ROWS / max(1, telling.count()))
    rows = telling.select("text", F.xxhash64("doc_id", "text").alias("place")).filter(F.col("place") <= int((2 * share - 1) * (1 << 63)) - 1)
    sample = rows.orderBy("place", "text").limit(SAMPLE_ROWS)
    return fit_field(sample.toArrow()["text"].to_pylist())


def _each_batch(documents: DataFrame, make: Callable[[pa.RecordBatch, list], pa.RecordBatch], schema: object) -> DataFrame:
    field = documents.sparkSession.sparkContext.broadcast(fitted_field(documents))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield make(batch, find_spans(texts, field.value))

    return documents.mapInArrow(work, schema)


def private_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; null texts count as empty.

    Spans count code points, and their ends are exclusive.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def listed(batch: pa.RecordBatch, found: list) -> pa.RecordBatch:
        names = ["kind", "start", "end", "base"]
        spans = pa.array([[dict(zip(names, s, strict=True)) for s in each] for each in found], kind)
        return pa.RecordBatch.from_arrays([batch["doc_id"], spans], ["doc_id", "spans"])

    return _each_batch(documents.select("doc_id", "text"), listed, f"doc_id long, spans {SPANS}")


def masked(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span's kind in its place; overlapping spans are one."""
    parts, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_private(documents: DataFrame) -> DataFrame:
    """The documents with personal data masked; null texts stay null."""

    def replaced(batch: pa.RecordBatch, found: list) -> pa.RecordBatch:
        texts = [t and masked(t, spans) for t, spans in zip(batch["text"].to_pylist(), found, strict=True)]
        return batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type))

    return _each_batch(documents, replaced, documents.schema)


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the patterns
    find, and all spans as text."""
    found = private_spans(read(spark, folder, "documents")).withColumn("plain", F.filter("spans", lambda s: s["base"]))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("plain", _is(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written("plain"), 256).alias("base_sha256"), written("spans").alias("spans"))
