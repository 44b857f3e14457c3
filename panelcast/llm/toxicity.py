"""Toxicity: a support vector machine on a gapped subsequence string kernel.

The kernel compares two words by the three-character subsequences they share;
gaps count less, so that an insult with inserted, missing or spread-out
characters stays close to its plain form. Nyström landmarks turn the kernel
into features for a linear machine, which folds back into one weight for each
hashed subsequence.

Labels mark whole documents, not words. The fit therefore alternates between
picking the words that make a toxic document toxic and fitting the machine on
them against the words of clean documents. A second half of the labelled
documents sets how the worst words of a text become its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read
from panelcast.llm.words import hash_runs, slices, split_words

#: The fit reads at most so many labelled documents of at most so many
#: characters; every document is scored whole.
SAMPLE_ROWS, SAMPLE_CHARS = 8000, 4000
LANDMARKS, FEATURES, DECAY = 300, 1 << 15, 0.6
#: Steps between the three characters of a subsequence.
GAPS = [(1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1)]
LONGEST = 32
THRESHOLD = 0.3
KNOWN_WORDS = 1_000_000
_MARKS = np.isin(np.arange(256), list(b".,;:!?\"')("))


@dataclass
class Tokens:
    """Distinct words of a batch and, for each text, which ones it has."""

    hashes: np.ndarray
    letters: np.ndarray
    owner: np.ndarray
    word: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    """Lower-case words parted at white space, without marks at their ends.

    Three or more single characters in a row are one word with spaces in it.
    Words of over LONGEST bytes count as several that overlap by half.
    """
    words = split_words(texts, keep_marks=True)
    starts, ends, owner, data = words.starts, words.ends, words.owner, words.data
    for _ in range(3):
        ends = ends - ((ends - starts > 1) & _MARKS[data[ends - 1]])
        starts = starts + ((ends - starts > 1) & _MARKS[data[starts]])
    single = ends - starts == 1
    follows = np.zeros(len(starts), bool)
    follows[1:] = single[1:] & single[:-1] & (owner[1:] == owner[:-1])
    first = np.flatnonzero(~follows)
    last = np.append(first, len(starts))[1:] - 1
    short = np.flatnonzero(last - first == 1)  # two single characters stay apart
    extra = last[short]
    last[short] = first[short]
    first, last = np.concatenate([first, extra]), np.concatenate([last, extra])
    starts, ends, owner = starts[first], ends[last], owner[first]
    while len(long := np.flatnonzero(ends - starts > LONGEST)):
        starts = np.concatenate([starts, starts[long] + LONGEST // 2])
        ends = np.concatenate([ends, ends[long]])
        owner = np.concatenate([owner, owner[long]])
        ends[long] = starts[long] + LONGEST
    order = np.argsort(starts, kind="stable")
    starts, ends, owner = starts[order], ends[order], owner[order]
    hashes = np.concatenate([hash_runs(data, starts[k::2], ends[k::2]) for k in (0, 1)])
    owner = np.concatenate([owner[0::2], owner[1::2]])
    starts, ends = np.concatenate([starts[0::2], starts[1::2]]), np.concatenate([ends[0::2], ends[1::2]])
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    word = np.empty(len(order), np.int64)
    word[order] = np.cumsum(new) - 1
    at = order[new]
    letters = np.zeros((len(at), LONGEST), np.uint8)
    for k in range(LONGEST):
        has = np.flatnonzero(starts[at] + k < ends[at])
        letters[has, k] = data[starts[at[has]] + k]
    return Tokens(hashes[at], letters, owner, word)


def subsequences(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of each word and their values, by gap and position."""
    n = len(letters)
    padded = np.zeros((n, LONGEST + 6), np.uint32)
    padded[:, 0] = 1  # the word's beginning
    padded[:, 1 : LONGEST + 1] = letters
    padded[np.arange(n), (letters > 0).sum(axis=1) + 1] = 2  # and its end
    size = (letters > 0).sum(axis=1) + 2
    norm = np.sqrt(sum(DECAY ** (2 * (a + b - 2)) * np.maximum(size - a - b, 0) for a, b in GAPS))
    norm = np.maximum(norm, 1).astype(np.float32)
    for a, b in GAPS:
        for i in range(int(size.max(initial=0)) - a - b):
            x, y, z = padded[:, i], padded[:, i + a], padded[:, i + a + b]
            mixed = (x * np.uint32(0x9E3779B1) + y) * np.uint32(0x85EBCA6B) + z
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
            yield mixed >> np.uint32(17), np.where(z > 0, np.float32(DECAY ** (a + b - 2)), np.float32(0)) / norm


def word_scores(weights: np.ndarray, letters: np.ndarray) -> np.ndarray:
    out = np.zeros(len(letters), np.float32)
    for feature, value in subsequences(letters):
        out += weights[feature] * value
    return out


def _kernel(letters: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values between words and landmarks."""
    table = np.zeros((FEATURES, len(landmarks)), np.float32)
    for feature, value in subsequences(landmarks):
        np.add.at(table, (feature, np.arange(len(landmarks))), value)
    out = np.zeros((len(letters), len(landmarks)), np.float32)
    for feature, value in subsequences(letters):
        has = np.flatnonzero(value)
        out[has] += table[feature[has]] * value[has, None]
    return out


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps.

    The last column of x is 1 throughout; rows without a cost don't count.
    """
    w = np.zeros(x.shape[1], np.float32)
    for _ in range(12):
        inside = (y * (x @ w) < 1) & (cost > 0)
        active = x[inside] * np.sqrt(cost[inside])[:, None]
        step = np.linalg.solve(active.T @ active + np.eye(len(w)), active.T @ (y * np.sqrt(cost))[inside])
        if np.abs(step - w).max() < 1e-4:
            break
        w = step
    return w


def _worst(scores: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """A text's features: its three highest word scores, and its length."""
    order = np.lexsort((-scores, owner))
    starts = np.searchsorted(owner[order], np.arange(texts))
    sizes = np.bincount(owner, minlength=texts)
    out = np.full((texts, 3), -3.0)
    for k in range(3):
        has = sizes > k
        out[has, k] = np.maximum(scores[order][starts[has] + k], -3)
    return np.hstack([out, np.log1p(sizes)[:, None], np.ones((texts, 1))])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
    return w


@dataclass
class Detector:
    weights: np.ndarray
    bias: float
    blend: np.ndarray

    def score(self, owner: np.ndarray, scores: np.ndarray, texts: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_worst(scores, owner, texts) @ self.blend, -30, 30)))


def _distinct(found: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words, as (text, word)."""
    pairs = np.unique(found.owner * len(found.hashes) + found.word) if len(found.owner) else found.owner
    return pairs // max(len(found.hashes), 1), pairs % max(len(found.hashes), 1)


def fit_detector(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> Detector:
    """Fit on labelled texts: even rows the machine, odd rows the blend."""
    found = tokens(texts)
    owner, word = _distinct(found)
    fitted, bad = owner % 2 == 0, toxic[owner]
    n = len(found.hashes)
    in_bad, in_good = np.bincount(word[fitted & bad], minlength=n), np.bincount(word[fitted & ~bad], minlength=n)
    rng = np.random.default_rng(seed)
    used = np.flatnonzero(in_bad > 0)
    clean = np.flatnonzero((in_good > 0) & (in_bad == 0))
    used = np.sort(np.concatenate([used, rng.permutation(clean)[: len(used) // 2 + 1000]]))
    if not len(used) or not toxic.any():
        return Detector(np.zeros(FEATURES, np.float32), -1.0, np.array([0, 0, 0, 0, -6.0]))
    suspicion = in_bad[used] / (in_bad[used] + in_good[used] + 2)
    top = np.argsort(-suspicion * np.sqrt(in_bad[used]), kind="stable")[: LANDMARKS // 2]
    marks = np.unique(np.concatenate([top, rng.choice(len(used), min(len(used), LANDMARKS // 2), replace=False)]))
    letters = found.letters[used]
    between = _kernel(letters[marks], letters[marks]).astype(float)
    values, vectors = np.linalg.eigh(between)
    strong = values > 1e-3 * values.max()
    root = (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)
    x = np.ones((len(used), root.shape[1] + 1), np.float32)
    for lo in range(0, len(used), 20_000):
        x[lo : lo + 20_000, :-1] = _kernel(letters[lo : lo + 20_000], letters[marks]) @ root
    slot = np.full(n, -1)
    slot[used] = np.arange(len(used))
    mine = np.flatnonzero(fitted & bad)
    margin = suspicion * np.log1p(in_bad[used])  # the first guess
    for _ in range(6):
        s = margin[slot[word[mine]]]
        order = np.lexsort((-s, owner[mine]))
        rank = np.arange(len(order)) - np.searchsorted(owner[mine][order], owner[mine][order])
        chosen = np.bincount(slot[word[mine][order[rank < 2]]], minlength=len(used))
        y = np.where(chosen > in_good[used], 1, -1).astype(np.float32)
        w = _machine(x, y, np.where(y > 0, chosen, np.sqrt(in_good[used])).astype(np.float32))
        margin = x @ w
    table = np.zeros(FEATURES, np.float32)
    alpha = (root @ w[:-1]).astype(np.float32)
    for feature, value in subsequences(letters[marks]):
        np.add.at(table, feature, value * alpha)
    scores = word_scores(table, found.letters) + w[-1]
    held = np.arange(len(texts)) % 2 == 1
    features = _worst(scores[word], owner, len(texts))
    return Detector(table, float(w[-1]), _logistic(features[held], toxic[held].astype(float)))


class KnownWords:
    """Scores of the words that a worker has met, by hash."""

    def __init__(self) -> None:
        self.hashes, self.scores = np.zeros(0, np.uint64), np.zeros(0, np.float32)

    def look_up(self, found: Tokens, model: Detector) -> np.ndarray:
        at = np.searchsorted(self.hashes, found.hashes)
        known = np.zeros(len(at), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == found.hashes[inside]
        out = np.empty(len(at), np.float32)
        out[known] = self.scores[at[known]]
        new = np.flatnonzero(~known)
        out[new] = word_scores(model.weights, found.letters[new]) + np.float32(model.bias)
        if len(self.hashes) + len(new) > KNOWN_WORDS:
            self.__init__()
            at, new = np.zeros(len(out), np.int64), np.arange(len(out))
        self.hashes = np.insert(self.hashes, at[new], found.hashes[new])
        self.scores = np.insert(self.scores, at[new], out[new])
        return out


def held_out(doc_id: str = "doc_id") -> Column:
    """The documents whose labels no fit may read: a quarter, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    Scores go from 0 to 1. Null texts count as empty, and a text without words
    gets the score of one that has nothing toxic in it.
    """
    chosen = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").filter(~held_out()).select("doc_id", "toxic")
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.filter(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id")  # at most SAMPLE_ROWS labels
    sample = sample.select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    detector = fit_detector(sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1)
    model = documents.sparkSession.sparkContext.broadcast(detector)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords()
        for batch in slices(batches):
            found = tokens(batch["text"])
            scores = known.look_up(found, model.value)
            owner, word = _distinct(found)
            out = model.value.score(owner, scores[word], len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out)], ["doc_id", "score"])

    scored = texts.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in the folder."""
    return classify(read(spark, folder, "documents"), read(spark, folder, "labels"))
