"""Quality classifier: perplexity under a model of trusted text.

An interpolated modified Kneser-Ney trigram model is fitted for each language
on half of the documents labelled good. The model is partitioned by n-gram
hash. Documents are grouped in blocks; each block sends its distinct n-grams,
packed in arrays, to the shards that hold them, and gets their values back in
the same order. Blocks go through in ``ROUNDS`` rounds, one after the other, so that
only a share of these messages is on disk at a time. A document is rejected when its perplexity lies above what the trusted
documents of its language reach: symbols, shouting, tables of odd words.

The fit leaves out words equal to the one before them, and scoring gives them
the probability of an unseen word, so runs of one word count as junk too.
Words keep their case and punctuation. Short texts say little, so each text's mean is drawn towards its
language's mean by ``PRIOR_WORDS`` words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.packed import from_planes, planes
from panelcast.llm.storage import forget, saved
from panelcast.llm.tables import read
from panelcast.llm.words import PRIME, mix, slices, split_words

ORDER = 3
#: Bytes of text in a block of documents, and in all blocks for each shard.
BLOCK_BYTES, SHARD_BYTES = 6_000_000, 6_000_000
#: N-grams put in one array on their way to the shards.
PACKED = 1_000_000
#: Documents are scored in so many rounds, or fewer if there are fewer blocks.
ROUNDS = 6
#: N-grams are counted in so many slices, one after the other, for the same reason.
SLICES = 3
#: Bits of an n-gram's key.
KEY_BITS = 44
PRIOR_WORDS = 20
#: The limit: this quantile of the trusted documents, moved away from their
#: median by a share of the distance between the two.
HIGH, MARGIN = 0.99, 0.5


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """48-bit word hashes without repeats of the word before, the text of each,
    and the number of repeats left out of each text."""
    words = split_words(texts, lower=False, keep_marks=True)
    h, owner = words.hashes >> np.uint64(16), words.owner
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])
    return h[~again], owner[~again], np.bincount(owner[again], minlength=len(texts))


def _keys(lang: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Keys of n-grams of a language, given word by word."""
    out = lang.astype(np.uint64) + np.uint64(len(words))
    for word in words:
        out = mix(out * np.uint64(PRIME) + word)
    return out >> np.uint64(64 - KEY_BITS)


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.append(keys[:1] == keys[:1], keys[1:] != keys[:-1])]


def _places(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the different ones in ascending order."""
    order = np.argsort(keys)
    keys = keys[order]
    places = np.zeros(len(keys), np.int32)
    places[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
    return places


def _zipped(found: np.ndarray) -> bytes:
    """The three values of each n-gram, most of them zero."""
    return zstandard.compress(found.astype(np.float32, copy=False).tobytes(), 1)


def _unzipped(found: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(found), np.float32).reshape(3, -1)


def _dealt(block: int, keys: np.ndarray, values: np.ndarray | None, shards: int) -> list[dict]:
    """Rows that bring sorted keys, and the model's values, to their shards."""
    cuts = np.searchsorted(keys, np.array([(k << KEY_BITS) // shards for k in range(shards + 1)], np.uint64))
    return [
        {"block": block, "shard": k, "keys": planes(np.diff(keys[a:b], prepend=np.uint64(0))), "found": None if values is None else _zipped(values[:, a:b])}
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b
    ]


def _keys_of(packed: bytes) -> np.ndarray:
    return np.cumsum(from_planes(packed, "<u8"), dtype=np.uint64)


def _merge(group: pa.Table) -> pa.Table:
    """One row for all of a shard's model.

    An n-gram's own value and those it has as a context come in rows of
    their own and are added.
    """
    known, at = np.unique(np.concatenate([_keys_of(k) for k in group["keys"].to_pylist()]), return_inverse=True)
    values = np.concatenate([_unzipped(f) for f in group["found"].to_pylist()], axis=1)
    table = np.array([np.bincount(at, v, len(known)) for v in values])
    row = {"block": -1, "shard": group["shard"][0].as_py(), "keys": planes(np.diff(known, prepend=np.uint64(0))), "found": _zipped(table)}
    return pa.Table.from_pylist([row], schema=_DEALT)


def _look_up(group: pa.Table) -> pa.Table:
    """Values of the n-grams that blocks ask for, from the model's row of a
    shard; what the model lacks is zero."""
    known, table, rows = np.zeros(0, np.uint64), np.zeros((3, 0), np.float32), []
    for row in group.filter(pc.is_valid(group["found"])).to_pylist():
        known, table = _keys_of(row["keys"]), _unzipped(row["found"])
    known, table = np.append(known, np.uint64(0)), np.append(table, np.zeros((3, 1), np.float32), axis=1)  # the last one is for unknown n-grams
    for row in group.filter(pc.is_null(group["found"])).to_pylist():
        wanted = _keys_of(row["keys"])
        place = np.searchsorted(known[:-1], wanted)
        place[known[place] != wanted] = len(known) - 1
        rows.append({"block": row["block"], "shard": row["shard"], "keys": None, "found": _zipped(table[:, place])})
    return pa.Table.from_pylist(rows, schema=_DEALT)


def _positions(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each word (c) of one slice with the two before it in its text (a, b), or nulls."""

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            h, owner, _ = _read(batch["text"])
            chosen = h % np.uint64(SLICES) == part
            columns = [pa.array(batch["language"].to_numpy()[owner[chosen]])]
            for back in (2, 1):
                before, first = np.roll(h, back), np.ones(len(h), bool)
                first[back:] = owner[back:] != owner[:-back]
                columns.append(pa.array(before[chosen].view(np.int64), mask=first[chosen]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(h[chosen].view(np.int64))], ["language", "a", "b", "c"])

    return positions


def _sliced(rows: DataFrame, *keys: str) -> list[DataFrame]:
    """The rows in ``SLICES`` parts; rows with the same keys stay together."""
    return [rows.filter(F.pmod(F.xxhash64(*keys), F.lit(SLICES)) == k) for k in range(SLICES)]


def fit_model(texts: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> tuple[list[DataFrame], dict[int, tuple[float, float]]]:
    """Interpolated modified Kneser-Ney model of texts (language, text).

    The highest level counts occurrences, the lower ones count how many
    different words an n-gram follows. Three discounts for counts of 1, 2 and
    3 or more come from the counts of counts.

    Returns tables of n-grams (language, and their words in order) with the
    discounted count (own), or as a context with the sum of counts (total) and
    the share left over (left). Then, for each language, the sum of single
    words' counts and the probability of an unseen word.
    ``keep`` stores each table, as the counts behind it are then deleted.
    """
    names, tables, own, before = ["a", "b", "c"], [], [], [saved(texts, "trusted-texts", compression="zstd")]
    parts = [before[0].mapInArrow(_positions(k), "language long, a long, b long, c long") for k in range(SLICES)]
    count = F.count("*")
    for k in range(ORDER):
        words = names[k:]
        counts = [saved(part.groupBy("language", *words).agg(count.alias("n")), "ngram-counts", compression="zstd") for part in parts]
        tables += map(keep, own)
        forget(*before)
        before, grams = counts, reduce(DataFrame.union, counts)
        whole = grams.filter(F.col(words[0]).isNotNull())
        of = whole.groupBy("language").agg(*[(F.count_if(F.col("n") == c) + 1).alias(f"of{c}") for c in (1, 2, 3, 4)])
        base = F.expr("of1 / (of1 + 2 * of2)")
        cuts = of.select("language", *[
            F.greatest(F.lit(0.05), F.least(F.lit(c - 0.05), c - (c + 1) * base * F.col(f"of{c + 1}") / F.col(f"of{c}"))).alias(f"cut{c}") for c in (1, 2, 3)
        ])
        counted = whole.join(F.broadcast(cuts), "language").withColumn("taken", F.expr("CASE n WHEN 1 THEN cut1 WHEN 2 THEN cut2 ELSE cut3 END"))  # a row for each language
        own = [counted.select("language", *words, (F.col("n") - F.col("taken")).alias("own"))]
        sums = [F.sum("n").cast("double").alias("total"), (F.sum("taken") / F.sum("n")).alias("left")]
        if len(words) == 1:
            rows = counted.groupBy("language").agg(*sums, F.count("*").alias("size")).collect()
            languages = {r["language"]: (r["total"], r["left"] / (r["size"] + 1)) for r in rows}
            tables += map(keep, own)
            forget(*before)
            return tables, languages
        tables += [keep(part.groupBy("language", *words[:-1]).agg(*sums)) for part in _sliced(counted, *words[:-1])]
        # An n-gram that only starts texts follows nothing, and counts once.
        parts, count = _sliced(grams, *words[1:]), F.greatest(F.count(words[0]), F.lit(1))


def _ngrams(h: np.ndarray, owner: np.ndarray, lang: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each length, where the n-grams inside texts end, and their keys."""
    ends, keys = [], []
    for n in range(1, ORDER + 1):
        size = max(0, len(h) - n + 1)
        at = np.flatnonzero(owner[:size] == owner[n - 1 :][:size]) + n - 1
        ends.append(at)
        keys.append(_keys(lang[owner[at]], [h[at - k] for k in range(n - 1, -1, -1)]))
    return ends, keys


def _in_fit(doc_id: str = "doc_id") -> Column:
    """Half of the trusted documents may be fitted; the others set the limit."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2)) == 0


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, words, nll): the summed surprise of every document.

    Null texts count as empty, null languages as one language of their own.
    Documents in a language without trusted text get a null nll.
    """
    texts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("language", F.xxhash64("lang"))
    good = labels.filter("quality = 1 AND doc_id IS NOT NULL").filter(_in_fit()).select("doc_id")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = math.ceil(size / BLOCK_BYTES) or 1, math.ceil(size / SHARD_BYTES) or 1
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, size = [], [], 0

        def dealt() -> pa.RecordBatch:
            joined = np.concatenate(keys)
            order = np.argsort(joined)
            return pa.RecordBatch.from_pylist(_dealt(-1, joined[order], np.concatenate(values, axis=1)[:, order], shards), schema=_DEALT)

        for batch in batches:
            if not len(batch):
                continue
            words = [batch[x].fill_null(0).to_numpy().view(np.uint64) for x in "abc" if x in batch.schema.names]
            keys.append(_keys(batch["language"].to_numpy().view(np.uint64), words))
            values.append(np.array([batch[x].to_numpy() if x in batch.schema.names else np.zeros(len(batch)) for x in ("own", "total", "left")], np.float32))
            size += len(batch)
            if size >= PACKED:
                yield dealt()
                keys, values, size = [], [], 0
        if size:
            yield dealt()

    def ask(group: pa.Table) -> pa.Table:
        h, owner, _ = _read(group["text"].combine_chunks())
        _, keys = _ngrams(h, owner, group["language"].to_numpy().view(np.uint64))
        return pa.Table.from_pylist(_dealt(group["block"][0].as_py(), _distinct(np.concatenate(keys)), None, shards), schema=_DEALT)

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        h, owner, repeats = _read(group["text"].combine_chunks())
        lang = group["language"].to_numpy()
        ends, keys = _ngrams(h, owner, lang.view(np.uint64))
        at = np.split(_places(np.concatenate(keys)), np.cumsum([len(k) for k in keys])[:-1])
        found = [_unzipped(x) for x in answers.sort_by("shard")["found"].to_pylist()]
        own, total, left = np.concatenate([np.zeros((3, 0), np.float32), *found], axis=1)
        sums, unseen = np.array([languages.get(x, (1.0, np.nan)) for x in lang.tolist()], float).reshape(-1, 2).T
        p = own[at[0]] / sums[owner] + unseen[owner]
        context = np.zeros(len(h), np.int64)
        for n in range(1, ORDER):
            context[ends[n - 1]] = at[n - 1]
            before = context[ends[n] - 1]
            seen = total[before] > 0  # an unseen context leaves the shorter one's estimate as it is
            end, before = ends[n][seen], before[seen]
            p[end] = own[at[n][seen]] / total[before] + left[before] * p[end]
        nll = np.bincount(owner, -np.log(p), len(lang)) - repeats * np.log(unseen)
        words = np.bincount(owner, minlength=len(lang)) + repeats
        return pa.table({"doc_id": group["doc_id"], "lang": group["lang"], "words": words, "nll": pa.array(nll, from_pandas=True)})

    schema = "block long, shard long, keys binary, found binary"
    trusted = texts.filter(_in_fit()).join(good, "doc_id", "left_semi").select("language", "text")
    tables, languages = fit_model(trusted, lambda table: saved(table.mapInArrow(pack, schema), "ngram-values"))
    model, scored = saved(reduce(DataFrame.union, tables).groupBy("shard").applyInArrow(_merge, schema), "quality-model"), []
    forget(*tables)
    for number in range(min(ROUNDS, blocks)):
        some = blocked.filter(F.col("block") % min(ROUNDS, blocks) == number)
        answers = some.groupBy("block").applyInArrow(ask, schema).union(model).groupBy("shard").applyInArrow(_look_up, schema)
        rows = some.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, lang string, words long, nll double")
        scored.append(saved(rows, "document-scores"))
    forget(model)
    return reduce(DataFrame.union, scored)


_DEALT = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("keys", pa.binary()), ("found", pa.binary())])


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, words, perplexity, highest, keep) for every document.

    The limit comes from all trusted documents of a language that were not
    open to the fit. Where there are none, documents are kept, with a null
    limit. An empty text has its language's mean perplexity and is kept.
    """
    scored = saved(score_documents(documents, labels), "quality-scores")
    good = labels.filter("quality = 1").filter(~_in_fit()).select("doc_id").distinct()
    trusted = scored.join(good, "doc_id", "left_semi")
    means = trusted.groupBy("lang").agg((F.sum("nll") / F.greatest(F.sum("words"), F.lit(1))).alias("mean"))
    drawn = (F.col("nll") + PRIOR_WORDS * F.col("mean")) / (F.col("words") + PRIOR_WORDS)
    cuts = (
        trusted.join(means, "lang").groupBy("lang", "mean")
        .agg(F.percentile_approx(drawn, [0.5, HIGH], 10_000).alias("q"))
        .select("lang", "mean", (F.col("q")[1] + MARGIN * (F.col("q")[1] - F.col("q")[0])).alias("highest"))
    )
    judged = scored.join(cuts, "lang", "left").withColumn("drawn", drawn)
    return judged.select(
        "doc_id", "lang", "words", F.exp("drawn").alias("perplexity"), F.exp("highest").alias("highest"),
        F.coalesce(F.col("drawn") <= F.col("highest"), F.lit(True)).alias("keep"),
    )


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    rejected = classify(documents, labels).filter("NOT keep").select("doc_id")
    return documents.join(rejected, "doc_id", "left_anti").select(*documents.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of every document in the folder."""
    return classify(read(spark, folder, "documents"), read(spark, folder, "labels"))
