"""Phrases whose words occur together far more often than apart.

Words that are frequent in a language get ids by rank, so that the most
frequent ones have the smallest. The ids of two neighbours address a cell of a
square tile. Within a block of texts, tiles with many pairs are counted with
one dense ``bincount``, all others as sorted coordinates; Spark adds up the
blocks' counts. Frequent pairs are ranked in turn and get ids of their own,
which pair with the word after them, up to the longest phrases.

A phrase can only be frequent if all its parts are, so each length looks only
at places where the length before found something. Counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.packed import from_planes, planes
from panelcast.llm.storage import forget, saved
from panelcast.llm.tables import read
from panelcast.llm.words import flat_bytes, hash_runs, slices

#: Phrases have up to LONGEST words and count from LEAST occurrences on.
LONGEST, LEAST = 4, 30
#: Phrases reported for each language.
REPORTED = 2000
#: Bytes of text in a block; ids on each side of a tile.
BLOCK_BYTES, TILE = 16_000_000, 128
#: A pair's code holds the left id above this many bits for the right one.
RIGHT_BITS = 30

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), list(b" \t"))


def _encode(lang: str, texts: pa.Array) -> dict:
    """A block's distinct words with their counts, and its texts as places in
    that list, with -1 between pieces."""
    data, _ = flat_bytes(pc.binary_join_element_wise(texts, "", "\n"))
    data = _LOWER[data]
    marks = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    starts, ends = marks[0::2], marks[1::2]
    local, known = pd.factorize(hash_runs(data, starts, ends))
    first = np.zeros(len(known), np.int64)
    first[local[::-1]] = np.arange(len(local))[::-1]
    sizes = (ends - starts)[first]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    letters = data[np.repeat(starts[first] - offsets[:-1], sizes) + np.arange(offsets[-1])]
    words = pa.LargeStringArray.from_buffers(len(known), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
    piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts]
    places = np.insert(local.astype(np.int32), np.flatnonzero(np.diff(piece)) + 1, -1)
    return {"lang": lang, "size": len(local), "words": words.cast(pa.string()), "counts": np.bincount(local, minlength=len(known)), "places": planes(places)}


_BLOCKS = pa.schema([("lang", pa.string()), ("size", pa.int64()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("places", pa.binary())])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each language of each few megabytes of text."""

    def encoded(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(waiting)
        for lang in table["lang"].unique().to_pylist():
            row = _encode(lang, table.filter(pc.equal(table["lang"], lang))["text"].combine_chunks())
            columns = [pa.array([row["lang"]]), pa.array([row["size"]])]
            columns += [pa.ListArray.from_arrays([0, len(row[x])], pa.array(row[x])) for x in ("words", "counts")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([row["places"]], pa.binary())], schema=_BLOCKS)

    waiting, size = [], 0
    for batch in slices(batches):
        waiting.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield from encoded(waiting)
            waiting, size = [], 0
    if waiting:
        yield from encoded(waiting)


def _numbered(keys: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the distinct keys of sorted rows from 0 in each range."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place, task = None, -1, TaskContext.get().partitionId()
        for batch in filter(len, batches):
            columns = [batch[k] for k in keys]
            first = np.zeros(len(batch), bool)
            first[0] = last != [c[0].as_py() for c in columns]
            for c in columns:
                first[1:] |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
            places = place + np.cumsum(first)
            last, place = [c[-1].as_py() for c in columns], int(places[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, np.full(len(batch), task), places, pa.array(first)], [*batch.schema.names, "range", "id", "first"])

    return number


def frequent(parts: DataFrame, keys: list[str], least: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``parts`` whose keys' counts ``n`` add up to ``least`` or
    more, with the sum as n, and the saved table that they are read from.

    ``id`` is the key's place by descending count, from 0 without gaps;
    ``first`` marks one row of each key. Spark sorts in ranges; each range's
    ids start after those before it.
    """
    total = F.sum("n").over(Window.partitionBy(*keys))
    often = saved(parts.withColumn("n", total).filter(F.col("n") >= least), "frequent-parts")
    order = often.orderBy(F.desc("n"), *keys)
    schema = StructType(often.schema.fields).add("range", "long").add("id", "long").add("first", "boolean")
    numbered = saved(order.mapInArrow(_numbered(keys), schema), "ranks")
    forget(often)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = numbered.groupBy("range").agg(F.max("id").alias("last"))
    ranges = ranges.select("range", F.coalesce(F.sum(F.col("last") + 1).over(earlier), F.lit(0)).alias("before"))
    rows = numbered.join(F.broadcast(ranges), "range")  # a row for each range
    return rows.withColumn("id", F.col("id") + F.col("before")).drop("range", "before"), numbered


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left << RIGHT_BITS) | right


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids, and how often each occurs."""
    tile, tiles = pd.factorize(_pair(left // TILE, right // TILE))
    dense = np.bincount(tile, minlength=len(tiles)) >= TILE * TILE // 4  # so that cells stay in proportion to pairs
    inside = dense[tile]
    cells = (np.cumsum(dense) - 1)[tile[inside]] * TILE * TILE + left[inside] % TILE * TILE + right[inside] % TILE
    full = np.bincount(cells)
    cells = np.flatnonzero(full)
    owner, cell = tiles[dense][cells // (TILE * TILE)], cells % (TILE * TILE)
    rows, columns = (owner >> RIGHT_BITS) * TILE + cell // TILE, (owner & ((1 << RIGHT_BITS) - 1)) * TILE + cell % TILE
    codes, counts = np.unique(_pair(left[~inside], right[~inside]), return_counts=True)
    return (
        np.concatenate([rows, codes >> RIGHT_BITS]), np.concatenate([columns, codes & ((1 << RIGHT_BITS) - 1)]),
        np.concatenate([full[cells], counts]),
    )


def _neighbours(words: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """Where a phrase of so many words, the phrase one word later and the word
    after the first are all frequent and in one piece."""
    n = max(0, len(words) - size)
    return np.flatnonzero((left[:n] >= 0) & (left[1 : n + 1] >= 0) & (words[size:] >= 0))


def _closed(words: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Arrays without all but the first of several -1 in a row among words."""
    keep = np.ones(len(words), bool)
    keep[1:] = (words[1:] >= 0) | (words[:-1] >= 0)
    return [x[keep] for x in (words, *others)]


def _read(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block's words, and of the phrases that start with them; at
    first these are the words themselves."""
    words = from_planes(row["words"], "<i8")
    return words, words if row["phrases"] is None else from_planes(row["phrases"], "<i8")


def _to_ids(block: pa.Table, ids: pa.Table) -> pa.Table:
    """Ids of a block's words, -1 for rare ones and between pieces."""
    places = from_planes(block["places"][0].as_py(), "<i4")
    table = np.full(max(0, places.max(initial=-1)) + 2, -1, np.int64)  # the last one is for -1
    table[ids["place"].to_numpy()] = ids["id"].to_numpy()
    return pa.table({"block": block["block"], "words": [planes(*_closed(table[places]))], "phrases": pa.array([None], pa.binary())})


def _pairs(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count each block's phrases of ``size`` words with the word after them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, left = _read(row)
                at = _neighbours(ids, left, size)
                a, b, n = count_pairs(left[at], ids[at + size])
                yield pa.RecordBatch.from_pydict({"block": np.full(len(n), row["block"]), "a": a, "b": b, "n": n})

    return count


def _to_longer(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Replace ids of phrases of ``size`` words by those of one word more."""

    def replace(block: pa.Table, known: pa.Table) -> pa.Table:
        ids, left = _read(block.to_pylist()[0])
        codes, new = _pair(known["a"].to_numpy(), known["b"].to_numpy()), known["id"].to_numpy()
        order = np.argsort(codes)
        codes, new = np.append(codes[order], -1), np.append(new[order], -1)
        at = _neighbours(ids, left, size)
        wanted = _pair(left[at], ids[at + size])
        place = np.searchsorted(codes[:-1], wanted)
        out = np.full(len(ids), -1, np.int64)
        out[at] = np.where(codes[place] == wanted, new[place], -1)
        used = out >= 0  # words outside all phrases found can't be in longer ones
        for _ in range(size):
            used[1:] |= used[:-1].copy()
        ids, out = _closed(np.where(used, ids, -1), out)
        return pa.table({"block": block["block"], "words": [planes(ids)], "phrases": [planes(out)]})

    return replace


def frequent_phrases(texts: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Every phrase of 1 to ``longest`` words that occurs ``least`` times or
    more in its language: (lang, phrase, size, n); and all words' number in
    each language: (lang, n).

    ``texts`` has the columns lang and text. Null texts count as empty, null
    languages as ``und``. Texts of any length are read whole.
    """
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "lang string, size long, words array<string>, counts array<long>, places binary"
    blocks = saved(texts.mapInArrow(_blocks, schema).withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    entries = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    parts = entries.select("block", "lang", F.col("entry.words").alias("phrase"), "place", F.col("entry.counts").alias("n"))
    rows, table = frequent(parts, ["lang", "phrase"], least)
    words = saved(rows.filter("first").select("id", "lang", "phrase", F.lit(1).alias("size"), "n"), "phrases")
    kind, found = "block long, words binary, phrases binary", [words]
    known = rows.select("block", "place", "id").groupBy("block")
    encoded = saved(blocks.select("block", "places").groupBy("block").cogroup(known).applyInArrow(_to_ids, kind), "word-ids")
    sizes = saved(blocks.groupBy("lang").agg(F.sum("size").alias("n")), "word-numbers")
    forget(table, blocks)
    for size in range(1, longest):
        rows, table = frequent(encoded.mapInArrow(_pairs(size), "block long, a long, b long, n long"), ["a", "b"], least)
        left = found[-1].select(F.col("id").alias("a"), "lang", F.col("phrase").alias("start"))
        right = words.select(F.col("id").alias("b"), F.col("phrase").alias("word"))
        longer = rows.filter("first").join(left, "a").join(right, "b")
        found.append(saved(longer.select("id", "lang", F.concat_ws(" ", "start", "word").alias("phrase"), F.lit(size + 1).alias("size"), "n"), "phrases"))
        before = encoded
        if size + 1 < longest:
            known = rows.select("block", "a", "b", "id").groupBy("block")
            encoded = saved(before.groupBy("block").cogroup(known).applyInArrow(_to_longer(size), kind), "phrase-ids")
        forget(table, before)
    every = found[0].drop("id")
    for phrases in found[1:]:
        every = every.unionByName(phrases.drop("id"))
    every = saved(every, "all-phrases")
    forget(*found)
    return every, sizes


def collocations(texts: DataFrame, longest: int = LONGEST, least: int = LEAST, reported: int = REPORTED) -> DataFrame:
    """The phrases of each language that hold together best.

    Cut in two, a phrase scores ``floor(2000000 * a / (l + r))`` from its own
    count and those of its parts; its weakest cut counts (of equal ones, the
    first). A phrase is left out if a longer one around it has at least 80%
    of its occurrences. Equal phrases can't occur: ties in score and count go
    by the phrase's bytes. Languages without frequent phrases have no rows.
    """
    every, sizes = frequent_phrases(texts, longest, least)
    whole = every.filter("size > 1").withColumnRenamed("n", "a")
    parts = F.split("phrase", " ")
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns({
        "first": F.array_join(F.slice(parts, F.lit(1), F.col("k")), " "),
        "rest": F.array_join(F.slice(parts, F.col("k") + 1, F.col("size") - F.col("k")), " "),
    })
    cuts = cuts.join(every.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(every.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    spans = [(start, n) for n in range(2, longest) for start in range(1, longest - n + 2)]
    within = F.array(*[F.when((F.col("size") > n) & (F.col("size") >= start + n - 1), F.array_join(F.slice(parts, start, n), " ")) for start, n in spans])
    longer = every.filter("size > 2").select("lang", F.explode(F.array_compact(within)).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    scored = scored.join(longer, ["lang", "phrase"], "left").filter(
        "around IS NULL OR CAST(around AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * 80"
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)  # no task ranks a whole language
    scored = scored.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= reported)
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= reported)
    return scored.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")  # a row for each language


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of the folder's documents."""
    return collocations(read(spark, folder, "documents"))


#: The same phrases by plain counting.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), places AS (
    SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words
), counts AS (
    SELECT lang, array_to_string(w[i:i + size - 1], ' ') AS phrase, size, count(*) AS a
    FROM places, range(1, 5) AS sizes(size) WHERE i + size - 1 <= len(w) GROUP BY ALL
), frequent AS (
    SELECT *, string_split(phrase, ' ') AS w FROM counts WHERE a >= 30
), cuts AS (
    SELECT f.lang, f.phrase, f.a, k, l.a AS l, r.a AS r, (2000000::HUGEINT * f.a) // (l.a + r.a) AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM frequent WHERE size > 1) f
    JOIN frequent l ON l.lang = f.lang AND l.phrase = array_to_string(f.w[:k], ' ')
    JOIN frequent r ON r.lang = f.lang AND r.phrase = array_to_string(f.w[k + 1:], ' ')
), weakest AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), around AS (
    SELECT lang, array_to_string(w[i:i + n - 1], ' ') AS phrase, max(a) AS longer
    FROM (SELECT *, unnest(range(1, size)) AS i FROM frequent WHERE size > 2), range(2, 4) AS lengths(n)
    WHERE n < size AND i + n - 1 <= size GROUP BY ALL
), kept AS (
    SELECT w.* FROM weakest w LEFT JOIN around o USING (lang, phrase) WHERE o.longer IS NULL OR 100::HUGEINT * o.longer < 80::HUGEINT * w.a
), totals AS (
    SELECT lang, sum(len(w))::BIGINT AS n FROM words GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score::BIGINT AS score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
"""
