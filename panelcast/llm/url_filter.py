"""URL filter: host and path rules first, then two character language models.

A short list of rules decides the URLs that it covers. Two smoothed
variable-order Markov models of characters judge all others: a URL is rejected
if, for each character, the model of rejected URLs explains it better than
that of accepted ones by more than a calibrated limit.

Rules say which places a corpus wants, not how bad URLs are spelled. So the
rejected examples are URLs whose hosts hold a word that spam sites are known
for, and the accepted ones are all others that no rule blocks. The models then
also find hosts that spell such words differently or join them to others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read
from panelcast.llm.words import flat_bytes

#: The longest context in bytes; a context counts if seen this often.
ORDER, LEAST_SEEN = 3, 2
#: Differences of likelihoods that fall into the same of so many steps per unit
#: are counted together when the limit is set.
STEPS = 10_000
#: Losing one in a hundred good URLs is as bad as letting in so many times as
#: large a share of the bad ones.
LOSS = 5

#: Rules as (verdict, host and path): block or allow.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

#: Words that hosts of gambling, pharmacy, adult and advertising sites use.
SPAM_WORDS = ["ads", "adult", "bet", "bets", "betting", "casino", "pharma", "pills", "poker", "porn", "slots", "track", "tracker", "viagra", "xxx"]


def url_parts(url: str) -> tuple[Column, Column]:
    """The host in lower case, and the path with its leading slash.

    Both are empty for a null URL and for one without ``://``.
    """
    at = F.locate("://", url)
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (verdict, text) that fits, or null.

    A rule fits its host and all subdomains, where the path starts as the
    rule's does.
    """
    found = F.lit(None).cast("struct<verdict:string,text:string>")
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        own, slash, start = text.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(text).alias("text"))).otherwise(found)
    return found


@dataclass
class Level:
    """Counts of byte runs of one length, sorted by code, and of the contexts
    before their last bytes: how often seen, and with how many bytes after."""

    runs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    seen: np.ndarray
    kinds: np.ndarray


@dataclass
class Models:
    """Models of accepted and rejected URLs, and the least difference of their
    mean log-likelihoods at which a URL is accepted."""

    accepted: list[Level] = field(default_factory=list)
    rejected: list[Level] = field(default_factory=list)
    limit: float = 0.0


def _bytes(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All URLs' bytes, each URL led by a zero byte; the URL of each byte and
    its place there. Null URLs count as empty."""
    data, offsets = flat_bytes(urls)
    sizes = np.diff(offsets) + 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    flat = np.zeros(len(owner), np.uint64)
    flat[place > 0] = data
    return flat, owner, place


def _runs(flat: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Codes of the runs of so many bytes that end at the given places."""
    out = np.zeros(len(at), np.uint64)
    for back in range(length - 1, -1, -1):
        out = (out << np.uint64(8)) | flat[at - back]
    return out


def count_runs(urls: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of so many bytes, sorted, and how often each occurs."""
    flat, _, place = _bytes(urls)
    return np.unique(_runs(flat, np.flatnonzero(place >= max(1, length - 1)), length), return_counts=True)


def level(runs: np.ndarray, counts: np.ndarray) -> Level:
    """A model's level from all runs of one length, sorted, and their counts."""
    contexts, at = np.unique(runs >> np.uint64(8), return_inverse=True)
    seen, kinds = np.bincount(at, counts, len(contexts)), np.bincount(at, minlength=len(contexts))
    often = seen >= LEAST_SEEN
    return Level(runs[often[at]], counts[often[at]], contexts[often], seen[often], kinds[often])


def fit_levels(urls: pa.Array) -> list[Level]:
    """A Markov model of bytes, from no context to ``ORDER`` bytes."""
    return [level(*count_runs(urls, length)) for length in range(1, ORDER + 2)]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted codes in sorted keys, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def mean_likelihood(levels: list[Level], urls: pa.Array) -> np.ndarray:
    """Mean log-likelihood of each URL's bytes, 0 for an empty URL.

    Witten-Bell smoothing: each context that was seen mixes its own counts
    with the estimate of the next shorter one.
    """
    flat, owner, place = _bytes(urls)
    p = np.full(len(flat), 1 / 256)
    for length, level in enumerate(levels, start=1):
        at = np.flatnonzero(place >= max(1, length - 1))
        runs = _runs(flat, at, length)
        context, known = _find(level.contexts, runs >> np.uint64(8))
        at, runs, context = at[known], runs[known], context[known]
        run, found = _find(level.runs, runs)
        own = np.zeros(len(at))
        own[found] = level.counts[run[found]]
        p[at] = (own + level.kinds[context] * p[at]) / (level.seen[context] + level.kinds[context])
    inside = place > 0
    return np.bincount(owner[inside], np.log(p[inside]), len(urls)) / np.maximum(1, np.bincount(owner[inside], minlength=len(urls)))


def difference(models: Models, urls: pa.Array) -> np.ndarray:
    """By how much the model of accepted URLs explains each URL better."""
    return mean_likelihood(models.accepted, urls) - mean_likelihood(models.rejected, urls)


def calibrate(lowest: np.ndarray, highest: np.ndarray, accepted: np.ndarray, rejected: np.ndarray) -> float:
    """The limit with the smallest weighted share of errors in both kinds, or 0
    if one kind is missing. Of equally good limits, the one in the middle.

    Takes rising ranges of values, and how many values of each kind they hold."""
    if not accepted.sum() or not rejected.sum():
        return 0.0
    lost = np.concatenate([[0], np.cumsum(accepted)]) / accepted.sum()
    let_in = 1 - np.concatenate([[0], np.cumsum(rejected)]) / rejected.sum()
    errors = LOSS * lost + let_in
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    cut = int(best[len(best) // 2])
    below, above = np.concatenate([lowest[:1], highest]), np.concatenate([lowest, highest[-1:]])
    return float((below[cut] + above[cut]) / 2)


def fit_both(urls: DataFrame) -> Models:
    """Models of the accepted and of the rejected URLs (url, accepted). Tasks
    count the runs of bytes; the driver gets a count for each different run."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in (True, False):
                texts = batch.column(0).filter(batch.column(1) if kind else pc.invert(batch.column(1)))
                for length in range(1, ORDER + 2) if len(texts) else ():
                    runs, counts = count_runs(texts, length)
                    yield pa.RecordBatch.from_pydict({
                        "accepted": np.full(len(runs), kind), "length": np.full(len(runs), length), "run": runs.astype(np.int64), "n": counts})

    found = urls.select("url", "accepted").mapInArrow(count, "accepted boolean, length long, run long, n long")
    found = found.groupBy("accepted", "length", "run").agg(F.sum("n").alias("n")).toPandas().sort_values("run")

    def levels(kind: bool) -> list[Level]:
        own = found[found["accepted"] == kind]
        return [level(rows["run"].to_numpy(np.uint64), rows["n"].to_numpy()) for _, rows in own.groupby("length")]

    return Models(levels(True), levels(False))


def scored(models: Models, url: Column) -> Column:
    """``difference`` for a column of URLs."""
    @F.pandas_udf("double")
    def compare(urls: pd.Series) -> pd.Series:
        return pd.Series(difference(models, pa.array(urls, pa.string(), from_pandas=True)))

    return compare(url)


def fit_models(labelled: DataFrame) -> Models:
    """Models of labelled URLs (url, host, accepted).

    Half of the hosts teach the models, the other half set the limit, so the
    limit holds for hosts never seen. All URLs count, repeated ones once. Without
    URLs of one kind, both models are empty and every URL is accepted.
    """
    urls = labelled.filter(F.col("url").isNotNull()).distinct().withColumn("fit", F.pmod(F.xxhash64("host"), F.lit(2)) == 0)
    sizes = {(r["accepted"], r["fit"]) for r in urls.groupBy("accepted", "fit").count().collect()}
    if len({accepted for accepted, _ in sizes}) < 2:
        return Models()  # nothing to tell apart
    if not {(True, True), (False, True)} <= sizes:
        return fit_both(urls)  # too few hosts to keep some back
    models = fit_both(urls.filter("fit"))
    held = urls.filter("NOT fit").withColumn("value", scored(models, F.col("url")))
    steps = held.groupBy(F.floor(F.col("value") * STEPS).alias("step")).agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest"), F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected")).toPandas().sort_values("step")
    models.limit = calibrate(*(steps[c].to_numpy() for c in ("lowest", "highest", "accepted", "rejected")))
    return models


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], spam_words: list[str], url: str = "url") -> DataFrame:
    """``pages`` with the columns host, path, rule, verdict and difference.

    ``rules`` and ``spam_words`` are short lists written by hand. The verdict is that of the
    longest rule that fits, else the models'; ``difference`` is null where a
    rule decided. Null and empty URLs give no reason to block and are allowed.
    Very long URLs are judged whole.
    Columns of these five names are replaced; repeated rows stay.
    """
    host, path = url_parts(url)
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    spam = F.arrays_overlap(F.split("host", "[^a-z]+"), F.array(*map(F.lit, spam_words)))
    examples = judged.select(F.col(url).alias("url"), "host", (~spam).alias("accepted"), "rule")
    models = fit_models(examples.filter("NOT accepted OR rule IS NULL OR rule.verdict = 'allow'").drop("rule"))

    open_url = F.when(F.col("rule").isNull(), F.col(url))  # what a rule decided needs no score
    judged = judged.withColumn("difference", F.when(F.col("rule").isNull(), scored(models, open_url)))
    nothing = F.coalesce(F.length(url), F.lit(0)) == 0
    verdict = F.coalesce("rule.verdict", F.when(nothing | (F.col("difference") >= models.limit), "allow").otherwise("block"))
    return judged.withColumns({"verdict": verdict, "rule": F.col("rule.text")})


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    judged = judge_urls(read(spark, folder, "pages").select("page_id", "url"), RULES, SPAM_WORDS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "difference")
