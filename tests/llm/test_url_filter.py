"""Rules for URLs and the models that judge the rest. All addresses are made
up for the test."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import url_filter


def test_longest_rule_decides(spark):
    cases = [
        ("http://A.Example.NET/en/1?x=/fr/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/fr/", "example.net", "/fr/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("x://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        ("x://www.example.com/de/#/", "www.example.com", "/de/", "example.com/de/", "block"),
        ("http://a.org?q=http://b.net/", "a.org", "", None, "allow"),
        ("http://ünï.org/fr/É\n2#top", "ünï.org", "/fr/É\n2", "org/fr/", "allow"),
        ("a.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(c[0], "own") for c in cases], "url string, rule string")
    rows = url_filter.judge_urls(pages, url_filter.RULES, url_filter.SPAM_WORDS).collect()
    assert [(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == cases
    assert url_filter.judge_urls(pages.limit(0), url_filter.RULES, url_filter.SPAM_WORDS).count() == 0


def test_models_find_hosts_that_were_never_seen(spark):
    """Spam words joined to others or misspelt, which no word list finds."""
    rng = np.random.default_rng(4)
    names = ["".join(rng.choice(list("aeiou") + list("lmnrst"), 8)) for _ in range(300)]
    good = [f"https://{names[k % 200]}.com/news/{k}" for k in range(2000)]
    spam = [f"https://{rng.choice(['casino', 'poker', 'pills'])}-{names[k % 200]}.com/news/{k}" for k in range(600)]
    rows = [(url, url.split("/")[2], known) for urls, known in ((good, True), (spam, False)) for url in urls]
    models = url_filter.fit_models(spark.createDataFrame(rows, "url string, host string, accepted boolean"))
    blocked = lambda urls: np.mean(url_filter.difference(models, pa.array(urls)) < models.limit)
    unseen = [f"https://{name}.com/news/7" for name in names[200:]]
    joined = [f"https://{w}{name}.com/news/7" for name in names[200:] for w in ("casino", "pokker-")]
    shares = [blocked(good), blocked(spam), blocked(unseen), blocked(joined)]
    assert shares[0] < 0.01 and shares[1] > 0.95 and shares[2] < 0.05 and shares[3] > 0.7, shares


def test_likelihoods_equal_a_plain_model():
    """Probabilities after any context add up to one."""
    levels = url_filter.fit_levels(pa.array(["abcabc", "abd", None, ""]))
    for start in ("", "ab", "xyz"):
        every = pa.array([start + chr(c) for c in range(1, 128)])
        likelihood = url_filter.mean_likelihood(levels, every) * (len(start) + 1) - url_filter.mean_likelihood(levels, pa.array([start])) * len(start)
        p = np.exp(likelihood)
        assert p.sum() + 129 * p[0] == pytest.approx(1)  # the other 129 bytes were never seen either
    assert url_filter.mean_likelihood(levels, pa.array([None, ""])).tolist() == [0, 0]


def test_all_urls_teach_the_models(spark):
    """Many URLs, and one of 3,000 characters."""
    urls = spark.range(120_000).selectExpr(
        "concat('x://a.com/', id, if(id = 2, repeat('/a', 1500), '')) AS url", "'a.com' AS host", "id % 2000 > 0 AS accepted")
    models = url_filter.fit_models(urls)  # one host: none is kept back
    for kind, levels in ((True, models.accepted), (False, models.rejected)):
        assert levels[0].counts.sum() == urls.filter(F.col("accepted") == kind).agg(F.sum(F.length("url"))).first()[0]
