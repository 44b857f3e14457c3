"""Text operators against brute force and exact round trips. All texts, names
and numbers are made up for the tests."""

import os
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import archive, backoff, chat, classes, decontaminate, packing, private, quality, similarity, sketches, storage, toxicity
from tests.llm import kneser_ney

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shingle string"


def words(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows: nulls, empty, repeated and near texts, and a clashing column."""
    base = words(1, 200)
    texts = [base, base, base + " more words here", words(2, 50), words(2, 50) + " " + words(3, 5000), None, "", "one", "one"]
    return spark.createDataFrame([(i, t, "en", None, 0, "x") for i, t in enumerate(texts)], SCHEMA)


def test_similar_documents_share_a_class(documents):
    rows = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similarity.link_similar(documents).collect()}
    assert rows == {0: (0, 2), 1: (0, 2), 2: (0, 2), 3: (3, 0), 4: (4, 0), 5: (5, 1), 6: (5, 1), 7: (7, 1), 8: (7, 1)}
    assert similarity.keep_one(documents).columns == documents.columns
    assert similarity.link_similar(documents.limit(0)).count() == 0


def test_repeated_rows_and_ids_of_several_texts(spark):
    a, b, c = words(21, 60), words(22, 60), words(23, 60)
    rows = [(1, a), (1, a), (1, a + " end"), (1, b), (2, b + " end"), (2, c), (3, c), (4, c + " end"), (4, c + " end"), (None, a), (None, a)]
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, digest string")
    links = similarity.link_similar(documents).groupBy("doc_id", "class_id", "n_links").count().collect()
    assert sorted(map(tuple, links)) == [(1, 1, 1, 1), (1, 1, 2, 3), (2, 1, 1, 1), (2, 2, 3, 1), (3, 2, 3, 1), (4, 2, 3, 2)]
    kept = similarity.keep_one(documents)
    found = Counter((r["doc_id"], r["text"].removesuffix(" end")) for r in kept.collect())
    assert kept.columns == documents.columns and found == {(1, a): 1, (1, b): 1, (2, c): 1, (None, a): 2}


@pytest.mark.parametrize("hub", [5, 1000])
def test_connected_ids_reach_the_smallest(spark, monkeypatch, hub):
    """Stars, a chain and random links, with and without hubs."""
    monkeypatch.setattr(classes, "HUB", hub)
    rng = np.random.default_rng(2)
    links = [(100, k) for k in range(101, 160)] + [(k, 50) for k in range(60, 90)] + [(k, k + 1) for k in range(200, 230)]
    links += [(89, 101), (7, 7)] + rng.integers(300, 400, (60, 2)).tolist()
    roots = {k: k for a, b in links if a != b for k in (a, b)}
    for _ in roots:
        for a, b in links:
            if a != b:
                roots[a] = roots[b] = min(roots[a], roots[b])
    found = classes.connected(spark.createDataFrame([tuple(x) for x in links], "a long, b long")).collect()
    assert len(found) == len(roots) and dict(map(tuple, found)) == roots


def test_similar_pair_among_texts_of_one_template(spark):
    """Sampled tokens of 3,500 texts that share a template, too few to be
    similar, and of one similar pair whose common tokens are the template's."""
    rng = np.random.default_rng(33)  # this pair first shares a path of four steps in run 15
    common = rng.permutation(similarity.TOKENS)[:52]
    tokens = rng.integers(1 << 20, 1 << 32, (3502, similarity.TOKENS), dtype=np.uint32)
    for row in tokens[2:]:
        at = rng.permutation(similarity.TOKENS)[:29]
        row[at] = at
    tokens[:2, common] = common
    texts = spark.createDataFrame(pa.table({"id": np.arange(3502), "tokens": pa.array([row.tobytes() for row in tokens], pa.binary())}))
    assert {tuple(sorted(r)) for r in similarity.candidates(texts).filter("a != b").collect()} == {(0, 1)}


def test_items_inside_long_documents(spark, documents):
    items = spark.createDataFrame([(1, words(2, 50)), (2, words(9, 50)), (3, None), (4, "")], "item_id long, text string")
    found = decontaminate.find_items(documents, items).collect()
    assert {(r["doc_id"], r["item_id"], r["containment"]) for r in found} == {(3, 1, 1.0), (4, 1, 1.0)}


def test_items_of_a_few_words(spark):
    documents = spark.createDataFrame([(1, "so One, two three four five"), (2, "one two"), (3, "two one three"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four"), (2, "One two"), (3, "five"), (4, "four three")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(documents, items).collect()} == {(1, 1), (1, 2), (1, 3), (2, 2)}


def test_patterns_equal_plain_expressions():
    rng = np.random.default_rng(5)
    parts = ["1", "4", "0", ".", "@", "a", "-", "+", " ", "b.c", "255"]
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(0, 30)))
        assert [s[1:] for s in private.pattern_spans(text) if s[0] == "email"] == [m.span() for m in plain.finditer(text)]


def test_repeated_number_is_recognised():
    full = [f"Call +1 (0{k}) 555-77{k} now, in {k} days." for k in range(10, 99)]
    field = private.fit_field(full)
    text = "Call +1 (017) 555-7713 now. Or 555-7713."
    found = private.find_spans([text, "", "plain words"], field)
    assert [text[a:b] for _, a, b, _ in found[0]] == ["+1 (017) 555-7713", "555-7713"]
    assert found[1:] == [[], []]


def test_words_with_digits_are_nodes():
    """Also in a text of two million characters, which takes seconds."""
    rng = np.random.default_rng(12)
    for text in ["".join(rng.choice(list("ab1@ \n\t"), 40)) for _ in range(500)] + ["word7 and more text " * 100_000]:
        spans = private.build_graph([text], [[]]).spans
        assert [text[a:b] for _, a, b in spans] == [w for w in text.split() if re.search("[0-9@]", w)]


def sketched(text):
    """Five-word shingles of the lower-case words."""
    found = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_sketches_estimate_likeness_and_containment(spark):
    long = words(31, 6000).split()
    texts = [" ".join(long), " ".join(long[:1500]), " ".join(long[3000:] + words(32, 3000).split()), words(33, 800), "One, two", "one two", "", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id long, text string").withColumn("sketch", sketches.sketch("text"))
    pairs = rows.toDF("i", "_", "a").join(rows.toDF("j", "_", "b")).select(
        "i", "j", sketches.likeness("a", "b").alias("like"), sketches.containment("a", "b").alias("part"), F.size("a").alias("n"))
    for i, j, like, part, n in pairs.collect():
        a, b = sketched(texts[i]), sketched(texts[j])
        assert like == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.06)
        assert part == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.12)
        assert n == pytest.approx(len(a) / sketches.SCALE, rel=0.4) if len(a) > 1 else n == len(a)


def test_sketches_merge(spark):
    """The sketch of all shingles is the union of the parts' sketches."""
    first, second = words(34, 900), words(35, 900)
    joint = " ".join(first.split()[-4:] + second.split()[:4])
    row = spark.createDataFrame([(first, second, joint, f"{first} {second}")], "a string, b string, c string, whole string")
    a, b, c, whole = map(set, row.select(*(sketches.sketch(k) for k in row.columns)).first())
    assert a | b <= whole <= a | b | c


def test_field_learns_from_all_rare_documents_with_digits(spark, monkeypatch):
    monkeypatch.setattr(private, "fit_field", len)
    rows = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 40 = 0, 'call 555', 'no number') AS text")
    assert private.fitted_field(rows) == 1000


def test_chat_round_trip(spark):
    turns = [(1, 0, "user", "a </s> b"), (1, 1, "assistant", "<\\s> [INST]"), (1, 2, "user", None), (2, 0, None, "[\\/INST]\n<s>")]
    back = chat.read_back(chat.expand(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in back} == {
        1: [("user", "a </s> b"), ("assistant", "<\\s> [INST]"), ("user", "")], 2: [("", "[\\/INST]\n<s>")]}
    assert {r["conv_id"]: r["replies"] for r in back} == {1: ["<\\s> [INST]"], 2: []}


def test_archive_reads_single_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/ b", "x"), (2, None, "x"), (3, "u", None), (None, "u", "x")], "page_id long, url string, html string")
    index = archive.write_archive(pages, str(tmp_path), "2025-01-01T00:00:00Z")
    rows = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in archive.read_archive(index).collect()}
    assert rows == {1: ("response", None, 1), 2: ("revisit", 1, 1), 3: ("response", None, 0), None: ("response", None, 1)}
    row = index.filter("page_id = 2").first()
    assert b"WARC-Refers-To: <urn:x-page:1>" in archive.BundleReader(row["bundle"]).record(row["frame"], row["offset"], row["length"])


def test_packer_keeps_every_id():
    packer, rng = packing.Packer(window=64), np.random.default_rng(3)
    docs = {k: rng.integers(0, 9, rng.integers(1, 200)).astype("<u4").tobytes() for k in range(300)}
    for k, ids in docs.items():
        packer.add(k, ids)
    packer.finish()
    rows = packer.taken().to_pylist()
    for k, ids in docs.items():
        assert zlib.crc32(b"".join(r["tokens"] for r in sorted(rows, key=lambda r: r["start"]) if r["doc_id"] == k)) == zlib.crc32(ids)
    sizes = np.bincount([r["sequence_id"] for r in rows], [len(r["tokens"]) // 4 for r in rows]).astype(int)
    assert all(s == 64 or s & (s - 1) == 0 for s in sizes)


def test_runs_have_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.RunEncoder(file.read())
    odd = ["J", "\u030c", "a", "É", "×", "=", "\u0338", "'", "s", "'t", "1", "½", "\xa0", " ", "\n", "\x1c", "-", ",", "中", "Σ", "İ", "<|endoftext|>", "<|", "K", "ﬁ", "ᄀ", "ᅡ"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(odd, k=rng.randrange(14))) for _ in range(5000)] + [None, ""]
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert encoder.by_run
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == whole


def test_backoff_counts_other_documents(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, None)], "doc_id long, text string")
    scores = {r["doc_id"]: r["log_score"] for r in backoff.score_documents(rows).collect()}
    assert scores[1] == pytest.approx(np.log(1 / 2) + np.log(1 / 1)) and scores[3] == 0


def test_backoff_equals_exact_counts(spark):
    """Over a million different n-grams, counted plainly."""
    rng = np.random.default_rng(11)
    texts = [[f"w{w}" for w in (rng.zipf(1.3, 1500) % 200_000).tolist()] for _ in range(900)]
    counts = Counter(tuple(t[i : i + n]) for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total, want = sum(map(len, texts)), {}
    assert len(counts) > 1_000_000
    for k, t in enumerate(texts):
        own = Counter(tuple(t[i : i + n]) for n in (1, 2, 3) for i in range(len(t) - n + 1))
        want[k] = 0.0
        for i in range(len(t)):
            p = max(counts[t[i],] - own[t[i],], 0.5) / (total - len(t))
            for n in (2, 3):
                gram = tuple(t[i - n + 1 : i + 1])
                if i >= n - 1:
                    seen = counts[gram] - own[gram]
                    p = seen / (counts[gram[:-1]] - own[gram[:-1]]) if seen else backoff.BACKOFF * p
            want[k] += np.log(p)
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["log_score"] for r in backoff.score_documents(rows).collect()} == pytest.approx(want, rel=1e-9)


def test_perplexity_tells_junk_from_text():
    good = [" ".join(["the cat sat", "on the mat", "by the door"][(i + k) % 3] for k in range(20)) for i in range(50)]
    model = kneser_ney.fit_model(pa.array(good))
    nll, n = kneser_ney.surprise(model, pa.array([good[0], "zz## " * 60, None]))
    assert nll[0] / n[0] < nll[1] / n[1] and n[2] == nll[2] == 0


def test_every_trusted_text_of_every_language_is_counted(spark):
    """4,100 trusted texts of one language, ten of another, none of a third."""
    rng = np.random.default_rng(4)
    vocabulary = np.array(words(5, 60).split())
    langs = ["en"] * 8200 + ["is"] * 20 + ["xx"] * 3
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 9))) for _ in langs]
    texts[0], texts[8200], texts[5] = " ".join(rng.choice(vocabulary, 3000)), "zz## " * 60, None
    rows = spark.createDataFrame(pa.table({"doc_id": np.arange(len(langs)), "lang": langs, "text": texts}))
    labels = rows.filter("lang != 'xx'").selectExpr("doc_id", "1 AS quality")
    fitted = {r["doc_id"] for r in labels.filter(quality._in_fit()).collect()}
    scores = {r["doc_id"]: (r["words"], r["nll"]) for r in quality.score_documents(rows, labels).collect()}
    assert len(scores) == len(langs) and len([k for k in fitted if k < 8200]) > 4000
    for lang in ("en", "is"):
        ids = [k for k, x in enumerate(langs) if x == lang]
        model = kneser_ney.fit_model(pa.array([texts[k] for k in ids if k in fitted]))
        nll, n = kneser_ney.surprise(model, pa.array([texts[k] for k in ids]))
        assert [scores[k][0] for k in ids] == n.tolist()
        assert [scores[k][1] for k in ids] == pytest.approx(nll.tolist(), rel=1e-4, abs=1e-4)
    assert all(scores[k][1] is None for k in range(8220, 8223))


def test_gapped_insults_are_found():
    clean = [words(k, 30) for k in range(200)]
    texts = [t + (" grumbler" if k % 4 < 2 else "") for k, t in enumerate(clean)]
    model = toxicity.fit_detector(pa.array(texts), np.arange(200) % 4 < 2)
    found = toxicity.tokens(pa.array(["grum-bler", words(999, 1)]))
    scores = toxicity.word_scores(model.weights, found.letters)[found.word]
    assert scores[found.owner == 0].max() > scores[found.owner == 1].max()


def test_texts_without_words_are_scored(spark):
    """Whole slices of empty texts, no labels, and no documents."""
    texts = [None, "", "  ", "\n"] * 300 + [f"you grumbler {words(k, 9)}" if k % 2 else words(k, 9) for k in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(1200 + k, k % 2) for k in range(60)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = toxicity.classify(documents, known).collect()
        assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
        assert not any(r["predicted"] for r in rows[:1200]) and len({r["score"] for r in rows[:1200]}) == 1
    assert toxicity.classify(documents.limit(0), labels).count() == 0


def test_quality_scoring_leaves_only_scores_on_disk(spark, tmp_path, monkeypatch):
    """Counts and the model are deleted, and every document is scored once."""
    monkeypatch.setattr(quality, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(storage, "shared_folder", lambda _, job: f"{tmp_path}/{job}-{uuid.uuid4().hex}")
    rows = spark.createDataFrame([(k, words(k, 60), "en") for k in range(100)], "doc_id long, text string, lang string")
    scores = quality.score_documents(rows, rows.selectExpr("doc_id", "1 AS quality")).collect()
    assert sorted(r["doc_id"] for r in scores) == list(range(100))
    assert {p.name.rsplit("-", 1)[0] for p in tmp_path.iterdir()} == {"document-scores"}
