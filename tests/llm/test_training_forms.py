"""Infilling, resampling and the n-gram model, against brute-force versions."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationseries.llm import infill, jobs, ngram_model, resampling
from stationseries.llm.text import held_out
from tests.llm.texts import corpus, table, words

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    # Made-up texts with characters of two to four bytes, marks, and white space at the ends.
    odd = ["été \U0001f600 x中文 end \n", "has <M> inside it", "中", " lead and trail\t", "café " * 300, "one two three <P four"]
    return corpus() | {2000 + i + 10 * n: t for i, t in enumerate(odd) for n in range(8)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


def slow_infill(doc_id, text, unit, percent=50):
    text = text or ""
    parts = UNIT.findall(text) if unit == "word" else list(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(parts) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(parts), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, percent", [("word", 50), ("word", 100), ("character", 100)])
def test_infilled_texts_and_their_restoration(docs, texts, unit, percent):
    made = infill.fill_in_middle(docs, percent, unit=unit).withColumn("back", infill.restored(F.col("text"), F.col("form"))).collect()
    got = {r["doc_id"]: (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) for r in made}
    assert got == {i: slow_infill(i, t, unit, percent) for i, t in texts.items()}
    assert {r["doc_id"]: r["back"] for r in made} == {i: t or "" for i, t in texts.items()}
    assert percent < 100 or {r["form"] for r in made} == {"plain", "psm", "spm"}


def test_places_in_bytes_and_characters():
    text = "aéb中c\U0001f600d" * 5 + "plain"
    wide = infill.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    in_bytes = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert wide.to_bytes(np.arange(len(text) + 1)).tolist() == in_bytes.tolist()
    assert wide.to_characters(in_bytes).tolist() == list(range(len(text) + 1))
    assert len(wide.at) == 15


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, docs, texts, longest):
    target = {i: t for i, t in texts.items() if i % 5 == 0}

    def features(text):
        w = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
        return len(w), [" ".join(w[k : k + n]) for n in range(1, longest + 1) for k in range(len(w) - n + 1)]

    bucket = lambda feature: zlib.crc32(feature.encode()) % 500
    source, wanted = (collections.Counter(bucket(f) for t in ts.values() for f in features(t)[1]) for ts in (texts, target))
    s_all, t_all = source.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 500) / ((source[b] + 1) * (t_all + 500))))
    expected = {}
    for i, t in texts.items():
        n_words, found = features(t)
        weight = sum(gain(bucket(f)) for f in found) // max(1, len(found))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, e in expected.items() if e[0] >= 20), key=lambda i: (-expected[i][3], i))
    for rank, i in enumerate(able[: len(able) * 30 // 100], 1):
        expected[i][4] = rank
    found = resampling.resample(docs, table(spark, target), 30, longest, 500).collect()
    assert {r["doc_id"]: list(r)[1:] for r in found} == expected and len(found) == len(texts)


def test_text_probabilities(docs, texts, monkeypatch):
    learned = [i for i in texts if zlib.crc32(str(i).encode()) % 10]
    tokens = {i: [*words(lower(t)), None] for i, t in texts.items()}
    counts = collections.Counter(w for i in learned for w in tokens[i])
    n, v = counts.total(), len(counts)
    expected = {i: (len(w), sum(counts[x] > 0 for x in w), n, sum(math.log10((counts[x] + 0.1) / (n + 0.1 * (v + 1))) for x in w)) for i, w in tokens.items()}
    for table_words in (1 << 18, 40, 0):  # All, some or no words' counts are sent to the workers.
        monkeypatch.setattr(ngram_model, "TABLE_WORDS", table_words)
        got = {r["doc_id"]: r for r in ngram_model.score_texts(docs, ~held_out(F.col("doc_id"), 10, 0)).collect()}
        assert {i: tuple(r)[1:5] for i, r in got.items()} == {i: (*e[:3], pytest.approx(e[3])) for i, e in expected.items()}
        assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in got.values())


def test_unseen_texts_are_likelier_than_by_single_words(spark):
    scored = jobs.document_probabilities(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    gain = scored.where("held_out").agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.2


def test_pairs_of_words_are_told_apart(spark, monkeypatch):
    # Made-up texts; "north" and "south" end alike, and each follows one word only.
    texts = {i: "red north odd south " * 50 for i in range(20)} | {100: "red north odd south " * 20, 101: "red south odd north " * 20}
    for table_words in (1 << 18, 2, 0):
        monkeypatch.setattr(ngram_model, "TABLE_WORDS", table_words)
        got = {r["doc_id"]: r for r in ngram_model.score_texts(table(spark, texts), F.col("doc_id") < 100).collect()}
        assert got[100]["base_score"] == pytest.approx(got[101]["base_score"])
        assert got[100]["score"] > got[101]["score"] + 5


@pytest.mark.parametrize("table_words", [1 << 18, 40])
def test_word_probabilities_add_up(spark, monkeypatch, table_words):
    # Made-up texts; an unseen word completes the distribution.
    monkeypatch.setattr(ngram_model, "TABLE_WORDS", table_words)
    docs = table(spark, {i: t for i, t in corpus(n=25).items() if t})
    counts = ngram_model.word_counts(docs).checkpoint()
    model = ngram_model.fit(docs, counts)
    parts = {r["part"]: ngram_model.Part.of(*map(bytes, r[1:])) for r in model.parts.collect()}
    known = {bytes(r["word"]): r["n"] for r in counts.collect()}
    codes = model.words.look_up(list(known))[1]
    share = (np.array(list(known.values())) + ngram_model.ADDED) / model.smoothed_tokens
    sums = []
    for before in sorted(known, key=known.get)[-50:]:
        pairs = model.words.look_up([before])[1][0] << np.uint64(32) | codes
        at, gains = ngram_model.parts_of(pairs, model.n_parts), np.zeros(len(pairs))
        for part, held in parts.items():
            gains[at == part] = held.gains(pairs[at == part], model.words.counts, model.smoothed_tokens)
        unseen = ngram_model.ADDED / model.smoothed_tokens
        sums.append(((share * 10**gains).sum() + unseen) / (known[before] / ngram_model.PRIOR + 1))
    assert np.mean(sums) == pytest.approx(1, abs=0.03) and max(sums) < 1.3


def test_count_filter():
    rng = np.random.default_rng(4)
    pairs = np.unique(rng.integers(0, 1 << 63, 60000, np.uint64))
    pairs, others = pairs[::2], pairs[1::2]
    levels = rng.integers(1, 9, len(pairs))
    held = ngram_model.CountFilter.holding(pairs, levels)
    found = held.levels(pairs)
    assert (found >= levels).all() and (found > levels).mean() < 0.02
    assert (held.levels(others) > 0).mean() < 0.02
    assert all((ngram_model.unpacked(ngram_model.packed(x), len(x)) == x).all() for x in (pairs, pairs[:1], pairs[:0]))
    assert not ngram_model.CountFilter.holding(pairs[:0], levels[:0]).levels(others).any()


def test_no_documents_or_nothing_to_learn(spark, docs, texts):
    none = docs.limit(0)
    assert infill.fill_in_middle(none).count() == resampling.resample(none, docs).count() == ngram_model.score_texts(none).count() == 0
    assert resampling.resample(docs, none).count() == len(texts)
    scored = ngram_model.score_texts(docs, "false").collect()
    assert len(scored) == len(texts) and all(math.isfinite(r["score"]) and r["n_known"] == r["base_score"] == 0 for r in scored)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"v{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    for found in (infill.fill_in_middle(docs), resampling.resample(docs, docs, percent=100), ngram_model.score_texts(docs)):
        assert sorted(r["doc_id"] or 0 for r in found.collect()) == [0, 0, 1, 1]
    assert sorted(r["rank"] or 0 for r in resampling.resample(docs, docs, percent=100).collect()) == [0, 1, 2, 3]
