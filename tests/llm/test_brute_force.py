"""Parts of the text models against plain versions that try everything."""

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationseries.llm import language, quality, simhash, toxicity, training
from tests.llm.texts import corpus, table


def test_factorisation_machine_sums_every_pair():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3, quality.WORDS + 2)).astype(np.float32)
    x[:, 12 : quality.WORDS] = 0
    machine = quality.FactorisationMachine(x, np.zeros(0))
    machine.weight, machine.factors = rng.normal(size=x.shape[1]), rng.normal(size=(x.shape[1], quality.RANK))
    used = np.flatnonzero(x.any(axis=0))
    for row, got in zip(x, machine._raw(x, x * x, x @ machine.factors)):
        pairs = sum(row[i] * row[j] * (machine.factors[i] @ machine.factors[j]) for i, j in combinations(used, 2))
        assert got == pytest.approx(row @ machine.weight + pairs, rel=1e-4)


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(2)
    sizes = np.array([4, 0, 6, 1])
    own = rng.normal(size=(sizes.sum(), 3)).astype(np.float32)
    got, begin = language.viterbi(own, sizes, switch=0.8), 0
    for size in sizes:
        part = own[begin : begin + size]
        worth = lambda labels: sum(part[t, k] for t, k in enumerate(labels)) - 0.8 * sum(a != b for a, b in zip(labels, labels[1:]))
        assert tuple(got[begin : begin + size]) == max(product(range(3), repeat=int(size)), key=worth)
        begin += size


def test_ngrams_are_characters():
    size = toxicity.GRAM
    texts = ["", "a", "Ünïcode wörds, Ünïcode wörds", "привет мир, как дела", "plain words, Plain words", "x" * 70000 + "é" + "y" * 70000]
    hashed = {}
    for text in texts:
        whole = f" {text} ".ljust(size)
        lower = "".join(c.lower() if c < "\x80" else c for c in whole)
        plain = [lower[i : i + size] for i in range(len(lower) - size + 1)] if text else []
        got = np.concatenate([np.zeros(0, int), *toxicity.hashes(text.encode())]).tolist()
        assert len(got) == len(plain)
        assert all(hashed.setdefault(gram, code) == code for gram, code in zip(plain, got))
        assert toxicity.grams(text.encode()).tolist() == sorted(set(got))
    assert len(set(hashed.values())) > 0.99 * len(hashed)


def test_log_ratios(spark):
    rng = np.random.default_rng(6)
    rows = [(sorted(set(rng.integers(0, 40, 12).tolist()) | ({50} if i % 3 else {60})), float(i % 3 == 0)) for i in range(40)] + [([], 1.0)]
    toxic, other = (Counter(g for grams, label in rows if label == want for g in grams) for want in (1.0, 0.0))
    n_toxic = sum(label for _, label in rows)
    ratio = {g: math.log((toxic[g] + 1) / (n_toxic + 2)) - math.log((other[g] + 1) / (len(rows) - n_toxic + 2)) for g in toxic | other}
    want = {g: r for g, r in ratio.items() if toxic[g] + other[g] >= toxicity.MIN_DOCS and abs(r) >= toxicity.MIN_RATIO}
    got = {r["gram"]: r["ratio"] for r in toxicity.log_ratios(spark.createDataFrame(rows, "grams array<int>, label double")).collect()}
    assert got == pytest.approx(want) and {50, 60} <= set(got)


def test_sample_has_one_row_per_document(spark):
    docs = table(spark, corpus(n=9)).select("doc_id", "text")
    again = docs.unionByName(docs).unionByName(docs.where("doc_id = 3").withColumn("text", F.lit(None).cast("string")))
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    pick = lambda rows: sorted(training.labelled_sample(rows, labels, "toxic", "doc_id <> 5", 1000).collect(), key=lambda r: r["doc_id"])
    assert pick(again) == pick(docs) and len(pick(docs)) == docs.count() - 1


def test_links_among_fingerprints_with_equal_bit_counts(spark):
    # Two bits set in each of the first two parts: all in one signature, far more than a tile holds.
    two = [1 << a | 1 << b for a, b in combinations(range(16), 2)]
    values = np.array([x | y << 16 for x in two for y in two[:12]] + [0, 1, -1, -2], np.int64)
    near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= 2
    want = {frozenset((int(values[i]), int(values[j]))) for i, j in np.argwhere(np.triu(near, 1))}
    rows = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    got = [frozenset(r) for r in simhash.linked_fingerprints(rows, 2, tile=32).collect()]
    assert set(got) == want
