"""Operators with an exact result, against brute-force versions."""

import collections
import os
import time
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationseries.llm import decontaminate, records, rules, simhash, superkmers
from tests.llm.texts import corpus, table, words


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


def slow_fingerprint(text):
    w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [2, 9])
def test_near_duplicates(docs, texts, max_bits):
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs, 3, max_bits).collect()}
    assert got == {i: (f"{prints[i]:016x}", find(i)) for i in texts}
    if max_bits == 2:
        kept = simhash.one_per_group(docs)
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {find(i) for i in texts}


def test_repeated_passages(docs, texts, monkeypatch):
    monkeypatch.setattr(superkmers, "BUCKET_BYTES", 2000)  # many buckets
    first, expected = {}, {}
    for i in sorted(texts):
        w = words(texts[i])
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in superkmers.remove_repeated_passages(docs).collect()}
    assert got == expected and any(n for _, n, _ in expected.values())


def test_rules(docs, texts):
    for r in rules.apply_rules(docs).collect():
        w, text = words(texts[r["doc_id"]]), texts[r["doc_id"]] or ""
        lines = collections.Counter(x for x in text.split("\n") if words(x))
        places = collections.defaultdict(list)
        for k in range(len(w) - 7):
            places[tuple(w[k : k + 8])].append(k)
        repeated = {k + j for ks in places.values() if len(ks) > 1 for k in ks for j in range(8)}
        measured = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), sum(lines.values()) - len(lines), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measured, r["doc_id"]
        assert r["base_failed"] == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r["base_failed"] and r["kept"])


def test_rules_can_be_filtered(spark):
    # Made-up text of 20,000 words, half of them repeated.
    text = " ".join(f"the w{i % 15000}x" for i in range(10000)) + " and " + " ".join(f"the w{i}x" for i in range(5000))
    judged = rules.apply_rules(spark.createDataFrame([(1, text, "en"), (2, "the end", "en")], "doc_id long, text string, lang string"))

    def seconds(df):
        start = time.monotonic()
        df.collect()
        return time.monotonic() - start

    whole = min(seconds(judged) for _ in range(2))
    assert seconds(judged.where("not kept")) < 3 * whole + 3


def test_languages_without_stop_words_are_kept(spark):
    # Made-up ordinary sentences.
    russian = "Вчера вечером соседи долго обсуждали погоду, урожай и цены на рынке, а потом пили чай с вареньем и слушали старое радио на кухне."
    polish = "Wczoraj wieczorem sąsiedzi długo rozmawiali o pogodzie, zbiorach i cenach na targu, potem pili herbatę z konfiturą i słuchali starego radia w kuchni."
    docs = spark.createDataFrame([(1, russian, "ru"), (2, polish, "pl"), (3, polish, "en"), (4, polish, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["kept"] for r in rules.apply_rules(docs).collect()} == {1: True, 2: True, 3: False, 4: True}


def test_token_records_round_trip(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out, tokenizer = f"file://{tmp_path}", Tokenizer.from_file(path)
    records.write_records(docs, path, out, end_id=2)
    index = records.record_index(spark, out)
    got = {r["doc_id"]: r for r in records.read_records(out, index).collect()}
    start = 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        start += len(ids)
    some = records.read_records(out, index.where("doc_id % 5 = 0"))
    assert some.count() == sum(i % 5 == 0 for i in texts)
    record = records.framed(b"abcd")
    assert records.unframed(record) == b"abcd" and records.unframed(record[:-1]) is None and records.unframed(record[:13] + b"x" + record[14:]) is None
    assert zlib.crc32(b"") == 0 and index.select(F.sum("n_tokens")).first()[0] == start


def test_leaked_items(spark, texts):
    item = {0: "Ka lomi ter ansho vel, driku pune. Mi teran shovel?", 1: " ".join(f"w{i}" for i in range(200)) + ". Loka ne.", 2: "", 3: None, 4: "velpu"}
    held = {500: f"{texts[1003]} {item[0].upper()} {texts[3]}", 501: f"{texts[1010]}\n{item[1]}", 502: "Ka lomi ter ansho vel, driku pune.", 503: "x velpu y"}
    items = spark.createDataFrame(list(item.items()), "item_id long, text string")
    docs = table(spark, texts | held)
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_items(docs, items).collect()}
    has_short = {(i, 4) for i, t in (texts | held).items() if b"velpu" in decontaminate.folded_words((t or "").encode())}
    assert found == {(500, 0), (501, 1)} | has_short
    left = {r["doc_id"] for r in decontaminate.without_leaks(docs, items).collect()}
    assert left == set(texts | held) - {i for i, _ in found}
    assert decontaminate.leaked_items(docs, items.limit(0)).count() == 0


def test_items_with_short_answers(spark):
    # Made-up items and documents.
    question = "Ka lomi ter ansho vel driku pune mi teran shovel loka ne anter vosh miru"
    items = spark.createDataFrame([(1, f"{question}. Drivel punka."), (2, f"Lo {question[::-1]}. Vel ter mi ansho lo ka.")], "item_id long, text string")
    texts = {
        1: f"x {question}. Drivel punka.&&& onti***",
        2: f"x {question}xx. Drivel punka. And on",
        3: f"x {question}\u2014\u201cDrivel punka\u201d",
        4: f"x {question}. Another end",
        5: f"Lo {question[::-1]}xx. Vel ter mi ansho lo ka.$$$ on",
        6: f"Drivel punka. {question}. Another end",
    }
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_items(table(spark, texts), items).collect()} == {(1, 1), (2, 1), (3, 1), (5, 2)}


def test_items_followed_by_symbols(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held = {(786, 6), (1281, 37), (8811, 115), (9757, 115), (7140, 169)}
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.col("doc_id").isin([d for d, _ in held]))
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).collect()} >= held


def test_scores_do_not_depend_on_the_number_of_passes(spark, texts, docs, monkeypatch):
    items = docs.where("doc_id < 30").select(F.col("doc_id").alias("item_id"), "text")
    scores = lambda: {(r["doc_id"], r["item_id"]): pytest.approx(r["score"]) for r in decontaminate.leaked_items(docs, items).collect()}
    whole = scores()
    monkeypatch.setattr(decontaminate, "ITEMS_A_PASS", 8)
    assert whole and {k: v.expected for k, v in scores().items()} == whole


def test_wand_finds_every_entry_above_the_threshold(texts):
    index = decontaminate.Index([(i, t.encode()) for i, t in texts.items() if t and len(t) < 900], threshold=0.05)
    for text in list(texts.values())[:40]:
        terms = sorted({index.vocabulary[w] for w in decontaminate.folded_words((text or "").encode()) if w in index.vocabulary})
        scores = collections.defaultdict(float)
        for t in terms:
            for entry, weight in index.postings(t):
                scores[entry] += weight
        for least in (0.05, 0.2, 0.6):
            wanted = {e: s for e, s in scores.items() if s >= least + 1e-9}
            found = dict(index.above(terms, least))
            assert all(found[e] == pytest.approx(s) for e, s in wanted.items())
            passages, blocks = index.promising(3 * len(index.vocabulary) + np.array(terms, int), least)
            assert set(passages.tolist()) <= {3} and set(blocks.tolist()) >= {e // decontaminate.BLOCK for e in wanted}
            within = dict(index.above(terms, least, blocks))
            assert set(wanted) <= set(within) and all(within[e] == pytest.approx(scores[e]) for e in within)


def test_large_benchmarks_fit_in_little_memory():
    # Made-up items of 100 words, one text that holds two of them, and much that is none.
    rng = np.random.default_rng(9)
    word = lambda n: [b"w%d" % i for i in (rng.zipf(1.3, n) % 60000).tolist()]
    items = [(i, b" ".join(word(90)) + b". " + b" ".join(word(10))) for i in range(20000)]
    texts = [word(2000) for _ in range(100)] + [[*word(50), *decontaminate.folded_words(items[7][1]), *word(70), *decontaminate.folded_words(items[19999][1])]]
    tracemalloc.start()
    index = decontaminate.Index(items)
    found = {(d, index.items[i][0]) for d, i, *_ in decontaminate._search(index, texts, 0.6, 0.8)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {(100, 7), (100, 19999)} and peak < 800e6


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == superkmers.remove_repeated_passages(none).count() == rules.apply_rules(none).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"v{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in superkmers.remove_repeated_passages(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert {r["component_id"] for r in simhash.near_duplicates(docs).collect()} == {1}
    assert sorted(r["doc_id"] or 0 for r in simhash.one_per_group(docs).collect()) == [0, 1, 1]


def test_phrases_hash_alike_in_any_text():
    at = lambda data, k: superkmers._Lines(data).hashes(3)[k]
    assert at(b"a bc d e", 0) == at(b"x yy\nzz a bc d", 3) == at(b"q " * 5000 + b"a bc d", 5000) != at(b"a b cd", 0)
