"""Held-out accuracy of the models, the mix's budgets, and licence inheritance."""

import os
import random
import textwrap

import pytest
from pyspark.sql import functions as F

from stationseries.llm import jobs, language, licenses, mixing, quality, toxicity
from tests.llm.texts import corpus, table


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("job, label, least", [(jobs.document_quality, "quality", 0.97), (jobs.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, job, label, least):
    labels = jobs.table(spark, folder("sf0.1"), "labels").where(F.col(label).isNotNull())
    right = job(spark, folder("sf0.1")).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_languages(spark):
    docs = jobs.table(spark, folder("sf0.01"), "documents")
    model = language.fit(docs)
    assert jobs.document_languages(spark, folder("sf0.01")).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97
    texts = {r["lang"]: " ".join(r["text"].split()[:60]) for r in docs.where("n_chars > 900").groupBy("lang").agg(F.min_by("text", "doc_id").alias("text")).collect()}
    mixed = spark.createDataFrame([(1, f"{texts['de']} {texts['es']}"), (2, None), (3, "12 + 3!"), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify_languages(mixed, model).collect()}
    assert [s["lang"] for s in found[1]["spans"]] == ["de", "es"] and abs(found[1]["spans"][0]["to"] - 60) <= 2
    assert all((found[i]["lang"], found[i]["score"], found[i]["spans"]) == ("und", 0.0, []) for i in (2, 3, 4))


def test_every_language_is_learned(spark):
    # Made-up languages, each with syllables of its own; the last ones are rarer.
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    syllables = {f"l{n:03}": ["".join(rng.choices(letters, k=3)) for _ in range(12)] for n in range(150)}
    say = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(60))
    rows = [(lang, say(lang)) for n, lang in enumerate(syllables) for _ in range(3 if n < 100 else 2)] + [("ru", "привет как дела сегодня хорошо " * 9)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    found = language.identify_languages(docs, language.fit(docs)).withColumnRenamed("lang", "found").join(docs, "doc_id")
    assert found.where("found = lang").count() == len(rows)


def test_models_without_labels(spark):
    docs = table(spark, corpus(n=5))
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for scored in (quality.score_quality(docs, labels), toxicity.score_toxicity(docs, labels)):
        assert {r["score"] for r in scored.collect()} == {0.5}
    assert {r["lang"] for r in language.identify_languages(docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_budgets_go_to_siblings_before_ancestors(spark):
    sizes = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 50), ("b", "w", 50), ("c", "v", 5000)], "d string, s string, tokens long")
    plan = mixing.plan_budgets(sizes, ["d", "s"], {"a": 0.4, "b": 0.3, "c": 0.3, "a/x": 0.5, "a/y": 0.5}, 1000.0, 1)
    got = {(r["d"], r["s"]): round(r["budget"], 6) for r in plan.collect()}
    # b lacks 200 of its 300, which a and c share 4 to 3; within a, y takes what x lacks.
    a = 400 + 200 * 4 / 7
    assert got == {("a", "x"): 10.0, ("a", "y"): round(a - 10, 6), ("b", "z"): 50.0, ("b", "w"): 50.0, ("c", "v"): round(900 - a, 6)}


def test_budget_of_children_without_weight_goes_to_other_parents(spark):
    sizes = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 900)], "d string, s string, tokens long")
    plan = mixing.plan_budgets(sizes, ["d", "s"], {"a": 0.5, "b": 0.5, "a/x": 1.0}, 800.0, 1)
    assert {(r["d"], r["s"]): round(r["budget"], 6) for r in plan.collect()} == {("a", "x"): 10.0, ("a", "y"): 0.0, ("b", "z"): 790.0}


def test_other_and_unknown_languages_enter_the_mix(spark):
    langs = ["en", "de", "fr", "es", "nl", None]
    sizes = spark.createDataFrame([(d, lang or "unknown", 1000) for d in ("long", "short") for lang in langs], "d string, lang string, tokens long")
    got = {(r["d"], r["lang"]): r["budget"] for r in mixing.plan_budgets(sizes, ["d", "lang"], jobs.MIX_TARGETS, 2000.0, 4).collect()}
    assert all(got[d, "nl"] == pytest.approx(25) == got[d, "unknown"] and got[d, "en"] == pytest.approx(522.5) for d in ("long", "short"))


def test_mix_keeps_to_budgets_and_repeats(spark):
    texts = {i: "w " * (1 + i % 5) for i in range(3000)} | {9000: None}
    docs = table(spark, texts)
    mixed = mixing.mix(docs, {"source": F.col("source")}, {"s0": 0.8, "s1": 0.1, "s2": 0.1}, max_epochs=2)
    got = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(mixing.n_words(F.col("text")) * F.col("copies")).alias("n")).collect()}
    size = {f"s{k}": sum(1 + i % 5 for i in range(3000) if i % 3 == k) for k in range(3)}
    rest = (sum(size.values()) - 2 * size["s0"]) / 2
    assert got["s0"] == 2 * size["s0"] and all(0 <= rest - got[s] < 5 for s in ("s1", "s2"))
    again = mixing.mix(docs.repartition(7), {"source": F.col("source")}, {"s0": 0.8, "s1": 0.1, "s2": 0.1}, max_epochs=2)
    assert mixed.columns == docs.columns and sorted(mixed.collect()) == sorted(again.collect())
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_licenses(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = {
        1: ("LICENSE", f"{mit}\nmore"), 2: ("a/LICENSE.txt", apache), 3: ("a/b/c.py", "code"), 4: ("d/e.py", "code"),
        5: ("a/f.py", f"text\n{mit}\ntext"), 6: (None, "code"), 7: ("a/g.py", None), 8: ("x.py", "a driving license is a card"),
    }
    df = spark.createDataFrame([(i, *f) for i, f in files.items()], "doc_id long, path string, text string")
    got = {r["doc_id"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(df).collect()}
    assert got == {
        1: ("MIT", None), 2: ("Apache-2.0", None), 3: ("Apache-2.0", "a"), 4: ("MIT", ""),
        5: ("MIT", None), 6: (None, None), 7: ("Apache-2.0", "a"), 8: ("MIT", ""),
    }


def test_wrapped_licenses(spark):
    # Made-up files around the real licence texts.
    full = {name: texts[-1] for name, texts in licenses.TEMPLATES.items()}
    comment = lambda text, mark: "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))
    header = textwrap.fill(licenses.NOTICES["GPL-3.0"][-1], 70)
    files = {
        1: ("m/LICENSE", full["MIT"].replace("<year> <copyright holders>", "2021 Ada Example"), "MIT"),
        2: ("m/a.c", "int a;", "MIT"),
        3: ("b/LICENSE", f"Copyright (c) 2020, Example Org\n\n{full['BSD-2-Clause']}", "BSD-2-Clause"),
        4: ("c/COPYING", full["GPL-3.0"], "GPL-3.0"),
        5: ("d/a.c", f"/*\n{comment(full['BSD-3-Clause'], ' *')}\n */\nint a;\n\nint b;", "BSD-3-Clause"),
        6: ("d/b.c", f"/*\n{comment(full['BSD-2-Clause'], ' *')}\n */\n\nint b;", "BSD-2-Clause"),
        7: ("d/c.py", f"{comment('Reads a table. Copyright 2020 Example.', '#')}\n{comment(header, '#')}\nimport os", "GPL-3.0"),
        8: ("d/d.rs", "// SPDX-License-Identifier: MIT\nfn a() {}", "MIT"),
        9: ("d/e.rs", "// SPDX-License-Identifier: ISC\nfn a() {}", None),
        10: ("d/f.js", f"{comment(full['MIT'].split(chr(10), 4)[-1], '//')}\nlet a", "MIT"),
    }
    df = spark.createDataFrame([(i, path, text) for i, (path, text, _) in files.items()], "doc_id long, path string, text string")
    assert {r["doc_id"]: r["license"] for r in licenses.scan_licenses(df).collect()} == {i: name for i, (_, _, name) in files.items()}
