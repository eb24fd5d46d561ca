"""Each operator of this package applied to the tables of a folder.

Every function takes ``(spark, tables_dir)`` and returns one DataFrame.  The
models learn from part of the labelled documents; ``held_out`` marks the
others, on which their accuracy can be measured.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries.llm import decontaminate, infill, language, mixing, ngram_model, quality, records, resampling, rules, simhash, superkmers, toxicity
from stationseries.llm.text import held_out
from stationseries.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

#: Part of each half of the mix that the languages named below share; the others, and texts of unknown language, share the rest by size.
NAMED_LANGUAGES = 0.95
#: The mix: half of the tokens from long texts, and shares of languages in each half.
MIX_TARGETS = {
    "long": 0.5,
    "short": 0.5,
    **{f"{size}/{lang}": NAMED_LANGUAGES * share for size in ("long", "short") for lang, share in (("en", 0.55), ("de", 0.18), ("fr", 0.17), ("es", 0.10))},
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sql_text(name: str) -> str:
    """Reference SQL (DuckDB dialect) over views named after the tables."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by two differing bits or fewer."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def _judged(docs: DataFrame, scores: DataFrame, out: Column) -> DataFrame:
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs, out = table(spark, tables_dir, "documents"), held_out(F.col("doc_id"), 3, 1)
    return _judged(docs, quality.score_quality(docs, table(spark, tables_dir, "labels"), ~out), out)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text and the verdict of the threshold table."""
    return rules.apply_rules(table(spark, tables_dir, "documents"))


def text_class() -> Column:
    """The tree's top level: the tables know no domain, so long and short texts are told apart."""
    return F.when(F.length("text") >= 4000, "long").otherwise("short")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of a mix by text length, language and source, with how often each enters it."""
    docs = table(spark, tables_dir, "documents")
    levels = {"domain": text_class(), "lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(docs, levels, MIX_TARGETS)
    return mixed.select("doc_id", text_class().alias("domain"), "lang", "source", mixing.n_words(F.col("text")).alias("n_words"), "copies")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stays when passages of earlier documents are taken out."""
    kept = superkmers.remove_repeated_passages(table(spark, tables_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents repeat."""
    return decontaminate.leaked_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs, out = table(spark, tables_dir, "documents"), held_out(F.col("doc_id"), 5, 0)
    return _judged(docs, toxicity.score_toxicity(docs, table(spark, tables_dir, "labels"), ~out), out)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def write_token_records(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as record files to a new shared folder and read them all back."""
    out_dir = new_work_dir(spark, "token-records")
    records.write_records(docs, tokenizer_path(), out_dir, END_ID)
    return records.read_records(out_dir, records.record_index(spark, out_dir))


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, from the record files written."""
    read = write_token_records(spark, table(spark, tables_dir, "documents"))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents."""
    docs, out = table(spark, tables_dir, "documents"), held_out(F.col("doc_id"), 4, 2)
    found = language.identify_languages(docs, language.fit(docs, ~out))
    return found.select("doc_id", out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", F.size("spans").alias("n_spans"))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark's texts, with every document's weight."""
    drawn = resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    docs, out = table(spark, tables_dir, "documents"), held_out(F.col("doc_id"), 10, 0)
    scored = ngram_model.score_texts(docs, ~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents rearranged for filling in the middle, each checked by restoring it."""
    made = infill.fill_in_middle(table(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("text")).alias("output_sha256"),
        digest(infill.restored(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )
