"""From raw documents to token files: the whole preparation of a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
go on; the last returns a row for each record written.  Between stages the
documents are written as Parquet, so a stage never repeats an earlier one's
work when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries.llm import decontaminate, jobs, mixing, quality, simhash
from stationseries.llm.text import held_out
from stationseries.session import new_work_dir


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the factorisation machine rejects."""
    return quality.without_poor(docs, jobs.table(spark, tables_dir, "labels"), ~held_out(F.col("doc_id"), 3, 1))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontaminate.without_leaks(docs, jobs.table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring text lengths, languages and sources to their weights; a document may repeat."""
    levels = {"domain": jobs.text_class(), "lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(docs, levels, jobs.MIX_TARGETS)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' token ids as record files and read them back."""
    return jobs.write_token_records(spark, docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mix", source_mix),
    ("token_output", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's rows."""
    docs = jobs.table(spark, tables_dir, "documents")
    out_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
