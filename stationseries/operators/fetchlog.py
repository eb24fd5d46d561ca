"""Reports over the fetch log (the landed responses and their metadata)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationseries.functions.time import hours_between, interval_bound, request_day, utc_day


def status_summary(responses: DataFrame) -> DataFrame:
    return responses.groupBy(utc_day("fetched_at").alias("fetch_day"), "status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("doc_seq").alias("n_documents")
    )


def with_delay(documents: DataFrame) -> DataFrame:
    """Adds ``delay_hours``: fetch time minus the end of the requested interval."""
    return documents.withColumn("delay_hours", hours_between("fetched_at", interval_bound("request_datetime", 1)))


def fetch_delay_stats(documents: DataFrame) -> DataFrame:
    return with_delay(documents).groupBy(request_day("request_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.min("delay_hours").alias("min_delay_hours"),
        F.avg("delay_hours").alias("avg_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def late_documents(documents: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    late = with_delay(documents).where(F.col("delay_hours") > max_delay_hours)
    return late.select("doc_seq", "knmi_id", "request_datetime", "fetched_at", "delay_hours")


def refetched_station_days(documents: DataFrame) -> DataFrame:
    groups = documents.groupBy("knmi_id", "request_datetime").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(F.col("status") < 300).alias("n_ok"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return groups.where(F.col("n_documents") >= 2)


def replayed_documents(responses: DataFrame) -> DataFrame:
    """doc_seq values held by several rows, and whether all copies are equal.

    Copies are found by counting ``doc_seq`` alone (combined map-side);
    only the rows of repeated documents are then compared whole.
    """
    repeated = responses.groupBy("doc_seq").agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)
    copies = responses.join(repeated.select("doc_seq"), "doc_seq", "left_semi")
    row = F.struct(*[F.col(c) for c in responses.columns])
    per = copies.groupBy("doc_seq").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return per.join(repeated, "doc_seq").select(
        "doc_seq", "n_copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def approx_distinct_stations(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct requested station texts per fetch day."""
    return responses.groupBy(utc_day("fetched_at").alias("fetch_day")).agg(
        F.approx_count_distinct("knmi_id", rsd).cast("double").alias("estimated_stations")
    )


def top_stations(documents: DataFrame, k: int = 10) -> DataFrame:
    """Stations with the most distinct documents.

    Counts are exact: the grouping combines map-side, and only ``k`` rows
    reach the final ordered take, so exact counting costs no more here than
    a sketch would.
    """
    counts = documents.groupBy("knmi_id").agg(F.count(F.lit(1)).cast("double").alias("estimated_documents"))
    top = counts.orderBy(F.col("estimated_documents").desc(), F.col("knmi_id").asc()).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("estimated_documents").desc(), F.col("knmi_id").asc()))
        .cast("int")
        .alias("rank_no"),
        "knmi_id",
        "estimated_documents",
    )
