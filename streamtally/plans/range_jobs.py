"""Jobs over the range request table: the parallel range source and its sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.timecols import window_start
from streamtally.operators.intervals import merged_ranges
from streamtally.session import job_dir
from streamtally.sources.ranges import range_values
from streamtally.sources.tables import read_table

WINDOW_MS = 5000


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "range_requests")


def range_print_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit every value of every request once and print them as text lines."""
    out = job_dir(spark, "range_print")
    range_values(_requests(spark, tables_dir)).write.parquet(f"{out}/values")
    values = spark.read.parquet(f"{out}/values")
    values.select(F.col("value").cast("string")).write.text(f"{out}/text")
    return values


def range_source_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the number and exact sum of the values the source emitted."""
    requests = _requests(spark, tables_dir)
    sums = (range_values(requests)
            .groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.sum(F.col("value").cast("decimal(38,0)")).alias("total")))
    zero = F.lit(0).cast("decimal(38,0)")
    return (requests.select("request_id").join(sums, "request_id", "left")
            .select("request_id", F.coalesce("n_values", F.lit(0).cast("long")).alias("n_values"),
                    F.coalesce("total", zero).cast("decimal(38,0)").alias("total")))


def range_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of emitted values per 5-second window of their ingestion time.

    Ingestion time is the time the job reads the values: one stamp per run,
    as a bounded source read in one go gets.
    """
    values = range_values(_requests(spark, tables_dir)).withColumn("ingest_time", F.current_timestamp())
    return (values.select(window_start("ingest_time", WINDOW_MS).alias("window_start"), "value")
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.sum(F.col("value").cast("decimal(38,0)")).alias("total")))


def merged_range_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest ranges that serve all requests, and how many reads merging saves."""
    return merged_ranges(_requests(spark, tables_dir))
