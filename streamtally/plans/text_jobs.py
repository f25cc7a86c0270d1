"""Jobs over the text record table: tokenizing and word counts.

Each job takes the session and the folder holding the tables and returns a
DataFrame; jobs that write a sink write it under the shared folder and return
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import distinctive, sketches, wordcount
from streamtally.session import job_dir
from streamtally.sources.tables import read_table


def _text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every record with its 0-based position."""
    lines = _text_lines(spark, tables_dir)
    return wordcount.tokenize(lines, keep=("line_id",)).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, count, line`` over all records, without writing anything."""
    lines = _text_lines(spark, tables_dir)
    return wordcount.render_counts(wordcount.count_words(lines))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch word count that writes one '(word,count)' text line per word.

    The counts are written once as Parquet, which cuts the lineage; the text
    folder is written from that table, and the table is returned.
    """
    out = job_dir(spark, "word_count")
    word_counts(spark, tables_dir).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    counts.select("line").write.text(f"{out}/text")
    return counts


def window_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count per word and 5-second tumbling window of arrival time."""
    lines = _text_lines(spark, tables_dir)
    return wordcount.window_word_counts(lines).select("window_start", "word", "count")


def word_count_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count per producer and word."""
    lines = _text_lines(spark, tables_dir)
    return wordcount.count_words(lines, by=("producer",))


def producer_words_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per producer, the words it uses most beyond their usual share."""
    return distinctive.distinctive_words(word_count_by_producer(spark, tables_dir), "producer", k)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, 1% standard error)."""
    lines = _text_lines(spark, tables_dir)
    return sketches.approx_distinct(wordcount.words(lines), "word", "distinct_words")


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all tokens, with their counts."""
    lines = _text_lines(spark, tables_dir)
    return sketches.heavy_hitters(wordcount.words(lines), "word", share=0.001)
