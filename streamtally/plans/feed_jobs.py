"""Jobs over all feeds: the producers, source tasks and splits of the streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.silence import longest_silence
from streamtally.sources.tables import read_table

FEEDS = {"text_lines": ("producer", "arrival_ts"), "int_records": ("source_task", "emit_ts"),
         "person_events": ("split_id", "ingest_ts")}


def feed_silence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed's longest silence, to notice outages."""
    feeds = [read_table(spark, tables_dir, name).select(
        F.lit(name).alias("stream"), F.col(source).cast("string").alias("source"), F.col(ts).alias("ts"))
        for name, (source, ts) in FEEDS.items()]
    return longest_silence(reduce(DataFrame.unionByName, feeds), ["stream", "source"])
