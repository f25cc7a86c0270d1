"""Sessions: stretches of a key's rows without a silence of ``gap_ms`` or more.

Rows of a key that share a time slot as long as the gap are never that far
apart, so a slot always lies within one session.  ``slots`` reduces the rows to
one summary per key and slot with a plain aggregate that merges in any order;
``joined`` puts neighbouring slots together.  A key has at most one slot per gap
of time, however many rows it holds, so a hot key is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = "key bigint, slot bigint, first_us bigint, last_us bigint, n_values bigint, total bigint"


def slots(pairs: DataFrame, gap_ms: int) -> DataFrame:
    """The columns of ``SLOTS`` from ``key, value, arrival_ts``; null values take no part."""
    us = F.unix_micros("arrival_ts")
    rows = pairs.where("value is not null").select("key", "value", us.alias("us"),
                                                   F.floor(us / (gap_ms * 1000)).alias("slot"))
    return rows.groupBy("key", "slot").agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"),
                                           F.count("value").alias("n_values"), F.sum("value").alias("total"))


def joined(parts: DataFrame, gap_ms: int) -> DataFrame:
    """``key, session_start, session_end, n_values, total`` from the slots of any
    number of inputs.  A gap of exactly ``gap_ms`` splits."""
    merged = parts.groupBy("key", "slot").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
                                              F.sum("n_values").alias("n_values"), F.sum("total").alias("total"))
    in_time = Window.partitionBy("key").orderBy("slot")
    silent = F.col("first_us") - F.lag("last_us").over(in_time) >= gap_ms * 1000
    numbered = (merged.withColumn("starts", silent.cast("int"))
                .withColumn("session", F.coalesce(F.sum("starts").over(in_time), F.lit(0))))
    return numbered.groupBy("key", "session").agg(
        F.timestamp_micros(F.min("first_us")).alias("session_start"),
        F.timestamp_micros(F.max("last_us")).alias("session_end"),
        F.sum("n_values").alias("n_values"), F.sum("total").alias("total")).drop("session")
