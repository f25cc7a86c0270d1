"""The longest stretch without a row in each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_US = 10_000_000


def longest_silence(rows: DataFrame, feed: list[str], ts_col: str = "ts", slice_us: int = SLICE_US) -> DataFrame:
    """Per feed: ``n_records, first_ts, last_ts, silence_us, silence_start``.

    A feed's rows are cut into time slices, so a busy feed spreads over tasks.
    Each slice gives its first and last time and its longest gap; only these
    summaries are put in order per feed.  Of equally long gaps the earliest
    counts; rows at one time only give a gap of 0 there.
    """
    timed = rows.select(*feed, F.unix_micros(ts_col).alias("us")).withColumn("slice", F.floor(F.col("us") / slice_us))
    before = F.lag("us").over(Window.partitionBy(*feed, "slice").orderBy("us"))

    def gap(start, end):
        # The larger gap wins, then the earlier start.
        return F.when(start.isNotNull(), F.struct((end - start).alias("gap"), (-start).alias("start")))

    slices = (timed.withColumn("gap", gap(before, F.col("us"))).groupBy(*feed, "slice")
              .agg(F.count(F.lit(1)).alias("n"), F.min("us").alias("first"), F.max("us").alias("last"),
                   F.max("gap").alias("inner")))
    ended = F.lag("last").over(Window.partitionBy(*feed).orderBy("slice"))
    joined = slices.withColumn("longest", F.greatest("inner", gap(ended, F.col("first"))))
    return joined.groupBy(*feed).agg(
        F.sum("n").alias("n_records"), F.timestamp_micros(F.min("first")).alias("first_ts"),
        F.timestamp_micros(F.max("last")).alias("last_ts"),
        F.coalesce(F.max("longest")["gap"], F.lit(0)).alias("silence_us"),
        F.timestamp_micros(F.coalesce(-F.max("longest")["start"], F.min("first"))).alias("silence_start"))
