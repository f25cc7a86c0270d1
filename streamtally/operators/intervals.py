"""Union of overlapping ranges over a whole table, without one task seeing all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import shared_dir


def merged_ranges(ranges: DataFrame, lo: str = "lo", hi: str = "hi", parts: int | None = None) -> DataFrame:
    """The fewest ranges that cover the given inclusive ones: ``lo, hi,
    n_requests, saved_reads``.  Ranges that touch belong together; those with
    ``hi < lo`` are empty and ignored.

    The ranges are sorted into partitions by their start.  A running maximum of
    ends, carried from partition to partition by one summary row each, tells
    where a merged range starts.  Lengths are decimals and no bound is added
    to, so bounds may lie at either 64-bit limit.
    """
    def exact(col: str):
        return F.col(col).cast("decimal(20,0)")

    starts = (ranges.select(F.col(lo).alias("lo"), F.col(hi).alias("hi")).where("hi >= lo")
              .groupBy("lo").agg(F.max("hi").alias("hi"), F.count(F.lit(1)).alias("n"),
                                 F.sum(exact("hi") - exact("lo") + 1).alias("length")))
    by_start = starts.repartitionByRange(parts, "lo") if parts else starts.repartitionByRange("lo")
    # Written once, so that every later step sees the same partition numbers.
    shared_dir(ranges.sparkSession)
    placed = by_start.withColumn("part", F.spark_partition_id()).checkpoint()
    reached = placed.withColumn("reach", F.col("hi")).transform(_running_max, "reach", -1)
    opens = F.col("reach").isNull() | (exact("lo") > exact("reach") + 1)
    merged = reached.withColumn("start", F.when(opens, F.col("lo"))).transform(_running_max, "start", 0)
    return (merged.groupBy(F.col("start").alias("lo"))
            .agg(F.max("hi").alias("hi"), F.sum("n").alias("n_requests"), F.sum("length").alias("length"))
            .select("lo", "hi", "n_requests",
                    (F.col("length") - (exact("hi") - exact("lo") + 1)).cast("decimal(38,0)").alias("saved_reads")))


def _running_max(rows: DataFrame, column: str, last: int) -> DataFrame:
    """``column`` as its maximum from the first row, over all partitions in the
    order of ``part`` and ``lo``, to the current row (``last`` 0) or the one
    before (-1).  The partitions' maxima, one row each, are compared in pairs."""
    tops = rows.groupBy("part").agg(F.max(column).alias("top"))
    earlier = F.broadcast(tops.select(F.col("part").alias("earlier"), "top"))
    carried = (tops.select("part").join(earlier, F.col("earlier") < F.col("part"), "left")
               .groupBy("part").agg(F.max("top").alias("carried")))
    here = F.max(column).over(Window.partitionBy("part").orderBy("lo").rowsBetween(Window.unboundedPreceding, last))
    return (rows.withColumn(column, here).join(F.broadcast(carried), "part")
            .withColumn(column, F.greatest("carried", column)).drop("carried"))
