"""Exact medians per group without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16


def medians(counts: DataFrame, group: str, value: str, n: str) -> DataFrame:
    """``group, median``: the 64-bit value at rank ceil(n / 2) of each group,
    from a table of values with how often each occurs.

    The value is found digit by digit from the top.  Each step counts the rows
    per next digit among those that share the digits found so far, so a task
    orders at most 65,536 counts of a group.  ``counts`` is read four times;
    give a stored table.
    """
    found = counts.groupBy(group).agg(F.ceil(F.sum(n) / 2).alias("rank"))
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        rows = counts.join(found, group)
        if "median" in found.columns:
            rows = rows.where(F.shiftright(value, shift + DIGIT_BITS) == F.col("median"))
        digits = rows.groupBy(group, "rank", F.shiftright(value, shift).alias("digits")).agg(F.sum(n).alias("here"))
        upto = F.sum("here").over(Window.partitionBy(group).orderBy("digits"))
        found = (digits.withColumn("upto", upto).where("upto >= rank and upto - here < rank")
                 .select(group, F.col("digits").alias("median"), (F.col("rank") - F.col("upto") + F.col("here")).alias("rank")))
    return found.select(group, "median")
