"""The parallel range source: every long from ``lo`` to ``hi`` exactly once.

A request is cut into contiguous splits: at least ``num_splits`` of them (null
or 0 read as 1) and never longer than ``max_split`` values, so one huge
request spreads over many tasks.  Splits are shuffled across tasks by a hash
of (request, split), then each split expands its own values.  Bounds are
64-bit and inclusive; ``hi < lo`` yields nothing, and split boundaries never
add, lose or repeat a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_SPLIT = 1 << 20


def range_splits(requests: DataFrame, max_split: int = DEFAULT_MAX_SPLIT) -> DataFrame:
    """One row per split: ``request_id, split_no, split_lo, split_hi``."""
    n = F.col("hi") - F.col("lo") + 1
    wanted = F.greatest(F.coalesce(F.col("num_splits"), F.lit(1)), F.lit(1)).cast("long")
    by_size = F.expr(f"(hi - lo) div {max_split} + 1")
    count = F.least(F.greatest(wanted, by_size), n)
    # Split i covers [lo + i*n/k, lo + (i+1)*n/k - 1] with integer division, so
    # the k splits tile the range exactly; decimals keep i*n from overflowing.
    sized = (requests.where(F.col("hi") >= F.col("lo"))
             .select("request_id", "lo", "hi", n.alias("_n"), count.alias("_k")))
    idx = sized.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)).alias("split_no"))
    dec = "decimal(38,0)"

    def edge(i):
        return (F.col("lo").cast(dec) + F.floor(i.cast(dec) * F.col("_n").cast(dec) / F.col("_k"))).cast("long")

    return idx.select("request_id", "split_no",
                      edge(F.col("split_no")).alias("split_lo"),
                      (edge(F.col("split_no") + 1) - 1).alias("split_hi"))


def range_values(requests: DataFrame, max_split: int = DEFAULT_MAX_SPLIT) -> DataFrame:
    """``request_id, value`` for every value of every request."""
    splits = range_splits(requests, max_split).repartition("request_id", "split_no")
    return splits.select("request_id",
                         F.explode(F.sequence(F.col("split_lo"), F.col("split_hi"))).alias("value"))
