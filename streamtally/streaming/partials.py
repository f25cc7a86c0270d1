"""Results that add up: every micro-batch writes its own, readers merge them.

A result that merges in any order (counts, sums, first and last times) needs
neither state nor rewrites.  Each micro-batch aggregates its own rows and writes
the outcome under its batch id, so a replayed batch replaces its own figures
only, and rows may land in any order and at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.streaming import fsio


class BatchPartials:
    """``foreachBatch`` function: write what ``summarise`` makes of each batch."""

    def __init__(self, target: str, summarise: Callable[[DataFrame], DataFrame]):
        self.target, self.summarise = target, summarise

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.summarise(batch).write.mode("overwrite").parquet(f"{self.target}/batch={batch_id:012d}")


def read_partials(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The partial results of all batches; no rows before the first one."""
    if not fsio.exists(target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select(*spark.createDataFrame([], schema).columns)


def read_sums(spark: SparkSession, target: str, schema: str, measures: list[str]) -> DataFrame:
    """The measures summed over all batches per remaining column."""
    parts = read_partials(spark, target, schema)
    keys = [c for c in parts.columns if c not in measures]
    return parts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
