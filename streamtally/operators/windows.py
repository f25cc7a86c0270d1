"""Tumbling-window sums, keyed and global, on a timestamp column.

Windows are epoch-aligned and half-open; only windows holding a row appear.
Sums are 64-bit, so 32-bit inputs never wrap.  The global form still runs
in parallel: every task sums its own rows per window before one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.timecols import window_start


def tumbling_sum(df: DataFrame, ts_col: str, value_col: str, size_ms: int = 5000,
                 keys: tuple[str, ...] = (), count_col: str | None = None) -> DataFrame:
    """``*keys, window_start, [count_col], total`` per key and window.

    ``total`` sums the non-null values as a long, 0 when all are null;
    ``count_col``, when given, counts the non-null values.
    """
    aggs = []
    if count_col:
        aggs.append(F.count(value_col).alias(count_col))
    aggs.append(F.coalesce(F.sum(F.col(value_col).cast("long")), F.lit(0).cast("long")).alias("total"))
    return (df.select(*keys, window_start(ts_col, size_ms).alias("window_start"), value_col)
            .groupBy(*keys, "window_start").agg(*aggs))
