"""A small filter that drops rows before a join which would drop them anyway."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.shingles import mix

# Bytes that every task holds, however many ids there are.  Tens of millions of
# ids fit; with more, more rows pass that the join then drops.
FILTER_BYTES = 1 << 23


def _bits(ids: np.ndarray) -> np.ndarray:
    """Two bits for each id."""
    hashed = mix(ids.astype(np.int64).view(np.uint64))
    return np.concatenate([hashed >> np.uint64(32), hashed & np.uint64(2**32 - 1)]) % np.uint64(FILTER_BYTES * 8)


def likely_in(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose whole number in ``column`` may be among ``ids``: all that
    are, and few others.  Nulls go."""
    def of_task(found) -> Iterator[bytes]:
        marked = np.zeros(FILTER_BYTES, np.uint8)
        bits = _bits(np.fromiter((row[0] for row in found), np.int64))
        np.bitwise_or.at(marked, bits >> np.uint64(3), np.left_shift(1, bits & np.uint64(7)).astype(np.uint8))
        yield zlib.compress(marked, 1)

    def merge(a: bytes, b: bytes) -> bytes:
        return zlib.compress(np.frombuffer(zlib.decompress(a), np.uint8) | np.frombuffer(zlib.decompress(b), np.uint8), 1)

    merged = ids.where(F.col(column).isNotNull()).select(column).rdd.mapPartitions(of_task).treeReduce(merge, 4)
    held = rows.sparkSession.sparkContext.broadcast(merged)
    tables: list[np.ndarray] = []

    @F.pandas_udf("boolean")
    def likely(values: pd.Series) -> pd.Series:
        if not tables:
            tables.append(np.frombuffer(zlib.decompress(held.value), np.uint8))
        bits = _bits(values.fillna(0).to_numpy())
        marked = tables[0][bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1
        return pd.Series(marked.reshape(2, -1).all(0) & values.notna().to_numpy())

    return rows.where(likely(column))
