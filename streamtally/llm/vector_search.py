"""Exact top-k by inner product over vector-approximation files.

After Weber, Schek and Blott (1998): a scan of quantised cells, one byte for
each component, bounds every score.  Exact vectors are then read only for those
whose upper bound reaches the kth best lower bound, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamtally.llm.id_filter import likely_in
from streamtally.llm.staging import staged

CELLS = 256             # quantised cells between a vector's least and greatest component
BLOCK_VECTORS = 16_384  # cells that one task holds
BLOCK_QUERIES = 8192    # queries that one task holds
QUERIES_AT_ONCE = 64    # queries bounded in one matrix product

_CELLS = "vec_id long, length int, low long, width long, cells binary"
_BOUNDS = "query_id long, vec_id long, least double, most double"


def integer_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and floor(scale * x) of every component.  Null vectors and
    those with null or non-finite components take no part.  An id names one
    vector: repeated rows count once, and of different vectors with one id the
    smallest counts."""
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (table.select("vec_id", "embedding").where(x.isNotNull() & whole & F.col("vec_id").isNotNull())
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .select("vec_id", F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def _approximations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's cells, with the lower corner and the width they stand for."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = batch["vector"]
        flat, ends = vectors.flatten().to_numpy(), np.cumsum(vectors.value_lengths().to_numpy())
        sizes = np.diff(ends, prepend=0)
        low, high = np.minimum.reduceat(flat, ends - sizes), np.maximum.reduceat(flat, ends - sizes)
        width = (high - low) // CELLS + 1
        cells = ((flat - np.repeat(low, sizes)) // np.repeat(width, sizes)).astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], pa.array(sizes, pa.int32()), pa.array(low), pa.array(width),
             pa.array([cells[end - size:end] for end, size in zip(ends, sizes)], pa.binary())],
            ["vec_id", "length", "low", "width", "cells"])


def _bounded(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, low: np.ndarray, width: np.ndarray,
             cells: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Of one block of cells with ascending ids: the queries' and vectors'
    places, and bounds of the scores, of all that may be among a query's k best."""
    corner = np.outer(q.sum(1), low) + (q @ cells.T) * width
    least = corner + np.outer(np.minimum(q, 0).sum(1), width - 1)
    most = corner + np.outer(np.maximum(q, 0).sum(1), width - 1)
    reach = np.abs(q).sum(1).max() * (np.abs(low) + CELLS * width).max()
    if reach >= 2**53:  # doubles round from here on
        slack = reach * (q.shape[1] + 4) * 2.0**-52
        least, most = least - slack, most + slack
    own = query_ids[:, None] == ids
    least[own] = most[own] = -np.inf
    kth = np.partition(least, -k, 1)[:, -k] if len(ids) >= k else np.full(len(q), -np.inf)
    row, column = np.nonzero((most >= kth[:, None]) & ~own)
    least, most = least[row, column], most[row, column]
    # Scores known exactly need no more than the k best, ties to the smaller id.
    order = np.lexsort((column, -most, least != most, row))
    row, column, least, most = row[order], column[order], least[order], most[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    needed = (place < k) | (least != most)
    return row[needed], column[needed], least[needed], most[needed]


def _candidates(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """All pairs of a block of queries and a block of cells that may count."""
    found = []
    if queries.num_rows and vectors.num_rows:
        vectors = vectors.sort_by("vec_id")
        query_ids, ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
        q = queries["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(query_ids), -1)
        cells = np.frombuffer(b"".join(vectors["cells"].to_pylist()), np.uint8).astype(np.float64).reshape(len(ids), -1)
        low, width = (vectors[name].to_numpy().astype(np.float64) for name in ("low", "width"))
        for at in range(0, len(q), QUERIES_AT_ONCE):
            some = slice(at, at + QUERIES_AT_ONCE)
            row, column, least, most = _bounded(query_ids[some], q[some], ids, low, width, cells, k)
            found.append((query_ids[some][row], ids[column], least, most))
    columns = [np.concatenate(c) for c in zip(*found)] or [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 2)],
                    ["query_id", "vec_id", "least", "most"])


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest integer inner products over all vectors but
    its own: query_id, rank from 1, vec_id, score; ties to the smaller id, fewer
    rows if there are fewer vectors.

    Both sides have unique ``vec_id`` and whole numbers in ``vector``; only
    vectors of equal length are compared, and empty ones with none.  Empty
    inputs give an empty result.  A score beyond 64 bits raises.

    Of equal vectors only the first k + 1 ids can be in a result, so a large
    group of copies costs no more than a small one.  Cells and queries are cut
    into blocks of bounded size by a hash of the id, and every block of queries
    meets every block of cells in one task; exact vectors are not copied.
    """
    copies = W.partitionBy("vector").orderBy("vec_id")
    vectors = staged(vectors.where(F.size("vector") > 0).withColumn("copy", F.row_number().over(copies))
                     .where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = staged(queries.where(F.size("vector") > 0).select(F.col("vec_id").alias("query_id"), "vector"), "queries")
    query_blocks, vector_blocks = -(-queries.count() // BLOCK_QUERIES) or 1, -(-vectors.count() // BLOCK_VECTORS) or 1

    def blocks(df: DataFrame, row_id: str, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64(row_id), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
                .groupBy("length", "query_block", "vector_block"))

    cells = vectors.mapInArrow(_approximations, _CELLS)
    bounds = (blocks(queries.withColumn("length", F.size("vector")), "query_id",
                     "query_block", query_blocks, "vector_block", vector_blocks)
              .cogroup(blocks(cells, "vec_id", "vector_block", vector_blocks, "query_block", query_blocks))
              .applyInArrow(lambda left, right: _candidates(left, right, k), _BOUNDS))

    of_query = W.partitionBy("query_id")
    place = F.row_number().over(of_query.orderBy(F.desc("least")))
    kth = F.max(F.when(F.col("place") == k, F.col("least"))).over(of_query)
    open_pairs = staged(bounds.withColumn("place", place).withColumn("kth", kth)
                        .where(F.col("kth").isNull() | (F.col("most") >= F.col("kth")))
                        .select("query_id", "vec_id"), "open-pairs")

    products = F.zip_with("query", "vector", lambda a, b: a * b)
    rank = F.row_number().over(of_query.orderBy(F.desc("score"), "vec_id"))
    return (open_pairs.join(likely_in(vectors, open_pairs, "vec_id"), "vec_id")
            .join(queries.withColumnRenamed("vector", "query"), "query_id")
            .select("query_id", "vec_id", F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b).alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The top k of every vector whose id is divisible by ``every``, over all others."""
    vectors = integer_vectors(embeddings)
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)
