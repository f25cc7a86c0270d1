"""Documents as coded token ids in files, in ascending order of their ids."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamtally.llm import range_coder
from streamtally.llm.token_ids import encoder
from streamtally.session import job_dir

# Ids coded together: some 4,000 blocks side by side.
BUNDLE_IDS = 8_000_000

# One row of a file: whole documents, in order, with their ids as coded blocks.
# ``part`` numbers the files' parts in order and ``start`` the ids before it there.
_BUNDLE = ("part int, start long, vocabulary int, doc_ids array<long>, n_ids array<int>, "
           "block_words array<int>, block_crc32 array<long>, code binary")
_BUNDLE_TYPES = pa.schema({
    "part": pa.int32(), "start": pa.int64(), "vocabulary": pa.int32(), "doc_ids": pa.list_(pa.int64()),
    "n_ids": pa.list_(pa.int32()), "block_words": pa.list_(pa.int32()), "block_crc32": pa.list_(pa.int64()),
    "code": pa.binary()})


def write_token_ids(documents: DataFrame, path: str, tokenizer: str, end_id: int, vocabulary: int) -> None:
    """Encode every whole text of ``doc_id``, ``text``, end each document with
    ``end_id``, and write all ids in ascending order of ``doc_id``.

    A null text is empty: its only id is the end.  Rows with equal ids are
    documents of their own, ordered by text; a null id comes first.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words = TaskContext.get().partitionId(), encoder(tokenizer, keeps_space=True)
        end, start, docs, held = np.array([end_id], np.uint32), 0, [], 0

        def bundle() -> pa.RecordBatch:
            coded, sizes, checksums = range_coder.encode(np.concatenate([i for _, i in docs]), vocabulary)
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "vocabulary": vocabulary, "doc_ids": [d for d, _ in docs],
                "n_ids": [len(i) for _, i in docs], "block_words": sizes, "block_crc32": checksums,
                "code": coded}], _BUNDLE_TYPES)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode_all(batch["text"])):
                ids = np.append(ids, end)
                docs.append((doc_id, ids))
                held += len(ids)
                if held >= BUNDLE_IDS:
                    yield bundle()
                    start, docs, held = start + held, [], 0
        if docs:
            yield bundle()

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(code, _BUNDLE).write.option("compression", "none").parquet(path))


def read_token_ids(spark: SparkSession, path: str, use: Callable[[np.ndarray], object],
                   name: str, kind: str, skip_damaged: bool = False) -> DataFrame:
    """Decode the files.  For each document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, and in column ``name`` what ``use``
    makes of its ids, a value of SQL type ``kind``.

    Damaged blocks raise.  With ``skip_damaged`` their documents get a null and
    all others are read."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                n = np.asarray(row.n_ids, np.int64)
                ids, damaged = range_coder.decode(row.code, row.block_words, row.block_crc32, int(n.sum()),
                                                  row.vocabulary)
                if damaged and not skip_damaged:
                    raise ValueError(f"damaged blocks: {damaged}")
                ends, lost = np.cumsum(n), np.zeros(len(ids) + 1, np.int64)
                for block in damaged:
                    lost[block * range_coder.BLOCK_IDS + 1:(block + 1) * range_coder.BLOCK_IDS + 1] = 1
                lost = np.cumsum(lost)
                yield pd.DataFrame({
                    "part": row.part, "doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + ends - n,
                    "n_tokens": n, name: [None if lost[a] < lost[b] else use(ids[a:b]) for a, b in zip(ends - n, ends)]})

    files = spark.read.schema(_BUNDLE).parquet(path)
    sizes = files.groupBy("part").agg(F.max(F.col("start") + F.aggregate(
        "n_ids", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One row for each part of the files, as many as the tasks that wrote them.
    before = sizes.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    rows = files.mapInPandas(decode, f"part int, doc_id long, start long, n_tokens long, {name} {kind}")
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", name))


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def round_trip(documents: DataFrame, tokenizer: str, end_id: int = 0, vocabulary: int = 50_257) -> DataFrame:
    """Write all documents and read them back: place, length and checksum of each."""
    path = job_dir(documents.sparkSession, "token-ids")
    write_token_ids(documents, path, tokenizer, end_id, vocabulary)
    return read_token_ids(documents.sparkSession, path, checksum, "ids_crc32", "long")
