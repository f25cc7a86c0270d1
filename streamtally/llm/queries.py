"""The operators over the tables of a folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import (
    fingerprints,
    language,
    mixing,
    near_duplicates,
    packing,
    quality,
    sharding,
    subwords,
    token_files,
    vector_search,
    warc,
)
from streamtally.llm.staging import staged


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids, written to coded files and read back."""
    return token_files.round_trip(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' fingerprints, against an edited text and the next document;
    for every hundredth id also the number of documents with a close one."""
    found = staged(fingerprints.compared_with_next(_table(spark, tables_dir, "documents")), "fingerprints")
    return fingerprints.with_close_documents(found, F.col("doc_id") % 100 == 0)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' components of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' languages."""
    return language.identified(_table(spark, tables_dir, "documents"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' quality."""
    return quality.scored(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def encode_subwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents segmented into SentencePiece subwords and decoded again."""
    return subwords.encoded(_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 24 shards by consistent hashing of their ids."""
    return sharding.sharded_documents(_table(spark, tables_dir, "documents"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th embedding."""
    return vector_search.nearest_embeddings(_table(spark, tables_dir, "embeddings"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archived_pages(_table(spark, tables_dir, "pages"))


# How much likelier documents marked as good or bad are drawn than others.
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to their sources' weights, good ones first."""
    weight = F.when(F.col("quality") == 1, QUALITY_WEIGHTS[1]).when(F.col("quality") == 0, QUALITY_WEIGHTS[0])
    labels = _table(spark, tables_dir, "labels").select("doc_id", weight.alias("weight"))
    return mixing.mixed(_table(spark, tables_dir, "documents"), labels)
