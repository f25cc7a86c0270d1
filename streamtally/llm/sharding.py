"""Stable shards by jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Pieces that a shard's rows are numbered in; a piece is the most that one
# task sorts, whatever the size of a shard.
PIECES = 1024


def _next_jump(key: Column, shard: Column) -> Column:
    """The shard count minus one at which a key leaves ``shard``: the key's
    random number r in (0, 1] for this shard gives floor((shard + 1) / r)."""
    draw = (F.xxhash64(key, shard.cast("int")).bitwiseAND(F.lit(2**31 - 1)) + 1) / F.lit(float(2**31))
    return F.floor((shard + 1) / draw)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of a key among ``shards``: jump ahead while the jump lands
    inside.  Each jump depends on the key and the shard it leaves only, so one
    more shard takes keys only into itself."""
    def step(at: Column, _: Column) -> Column:
        ahead = _next_jump(key, at)
        return F.when(ahead < shards, ahead).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), step).cast("int")


def shard_rows(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Every row with its ``shard``, its ``slot`` there (gapless from 0) and
    its ``grown_shard``, where it would lie with one more shard.

    Rows with equal keys share a shard; a null key is a key of its own.
    Columns of ``df`` named like the three new ones are replaced.  An empty
    table gives an empty table.
    """
    given = [df[c] for c in df.columns if c.lower() not in {"shard", "slot", "grown_shard"}]
    rows = df.select(F.struct(*given).alias("row"), df[key].alias("key"))
    placed = rows.withColumn("shard", jump_shard(F.col("key"), shards))
    placed = placed.withColumn("piece", F.pmod(F.xxhash64("key", F.lit("piece")), F.lit(PIECES)).cast("int"))
    sizes = placed.groupBy("shard", "piece").agg(F.count("*").alias("n"))
    before = sizes.select("shard", "piece", (
        F.sum("n").over(W.partitionBy("shard").orderBy("piece")) - F.col("n")).alias("before"))
    # One row for each shard and piece at most, so its size has a fixed bound.
    numbered = (placed
                .withColumn("place", F.row_number().over(W.partitionBy("shard", "piece").orderBy("key")))
                .join(F.broadcast(before), ["shard", "piece"]))
    ahead = _next_jump(F.col("key"), F.col("shard").cast("long"))
    return numbered.select(
        "row.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"),
        F.when(ahead == shards, F.lit(shards)).otherwise(F.col("shard")).alias("grown_shard"))


def sharded_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Documents by ``doc_id`` over the shards: the stored size (UTF-8 bytes
    and an 8-byte length, a null text having no bytes), the text's CRC-32, and
    the place of each."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (shard_rows(documents.select("doc_id", "text"), "doc_id", shards)
            .select("doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                    "shard", "slot", "grown_shard"))
