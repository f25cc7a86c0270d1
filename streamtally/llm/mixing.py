"""A training mix that takes from each source what its weight asks for.

Sources share a budget of words by weight, none above a number of epochs.  A
source gives whole epochs first.  What is left of its target goes to a weighted
sample without replacement (Efraimidis and Spirakis, 2006): each document draws
an exponential key divided by its quality weight, and the smallest keys win until
the words are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamtally.operators.ordered import Scan, ordered_scan

SOURCE_WEIGHTS = (5, 2, 1)
# Documents that one task puts in order, on average.
PIECE_ROWS = 100_000


def n_words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, epochs: float, weights: tuple[int, ...]) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    The weights repeat over the sources in order of their names, null last.
    Targets are in proportion to them, but none exceeds ``epochs`` times its
    source: where one does, the others share the excess.  Sources are few; one
    task orders them.
    """
    by_name = W.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
    # Sources reach their caps in this order while the words per weight rise.
    # The level is where the words left by the capped ones suffice for the rest.
    order = W.orderBy(F.col("cap") / F.col("weight"), "source")
    left = F.sum("source_size").over(W.partitionBy()) * F.lit(share) - F.sum("cap").over(order) + F.col("cap")
    level = left / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    return (capped.withColumn("level", level).withColumn("level", F.max("level").over(W.partitionBy()))
            .select("source", "source_size", "n_rows", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mixed(documents: DataFrame, quality: DataFrame, share: float = 1.5, epochs: float = 2.0,
          weights: tuple[int, ...] = SOURCE_WEIGHTS, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for each document.

    ``size`` is its number of words and ``taken`` how many of them the mix
    holds, repeats counted.  The last document of a source's sample gives its
    first words only, so every source meets its target to a word.

    ``quality`` gives weights above 0 as ``doc_id, weight``, one row an id;
    documents that it lacks weigh 1.  The draw depends on the seed, id and text,
    so reruns agree.  Equal rows are documents of their own.  A null source is a
    source, null and blank texts have no words, other columns are dropped, and
    an empty table gives no rows.

    A source is ordered in pieces of its keys' range, so a large one spreads
    over many tasks.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / F.lit(float(2 ** 53))
    rows = documents.select("doc_id", "source", n_words(F.col("text")).alias("size"), (-F.log(draw)).alias("key"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    targets = source_targets(sizes, share, epochs, weights)
    weighted = (rows.join(quality.select("doc_id", "weight"), "doc_id", "left")
                .withColumn("key", F.col("key") / F.coalesce("weight", F.lit(1.0))).drop("weight"))
    # Null sources meet too, which a plain join would drop.
    named = weighted.withColumn("named", F.struct("source")).drop("source")
    placed = named.join(targets.withColumn("named", F.struct("source")), "named")
    pieces = F.ceil(F.col("n_rows") / PIECE_ROWS)
    piece = F.floor((1 - F.exp(-F.col("key"))) * pieces)
    ordered = ordered_scan(placed, ["named"], [F.col("key"), F.col("size")], piece,
                           [Scan("sum", "before", F.col("size"), False)])
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - full * F.col("source_size")).cast("long")
    sampled = F.greatest(F.lit(0), F.least("size", rest - F.coalesce("before", F.lit(0))))
    return ordered.select("doc_id", "source", "size", "source_size", "target",
                          (full * F.col("size") + sampled).cast("long").alias("taken"))
