"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.staging import staged


def _to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links each id's neighbours to the least id among them and itself: the
    larger neighbours if links count both ways, else the smaller ones."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = seen.join(least, "a")
    if both_ways:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable over links ``a``-``b``,
    for every id that is not its own smallest.

    Alternates between linking larger and smaller neighbours to the least one
    (Kiveris et al., 2014) until every component is a star; the number of
    rounds grows with the logarithm of the ids.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    links, before = staged(ordered.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        links = staged(_to_least(_to_least(links, True).distinct(), False).distinct(), "links")
