"""Words that a group uses more than its share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import shared_dir


def distinctive_words(counts: DataFrame, by: str, k: int = 10) -> DataFrame:
    """Per ``by``, the ``k`` words whose count most exceeds what is expected of
    the group: ``by, rank, word, count, expected``.

    ``counts`` has one row per group and word.  A word's expected count is its
    total times the group's share of all tokens.  Excesses are compared as whole
    numbers, multiplied by the number of all tokens; ties go to the smaller word.
    """
    shared_dir(counts.sparkSession)
    counts = counts.checkpoint()
    exact = "decimal(18,0)"
    groups = counts.groupBy(by).agg(F.sum("count").alias("of_group"))
    words = counts.groupBy("word").agg(F.sum("count").alias("of_word"))
    every = counts.agg(F.sum("count").alias("of_all")).withColumn("one", F.lit(1))  # a single row
    excess = (F.col("count").cast(exact) * F.col("of_all").cast(exact)
              - F.col("of_word").cast(exact) * F.col("of_group").cast(exact))
    ranked = Window.partitionBy(by).orderBy(F.desc("excess"), "word")
    return (counts.join(words, "word").join(groups, by).withColumn("one", F.lit(1)).join(F.broadcast(every), "one")
            .withColumn("excess", excess).where("excess > 0")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select(by, "rank", "word", "count",
                    (F.col("of_word").cast("double") * F.col("of_group") / F.col("of_all")).alias("expected")))
