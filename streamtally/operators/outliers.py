"""Values far outside their key's usual range."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.operators.ranks import medians
from streamtally.session import shared_dir

_HALF = Decimal(2 ** 63)


def _distance(value: str, middle: str) -> Column:
    """|value - middle| of two 64-bit numbers, which can need 65 bits."""
    return F.abs(F.col(value).cast("decimal(20,0)") - F.col(middle).cast("decimal(20,0)"))


def usual_ranges(pairs: DataFrame) -> DataFrame:
    """Per key the ``median`` of its values and ``spread``, the median of their
    distances from it.  Null values do not count; a key without others has no row.

    Both medians come from counts per distinct value, so a key holding a large
    share of the rows is neither sorted nor collected in one task.
    """
    shared_dir(pairs.sparkSession)
    counts = (pairs.where(F.col("value").isNotNull()).groupBy("key", "value")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    middles = medians(counts, "key", "value", "n").checkpoint()
    # Distances reach 2^64 - 1; lowered by 2^63 they are 64-bit numbers in the same order.
    lowered = (_distance("value", "median") - F.lit(_HALF)).cast("long")
    distances = (counts.join(middles, "key").groupBy("key", lowered.alias("lowered"))
                 .agg(F.sum("n").alias("n")).checkpoint())
    spreads = medians(distances, "key", "lowered", "n").withColumnRenamed("median", "lowered")
    return (middles.join(spreads, "key")
            .select("key", "median", (F.col("lowered") + F.lit(_HALF)).cast("decimal(38,0)").alias("spread"))
            .checkpoint())


def set_apart(pairs: DataFrame, folder: str, factor: int = 10) -> DataFrame:
    """Write pairs more than ``factor`` spreads from their key's median to
    ``folder/outliers``, with ``median`` and ``spread``, and all others
    unchanged to ``folder/pairs``.  Returns the outliers.

    A key whose spread is 0 has no outliers, and a null value is none.
    """
    far = (F.col("spread") > 0) & (_distance("value", "median") > F.col("spread").cast("decimal(20,0)") * F.lit(factor))
    marked = pairs.join(usual_ranges(pairs), "key", "left").withColumn("far", F.coalesce(far, F.lit(False)))
    outliers = marked.where("far").select(*pairs.columns, "median", "spread")
    outliers.write.parquet(f"{folder}/outliers")
    marked.where("not far").select(*pairs.columns).write.parquet(f"{folder}/pairs")
    return pairs.sparkSession.read.schema(outliers.schema).parquet(f"{folder}/outliers")
