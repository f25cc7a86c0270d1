"""Side outputs: tag each record, keep all of them in the main output.

A record goes to ``high`` when its value is positive and to ``low`` when it
is zero or negative; a null value gets no tag and stays in the main output
only.  Tags are an ordered mapping of name to predicate, so other routings
use the same operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH_LOW = (("high", lambda v: v > 0), ("low", lambda v: v <= 0))


def tag_expr(value: Column, tags=HIGH_LOW) -> Column:
    """The first tag whose predicate holds, else null."""
    expr = None
    for name, pred in tags:
        cond = pred(value)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def route(df: DataFrame, value_col: str = "value", tags=HIGH_LOW, tag_col: str = "tag") -> DataFrame:
    """Add the side-output tag column."""
    return df.withColumn(tag_col, tag_expr(F.col(value_col), tags))


def side_output(routed: DataFrame, tag: str, tag_col: str = "tag") -> DataFrame:
    """Select one side output of a routed DataFrame."""
    return routed.where(F.col(tag_col) == F.lit(tag)).drop(tag_col)


def outputs_long(routed: DataFrame, tag_col: str = "tag", main: str = "main") -> DataFrame:
    """Every row once as ``main`` and once more under its tag, in one pass.

    ``output`` is an array of one or two names exploded per row, so the input
    is read once for all outputs.
    """
    names = F.when(F.col(tag_col).isNull(), F.array(F.lit(main))).otherwise(
        F.array(F.lit(main), F.col(tag_col)))
    return routed.select(F.explode(names).alias("output"), *routed.columns).drop(tag_col)


def output_totals(routed: DataFrame, value_col: str = "value", tag_col: str = "tag",
                  names=("main", "high", "low")) -> DataFrame:
    """``output, n_rows, total`` for every output, empty ones included.

    One pass with conditional partial aggregates; the three result rows are
    built from the single aggregate row, so an empty side still gets a row.
    """
    v = F.col(value_col).cast("long")
    aggs = []
    for name in names:
        cond = F.lit(True) if name == "main" else (F.col(tag_col) == F.lit(name))
        aggs.append(F.count_if(cond).alias(f"n_{name}"))
        aggs.append(F.coalesce(F.sum(F.when(cond, v)), F.lit(0).cast("long")).alias(f"t_{name}"))
    one = routed.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("output"), F.col(f"n_{n}").alias("n_rows"),
                                           F.col(f"t_{n}").alias("total")) for n in names]))
    return one.select(stacked.alias("o")).select("o.output", "o.n_rows", "o.total")
