"""Job-wide counters read after an action, with the rows passing through.

``DataFrame.observe`` computes named aggregates alongside the rows, on the
executors, and reports them to the driver when the action ends.  Counters are
taken in the final stage just before the sink, where each partition's result
is accepted once, so a retried task does not count twice.  (Spark's raw
accumulators give no such promise inside transformations.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def record_count() -> Column:
    """Counts every row, nulls and copies included; 0 on empty input."""
    return F.count(F.lit(1)).cast("long")


def long_sum(value: Column) -> Column:
    """A mergeable long-sum accumulator: starts at 0, partial totals add up."""
    return F.coalesce(F.sum(value.cast("long")), F.lit(0).cast("long"))


def route_counts(value: Column) -> dict[str, Column]:
    """Counters of a routing: all records, high (> 0), low (<= 0), untagged (null)."""
    return {
        "records": record_count(),
        "high": F.count_if(value > 0).cast("long"),
        "low": F.count_if(value <= 0).cast("long"),
        "untagged": F.count_if(value.isNull()).cast("long"),
    }


def observed(df: DataFrame, name: str, counters: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Rows unchanged, with the named counters attached to the next action."""
    obs = Observation(name)
    return df.observe(obs, *[c.alias(k) for k, c in counters.items()]), obs


def run_counted(df: DataFrame, name: str, counters: dict[str, Column], sink=None) -> dict:
    """Run ``df`` into ``sink`` (a function of the DataFrame; default a no-op
    write) while the counters observe every row, and return the counters."""
    passed, obs = observed(df, name, counters)
    if sink is None:
        passed.write.format("noop").mode("overwrite").save()
    else:
        sink(passed)
    return obs.get


def counters_frame(spark: SparkSession, values: dict, names: list[str]) -> DataFrame:
    """One row holding the counters, as longs."""
    schema = ", ".join(f"{n} bigint" for n in names)
    return spark.createDataFrame([tuple(int(values.get(n) or 0) for n in names)], schema)
