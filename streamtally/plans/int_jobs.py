"""Jobs over the integer record table: routing to side outputs, counters,
global window sums and seeded random values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.randomness import random_below
from streamtally.operators import metrics, routing, windows
from streamtally.session import job_dir
from streamtally.sources.tables import read_table

WINDOW_MS = 5000
RANDOM_SEED = 42


def _ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "int_records")


def side_output_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its tag: high (> 0), low (<= 0) or none (null value)."""
    return routing.route(_ints(spark, tables_dir))


def side_output_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and value sums of the main output and of each side output."""
    return routing.output_totals(routing.route(_ints(spark, tables_dir)))


def side_output_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write routed records in one pass, one folder per tag; return them read back."""
    out = f"{job_dir(spark, 'routed')}/records"
    routed = routing.route(_ints(spark, tables_dir)).select("seq", "value", "tag")
    routed.write.partitionBy("tag").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).select("seq", "value", F.col("tag").cast("string").alias("tag"))


def route_with_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write main, high and low outputs while counters count records per route."""
    out = f"{job_dir(spark, 'routed_counted')}/records"
    routed = routing.route(_ints(spark, tables_dir))
    counters = metrics.route_counts(F.col("value"))

    def write_outputs(counted):
        # Counted once per input row, then fanned out to main plus its side output.
        routing.outputs_long(counted).write.partitionBy("output").parquet(out)

    got = metrics.run_counted(routed, "routes", counters, sink=write_outputs)
    return metrics.counters_frame(spark, got, ["records", "high", "low", "untagged"])


def accumulator_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count all records with a named job-wide counter while the rows pass through."""
    got = metrics.run_counted(_ints(spark, tables_dir), "records",
                              {"records": metrics.record_count()})
    return metrics.counters_frame(spark, got, ["records"])


def accumulator_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum all values with a mergeable long accumulator starting at zero."""
    got = metrics.run_counted(_ints(spark, tables_dir), "value_sum",
                              {"total": metrics.long_sum(F.col("value"))})
    return metrics.counters_frame(spark, got, ["total"])


def window_all_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all values per 5-second window of emission time, with no key."""
    return windows.tumbling_sum(_ints(spark, tables_dir), "emit_ts", "value", WINDOW_MS)


def random_int_source(spark: SparkSession, tables_dir: str, seed: int = RANDOM_SEED,
                      bound: int = 2) -> DataFrame:
    """A repeatable random value below ``bound`` for each distinct record id."""
    ids = _ints(spark, tables_dir).select("seq").distinct()
    return ids.select("seq", random_below(seed, F.col("seq"), bound).alias("value"))


def side_output_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high side output: records with a positive value, unchanged."""
    return routing.side_output(routing.route(_ints(spark, tables_dir)), "high")


def side_output_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The low side output: records with a zero or negative value, unchanged."""
    return routing.side_output(routing.route(_ints(spark, tables_dir)), "low")
