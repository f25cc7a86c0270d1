"""Exactly-once sinks for micro-batches.

A micro-batch that fails is replayed with the same batch id and the same
input, so every sink here writes under the batch id and overwrites on replay:

* ``CountedAppend`` appends a batch's rows under ``batch=n`` while observed
  counters are taken in the same pass and stored under ``_metrics/n.json``
  as running totals, each batch once.
* ``CleanRows`` keeps the first delivery of every id and sets aside rows
  without a value, whenever they arrive.
* ``deliver`` hands rows to a user sink with the open / write-each-value /
  close lifecycle and writes what the sink makes of them.
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.metrics import observed, record_count
from streamtally.streaming import fsio, progress

METRICS = "_metrics"
HOUR = "_hour"
BATCH = "_batch"


class CountedAppend:
    """``foreachBatch`` function: append rows per batch while counting them."""

    def __init__(self, target: str, counters_fn, partition_by: list[str] | None = None):
        self.target, self.counters_fn, self.partition_by = target, counters_fn, partition_by

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        passed, obs = observed(batch, f"batch_{batch_id}", self.counters_fn())
        writer = passed.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.target}/batch={batch_id:012d}")
        progress.add_counters(f"{self.target}/{METRICS}", batch_id, obs.get)


def run_totals(target: str, names: list[str]) -> dict[str, int]:
    """Counters summed over every committed batch of every run."""
    return progress.read_counters(f"{target}/{METRICS}", names)


def read_appended(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Every row appended under ``target``, without the batch column."""
    if not any(n.startswith("batch=") for n in fsio.list_names(target)):
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.parquet(target).select(*cols)


DELIVERIES = ["records", "accepted", "repeated", "quarantined"]


class CleanRows:
    """``foreachBatch`` function: one clean row per id, and every row without
    its required value in quarantine.

    A redelivered copy has its original's arrival time, so clean rows lie in
    folders by the hour of arrival, and a batch compares its ids with those of
    the hours that its own rows fall in.  Nothing ages out: an original is
    kept and a copy dropped however late it lands.  The counters ``DELIVERIES``
    say what became of every row: ``records`` is the sum of the other three.
    """

    def __init__(self, target: str, required: str, id_col: str, arrival: str):
        self.target, self.required, self.id_col, self.arrival = target, required, id_col, arrival

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, missing = batch.sparkSession, F.col(self.required).isNull()
        hour = F.floor(F.unix_seconds(self.arrival) / 3600).cast("long")
        rows = batch.withColumn(HOUR, hour).persist()
        clean = rows.where(~missing).dropDuplicates([self.id_col])
        hours = [r[0] for r in rows.where(~missing).select(HOUR).distinct().collect()]
        folders = [f"{self.target}/clean/{HOUR}={h}" for h in hours]
        folders = [f for f in folders if fsio.exists(f)]
        if folders:
            # A replayed batch does not compare with what it wrote before.
            kept = (spark.read.schema(f"{clean.select(self.id_col, HOUR).schema.toDDL()}, {BATCH} long")
                    .option("basePath", f"{self.target}/clean").parquet(*folders)
                    .where(F.col(BATCH) < batch_id).select(HOUR, self.id_col))
            clean = clean.join(kept, [HOUR, self.id_col], "left_anti").select(clean.columns)
        clean, accepted = observed(clean, f"accepted_{batch_id}", {"accepted": record_count()})
        (clean.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(HOUR, BATCH).parquet(f"{self.target}/clean"))
        (rows.where(missing).drop(HOUR).write.mode("overwrite")
         .parquet(f"{self.target}/quarantine/batch={batch_id:012d}"))
        counts = rows.agg(record_count().alias("records"), F.count_if(missing).alias("quarantined")).first().asDict()
        counts |= accepted.get
        counts["repeated"] = counts["records"] - counts["accepted"] - counts["quarantined"]
        progress.add_counters(f"{self.target}/{METRICS}", batch_id, counts)
        rows.unpersist()


class PrefixLineSink:
    """A user sink: each value becomes the line ``prefix + value``."""

    def __init__(self, prefix: str):
        self.prefix = prefix

    def open(self) -> None:
        """Called once before the first value of a partition."""

    def write(self, value: int | None) -> str:
        return self.prefix + ("null" if value is None else str(value))

    def close(self) -> None:
        """Called once after the last value of a partition."""


DELIVERED = "call string, partition int, seq_no long, window_start timestamp, value long, line string"


def deliver(values: DataFrame, sink: PrefixLineSink, target: str) -> None:
    """Hand every row (``window_start``, ``value``) to the sink once, and write
    a record of each call.

    Each partition opens a sink of its own and closes it, also when a write
    raises.  Spark commits the written records
    task by task, so a retried or speculative task leaves no second copy.
    """
    def calls(batches):
        part, n = TaskContext.get().partitionId(), 0
        sink.open()
        try:
            yield pd.DataFrame([("open", part, n, None, None, None)], columns=names)
            for batch in batches:
                own = batch["value"].astype(object).where(batch["value"].notna(), None)
                lines = [sink.write(None if v is None else int(v)) for v in own]
                yield pd.DataFrame({"call": "write", "partition": part, "seq_no": range(n + 1, n + 1 + len(batch)),
                                    "window_start": batch["window_start"], "value": batch["value"].astype("Int64"),
                                    "line": lines})
                n += len(batch)
        finally:
            sink.close()
        yield pd.DataFrame([("close", part, n + 1, None, None, None)], columns=names)

    names = [c.split()[0] for c in DELIVERED.split(", ")]
    values.select("window_start", "value").mapInPandas(calls, DELIVERED).write.mode("append").parquet(target)
