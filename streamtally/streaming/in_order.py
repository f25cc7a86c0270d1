"""Streams of operators that follow an order within each group.

A watermark follows a split's events by id, a count window a key's pairs by
arrival.  Files may land in any order, so a micro-batch can bring rows that
belong before rows already handled.

* A group whose new rows all come after its last one continues from a carry of
  one row.  The batch itself is scanned in parallel, as a table is.
* A group that gets an earlier row is set aside: later batches only store its
  rows.  After the run it is recomputed once from all its stored rows, and the
  new output replaces the old.

Either way the sink ends with what the table gives.  A run costs its own rows,
plus those of the groups that were out of order.

Batch ``n`` writes version ``2n`` and a repair after it ``2n + 1``; a replayed
batch or an interrupted repair writes its version again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import count_window, watermarks
from streamtally.operators.metrics import observed
from streamtally.streaming import fsio, progress
from streamtally.streaming.snapshots import Snapshots

READ_AT = "_read_at"  # when a micro-batch read its rows


class SplitWatermarks:
    """Watermark columns of every event; a split carries its largest times.

    ``kept`` names further columns that the sink keeps.
    """

    group, position = "split_id", ("event_id",)
    carry = "split_id int, last struct<event_id: bigint>, c_max bigint, c_punct bigint"

    def __init__(self, delay_ms: int = watermarks.DEFAULT_DELAY_MS, bucket_span: int = watermarks.DEFAULT_BUCKET_IDS,
                 kept: tuple[str, ...] = ()):
        self.delay_ms, self.bucket_span, self.kept = delay_ms, bucket_span, kept

    def rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.select("event_id", "split_id", "name", "ts_ms", "is_special", *self.kept)

    def after_write(self, batch_id: int) -> None:
        """Nothing is counted."""

    def figures(self) -> list[Column]:
        """What a split's new rows add to its carry."""
        special = F.when(F.col("is_special"), F.col("ts_ms"))
        return [F.max("ts_ms").alias("b_max"), F.max(special).alias("b_punct")]

    def scan(self, rows: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
        """The output, each group's new carry, and what stays cached until both are written."""
        scanned = watermarks.watermark_scan(rows, bucket_span=self.bucket_span)
        known = groups.where("last is not null").select("split_id", "c_max", "c_punct", F.lit(True).alias("c_seen"))
        marked = watermarks.finish_watermarks(scanned.join(known, "split_id", "left"), self.delay_ms,
                                              carry_max="c_max", carry_punct="c_punct", carry_seen="c_seen")
        updates = groups.select("split_id", F.col("newest").alias("last"), F.greatest("c_max", "b_max").alias("c_max"),
                                F.greatest("c_punct", "b_punct").alias("c_punct"))
        return marked.drop("c_max", "c_punct", "c_seen"), updates, []


class CountWindows:
    """Averages of each two consecutive values; a key carries the value that
    waits for a partner, if any, and the number of pairs closed so far.

    With ``wall_clock_ttl_ms`` a waiting value expires that long after its
    micro-batch read it.  The order of reading then is the result's own, so no
    key counts as out of order.
    """

    group, position = "key", ("ts_us", "seq")
    carry = ("key bigint, last struct<ts_us: bigint, seq: bigint>, waiting struct<seq: bigint, value: bigint, "
             "ts_us: bigint>, pairs bigint, read_us bigint")

    def __init__(self, ttl_ms: int | None, bucket_us: int = count_window.DEFAULT_BUCKET_US,
                 metrics: str | None = None, wall_clock_ttl_ms: int | None = None):
        self.ttl_ms, self.bucket_us, self.metrics = ttl_ms, bucket_us, metrics
        self.wall_clock_ttl_ms = wall_clock_ttl_ms
        if wall_clock_ttl_ms is not None:
            self.position = ("read_us",)
            self.carry = self.carry.replace("ts_us: bigint, seq: bigint", "read_us: bigint", 1)

    def rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        counted, self.skipped = observed(batch, f"skipped_{batch_id}",
                                         {"skipped": F.count_if(F.col("value").isNull()).cast("long")})
        return counted.where(F.col("value").isNotNull()).select(
            "key", "seq", "value", "arrival_ts", F.unix_micros("arrival_ts").alias("ts_us"),
            F.unix_micros(READ_AT).alias("read_us"))

    def after_write(self, batch_id: int) -> None:
        if self.metrics is not None:
            progress.add_counters(self.metrics, batch_id, self.skipped.get)

    def figures(self) -> list[Column]:
        return [F.max("read_us").alias("b_read")]

    def scan(self, rows: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
        alive = F.col("waiting").isNotNull()
        if self.wall_clock_ttl_ms is not None:
            alive = alive & (F.col("read_us") > F.col("b_read") - F.lit(self.wall_clock_ttl_ms * 1000))
        waiting = groups.where(alive).select("key", "waiting.seq", "waiting.value",
                                          F.timestamp_micros("waiting.ts_us").alias("arrival_ts"))
        placed = count_window.segment_positions(
            rows.select("key", "seq", "value", "arrival_ts").unionByName(waiting), self.ttl_ms, self.bucket_us,
            key_offsets=groups.where("pairs is not null").select("key", F.col("pairs").alias("_pairs"))).persist()
        pairs = placed.where(F.col("pos") % 2 == 0).select(
            "key", "window_no", F.col("seq").alias("last_seq"), F.expr("(prev_value + value) div 2").alias("average"))
        # Exact copies tie on time and seq; the later one has the higher position.
        final = placed.groupBy("key").agg(F.max_by(F.struct("pos", "window_no", "seq", "value", "ts_us"),
                                                   F.struct("ts_us", "seq", "pos")).alias("l"))
        updates = final.join(groups.select("key", "newest", "b_read"), "key").select(
            "key", F.col("newest").alias("last"),
            F.when(F.col("l.pos") % 2 == 1, F.struct("l.seq", "l.value", "l.ts_us")).alias("waiting"),
            F.col("l.window_no").alias("pairs"), F.col("b_read").alias("read_us"))
        return pairs, updates, [placed]


class InOrder:
    """``foreachBatch`` function running one of the operators above.

    ``folder`` is the sink, ``state`` a folder under the checkpoint.  Call
    ``repair`` when the available input is drained.
    """

    def __init__(self, operator: SplitWatermarks | CountWindows, folder: str, state: str):
        self.operator, self.folder, self.stored = operator, folder, f"{state}/rows"
        self.carry = Snapshots(f"{state}/carry", f"{operator.carry}, behind boolean")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, op, version = batch.sparkSession, self.operator, 2 * batch_id
        rows = op.rows(batch, batch_id).persist()
        rows.write.mode("overwrite").parquet(f"{self.stored}/batch={batch_id:012d}")
        op.after_write(batch_id)
        before = self.carry.read(spark, version)
        behind = F.coalesce(F.col("behind") | (F.col("first") < F.col("last")), F.lit(False))
        met = self._groups(rows, before).withColumn("behind", behind).persist()
        aside = met.where("behind").select(before.columns)
        # Files mostly land in order; then no row has to be looked up among the groups set aside.
        in_order = rows if aside.isEmpty() else rows.join(aside.select(op.group), op.group, "left_anti")
        self._write(in_order, met.where("not behind"),
                    before.join(met.select(op.group), op.group, "left_anti").unionByName(aside), version)
        met.unpersist()
        rows.unpersist()

    def _groups(self, rows: DataFrame, carried: DataFrame) -> DataFrame:
        """One row for each group of the rows: their first and newest position,
        the operator's figures, and the group's carry if it has one."""
        op, position = self.operator, F.struct(*self.operator.position)
        seen = rows.groupBy(op.group).agg(F.min(position).alias("first"), F.max(position).alias("newest"), *op.figures())
        return seen.join(carried, op.group, "left")

    def _write(self, rows: DataFrame, groups: DataFrame, others: DataFrame, version: int) -> None:
        output, updates, cached = self.operator.scan(rows, groups)
        output.write.mode("overwrite").parquet(f"{self.folder}/v={version:012d}")
        self.carry.write(others.unionByName(updates.withColumn("behind", F.lit(False))), version)
        for table in cached:
            table.unpersist()

    def repair(self, spark: SparkSession) -> None:
        """Recompute the groups that got rows out of order from all their rows."""
        carried = self.carry.read(spark)
        aside = carried.where("behind").select(self.operator.group)
        if aside.isEmpty():
            return
        rows = spark.read.parquet(self.stored).drop("batch").join(aside, self.operator.group, "left_semi")
        self._write(rows, self._groups(rows, carried.limit(0)), carried.where("not behind"), self.carry.newest() | 1)


def read_in_order(spark: SparkSession, folder: str, schema: str, group: str) -> DataFrame:
    """The sink's rows: of a group that was recomputed, those since then.

    More rows never leave a group without output, so each recomputed group has
    rows in its repair.
    """
    if not fsio.exists(folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, v bigint").parquet(folder)
    repaired = rows.where("v % 2 = 1").groupBy(group).agg(F.max("v").alias("since"))
    return (rows.join(repaired, group, "left").where("since is null or v >= since")
            .select(*spark.createDataFrame([], schema).columns))
