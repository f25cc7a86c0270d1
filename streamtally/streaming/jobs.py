"""Streaming jobs: a streaming DataFrame in, a sink folder out.

Each job takes its input stream, a checkpoint folder and a sink folder, runs
on everything available, and can be run again on the same folders to pick up
new input: state, offsets and sink contents carry over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions import text
from streamtally.functions.randomness import random_below
from streamtally.functions.text import pair_text, value_text
from streamtally.functions.timecols import window_start
from streamtally.operators import count_window, event_order, mentions, routing, sessions, watermarks, windows, wordcount
from streamtally.operators.metrics import long_sum, record_count
from streamtally.streaming import fsio, sinks
from streamtally.streaming.in_order import READ_AT, CountWindows, InOrder, SplitWatermarks, read_in_order
from streamtally.streaming.partials import BatchPartials, read_partials, read_sums
from streamtally.streaming.runner import run_available
from streamtally.streaming.snapshots import Snapshots

WINDOW_MS = 5000
SINK_PREFIX = "开始写入:"  # the custom sink's line prefix, "start writing:"


def word_counts_to_table(lines: DataFrame, checkpoint: str, target: str,
                         window_ms: int | None = None, ts_col: str = "arrival_ts") -> None:
    """Word counts (per window when ``window_ms`` is set) of every micro-batch;
    ``read_sums`` adds them up, so a late line still counts in its window."""
    def count(batch: DataFrame) -> DataFrame:
        if window_ms is None:
            return wordcount.count_words(batch)
        return wordcount.window_word_counts(batch, ts_col, window_ms)

    run_available(lines.writeStream.foreachBatch(BatchPartials(target, count)), checkpoint)


def window_sums_to_table(stream: DataFrame, checkpoint: str, target: str, ts_col: str, value_col: str = "value",
                         keys: tuple[str, ...] = (), window_ms: int = WINDOW_MS,
                         count_col: str | None = None) -> None:
    """Tumbling-window sums (per key when given) of every micro-batch, for ``read_sums``."""
    partials = BatchPartials(target, lambda batch: windows.tumbling_sum(batch, ts_col, value_col, window_ms, keys=keys,
                                                                        count_col=count_col))
    run_available(stream.writeStream.foreachBatch(partials), checkpoint)


def live_window_counts(lines: DataFrame, checkpoint: str, target: str, window_ms: int = WINDOW_MS) -> None:
    """Word counts per window of the processing clock when each micro-batch reads its lines.

    The stamp is taken on the stream, where it is the micro-batch's time from
    the offset log, so a replayed batch lands in the same windows.
    """
    word_counts_to_table(lines.withColumn("read_ts", F.current_timestamp()), checkpoint, target, window_ms, "read_ts")


def trending_words(lines: DataFrame, checkpoint: str, target: str, k: int = 10, window: str = "5 seconds") -> None:
    """The ``k`` most frequent words of each window, published once as it closes.

    The stream must come in order of ``arrival_ts``: a window closes when a
    line at or after its end is read.  Every window but the newest is then
    closed, so the counts of that one are all that is kept between
    micro-batches.  Ties go to the smaller word.
    """
    # An outer explode keeps lines without words, whose time closes windows too.
    words = (lines.select(F.window("arrival_ts", window).alias("w"), "line")
             .select(F.col("w.start").alias("window_start"), F.explode_outer(text.tokens("line")).alias("word"),
                     F.lit(1).cast("long").alias("count")))
    unfinished = Snapshots(f"{checkpoint}/open_window", "window_start timestamp, word string, count bigint")
    start_us = F.unix_micros("window_start")

    def best(closed: DataFrame) -> DataFrame:
        order = Window.partitionBy("window_start").orderBy(F.desc("count"), "word")
        return (closed.where("word is not null")
                .select("window_start", F.row_number().over(order).alias("rank"), "word", "count")
                .where(F.col("rank") <= k))

    publish = BatchPartials(target, best)

    def close_windows(batch: DataFrame, batch_id: int) -> None:
        before = unfinished.read(batch.sparkSession, batch_id)
        kept = before.select(start_us).first()
        # A line of a window that is already published comes too late.
        news = batch if kept is None else batch.where(start_us >= kept[0])
        counts = news.unionByName(before).groupBy("window_start", "word").agg(F.sum("count").alias("count")).persist()
        newest = F.lit(counts.agg(F.max(start_us)).first()[0])
        publish(counts.where(start_us < newest), batch_id)
        unfinished.write(counts.where(start_us == newest), batch_id)
        counts.unpersist()

    run_available(words.writeStream.foreachBatch(close_windows), checkpoint)


def key_sessions_to_table(pairs: DataFrame, checkpoint: str, target: str, gap_ms: int) -> None:
    """Every micro-batch's part of the keys' sessions, for ``sessions.joined``."""
    partials = BatchPartials(target, lambda batch: sessions.slots(batch, gap_ms))
    run_available(pairs.writeStream.foreachBatch(partials), checkpoint)


def latest_values_to_table(pairs: DataFrame, checkpoint: str, target: str) -> Snapshots:
    """Keep each key's value of the largest ``seq``, whatever order the pairs come in.

    Every micro-batch brings the table up to date by key.  Null values change nothing.
    """
    table = Snapshots(target, "key bigint, value bigint, seq bigint, arrival_ts timestamp")

    def merge(batch: DataFrame, batch_id: int) -> None:
        news = batch.where("value is not null").select("key", "value", "seq", "arrival_ts")
        newest = F.max_by(F.struct("value", "seq", "arrival_ts"), "seq").alias("n")
        both = table.read(batch.sparkSession, batch_id).unionByName(news)
        table.write(both.groupBy("key").agg(newest).select("key", "n.*"), batch_id)

    run_available(pairs.writeStream.foreachBatch(merge), checkpoint)
    return table


def closed_windows(counts: DataFrame, now_ms: int, window_ms: int = WINDOW_MS) -> DataFrame:
    """The windows that have ended; a later call gives the rest."""
    return counts.where(F.unix_millis("window_start") + window_ms <= now_ms)


def ingest_clean(stream: DataFrame, required_col: str, id_col: str, arrival: str,
                 checkpoint: str, target: str) -> dict[str, int]:
    """Split a stream into clean rows (one per id, under ``clean``) and rows
    without their required value (all of them, under ``quarantine``).  Returns
    the named counters of all runs, which account for every row."""
    run_available(stream.writeStream.foreachBatch(sinks.CleanRows(target, required_col, id_col, arrival)), checkpoint)
    return sinks.run_totals(target, sinks.DELIVERIES)


def record_and_value_counters() -> dict:
    """The job-wide counters of the integer stream: records and the value sum."""
    return {"records": record_count(), "total": long_sum(F.col("value"))}


def counted_passthrough(stream: DataFrame, checkpoint: str, target: str) -> dict[str, int]:
    """Append every row unchanged while counting records and summing values;
    returns the named counters over all runs."""
    writer = stream.writeStream.foreachBatch(sinks.CountedAppend(target, record_and_value_counters))
    run_available(writer, checkpoint)
    return sinks.run_totals(target, list(record_and_value_counters()))


def append_rows(stream: DataFrame, checkpoint: str, target: str) -> None:
    """Append every row unchanged to a Parquet sink, exactly once per row."""
    writer = stream.writeStream.format("parquet").option("path", target).outputMode("append")
    run_available(writer, checkpoint)


def text_lines_sink(stream: DataFrame, line: F.Column, checkpoint: str, target: str) -> None:
    """Write one text line per record into a folder, exactly once per record."""
    writer = (stream.select(line.alias("value")).writeStream.format("text")
              .option("path", target).outputMode("append"))
    run_available(writer, checkpoint)


def pair_lines_sink(stream: DataFrame, checkpoint: str, target: str) -> None:
    text_lines_sink(stream, pair_text(F.col("key"), F.col("value")), checkpoint, target)


def value_lines_sink(stream: DataFrame, checkpoint: str, target: str) -> None:
    text_lines_sink(stream, value_text(F.col("value")), checkpoint, target)


def side_outputs(stream: DataFrame, checkpoint: str, target: str) -> None:
    """Main, high and low outputs from one read, one folder per output."""
    routed = routing.outputs_long(routing.route(stream.select("seq", "value")))
    writer = (routed.writeStream.format("parquet").option("path", target)
              .partitionBy("output").outputMode("append"))
    run_available(writer, checkpoint)


def window_sums_to_sink(stream: DataFrame, checkpoint: str, folder: str, ts_col: str = "emit_ts",
                        prefix: str = SINK_PREFIX, window_ms: int = WINDOW_MS) -> None:
    """Global tumbling-window sums handed to a user sink, each window once.

    Sums are added up in a table over all micro-batches; the end of the
    available input closes the windows, which then go to the sink.  A window
    that an earlier run delivered is not delivered again: rows for it that
    land later change the table only.
    """
    spark, sums, lines = stream.sparkSession, f"{folder}/sums", f"{folder}/delivered"
    window_sums_to_table(stream, checkpoint, sums, ts_col, window_ms=window_ms)
    closed = read_sums(spark, sums, "window_start timestamp, total bigint", ["total"])
    before = read_sink(spark, lines, sinks.DELIVERED).where("call = 'write'").select("window_start")
    fresh = closed.join(before, "window_start", "left_anti")
    sinks.deliver(fresh.select("window_start", F.col("total").alias("value")), sinks.PrefixLineSink(prefix), lines)


def stamp_ingestion(stream: DataFrame, checkpoint: str, target: str) -> None:
    """Stamp each row with the processing time of its micro-batch; no watermark."""
    stamped = stream.select("event_id", F.current_timestamp().alias("ingest_time"))
    writer = stamped.writeStream.format("parquet").option("path", target).outputMode("append")
    run_available(writer, checkpoint)


def count_windows_to_sink(pairs: DataFrame, checkpoint: str, target: str, ttl_ms: int | None,
                          metrics_folder: str | None = None, bucket_us: int = count_window.DEFAULT_BUCKET_US,
                          wall_clock_ttl_ms: int | None = None) -> None:
    """Count-window averages of a stream, the same whatever order its files land in.

    Expiry (``ttl_ms``) follows gaps in arrival time, so restarts and table
    runs agree.  With ``wall_clock_ttl_ms`` a value that waits for a partner
    expires that long after the micro-batch that brought it; the time is the
    batch's own from the offset log, so a replayed batch decides the same.
    Rows skipped for a null value are counted into ``metrics_folder``.  Read
    the result with ``counted_windows``.
    """
    operator = CountWindows(ttl_ms, bucket_us, metrics_folder, wall_clock_ttl_ms)
    _run_in_order(pairs.withColumn(READ_AT, F.current_timestamp()), operator, checkpoint, target)


def counted_windows(spark: SparkSession, target: str) -> DataFrame:
    """``key, window_no, last_seq, average`` of every pair that the stream closed."""
    return read_in_order(spark, target, "key bigint, window_no bigint, last_seq bigint, average bigint", "key")


def watermarks_to_sink(events: DataFrame, checkpoint: str, target: str, delay_ms: int = 3000,
                       bucket_span: int = watermarks.DEFAULT_BUCKET_IDS) -> None:
    """Per-split periodic and punctuated watermark columns for every event, the
    same whatever order the files land in.  Read them with ``marked_events``."""
    _run_in_order(events, SplitWatermarks(delay_ms, bucket_span), checkpoint, target)


def marked_events(spark: SparkSession, target: str) -> DataFrame:
    """Every event that the stream read, with its watermarks and late flags."""
    return read_in_order(spark, target, "event_id bigint, split_id int, name string, ts_ms bigint, periodic_ms bigint, "
                                        "is_late boolean, punctuated_ms bigint, is_late_punctuated boolean", "split_id")


ORDERED = ("split_id int, position bigint, event_id bigint, name string, age int, is_special boolean, ts_ms bigint, "
           "released_by bigint")


def events_in_time_order(events: DataFrame, checkpoint: str, state: str, target: str, delay_ms: int = 3000) -> DataFrame:
    """Put each split's events back into the order of their own times.

    The stream may land in any order; ``state`` keeps its events with their
    watermarks from run to run.  At the end of the available input three
    outputs are written to the new folder ``target``: ``ordered`` (returned),
    ``late`` (events behind the watermark) and ``untimed`` (events without a time).
    """
    spark = events.sparkSession
    _run_in_order(events, SplitWatermarks(delay_ms, kept=("age",)), checkpoint, state)
    marked = read_in_order(spark, state, "event_id bigint, split_id int, name string, age int, is_special boolean, "
                                         "ts_ms bigint, periodic_ms bigint, is_late boolean", "split_id")
    columns = [c.split()[0] for c in ORDERED.split(", ")]
    event_order.in_time_order(marked).select(columns).write.parquet(f"{target}/ordered")
    events_only = marked.drop("periodic_ms", "is_late")
    events_only.where(marked["is_late"]).write.parquet(f"{target}/late")
    events_only.where("ts_ms is null").write.parquet(f"{target}/untimed")
    return spark.read.schema(ORDERED).parquet(f"{target}/ordered")


def person_mentions(lines: DataFrame, events: DataFrame, checkpoint: str, target: str, reach_ms: int = 60_000) -> DataFrame:
    """For each event, the messages that name its person within ``reach_ms``.

    Either stream may run ahead of the other, so both are kept, and every run
    matches all that has landed so far.
    """
    spark, said, people = lines.sparkSession, f"{target}/messages", f"{target}/events"
    run_available(lines.writeStream.foreachBatch(BatchPartials(said, mentions.pieces)), f"{checkpoint}/messages")
    run_available(events.writeStream.foreachBatch(BatchPartials(
        people, lambda batch: batch.select("event_id", "name", "ingest_ts"))), f"{checkpoint}/events")
    return mentions.near_mentions(read_partials(spark, said, mentions.PIECES),
                                  read_partials(spark, people, mentions.PEOPLE), reach_ms)


def _run_in_order(stream: DataFrame, operator, checkpoint: str, target: str) -> None:
    batches = InOrder(operator, target, f"{checkpoint}/carried_state")
    run_available(stream.writeStream.foreachBatch(batches), checkpoint)
    batches.repair(stream.sparkSession)


def event_time_windows(events: DataFrame, checkpoint: str, target: str, delay: str = "3 seconds",
                       window: str = "5 seconds") -> None:
    """Per-name event-time window counts closed by the engine's own watermark.

    Append mode emits each window once, after the watermark passes its end,
    and drops rows whose window is already closed.
    """
    timed = (events.where(F.col("ts_ms").isNotNull())
             .withColumn("event_time", F.timestamp_millis("ts_ms"))
             .withWatermark("event_time", delay))
    counts = (timed.groupBy(F.window("event_time", window).alias("w"), "name")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), "name", "events"))
    writer = counts.writeStream.format("parquet").option("path", target).outputMode("append")
    run_available(writer, checkpoint)


def random_bits(ids: DataFrame, checkpoint: str, target: str, seed: int, ts_col: str = "emit_ts",
                window_ms: int = WINDOW_MS) -> None:
    """Random 0/1 values per id, written raw as text and summed per window, in one pass."""
    bits = ids.select(random_below(seed, F.col("seq"), 2).alias("value"), ts_col)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select(F.col("value").cast("string")).write.mode("overwrite").text(
            f"{target}/raw/batch={batch_id:012d}")
        sums = (batch.select(window_start(ts_col, window_ms).alias("window_start"), "value")
                .groupBy("window_start").agg(long_sum(F.col("value")).alias("total")))
        sums.write.mode("overwrite").parquet(f"{target}/sums/batch={batch_id:012d}")
        batch.unpersist()

    run_available(bits.writeStream.foreachBatch(write), checkpoint)


def read_sink(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Rows of a file sink folder; none if the folder does not exist yet."""
    if not fsio.exists(target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)
