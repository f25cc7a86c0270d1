"""Streaming jobs over the tables, read as streams of their Parquet files.

Each job runs on everything available under a fresh checkpoint and sink in
the shared folder, and returns what the sink holds afterwards.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import sessions
from streamtally.plans import event_jobs
from streamtally.schemas import INT_RECORDS, KEYED_VALUES, PERSON_EVENTS, TEXT_LINES, ddl
from streamtally.session import job_dir
from streamtally.sources.range_stream import SOURCE_NAME, RangeRunSource, run_values
from streamtally.sources.tables import read_table, read_table_stream, table_path
from streamtally.streaming import fsio, jobs, progress, sinks
from streamtally.streaming.partials import read_partials, read_sums
from streamtally.streaming.runner import run_available

TTL_MS = 50_000
RANDOM_SEED = 42
FILES_PER_BATCH = 1000
WINDOW_COUNT_SCHEMA = "window_start timestamp, word string, count bigint"


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = job_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/sink"


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as a stream in bounded micro-batches, for results that do not
    depend on which files are read first."""
    return read_table_stream(spark, tables_dir, name, max_files_per_trigger=FILES_PER_BATCH)


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every word over the text stream, each micro-batch adding its own."""
    ckpt, target = _folders(spark, "word_count_stream")
    jobs.word_counts_to_table(_stream(spark, tables_dir, "text_lines"), ckpt, target)
    return read_sums(spark, target, "word string, count bigint", ["count"])


def window_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming word count per 5-second window of arrival time, added up over micro-batches."""
    ckpt, target = _folders(spark, "window_word_count")
    jobs.word_counts_to_table(_stream(spark, tables_dir, "text_lines"), ckpt, target,
                              window_ms=jobs.WINDOW_MS)
    return read_sums(spark, target, WINDOW_COUNT_SCHEMA, ["count"])


def window_word_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per window and word, which grow with every micro-batch."""
    return window_word_count_job(spark, tables_dir)


def window_all_sum_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global 5-second window sum of the integer stream."""
    ckpt, target = _folders(spark, "window_all_sum_stream")
    jobs.window_sums_to_table(_stream(spark, tables_dir, "int_records"), ckpt, target, "emit_ts")
    return read_sums(spark, target, "window_start timestamp, total bigint", ["total"])


def keyed_window_sum_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and 5-second window of arrival time, non-null value count and sum, as a stream."""
    ckpt, target = _folders(spark, "keyed_window_sum_stream")
    jobs.window_sums_to_table(_stream(spark, tables_dir, "keyed_values"), ckpt, target, "arrival_ts",
                              keys=("key",), count_col="n_values")
    return read_sums(spark, target, "key bigint, window_start timestamp, n_values bigint, total bigint",
                     ["n_values", "total"])


def live_window_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second window of the clock at which each micro-batch
    reads, once the windows have closed."""
    ckpt, target = _folders(spark, "live_window_word_count")
    jobs.live_window_counts(_stream(spark, tables_dir, "text_lines"), ckpt, target)
    # The last window closes at most its own length after the run.
    time.sleep(jobs.WINDOW_MS / 1000)
    return jobs.closed_windows(read_sums(spark, target, WINDOW_COUNT_SCHEMA, ["count"]), time.time_ns() // 1_000_000)


def _ingest(spark: SparkSession, tables_dir: str, name: str, required: str, id_col: str,
            arrival: str, schema) -> DataFrame:
    ckpt, target = _folders(spark, f"ingest_{name}")
    jobs.ingest_clean(_stream(spark, tables_dir, name), required, id_col, arrival, ckpt, target)
    return jobs.read_sink(spark, f"{target}/clean", ddl(schema)).select(*schema.fieldNames())


def ingest_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean text records, one per line id; null lines go to quarantine."""
    return _ingest(spark, tables_dir, "text_lines", "line", "line_id", "arrival_ts", TEXT_LINES)


def ingest_keyed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pairs, one per seq; rows without a value go to quarantine."""
    return _ingest(spark, tables_dir, "keyed_values", "value", "seq", "arrival_ts", KEYED_VALUES)


def ingest_person_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events, one per event id; events without a time go to quarantine."""
    return _ingest(spark, tables_dir, "person_events", "ts_ms", "event_id", "ingest_ts", PERSON_EVENTS)


def counted_passthrough_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every integer record unchanged; prints the job's record counter when it ends."""
    ckpt, target = _folders(spark, "counted_passthrough")
    totals = jobs.counted_passthrough(_stream(spark, tables_dir, "int_records"), ckpt, target)
    print(f"records: {totals['records']}")
    return sinks.read_appended(spark, target, ddl(INT_RECORDS))


def accumulator_sum_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long-sum accumulator totalled over every micro-batch of the stream."""
    ckpt, target = _folders(spark, "accumulator_sum_stream")
    totals = jobs.counted_passthrough(_stream(spark, tables_dir, "int_records"), ckpt, target)
    return spark.createDataFrame([(totals["total"],)], "total bigint")


def stream_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair written as a '(key,value)' line by a streaming text sink."""
    ckpt, target = _folders(spark, "pair_text_stream")
    jobs.pair_lines_sink(_stream(spark, tables_dir, "keyed_values"), ckpt, target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def side_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main, high and low outputs of the integer stream, from one read."""
    ckpt, target = _folders(spark, "side_outputs")
    jobs.side_outputs(_stream(spark, tables_dir, "int_records"), ckpt, target)
    return jobs.read_sink(spark, target, "seq bigint, value int, output string").select("output", "seq", "value")


def _delivered_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ckpt, folder = _folders(spark, "custom_sink")
    jobs.window_sums_to_sink(_stream(spark, tables_dir, "int_records"), ckpt, folder)
    return jobs.read_sink(spark, f"{folder}/delivered", sinks.DELIVERED)


def custom_sink_window_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window sums of the integer stream, each written once by a prefixing user sink."""
    return _delivered_windows(spark, tables_dir).where("call = 'write'").select(
        "window_start", F.col("value").alias("total"), "line")


def custom_sink_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls a user sink received: open, one write per window sum, close."""
    return _delivered_windows(spark, tables_dir).select("call", "partition", "seq_no", "value", "line")


def bounded_source_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event table read as a finite stream, ranked as ``bounded_source`` ranks the table.

    The stream reads the files against the declared schema until the input
    is drained, appending every row to a Parquet sink; the sink's rows are
    then ranked by (split_id, event_id), so the table and the stream give the
    same rows and positions.
    """
    ckpt, target = _folders(spark, "bounded_source_stream")
    jobs.append_rows(_stream(spark, tables_dir, "person_events"), ckpt, target)
    rows = jobs.read_sink(spark, target, ddl(PERSON_EVENTS)).select(*PERSON_EVENTS.fieldNames())
    return event_jobs.rank_events(rows)


def ingestion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event stamped with the time its micro-batch ran; no watermark."""
    ckpt, target = _folders(spark, "ingestion_time")
    jobs.stamp_ingestion(_stream(spark, tables_dir, "person_events"), ckpt, target)
    return jobs.read_sink(spark, target, "event_id bigint, ingest_time timestamp").select("event_id", "ingest_time")


def _count_windows(spark: SparkSession, tables_dir: str, name: str, ttl_ms, wall_clock_ttl_ms=None,
                   with_metrics: bool = False) -> DataFrame:
    base = job_dir(spark, name)
    metrics = f"{base}/metrics" if with_metrics else None
    jobs.count_windows_to_sink(_stream(spark, tables_dir, "keyed_values"), f"{base}/checkpoint",
                               f"{base}/sink", ttl_ms, metrics, wall_clock_ttl_ms=wall_clock_ttl_ms)
    if metrics is not None:
        print(f"skipped: {progress.read_counters(metrics, ['skipped'])['skipped']}")
    return jobs.counted_windows(spark, f"{base}/sink")


def count_window_average_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-key count-window average, no expiry, state between batches."""
    return _count_windows(spark, tables_dir, "count_window_stream", None)


def count_window_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count-window average with 50 s expiry by arrival gaps; prints how many nulls it skipped."""
    return _count_windows(spark, tables_dir, "count_window_job", TTL_MS, with_metrics=True)


def count_window_average_native_ttl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count-window average whose half-filled state expires 50 s of wall clock after its last write."""
    return _count_windows(spark, tables_dir, "count_window_native_ttl", None, wall_clock_ttl_ms=TTL_MS)


def _marked(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ckpt, target = _folders(spark, name)
    jobs.watermarks_to_sink(_stream(spark, tables_dir, "person_events"), ckpt, target)
    return jobs.marked_events(spark, target)


def watermark_punctuated_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming punctuated watermark per split, carried between micro-batches."""
    return _marked(spark, tables_dir, "punctuated_stream").select(
        "event_id", "split_id", "ts_ms", "punctuated_ms", F.col("is_late_punctuated").alias("is_late"))


def watermark_periodic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming periodic watermark (3 s behind the largest event time) per split, with late flags."""
    return _marked(spark, tables_dir, "periodic_stream").select(
        "event_id", "split_id", "ts_ms", "periodic_ms", "is_late")


def late_event_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name, events and late events against the periodic 3 s watermark of their split, as a stream."""
    return _marked(spark, tables_dir, "late_event_counts_stream").groupBy("name").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if("is_late").alias("n_late"))


def event_time_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each split's events in the order in which they happened, and which event
    released each; late events and those without a time go to side outputs."""
    base = job_dir(spark, "event_time_order")
    return jobs.events_in_time_order(_stream(spark, tables_dir, "person_events"), f"{base}/checkpoint", f"{base}/state",
                                     f"{base}/outputs")


def person_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each event, the messages of the text stream that name its person within a minute."""
    ckpt, target = _folders(spark, "person_mentions")
    return jobs.person_mentions(_stream(spark, tables_dir, "text_lines"), _stream(spark, tables_dir, "person_events"),
                                ckpt, target)


def key_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's sessions: stretches of values without 50 seconds of silence."""
    ckpt, target = _folders(spark, "key_sessions")
    jobs.key_sessions_to_table(_stream(spark, tables_dir, "keyed_values"), ckpt, target, TTL_MS)
    return sessions.joined(read_partials(spark, target, sessions.SLOTS), TTL_MS)


def latest_value_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table of every key's current value, the one its producer sent last."""
    ckpt, target = _folders(spark, "latest_values")
    return jobs.latest_values_to_table(_stream(spark, tables_dir, "keyed_values"), ckpt, target).read(spark)


AUDITED = {"text_lines": ("line", "line_id", "arrival_ts"), "keyed_values": ("value", "seq", "arrival_ts"),
           "person_events": ("ts_ms", "event_id", "ingest_ts"), "int_records": ("value", "seq", "emit_ts")}


def ingest_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every delivered record: the ingest counters of four streams."""
    counted = []
    for name, (payload, record_id, arrival) in AUDITED.items():
        ckpt, target = _folders(spark, f"audit_{name}")
        totals = jobs.ingest_clean(_stream(spark, tables_dir, name), payload, record_id, arrival, ckpt, target)
        counted += [(name, counter, total) for counter, total in totals.items()]
    return spark.createDataFrame(counted, "stream string, counter string, total bigint")


def event_time_window_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-name event-time window counts closed by the engine's 3 s watermark."""
    ckpt, target = _folders(spark, "event_time_windows")
    jobs.event_time_windows(read_table_stream(spark, tables_dir, "person_events"), ckpt, target)
    return jobs.read_sink(spark, target, "window_start timestamp, name string, events bigint")


def random_bits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random bits for the integer stream's ids, printed raw and summed per 5 s window."""
    ckpt, target = _folders(spark, "random_bits")
    jobs.random_bits(_stream(spark, tables_dir, "int_records"), ckpt, target, RANDOM_SEED)
    sums = jobs.read_sink(spark, f"{target}/sums", "window_start timestamp, total bigint")
    return sums.groupBy("window_start").agg(F.sum("total").cast("long").alias("total"))


def range_source_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each range request read over runs bounded by its stop points, on one checkpoint.

    The number of runs is the longest stop-point list (at least one); every run
    resumes from the committed run count, so no value is read twice.
    """
    spark.dataSource.register(RangeRunSource)
    requests = read_table(spark, tables_dir, "range_requests")
    runs = requests.agg(F.max(F.size(F.coalesce("stop_points", F.array().cast("array<bigint>"))))).first()[0]
    ckpt, target = _folders(spark, "range_resume")
    path = fsio.qualified(table_path(tables_dir, "range_requests"))
    for run_no in range(1, max(int(runs or 0), 1) + 1):
        pieces = (spark.readStream.format(SOURCE_NAME).option("path", path)
                  .option("run_no", str(run_no)).load())
        stream = run_values(pieces)
        writer = stream.writeStream.format("parquet").option("path", target).outputMode("append")
        run_available(writer, ckpt)
    return jobs.read_sink(spark, target, "request_id bigint, value bigint, run_no int").select(
        "request_id", "value", "run_no")
