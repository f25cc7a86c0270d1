"""Streams over many micro-batches and stopped runs, against the batch results."""

import os

from pyspark.sql import functions as F

from compare import rows_of
from streamtally.operators import count_window, watermarks, wordcount
from streamtally.schemas import KEYED_VALUES, PERSON_EVENTS, TEXT_LINES
from streamtally.sources.tables import read_folder_stream, read_table
from streamtally.streaming import jobs, sinks
from streamtally.streaming.partials import read_sums
from streamtally.streaming.progress import read_counters


def land(table, order, folder, pieces):
    """Write the table as ``pieces`` files cut at even steps of the order value."""
    lo, hi = table.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // pieces + 1
    for p in range(pieces):
        piece = (order >= lo + p * step) & (order < lo + (p + 1) * step)
        table.where(piece).coalesce(1).write.parquet(f"{folder}/p{p:03d}")


def test_window_counts_over_many_batches_and_runs(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "text_lines")
    land(table, F.unix_micros("arrival_ts"), f"{scratch}/in", 6)
    for _ in range(2):
        # A second run over the same folder reads nothing new and changes nothing.
        stream = spark.readStream.schema(TEXT_LINES).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", "2").parquet(f"{scratch}/in")
        jobs.word_counts_to_table(stream, f"{scratch}/ckpt", f"{scratch}/out", window_ms=5000)
    got = read_sums(spark, f"{scratch}/out", "window_start timestamp, word string, count bigint", ["count"])
    assert rows_of(got) == rows_of(wordcount.window_word_counts(table).select("window_start", "word", "count"))
    assert len([n for n in os.listdir(f"{scratch}/out") if n.startswith("batch=")]) >= 3


def test_count_windows_across_batches_match_batch(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "keyed_values")
    land(table, F.unix_micros("arrival_ts"), f"{scratch}/in", 5)
    stream = spark.readStream.schema(KEYED_VALUES).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
    jobs.count_windows_to_sink(stream, f"{scratch}/ckpt", f"{scratch}/out", ttl_ms=50_000,
                               metrics_folder=f"{scratch}/metrics")
    got = jobs.counted_windows(spark, f"{scratch}/out")
    want = count_window.count_window_average(table, ttl_ms=50_000)
    assert rows_of(got.select("key", "window_no", "last_seq", "average")) == rows_of(want)
    skipped = read_counters(f"{scratch}/metrics", ["skipped"])["skipped"]
    assert skipped == table.where(F.col("value").isNull()).count()


def test_watermarks_across_batches_match_batch(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "person_events")
    land(table, F.col("event_id"), f"{scratch}/in", 4)
    stream = spark.readStream.schema(PERSON_EVENTS).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
    jobs.watermarks_to_sink(stream, f"{scratch}/ckpt", f"{scratch}/out")
    cols = ["event_id", "split_id", "ts_ms", "periodic_ms", "is_late", "punctuated_ms", "is_late_punctuated"]
    got = jobs.marked_events(spark, f"{scratch}/out").select(*cols)
    want = watermarks.watermark_columns(table).select(*cols)
    assert rows_of(got) == rows_of(want)


def test_counter_totals_each_batch_once(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "int_records")
    land(table, F.col("seq"), f"{scratch}/in", 3)
    for _ in range(2):
        stream = read_folder_stream(spark, f"{scratch}/in", table.schema, max_files_per_trigger=1)
        jobs.counted_passthrough(stream, f"{scratch}/ckpt", f"{scratch}/out")
    totals = sinks.run_totals(f"{scratch}/out", ["records", "total"])
    agg = table.agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")).first()
    assert totals == {"records": agg.n, "total": agg.s}


def test_watermarks_with_small_buckets_across_batches(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "person_events")
    land(table, F.col("event_id"), f"{scratch}/in", 3)
    stream = read_folder_stream(spark, f"{scratch}/in", PERSON_EVENTS, max_files_per_trigger=1)
    jobs.watermarks_to_sink(stream, f"{scratch}/ckpt", f"{scratch}/out", bucket_span=16)
    cols = ["event_id", "split_id", "ts_ms", "periodic_ms", "is_late", "punctuated_ms", "is_late_punctuated"]
    got = jobs.marked_events(spark, f"{scratch}/out").select(*cols)
    assert rows_of(got) == rows_of(watermarks.watermark_columns(table).select(*cols))


def test_count_windows_with_small_buckets_across_batches(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "keyed_values")
    land(table, F.unix_micros("arrival_ts"), f"{scratch}/in", 4)
    stream = read_folder_stream(spark, f"{scratch}/in", KEYED_VALUES, max_files_per_trigger=1)
    jobs.count_windows_to_sink(stream, f"{scratch}/ckpt", f"{scratch}/out", ttl_ms=50_000, bucket_us=2_000_000)
    got = jobs.counted_windows(spark, f"{scratch}/out")
    assert rows_of(got) == rows_of(count_window.count_window_average(table, ttl_ms=50_000))


def test_late_counts_across_batches_and_runs_match_batch(spark, odd, scratch):
    table = read_table(spark, odd, "person_events")
    land(table, F.col("event_id"), f"{scratch}/in", 4)
    for _ in range(2):
        # The second run reads nothing new and must not count anything twice.
        stream = read_folder_stream(spark, f"{scratch}/in", PERSON_EVENTS, max_files_per_trigger=1)
        jobs.watermarks_to_sink(stream, f"{scratch}/ckpt", f"{scratch}/out", bucket_span=16)
    got = jobs.marked_events(spark, f"{scratch}/out").groupBy("name").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if("is_late").alias("n_late"))
    flagged = watermarks.periodic_watermark(table)
    want = flagged.groupBy("name").agg(F.count(F.lit(1)).alias("n_events"),
                                       F.count_if("is_late").cast("long").alias("n_late"))
    assert rows_of(got) == rows_of(want)


def test_count_windows_when_a_batch_ends_with_a_copied_pair(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    at = [t0 + dt.timedelta(seconds=s) for s in range(6)]
    # The batch ends with an exact copy (same seq, same time) closing a pair.
    first = [(1, 7, 5, at[0]), (2, 7, 7, at[1]), (3, 7, 44, at[2]), (3, 7, 44, at[2])]
    second = [(4, 7, 30, at[3]), (5, 7, 31, at[4])]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, KEYED_VALUES).coalesce(1).write.parquet(f"{scratch}/in/p{i}")
    stream = read_folder_stream(spark, f"{scratch}/in", KEYED_VALUES, max_files_per_trigger=1)
    jobs.count_windows_to_sink(stream, f"{scratch}/ckpt", f"{scratch}/out", ttl_ms=50_000)
    got = sorted(tuple(r) for r in jobs.counted_windows(spark, f"{scratch}/out").collect())
    assert got == [(7, 1, 2, 6), (7, 2, 3, 44), (7, 3, 5, 30)]


def test_count_windows_across_batches_match_batch_on_odd_rows(spark, odd, scratch):
    # Nulls, exact copies and repeated keys, cut at uneven arrival times.
    table = read_table(spark, odd, "keyed_values")
    us = F.unix_micros("arrival_ts")
    lo, hi = table.agg(F.min(us), F.max(us)).first()
    cuts = [lo + int((hi - lo + 1) * s) for s in (0.23, 0.61, 0.62)] + [hi + 1]
    for i, cut in enumerate(cuts):
        low = lo if i == 0 else cuts[i - 1]
        table.where((us >= low) & (us < cut)).coalesce(1).write.parquet(f"{scratch}/in/c{i}")
        stream = read_folder_stream(spark, f"{scratch}/in", KEYED_VALUES)
        jobs.count_windows_to_sink(stream, f"{scratch}/ckpt", f"{scratch}/out", ttl_ms=50_000)
    got = jobs.counted_windows(spark, f"{scratch}/out")
    assert rows_of(got) == rows_of(count_window.count_window_average(table, ttl_ms=50_000))
