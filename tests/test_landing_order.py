"""Streams whose files land in any order and number give what the table gives."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, duck, rows_of
from streamtally.operators import count_window, sessions, watermarks
from streamtally.plans.reference_sql import sql_text
from streamtally.schemas import KEYED_VALUES, TEXT_LINES
from streamtally.sources.tables import read_folder_stream, read_table
from streamtally.streaming import fsio, jobs
from streamtally.streaming.in_order import CountWindows
from streamtally.streaming.partials import read_partials
from streamtally.streaming.snapshots import Snapshots

T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def pair(seq, second, value, key=7):
    return seq, key, value, T0 + dt.timedelta(seconds=second)


def land(spark, folder, files, schema):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{i:03d}")
    return read_folder_stream(spark, folder, schema, max_files_per_trigger=1)


def shuffled(table, folder, order, reverse):
    """Land a table in five files, by descending order or by a hash of it."""
    part = F.ntile(5).over(Window.orderBy(order.desc())) if reverse else (
        F.pmod(F.hash(order), F.lit(5)) + 1)
    parts = table.withColumn("part", part).persist()
    for i in range(1, 6):
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{folder}/{i:03d}")
    return read_folder_stream(table.sparkSession, folder, table.schema, max_files_per_trigger=2)


def test_a_later_file_with_earlier_values_is_paired_by_arrival(spark, scratch):
    files = [[pair(1, 1, 10), pair(3, 3, 30)], [pair(2, 2, 20), pair(4, 4, 40)]]
    jobs.count_windows_to_sink(land(spark, f"{scratch}/in", files, KEYED_VALUES), f"{scratch}/c", f"{scratch}/o", None)
    assert rows_of(jobs.counted_windows(spark, f"{scratch}/o").select("average")) == [((3, 15),), ((3, 35),)]
    # The next run continues the repaired key, and others are left alone.
    for i, rows in enumerate([[pair(5, 5, 50), pair(9, 9, 1, 8)], [pair(6, 6, 60), pair(8, 8, 3, 8)]]):
        spark.createDataFrame(rows, KEYED_VALUES).coalesce(1).write.parquet(f"{scratch}/in/9{i}")
    jobs.count_windows_to_sink(read_folder_stream(spark, f"{scratch}/in", KEYED_VALUES, 1), f"{scratch}/c", f"{scratch}/o",
                               None)
    got = sorted(tuple(r) for r in jobs.counted_windows(spark, f"{scratch}/o").collect())
    assert got == [(7, 1, 2, 15), (7, 2, 4, 35), (7, 3, 6, 55), (8, 1, 9, 2)]


def test_only_batches_behind_earlier_ones_look_rows_up(spark, scratch, monkeypatch):
    plans, scan = [], CountWindows.scan

    def noted(self, rows, groups):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return scan(self, rows, groups)

    monkeypatch.setattr(CountWindows, "scan", noted)
    files = [[pair(1, 1, 10), pair(2, 2, None), pair(3, 3, 30, None)], [pair(4, 4, 20), pair(4, 4, 20), pair(5, 5, 7, 8)],
             [pair(6, 3, 40), pair(7, 7, 9, 8)]]
    jobs.count_windows_to_sink(land(spark, f"{scratch}/in", files, KEYED_VALUES), f"{scratch}/c", f"{scratch}/o", None)
    # The third file has a row before the second one's; the last scan is of its key alone.
    assert ["LeftAnti" in p for p in plans] == [False, False, True, False]
    assert rows_of(jobs.counted_windows(spark, f"{scratch}/o")) == rows_of(
        count_window.count_window_average(spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/in")))


@pytest.mark.parametrize("reverse", [True, False])
def test_count_windows_in_any_landing_order(spark, odd, scratch, reverse):
    table = read_table(spark, odd, "keyed_values")
    stream = shuffled(table, f"{scratch}/in", F.col("arrival_ts"), reverse)
    jobs.count_windows_to_sink(stream, f"{scratch}/c", f"{scratch}/o", 50_000)
    want = count_window.count_window_average(table, 50_000)
    assert rows_of(jobs.counted_windows(spark, f"{scratch}/o")) == rows_of(want)


@pytest.mark.parametrize("reverse", [True, False])
def test_watermarks_in_any_landing_order(spark, odd, scratch, reverse):
    table = read_table(spark, odd, "person_events")
    jobs.watermarks_to_sink(shuffled(table, f"{scratch}/in", F.col("event_id"), reverse), f"{scratch}/c", f"{scratch}/o")
    cols = ["event_id", "split_id", "ts_ms", "periodic_ms", "is_late", "punctuated_ms", "is_late_punctuated"]
    want = watermarks.watermark_columns(table).select(cols)
    assert rows_of(jobs.marked_events(spark, f"{scratch}/o").select(cols)) == rows_of(want)


@pytest.mark.parametrize("reverse", [True, False])
def test_sessions_and_latest_values_in_any_landing_order(spark, odd, scratch, reverse):
    table = read_table(spark, odd, "keyed_values")
    stream = shuffled(table, f"{scratch}/in", F.col("arrival_ts"), reverse)
    jobs.key_sessions_to_table(stream, f"{scratch}/c1", f"{scratch}/o1", 50_000)
    got = sessions.joined(read_partials(spark, f"{scratch}/o1", sessions.SLOTS), 50_000)
    assert_same(got, duck(odd), sql_text("key_sessions"))
    latest = jobs.latest_values_to_table(stream, f"{scratch}/c2", f"{scratch}/o2")
    assert_same(latest.read(spark), duck(odd), sql_text("latest_values"))


def test_a_late_row_joins_two_sessions(spark, scratch):
    files = [[pair(1, 0, 1), pair(2, 99, 2), pair(9, 149, 9)], [pair(3, 49.5, 4), pair(4, 60, None)]]
    stream = land(spark, f"{scratch}/in", files, KEYED_VALUES)
    jobs.key_sessions_to_table(stream, f"{scratch}/c", f"{scratch}/o", 50_000)
    got = sessions.joined(read_partials(spark, f"{scratch}/o", sessions.SLOTS), 50_000)
    # 99 s to 149 s is a gap of exactly 50 s, which splits.
    assert sorted((r.n_values, r.total) for r in got.collect()) == [(1, 9), (3, 7)]


@pytest.mark.parametrize("cuts", [(0.5,), (0.2, 0.21, 0.7)])
def test_trending_words_are_published_once_as_windows_close(spark, odd, scratch, cuts):
    table, us = read_table(spark, odd, "text_lines"), F.unix_micros("arrival_ts")
    lo, hi = table.agg(F.min(us), F.max(us)).first()
    bounds, published = [lo, *[lo + int((hi - lo) * c) for c in cuts], hi + 1], []
    for i in range(len(bounds) - 1):
        piece = table.where((us >= bounds[i]) & (us < bounds[i + 1]))
        piece.orderBy(F.rand(i)).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        jobs.trending_words(read_folder_stream(spark, f"{scratch}/in", TEXT_LINES), f"{scratch}/c", f"{scratch}/o")
        sink = read_partials(spark, f"{scratch}/o", "window_start timestamp, rank int, word string, count bigint")
        published.append(sink.count())
    assert published == sorted(set(published))
    assert_same(sink, duck(odd), sql_text("trending_words"))


def test_trending_words_keep_only_the_newest_window_between_runs(spark, scratch):
    # Made-up lines; nulls, copies, and lines without words or behind a published window.
    def said(line_id, second, line):
        return line_id, "p", None if second is None else T0 + dt.timedelta(seconds=second), line

    runs = [[said(1, 0, "b a b"), said(1, 0, "b a b"), said(2, 1, None), said(3, 5, "c"), said(4, None, "x")],
            [said(5, 2, "late"), said(6, 9.999, "c d"), said(7, 10, "  ")],
            [],
            [said(8, 14, "e"), said(9, 21, None)]]
    from_t0, kept = F.unix_seconds("window_start") - int(T0.timestamp()), []
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, TEXT_LINES).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        jobs.trending_words(read_folder_stream(spark, f"{scratch}/in", TEXT_LINES), f"{scratch}/c", f"{scratch}/o")
        table = Snapshots(f"{scratch}/c/open_window", "window_start timestamp, word string, count bigint").read(spark)
        kept += [tuple(r) for r in table.select(from_t0, "word", "count").collect()]
    assert kept == [(5, "c", 1), (10, None, 1), (10, None, 1), (20, None, 1)]
    sink = read_partials(spark, f"{scratch}/o", "window_start timestamp, rank int, word string, count bigint")
    assert sorted(tuple(r) for r in sink.select(from_t0, "rank", "word", "count").collect()) == [
        (0, 1, "b", 4), (0, 2, "a", 2), (5, 1, "c", 2), (5, 2, "d", 1), (10, 1, "e", 1)]
    # A single micro-batch for each run publishes all that the run closes.
    assert len([n for n in fsio.list_names(f"{scratch}/o") if n.startswith("batch=")]) == len(runs)
