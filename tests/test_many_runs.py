"""Streams run again and again on one checkpoint, with rows landing late."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from streamtally.operators import wordcount
from streamtally.schemas import INT_RECORDS, KEYED_VALUES, TEXT_LINES
from streamtally.sources.tables import read_folder_stream, read_table, read_table_stream
from streamtally.streaming import fsio, jobs
from streamtally.streaming.partials import read_sums

T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_ingest_keeps_late_originals_and_drops_late_copies(spark, scratch):
    runs = [[(1, 7, 10, at(0)), (2, 7, None, at(1)), (3, 7, 30, at(9000)), (3, 7, 30, at(9000))],
            [(4, 7, 40, at(-7200)), (1, 7, 10, at(0)), (2, 7, None, at(1)), (5, 7, 50, at(9001))]]
    for i, rows in enumerate(runs):
        land(spark, rows, KEYED_VALUES, f"{scratch}/in/{i}")
        stream = read_folder_stream(spark, f"{scratch}/in", KEYED_VALUES)
        totals = jobs.ingest_clean(stream, "value", "seq", "arrival_ts", f"{scratch}/ckpt", f"{scratch}/out")
    assert totals == {"records": 8, "accepted": 4, "repeated": 2, "quarantined": 2}
    clean = spark.read.parquet(f"{scratch}/out/clean")
    assert sorted(r.seq for r in clean.select("seq").collect()) == [1, 3, 4, 5]
    assert [r.seq for r in spark.read.parquet(f"{scratch}/out/quarantine").select("seq").collect()] == [2, 2]


@pytest.mark.parametrize("expiry_ms, pairs", [(2_000, []), (600_000, [(7, 1, 2, 15)])])
def test_waiting_values_expire_by_the_clock_between_runs(spark, scratch, expiry_ms, pairs):
    for i, row in enumerate([(1, 7, 10, at(0)), (2, 7, 20, at(1))]):
        land(spark, [row], KEYED_VALUES, f"{scratch}/in/{i}")
        stream = read_folder_stream(spark, f"{scratch}/in", KEYED_VALUES)
        jobs.count_windows_to_sink(stream, f"{scratch}/ckpt", f"{scratch}/out", None, wall_clock_ttl_ms=expiry_ms)
        time.sleep(2.5)
    assert [tuple(r) for r in jobs.counted_windows(spark, f"{scratch}/out").collect()] == pairs


def test_each_window_reaches_the_sink_once(spark, scratch):
    for i, rows in enumerate([[(1, 0, at(0), 1), (2, 0, at(6), 5)], [(3, 0, at(1), 2), (4, 0, at(11), 7)]]):
        for k, row in enumerate(rows):
            land(spark, [row], INT_RECORDS, f"{scratch}/in/{i}{k}")
        stream = read_folder_stream(spark, f"{scratch}/in", INT_RECORDS, max_files_per_trigger=1)
        jobs.window_sums_to_sink(stream, f"{scratch}/ckpt", f"{scratch}/out")
    lines = spark.read.parquet(f"{scratch}/out/delivered").where("call = 'write'")
    assert sorted(r.line for r in lines.collect()) == ["开始写入:1", "开始写入:5", "开始写入:7"]


def test_a_folder_is_drained_over_many_batches(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "text_lines")
    table.repartition(12).write.parquet(f"{scratch}/text_lines.parquet")
    stream = read_table_stream(spark, scratch, "text_lines", max_files_per_trigger=2)
    jobs.word_counts_to_table(stream, f"{scratch}/ckpt", f"{scratch}/out", window_ms=5000)
    assert len([n for n in fsio.list_names(f"{scratch}/out") if n.startswith("batch=")]) == 6
    got = read_sums(spark, f"{scratch}/out", "window_start timestamp, word string, count bigint", ["count"])
    assert rows_of(got) == rows_of(wordcount.window_word_counts(table).select("window_start", "word", "count"))
    assert stream.schema == TEXT_LINES


def test_open_windows_are_held_back(spark):
    counts = spark.createDataFrame([(at(0), "a", 1), (at(5), "b", 1)], "window_start timestamp, word string, count long")
    now = int(at(9).timestamp() * 1000)
    assert [r.word for r in jobs.closed_windows(counts, now).collect()] == ["a"]


def test_only_a_missing_sink_reads_as_empty(spark, scratch):
    assert jobs.read_sink(spark, f"{scratch}/none", "a long").count() == 0
    fsio.write_text(f"{scratch}/broken/part-0.parquet", "not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.read_sink(spark, f"{scratch}/broken", "a long").agg(F.sum("a")).collect()


def test_paths_mean_what_they_mean_to_spark(spark, scratch):
    fsio.write_text(f"file:{scratch}/a/1.json", "{\"n\": 1}")
    fsio.write_text(f"{scratch}/a/1.json", "{\"n\": 2}")
    assert fsio.read_json(f"file://{scratch}/a/1.json") == {"n": 2}
    assert fsio.list_names(f"{scratch}/a") == ["1.json"] and fsio.list_names(f"{scratch}/b") == []
    assert fsio.is_dir(f"{scratch}/a") and not fsio.is_dir(f"{scratch}/a/1.json")
    spark.conf.set("fs.viewfs.mounttable.cut.link./in", f"file://{scratch}")
    assert fsio.exists("viewfs://cut/in/a/1.json")
