"""Stream jobs whose exact output depends on the clock or the engine: their laws."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of
from streamtally.plans import event_jobs, int_jobs, range_jobs, stream_jobs
from streamtally.sources.tables import read_table


def test_ingestion_time_stamps_every_row_within_the_run(spark, sf0001):
    before = dt.datetime.now()
    out = stream_jobs.ingestion_time(spark, sf0001)
    after = dt.datetime.now()
    events = read_table(spark, sf0001, "person_events")
    assert out.count() == events.count()
    lo, hi = out.agg(F.min("ingest_time"), F.max("ingest_time")).first()
    assert before - dt.timedelta(seconds=1) <= lo <= hi <= after + dt.timedelta(seconds=1)


def test_sink_lifecycle_opens_writes_and_closes(spark, sf0001):
    calls = stream_jobs.custom_sink_lifecycle(spark, sf0001).collect()
    by_partition = {}
    for c in calls:
        by_partition.setdefault(c.partition, []).append(c)
    for rows in by_partition.values():
        rows.sort(key=lambda r: r.seq_no)
        assert rows[0].call == "open" and rows[-1].call == "close"
        assert all(r.call == "write" for r in rows[1:-1])
    writes = [c for c in calls if c.call == "write"]
    sums = int_jobs.window_all_sum(spark, sf0001).collect()
    assert sorted(w.line for w in writes) == sorted(f"开始写入:{'null' if r.total is None else r.total}" for r in sums)


def test_engine_watermark_closes_every_window_it_has_passed(spark, sf0001):
    got = {(r.window_start, r.name): r.events for r in stream_jobs.event_time_window_count_stream(spark, sf0001).collect()}
    events = read_table(spark, sf0001, "person_events").where(F.col("ts_ms").isNotNull())
    watermark = events.agg(F.max("ts_ms")).first()[0] - 3000
    start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(5000))
    # The engine's watermark starts at the epoch, so windows up to there never open.
    closed = events.where((start + 5000 > 0) & (start + 5000 <= watermark)).groupBy(F.timestamp_millis(start).alias("w"), "name")
    assert got == {(r.w, r.name): r["count"] for r in closed.count().collect()}


def test_random_bits_sum_to_the_number_of_ones(spark, sf0001):
    sums = stream_jobs.random_bits_job(spark, sf0001)
    total = sums.agg(F.sum("total")).first()[0]
    bits = int_jobs.random_int_source(spark, sf0001)
    records = read_table(spark, sf0001, "int_records")
    ones = records.select("seq").join(bits, "seq").agg(F.sum("value")).first()[0]
    assert total == ones


def test_live_counts_total_all_tokens(spark, sf0001):
    live = stream_jobs.live_window_word_count(spark, sf0001).agg(F.sum("count")).first()[0]
    batch = stream_jobs.word_count_stream(spark, sf0001).agg(F.sum("count")).first()[0]
    assert live == batch


def test_event_records_fill_missing_time_with_one_run_time(spark, sf0001):
    out = event_jobs.event_records(spark, sf0001)
    events = read_table(spark, sf0001, "person_events")
    assert out.count() == events.count()
    assert out.where(F.col("is_special").isNull()).count() == 0
    filled = out.join(events.where(F.col("ts_ms").isNull()).select("event_id"), "event_id", "left_semi")
    assert filled.select("ts_ms").distinct().count() <= 1


def test_range_window_sum_totals_every_value(spark, odd):
    sums = range_jobs.range_window_sum(spark, odd).agg(F.sum("n_values"), F.sum("total")).first()
    per = range_jobs.range_source_sum(spark, odd).agg(F.sum("n_values"), F.sum("total")).first()
    assert tuple(sums) == tuple(per)


def test_bounded_source_reads_the_same_as_stream_and_table(spark, odd):
    streamed = stream_jobs.bounded_source_stream(spark, odd)
    table = event_jobs.bounded_source(spark, odd)
    assert streamed.columns == table.columns
    assert rows_of(streamed) == rows_of(table)
    n = table.count()
    assert sorted(r[0] for r in streamed.select("position").collect()) == list(range(1, n + 1))
