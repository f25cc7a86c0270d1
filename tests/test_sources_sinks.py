"""Range source, routing, counters, random values and schema checks."""

import os

import pytest
from pyspark.sql import functions as F

from streamtally.functions.randomness import random_below
from streamtally.operators import metrics, routing
from streamtally.sources.range_stream import SOURCE_NAME, RangeRunSource, run_bounds, run_values
from streamtally.sources.ranges import range_values
from streamtally.sources.tables import SchemaMismatch, read_table
from streamtally.streaming.partials import BatchPartials, read_sums
from streamtally.streaming.runner import run_available
from streamtally.streaming.sinks import PrefixLineSink, deliver

REQ = "request_id long, lo long, hi long, num_splits int"


def values(spark, rows, max_split=1 << 20):
    df = spark.createDataFrame(rows, REQ)
    return sorted((r.request_id, r.value) for r in range_values(df, max_split).collect())


def test_ranges_each_value_once(spark):
    got = values(spark, [(1, 1, 5, 2), (2, 7, 7, 3), (3, 5, 4, 2), (4, 1, 100, 2), (5, 1, 9, None), (6, 1, 3, 0)])
    by = {}
    for rid, v in got:
        by.setdefault(rid, []).append(v)
    assert by[1] == [1, 2, 3, 4, 5]
    assert by[2] == [7]
    assert 3 not in by
    assert len(by[4]) == 100 and sum(by[4]) == 5050
    assert by[5] == list(range(1, 10)) and by[6] == [1, 2, 3]


def test_ranges_split_by_size_and_near_limits(spark):
    big = 2 ** 62
    got = values(spark, [(1, 0, 99, 1), (2, big - 3, big + 3, 4), (3, 2 ** 31 - 2, 2 ** 31 + 1, 3)], max_split=7)
    by = {}
    for rid, v in got:
        by.setdefault(rid, []).append(v)
    assert by[1] == list(range(100))
    assert by[2] == list(range(big - 3, big + 4))
    assert by[3] == list(range(2 ** 31 - 2, 2 ** 31 + 2))


@pytest.mark.parametrize("lo,hi,stops,expected", [
    (1, 100, [50, 100, 100], [(1, 50), (51, 100), None]),
    (1, 109, [-2, 18], [None, (1, 18)]),
    (1, 235, [26, 26, 25], [(1, 26), None, None]),
    (5, 9, None, [(5, 9)]),
    (5, 9, [], [(5, 9)]),
    (9, 5, [7], [None]),
    (1, 10, [20, 30], [(1, 10), None]),
])
def test_resume_run_bounds(lo, hi, stops, expected):
    assert [run_bounds(lo, hi, stops, i + 1) for i in range(len(expected))] == expected


def test_routing_examples(spark):
    df = spark.createDataFrame([(1, -1), (2, 0), (3, 1), (4, None)], "seq long, value int")
    tags = {r.seq: r.tag for r in routing.route(df).collect()}
    assert tags == {1: "low", 2: "low", 3: "high", 4: None}
    totals = {r.output: (r.n_rows, r.total) for r in routing.output_totals(routing.route(df)).collect()}
    assert totals == {"main": (4, 0), "high": (1, 1), "low": (2, -1)}
    outs = sorted((r.output, r.seq) for r in routing.outputs_long(routing.route(df)).collect())
    assert outs == [("high", 3), ("low", 1), ("low", 2), ("main", 1), ("main", 2), ("main", 3), ("main", 4)]


def test_counters_on_five_values_and_empty_input(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 4, 6, 9]], "value int")
    got = metrics.run_counted(df, "c", {"records": metrics.record_count(),
                                        "total": metrics.long_sum(F.col("value"))})
    assert (got["records"], got["total"]) == (5, 22)
    empty = spark.createDataFrame([], "value int")
    got = metrics.run_counted(empty, "e", {"records": metrics.record_count(),
                                           "total": metrics.long_sum(F.col("value"))})
    assert (got["records"], got["total"]) == (0, 0)


def test_long_sum_does_not_wrap(spark):
    df = spark.createDataFrame([(2 ** 31 - 1,), (2 ** 31 - 1,)], "value int")
    assert metrics.run_counted(df, "w", {"t": metrics.long_sum(F.col("value"))})["t"] == 2 ** 32 - 2


def test_random_values_depend_only_on_seed_and_id(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "seq")
    a = {r.seq: r.v for r in ids.repartition(3).select("seq", random_below(7, F.col("seq"), 2).alias("v")).collect()}
    b = {r.seq: r.v for r in ids.repartition(11).select("seq", random_below(7, F.col("seq"), 2).alias("v")).collect()}
    c = {r.seq: r.v for r in ids.select("seq", random_below(8, F.col("seq"), 2).alias("v")).collect()}
    assert a == b and a != c
    ones = sum(a.values())
    assert abs(ones / len(a) - 0.5) <= 3 / len(a) ** 0.5


def test_schema_is_checked(spark, scratch):
    spark.createDataFrame([(1, "x")], "seq long, key string").write.parquet(f"{scratch}/keyed_values.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "keyed_values")


def test_resumable_source_pieces_cover_each_value_once(spark, scratch):
    spark.createDataFrame([(1, 1, 100, [50, 100, 100]), (2, -5, 20, None), (3, 10, 9, [3])],
                          "request_id long, lo long, hi long, stop_points array<bigint>") \
        .coalesce(1).write.parquet(f"{scratch}/requests")
    spark.dataSource.register(RangeRunSource)
    for run_no in (1, 2, 3):
        pieces = (spark.readStream.format(SOURCE_NAME).option("path", f"{scratch}/requests")
                  .option("run_no", str(run_no)).option("piece", "7").load())
        writer = run_values(pieces).writeStream.format("parquet").option("path", f"{scratch}/out")
        run_available(writer, f"{scratch}/ckpt")
    got = sorted((r.request_id, r.value, r.run_no) for r in spark.read.parquet(f"{scratch}/out").collect())
    want = sorted([(1, v, 1 if v <= 50 else 2) for v in range(1, 101)] + [(2, v, 1) for v in range(-5, 21)])
    assert got == want


def test_partial_sums_add_up_and_a_replayed_batch_counts_once(spark, scratch):
    sink = BatchPartials(f"{scratch}/t", lambda b: b.groupBy("k").agg(F.count(F.lit(1)).alias("n")))
    first, second = spark.createDataFrame([("a",), ("a",), (None,)], "k string"), spark.createDataFrame([("a",)], "k string")
    for batch, batch_id in ((first, 0), (second, 1), (second, 1)):
        sink(batch, batch_id)
    got = {tuple(r) for r in read_sums(spark, f"{scratch}/t", "k string, n bigint", ["n"]).collect()}
    assert got == {("a", 3), (None, 1)}


def test_a_user_sink_is_closed_when_a_write_raises(spark, scratch):
    class Failing(PrefixLineSink):
        def write(self, value):
            raise ValueError("no room")

        def close(self):
            open(f"{scratch}/closed", "a").close()

    rows = spark.createDataFrame([(None, 1)], "window_start timestamp, value bigint")
    with pytest.raises(Exception, match="no room"):
        deliver(rows, Failing(""), f"{scratch}/out")
    assert os.path.exists(f"{scratch}/closed")
