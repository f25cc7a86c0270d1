"""Watermarks, the bucketed ordered scan and arrival disorder against brute force."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import normalized
from models import disorder, watermarks
from streamtally.operators import delivery, watermarks as wm
from streamtally.operators.ordered import Scan, ordered_scan

EVENT_SCHEMA = "event_id long, split_id int, ts_ms long, is_special boolean"


def test_worked_example(spark):
    ts = [-500, 10000, 7001, 7000, 20000, 15000]
    special = [False, True, False, True, False, True]
    rows = [(i, 0, t, s) for i, (t, s) in enumerate(zip(ts, special))]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = sorted(wm.watermark_columns(df, 3000, bucket_span=2).collect(), key=lambda r: r.event_id)
    assert [r.periodic_ms for r in got] == [-3000, 7000, 7000, 7000, 17000, 17000]
    assert [r.is_late for r in got] == [False, False, False, True, False, True]
    assert [r.punctuated_ms for r in got] == [None, 10000, 10000, 10000, 10000, 15000]
    assert [r.is_late_punctuated for r in got] == [False, False, True, True, False, False]


event_rows = st.lists(
    st.tuples(st.integers(0, 60), st.integers(0, 2),
              st.one_of(st.none(), st.integers(-5000, 30000)), st.one_of(st.none(), st.booleans())),
    max_size=50)


def copies_by_id(rows):
    first = {}
    return [first.setdefault(r[0], r) for r in rows]


@settings(max_examples=12, deadline=None)
@given(event_rows, st.sampled_from([2, 7, 1 << 17]))
def test_watermark_columns_match_model(spark, rows, span):
    rows = copies_by_id(rows)
    want = sorted(watermarks([(e, s, t, bool(sp)) for e, s, t, sp in rows]),
                  key=lambda r: (r[0], r[1]))
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = wm.watermark_columns(df, 3000, bucket_span=span).select(
        "event_id", "split_id", "ts_ms", "periodic_ms", "is_late", "punctuated_ms", "is_late_punctuated")
    assert normalized(got.collect()) == normalized(want)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.one_of(st.none(), st.integers(-9, 9))),
                max_size=40),
       st.sampled_from([1, 4, 100]))
def test_ordered_scan_matches_brute_force(spark, rows, span):
    # Order by (o, value) so that ties are equal rows.
    df = spark.createDataFrame([(g, o, v) for g, o, v in rows], "g int, o int, v int")
    scans = [Scan("count", "n_upto"), Scan("count", "n_before", inclusive=False),
             Scan("sum", "s_upto", F.col("v")), Scan("max", "m_before", F.col("v"), False),
             Scan("min", "mn_upto", F.col("v")), Scan("prev", "p", F.col("v")),
             Scan("next", "nx", F.col("v"))]
    order = [F.col("o"), F.col("v")]
    got = normalized(ordered_scan(df, ["g"], order, F.floor(F.col("o") / span), scans).collect())
    want = []
    for g in {r[0] for r in rows}:
        items = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], (r[2] is not None, r[2] or 0)))
        for i, (_, o, v) in enumerate(items):
            vals = [x[2] for x in items[:i + 1] if x[2] is not None]
            before = [x[2] for x in items[:i] if x[2] is not None]
            want.append((g, o, v, i + 1, i, sum(vals) if vals else None, max(before) if before else None,
                         min(vals) if vals else None, items[i - 1][2] if i else None,
                         items[i + 1][2] if i + 1 < len(items) else None))
    assert got == normalized(want)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 25), st.integers(0, 20)), max_size=40),
       st.sampled_from([2, 5, 1 << 16]), st.sampled_from([1e-5, 0.4]))
def test_arrival_disorder_matches_brute_force(spark, rows, span, heavy_share):
    first = {}
    rows = [first.setdefault(seq, (k, seq, t)) for k, seq, t in rows]
    df = spark.createDataFrame([(k, s, t) for k, s, t in rows], "key long, seq long, us long") \
        .withColumn("arrival_ts", F.timestamp_micros("us"))
    got = {r.key: (r.n_rows, r.n_out_of_order, r.max_delay_us)
           for r in delivery.arrival_disorder(df, seq_span=span, coarse_seq_span=11,
                                              heavy_share=heavy_share).collect()}
    assert got == disorder(rows)
