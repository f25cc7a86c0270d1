"""Count-window averages: hand-worked cases, a sequential model, batch and stream."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from models import count_windows
from streamtally.operators import count_window

SCHEMA = "key long, seq long, value long, ms long"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("arrival_ts", F.timestamp_millis("ms")).drop("ms")


def averages(spark, rows, ttl_ms=None, bucket_us=count_window.DEFAULT_BUCKET_US,
             coarse_us=count_window.COARSE_BUCKET_US, heavy_share=1e-5):
    df = count_window.count_window_average(frame(spark, rows), ttl_ms, bucket_us,
                                           coarse_us=coarse_us, heavy_share=heavy_share)
    return sorted(tuple(r) for r in df.collect())


def test_five_values_give_two_averages(spark):
    rows = [(1, i, v, 0) for i, v in enumerate([3, 5, 7, 4, 2])]
    assert [r[3] for r in averages(spark, rows)] == [4, 5]
    pend = count_window.pending_windows(frame(spark, rows)).collect()
    assert [(r.pending_seq, r.pending_value, r.pending_count) for r in pend] == [(4, 2, 1)]


def test_hand_cases_with_expiry(spark):
    ttl = 50_000
    cases = [
        ([-3, -4], [0, 1], [-3]),
        ([9], [0], []),
        ([3, 5], [0, 49_999], [4]),
        ([3, 5, 7], [0, 50_000, 50_001], [6]),
        ([3, 5, 7, 4], [0, 1, 90_000, 90_001], [4, 5]),
    ]
    for values, times, want in cases:
        rows = [(7, i, v, t) for i, (v, t) in enumerate(zip(values, times))]
        got = averages(spark, rows, ttl_ms=ttl, bucket_us=7_000_000)
        assert [r[3] for r in got] == want, (values, times)
        assert [r[1] for r in got] == list(range(1, len(want) + 1))


def test_nulls_are_ignored_and_refresh_nothing(spark):
    rows = [(1, 0, 3, 0), (1, 1, None, 40_000), (1, 2, 5, 60_000)]
    assert averages(spark, rows, ttl_ms=50_000) == []
    assert [r[3] for r in averages(spark, rows)] == [4]


row_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 40), st.one_of(st.none(), st.integers(-10**12, 10**12)),
              st.integers(0, 400)),
    min_size=0, max_size=40)


def dedupe_seq(rows):
    """Rows equal in seq are copies: keep one version per seq, repeated as given."""
    first = {}
    out = []
    for r in rows:
        first.setdefault(r[1], r)
        out.append(first[r[1]])
    return out


@settings(max_examples=15, deadline=None)
@given(row_strategy, st.sampled_from([None, 20, 100]), st.sampled_from([3_000, 50_000, 10_000_000]),
       st.sampled_from([1e-5, 0.4]))
def test_batch_matches_model(spark, rows, ttl, bucket_us, heavy_share):
    # With a share of 0.4 most keys are light and get the coarse 70 ms buckets.
    rows = dedupe_seq(rows)
    want, expired, pending = count_windows(rows, ttl)
    assert averages(spark, rows, ttl, bucket_us, 70_000, heavy_share) == sorted(want)
    if ttl is not None:
        got = count_window.expired_partials(frame(spark, rows), ttl, bucket_us,
                                            coarse_us=70_000, heavy_share=heavy_share).collect()
        assert {r.key: (r.expired, r.dropped_value_sum) for r in got} == expired
    else:
        got = count_window.pending_windows(frame(spark, rows)).collect()
        assert {r.key: (r.pending_seq, r.pending_value) for r in got} == pending
