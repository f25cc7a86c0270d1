"""Approximate text aggregates against exact counts over the same tokens."""

from pyspark.sql import functions as F

from streamtally.operators import wordcount
from streamtally.plans import text_jobs
from streamtally.sources.tables import read_table


def _exact_counts(spark, tables_dir):
    w = wordcount.words(read_table(spark, tables_dir, "text_lines"))
    return w.count(), {r[0]: r[1] for r in w.groupBy("word").count().collect()}


def test_heavy_hitter_words_hold_every_frequent_word_and_no_rare_one(spark, sf001):
    n, exact = _exact_counts(spark, sf001)
    got = {r["word"]: r["est_count"] for r in text_jobs.approx_heavy_hitter_words(spark, sf001).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0005 * n for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.02 * exact[w] for w in got)


def test_distinct_words_within_five_percent(spark, sf001):
    _, exact = _exact_counts(spark, sf001)
    est = text_jobs.approx_distinct_words(spark, sf001).first()["distinct_words"]
    assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_lag_quantiles_land_within_one_percent_of_their_rank(spark, sf001):
    import math

    from streamtally.plans import event_jobs

    ev = read_table(spark, sf001, "person_events").where(F.col("ts_ms").isNotNull())
    lags = {}
    for r in ev.select("split_id", (F.unix_millis("ingest_ts") - F.col("ts_ms")).alias("lag")).collect():
        lags.setdefault(r[0], []).append(r[1])
    got = {r["split_id"]: r for r in event_jobs.approx_event_lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for split, values in lags.items():
        values.sort()
        n = len(values)
        assert got[split]["n_rows"] == n
        for q, col in ((0.5, "p50_lag_ms"), (0.99, "p99_lag_ms")):
            est = got[split][col]
            # 1-based ranks the estimate occupies among the split's lags.
            first = values.index(est) + 1
            last = n - values[::-1].index(est)
            target = math.ceil(q * n)
            assert first - 0.01 * n <= target <= last + 0.01 * n
