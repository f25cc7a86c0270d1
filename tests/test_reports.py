"""Reports over whole tables, on rows at the edges of what they allow."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from streamtally.operators import corrections, ordered
from streamtally.operators.distinctive import distinctive_words
from streamtally.operators.expiry import expiry_report
from streamtally.operators.intervals import merged_ranges
from streamtally.operators.outliers import set_apart
from streamtally.operators.profiles import person_profiles
from streamtally.operators.ranks import medians
from streamtally.operators.silence import longest_silence

LOW, HIGH = -(2 ** 63), 2 ** 63 - 1


def merged(spark, rows, parts):
    ranges = spark.createDataFrame(rows, "lo bigint, hi bigint")
    return sorted((r.lo, r.hi, r.n_requests, int(r.saved_reads)) for r in merged_ranges(ranges, parts=parts).collect())


def test_touching_ranges_merge_across_partitions(spark):
    rows = [(1, 100), (50, 120), (121, 130), (140, 140), (9, 8)]
    for parts in (None, 1, 5):
        assert merged(spark, rows, parts) == [(1, 130, 3, 51), (140, 140, 1, 0)]


def test_a_long_range_covers_many_partitions(spark):
    rows = [(0, 10_000)] + [(i, i + 1) for i in range(0, 9_000, 10)] + [(10_002, 10_002)]
    assert merged(spark, rows, 16) == [(0, 10_000, 901, 1800), (10_002, 10_002, 1, 0)]


def test_ranges_at_the_limits_do_not_overflow(spark):
    assert merged(spark, [(LOW, LOW), (LOW + 1, 5), (HIGH, HIGH), (7, HIGH)], 3) == [(LOW, 5, 2, 0), (7, HIGH, 2, 1)]
    assert merged(spark, [(LOW, HIGH), (LOW, HIGH)], 2) == [(LOW, HIGH, 2, 2 ** 64)]
    assert merged(spark, [], None) == []


def test_medians_are_exact_over_the_whole_range(spark):
    groups = {"a": [5], "b": [HIGH, LOW, -1, 0], "c": [70_000, 65_536, 65_535, 65_536, -65_537]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v bigint")
    got = medians(rows.groupBy("g", "v").agg(F.count("v").alias("n")).persist(), "g", "v", "n").collect()
    assert {r.g: r.median for r in got} == {g: sorted(v)[(len(v) + 1) // 2 - 1] for g, v in groups.items()}


def test_the_earliest_of_equally_long_silences_counts(spark):
    at = [dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s) for s in (0, 3, 6, 6, 30, 54)]
    rows = spark.createDataFrame([("a", t) for t in at] + [("b", at[0])] * 2, "feed string, ts timestamp")
    got = {r.feed: r for r in longest_silence(rows, ["feed"]).select(
        "feed", "n_records", "silence_us", F.unix_seconds("silence_start").alias("start")).collect()}
    start = int(at[0].timestamp())
    assert (got["a"].n_records, got["a"].silence_us, got["a"].start) == (6, 24_000_000, start + 6)
    assert (got["b"].n_records, got["b"].silence_us, got["b"].start) == (2, 0, start)


def test_corrections_reach_the_published_table(spark, scratch):
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    before = spark.createDataFrame([(day, "a", 2), (day, None, 1), (day - dt.timedelta(days=9), "a", 5)], corrections.COUNTS)
    corrections.publish(before, f"{scratch}/t")
    late = spark.createDataFrame([(day, None, 3), (day, "b", 1), (day + dt.timedelta(days=1), "c", 1)],
                                 "window_start timestamp, name string, late bigint")
    changes = corrections.correct(f"{scratch}/t", late, f"{scratch}/changes")
    assert {(r.name, r.published, r.late, r.corrected) for r in changes.collect()} == {
        (None, 1, 3, 4), ("b", 0, 1, 1), ("c", 0, 1, 1)}
    after = corrections.published(spark, f"{scratch}/t")
    assert sorted((r.name or "", r.events) for r in after.collect()) == [("", 4), ("a", 2), ("a", 5), ("b", 1), ("c", 1)]


def test_outliers_anywhere_in_the_64_bit_range(spark, scratch):
    keys = {1: [4, 5, 6, 7, 90], 2: [HIGH, HIGH - 1, HIGH - 2, LOW], 3: [5, 5, 5, 900], 4: [LOW, HIGH], 5: [None], 6: [0, 10, 20, 120]}
    rows = [(k, i, v) for k, values in keys.items() for i, v in enumerate([*values, None])]
    pairs = spark.createDataFrame(rows, "key bigint, seq bigint, value bigint")
    got = sorted((r.key, r.value, r.median, int(r.spread)) for r in set_apart(pairs, scratch).collect())
    # Key 6: 120 is exactly 11 spreads from the median 10.
    assert got == [(1, 90, 6, 1), (2, LOW, HIGH - 2, 1), (6, 120, 10, 10)]
    others = spark.read.parquet(f"{scratch}/pairs")
    assert others.columns == pairs.columns and others.count() == len(rows) - len(got)
    assert set_apart(pairs.limit(0), f"{scratch}/none").count() == 0


def replayed(rows: list, ttl: int) -> tuple:
    """One value at a time: averages, lost and waiting values, most held at once."""
    waiting, held, averages, lost = {}, [], 0, 0
    for at, _, key in sorted(rows):
        since = waiting.pop(key, None)
        if since is not None and at - since < ttl:
            averages += 1
            held.append((since, at))
            continue
        if since is not None:
            lost += 1
            held.append((since, since + ttl))
        waiting[key] = at
    held += [(since, since + ttl) for since in waiting.values()]
    peak = max((sum(a <= moment < b for a, b in held) for moment, _ in held), default=0)
    return averages, lost, len(waiting), peak


def test_expiry_times_equal_a_replay(spark):
    rng, start = random.Random(5), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(rng.randrange(4000), seq, rng.choice([1, 1, 1, 2, 3])) for seq in range(400)]
    rows += rows[:9]                                                  # delivered again
    pairs = spark.createDataFrame([(k, s, 1, start + dt.timedelta(seconds=at)) for at, s, k in rows] + [(1, 900, None, start)],
                                  "key bigint, seq bigint, value bigint, arrival_ts timestamp")
    ttls = [1, 7, 30, 5000]
    got = {r.ttl_s: tuple(r)[1:] for r in expiry_report(pairs, ttls).collect()}
    assert got == {ttl: replayed(rows, ttl) for ttl in ttls}
    assert [tuple(r) for r in expiry_report(pairs.limit(0), [5]).collect()] == [(5, 0, 0, 0, 0)]


def test_more_values_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 20)
    rng, start = random.Random(6), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(rng.randrange(9000), seq, rng.choice([1, 1, 2, 3])) for seq in range(300)]
    pairs = spark.createDataFrame([(k, s, 1, start + dt.timedelta(seconds=at)) for at, s, k in rows],
                                  "key bigint, seq bigint, value bigint, arrival_ts timestamp")
    report = expiry_report(pairs, [7, 90])
    assert {r.ttl_s: tuple(r)[1:] for r in report.collect()} == {ttl: replayed(rows, ttl) for ttl in (7, 90)}
    plan = report._jdf.queryExecution().executedPlan().toString()
    shared = [int(n) for n in re.findall(r"hashpartitioning\(slice#\w+, minute#\w+, (\d+)\)", plan)]
    assert shared and min(shared) >= 300 // 20


def test_values_waiting_over_a_full_hour_are_still_held(spark):
    hour = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    rows = [(key, key, 1, hour + dt.timedelta(seconds=at)) for key, at in ((1, -2), (2, -1), (3, 1), (4, 40))]
    pairs = spark.createDataFrame(rows, "key bigint, seq bigint, value bigint, arrival_ts timestamp")
    assert {r.ttl_s: r.peak_state for r in expiry_report(pairs, [1, 2, 30, 7200]).collect()} == {1: 1, 2: 2, 30: 3, 7200: 4}


def test_doubled_counts_keep_the_distinctive_words(spark):
    rows = [("a", "x", 5), ("a", "y", 5), ("a", "", 1), ("b", "x", 1), ("b", "z", 3), ("b", "w", 3)]
    once, twice = ([tuple(r) for r in distinctive_words(spark.createDataFrame(
        [(p, w, n * times) for p, w, n in rows], "producer string, word string, count bigint"), "producer", 2)
        .orderBy("producer", "rank").collect()] for times in (1, 2))
    assert [r[:4] for r in once] == [("a", 1, "y", 5), ("a", 2, "x", 5), ("b", 1, "w", 3), ("b", 2, "z", 3)]
    assert twice == [(*r[:3], 2 * r[3], 2 * r[4]) for r in once]


def test_case_and_outer_white_space_never_split_a_person(spark):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    names = ["Zoé", "\u2003ZOÉ\n", "Zoé", "zoé\x85", "Zo é", " \t\u3000", "", None]
    rows = [(i, name, [30, 31, None][i % 3], i % 2 == 0, at + dt.timedelta(seconds=i)) for i, name in enumerate(names)]
    events = spark.createDataFrame(rows + rows[1:2] * 5, "event_id bigint, name string, age int, is_special boolean, ingest_ts timestamp")
    got = {r.person: tuple(r)[1:6] for r in person_profiles(events).collect()}
    assert got == {"zoé": ("Zoé", 3, 4, 2, 30), "zo é": ("Zo é", 1, 1, 1, 31)}
