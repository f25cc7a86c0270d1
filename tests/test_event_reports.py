"""Window releases, events in time order and mentions against plain loops over small rows."""

import datetime as dt
import random

import pytest

from streamtally.operators.mentions import near_mentions, pieces
from streamtally.operators.releases import window_releases
from streamtally.schemas import PERSON_EVENTS, TEXT_LINES
from streamtally.sources.tables import read_folder_stream
from streamtally.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at(second):
    return T0 + dt.timedelta(seconds=second)


def made_up_events(seed, n=300, splits=3):
    """Events out of order, some without a time, before the epoch or far ahead, and some twice."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        ts = rng.choice([None, -rng.randrange(20_000), *[i * 700 + rng.randrange(-9000, 9000)] * 12])
        if i == n // 2:
            ts = 10 ** 9
        name, ingested = rng.choice(["Ann", "ann", "", None]), at(i + rng.randrange(-20, 20))
        row = (i, rng.randrange(splits), name, 30, None, ts, ingested)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def watermarks_of(rows):
    """Per split, the rows in order with the watermark before and after each."""
    marked = {}
    for row in sorted(rows, key=lambda r: r[0]):
        own = marked.setdefault(row[1], [])
        before = own[-1][2] if own else None
        after = max([-3000 if before is None else before, *([] if row[5] is None else [row[5] - 3000])])
        own.append((row, before, after))
    return marked


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_windows_are_released_when_every_split_has_passed(spark, seed):
    # One split only sees the far time, so the last windows are never released.
    rows, want = made_up_events(seed), []
    marked = watermarks_of(rows)
    for start in {r[5] // 5000 * 5000 for r in rows if r[5] is not None}:
        inside = [r for r in rows if r[5] is not None and r[5] // 5000 * 5000 == start]
        passed = [next(((r[6], -s) for r, _, after in own if after >= start + 4999), None) for s, own in marked.items()]
        when, split = (None, None) if None in passed else max(passed)
        want.append((EPOCH + dt.timedelta(milliseconds=start), len(inside), when, None if split is None else -split,
                     0 if when is None else sum(r[6] > when for r in inside)))
    assert {w[2] is None for w in want} == {True, False}
    got = window_releases(spark.createDataFrame(rows, PERSON_EVENTS), 3000, 5000, bucket_span=16)
    utc = [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in got.collect()]
    assert sorted(utc) == sorted(want)


@pytest.mark.parametrize("backwards", [False, True])
def test_events_return_to_the_order_of_their_times(spark, scratch, backwards):
    rows, want, late, untimed = made_up_events(4), [], 0, 0
    for split, own in watermarks_of(rows).items():
        untimed += sum(r[5] is None for r, _, _ in own)
        timed = [(r, before) for r, before, _ in own if r[5] is not None]
        kept = [r for r, before in timed if before is None or r[5] > before]
        late += len(timed) - len(kept)
        for n, r in enumerate(sorted(kept, key=lambda r: (r[5], r[0])), 1):
            want.append((split, n, r[0], r[5], next((o[0] for o, _, after in own if after >= r[5]), None)))
    files = [rows[:120], rows[120:121], rows[121:]]
    for i, part in enumerate(reversed(files) if backwards else files):
        spark.createDataFrame(part, PERSON_EVENTS).coalesce(1).write.parquet(f"{scratch}/in/{i}")
    stream = read_folder_stream(spark, f"{scratch}/in", PERSON_EVENTS, max_files_per_trigger=1)
    got = jobs.events_in_time_order(stream, f"{scratch}/c", f"{scratch}/s", f"{scratch}/o")
    assert sorted(want) == sorted(
        (r.split_id, r.position, r.event_id, r.ts_ms, r.released_by) for r in got.collect())
    assert late > 0 and spark.read.parquet(f"{scratch}/o/late").count() == late
    assert untimed > 0 and spark.read.parquet(f"{scratch}/o/untimed").count() == untimed


def test_mentions_match_whole_pieces_within_reach(spark):
    lines = [(1, "p", at(0), "Ann met  Bob"), (2, "p", at(60), "Ann Ann"), (2, "p", at(60), "Ann Ann"),
             (3, "p", at(61), "Ann"), (4, "p", at(20), "ann Ann, Bob"), (5, "p", at(5), None), (6, "p", at(0), "Ann")]
    events = [(1, 0, "Ann", 1, None, 0, at(0)), (1, 0, "Ann", 1, None, 0, at(0)), (2, 0, "Ann", 1, None, 0, at(30)),
              (3, 0, "", 1, None, 0, at(0)), (4, 0, None, 1, None, 0, at(0)), (5, 0, "Bob", 1, None, 0, at(-61)),
              (6, 0, "Bob", 1, None, 0, at(11)), (7, 0, "Eve", 1, None, 0, at(0))]
    got = near_mentions(pieces(spark.createDataFrame(lines, TEXT_LINES)), spark.createDataFrame(events, PERSON_EVENTS))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "Ann", 3, 1), (2, "Ann", 4, 1), (3, "", 0, None), (4, None, 0, None), (5, "Bob", 0, None),
        (6, "Bob", 2, 4), (7, "Eve", 0, None)]


def test_words_that_are_no_names_are_not_shuffled(spark):
    lines = [(i, "p", at(i), " ".join(f"word{j}" for j in range(200)) + " Ann") for i in range(50)]
    said = pieces(spark.createDataFrame(lines, TEXT_LINES))
    people = spark.createDataFrame([(1, 0, "Ann", 1, None, 0, at(10))], PERSON_EVENTS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = near_mentions(said, people)
        assert [tuple(r) for r in got.collect()] == [(1, "Ann", 50, 10)]
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_mentions_do_not_depend_on_which_stream_runs_ahead(spark, scratch):
    rng = random.Random(5)
    lines = [(i, "p", at(rng.randrange(900)), rng.choice(["Ann", "Ann Bob", "Bob", "no one"])) for i in range(400)]
    events = [(i, 0, rng.choice(["Ann", "Bob"]), 1, None, 0, at(rng.randrange(900))) for i in range(200)]
    for i in range(3):
        # Messages land from the latest to the earliest, all events in the second run.
        spark.createDataFrame(sorted(lines, key=lambda r: r[2])[2 - i::3], TEXT_LINES).write.parquet(f"{scratch}/l/{i}")
        spark.createDataFrame(events if i == 1 else events[:1], PERSON_EVENTS).write.parquet(f"{scratch}/e/{i}")
        said = read_folder_stream(spark, f"{scratch}/l", TEXT_LINES, 2)
        people = read_folder_stream(spark, f"{scratch}/e", PERSON_EVENTS, 1)
        got = jobs.person_mentions(said, people, f"{scratch}/c", f"{scratch}/o")
    want = []
    for event_id, _, name, *_, when in events:
        near = [(abs(t - when), i) for i, _, t, line in lines
                if name in line.split(" ") and abs(t - when) <= dt.timedelta(seconds=60)]
        want.append((event_id, name, len(near), min(near)[1] if near else None))
    assert sorted(tuple(r) for r in got.collect()) == want
