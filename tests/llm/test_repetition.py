"""Runs of repeated words against a search over all periods."""

import random

import pytest

from streamtally.llm import repetition


def plain_runs(words):
    """Every stretch in which words a period apart agree, by its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(12, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng):
    """Random words with phrases that repeat, in full and in part."""
    letters = [str(i) for i in range(rng.choice([1, 2, 3, 9]))]
    words = []
    for _ in range(rng.randrange(1, 7)):
        phrase = [rng.choice(letters) for _ in range(rng.randrange(1, 12))]
        words += (phrase * rng.randrange(1, 7))[:rng.randrange(1, 50)]
    return [w.encode() for w in words]


def test_runs_equal_those_of_a_plain_search():
    rng, with_runs = random.Random(5), 0
    for _ in range(1500):
        words = made_up_words(rng)
        want = plain_runs(words)
        assert repetition.find_runs(words) == want, words
        with_runs += bool(want)
    assert with_runs > 500


def test_famous_words_full_of_runs():
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for text in (fibonacci[-1], "a" * 700, "".join("ab"[bin(i).count("1") % 2] for i in range(512)), "ab" * 300 + "aab" * 99):
        words = [c.encode() for c in text]
        assert repetition.find_runs(words) == plain_runs(words)


def test_very_long_texts_take_time_in_proportion():
    words = [b"same"] * 100_000 + [str(i % 700).encode() for i in range(100_000)]
    assert repetition.find_runs(words) == [(0, 100_000, 1), (100_000, 100_000, 700)]


@pytest.mark.parametrize("partitions", [1, 4])
def test_texts_lose_their_repeats(spark, partitions):
    rows = [(1, "x " + "a\tb\x0bc " * 5 + "y"), (2, None), (3, ""), (3, " \n"), (None, "é b"), (4, "a " * 11), (5, "a  " * 12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs").repartition(partitions)
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repetition.repetitions(frame).collect())
    assert got == [(0, 1, [], "é b"), (1, 17, [(1, 15, 3)], "x a b c y"), (2, 0, [], ""), (3, 0, [], ""), (3, 0, [], ""),
                   (4, 11, [], " ".join("a" * 11)), (5, 12, [(0, 12, 1)], "a")]
    assert repetition.repetitions(frame.limit(0)).count() == 0
