"""The single-space tokenizer against the JDK's String.split(" ") behaviour."""

import pytest
from pyspark.sql import functions as F

from streamtally.functions.text import pair_text, tokens
from streamtally.operators import wordcount

CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("a  ", ["a"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\nb", ["a\nb"]),
    ("a \n", ["a", "\n"]),
    ("\ta ", ["\ta"]),
    ("É ｆｕｌｌ 漢字 😀", ["É", "ｆｕｌｌ", "漢字", "😀"]),
]


def java_split(s):
    """String.split(" "): split at each space, then drop trailing empty strings."""
    parts = s.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


@pytest.mark.parametrize("line,expected", CASES)
def test_tokens_match_jdk(spark, line, expected):
    assert java_split(line) == expected
    got = spark.createDataFrame([(line,)], "line string").select(tokens("line").alias("t")).first()["t"]
    assert got == expected


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "line_id long, line string")
    rows = wordcount.tokenize(df).collect()
    assert [(r.line_id, r.pos, r.word) for r in rows] == [(2, 0, "x")]


def test_two_lines_count_nine_words(spark):
    lines = spark.createDataFrame([("Who's there?",), ("I think I hear them. Stand, ho! Who's there",)],
                                  "line string")
    counts = {r.word: r["count"] for r in wordcount.count_words(lines).collect()}
    assert len(counts) == 9
    assert counts["Who's"] == 2 and counts["I"] == 2 and counts["there?"] == 1 and counts["there"] == 1
    assert sum(counts.values()) == 11


def test_rendered_line(spark):
    df = spark.createDataFrame([("Who's", 2), ("x", None)], "word string, count long")
    got = [r.t for r in df.select(pair_text(F.col("word"), F.col("count")).alias("t")).collect()]
    assert got == ["(Who's,2)", "(x,null)"]


def test_window_counts_example(spark):
    # 'a b' at 0 ms, 'a' at 4,999 ms and 'a' at 5,000 ms.
    df = spark.createDataFrame([(0, "a b"), (4999, "a"), (5000, "a")], "ms long, line string") \
        .withColumn("arrival_ts", F.timestamp_millis("ms"))
    got = sorted((F_ms, w, c) for F_ms, w, c in
                 [(r.window_start.timestamp() * 1000, r.word, r["count"])
                  for r in wordcount.window_word_counts(df).collect()])
    assert got == [(0.0, "a", 2), (0.0, "b", 1), (5000.0, "a", 1)]
