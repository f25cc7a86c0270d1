"""Tokenizing and word counts, keyed and windowed.

Counting is a two-phase hash aggregate: each task pre-aggregates its own words
before the shuffle, so a word holding a large share of all tokens costs one
partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import pair_text, tokens
from streamtally.functions.timecols import window_start


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the kept columns, ``pos`` (0-based index) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens(line_col)).alias("pos", "word"))


def words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token with the kept columns and ``word`` (no position)."""
    return lines.select(*keep, F.explode(tokens(line_col)).alias("word"))


def count_words(lines: DataFrame, line_col: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """Token count per word, optionally per extra key columns: ``*by, word, count``."""
    return (words(lines, line_col, keep=by)
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count")))


def render_counts(counts: DataFrame) -> DataFrame:
    """Add ``line``: the text '(word,count)' a batch print of a pair gives."""
    return counts.withColumn("line", pair_text(F.col("word"), F.col("count")))


def window_word_counts(lines: DataFrame, ts_col: str = "arrival_ts", size_ms: int = 5000,
                       line_col: str = "line") -> DataFrame:
    """Token count per word and epoch-aligned tumbling window of ``ts_col``."""
    with_window = lines.select(window_start(ts_col, size_ms).alias("window_start"), line_col)
    return count_words(with_window, line_col, by=("window_start",))
