"""Time expressions: epoch conversions and epoch-aligned tumbling windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(col_(ts))


def epoch_us(ts: Column | str) -> Column:
    return F.unix_micros(col_(ts))


def ms_to_ts(ms: Column | str) -> Column:
    """An epoch-millisecond long as a timestamp (null stays null)."""
    return F.timestamp_millis(col_(ms))


def window_start(ts: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``.

    Exact integer arithmetic; ``pmod`` keeps times before the epoch in the
    window before it.
    """
    size_us = F.lit(size_ms * 1000)
    us = epoch_us(ts)
    return F.timestamp_micros(us - F.pmod(us, size_us))


def window_start_of_ms(ms: Column | str, size_ms: int) -> Column:
    """Window start for an epoch-millisecond long, as a timestamp."""
    m = col_(ms)
    return F.timestamp_millis(m - F.pmod(m, F.lit(size_ms)))


def now_ms() -> Column:
    """The query's start time in epoch milliseconds: one value per query or micro-batch."""
    return F.unix_millis(F.current_timestamp())
