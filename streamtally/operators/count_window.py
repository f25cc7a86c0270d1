"""Per-key count windows of two values, with optional expiry of a half-filled window.

Per key, rows are taken in arrival order (``ts`` then ``seq``).  Rows pair up
1-2, 3-4, ...; each complete pair emits the truncated mean of its two values.
With a time-to-live, a row arriving ``ttl`` or more after the key's previous
row finds the pending half-window expired and starts a new segment, in which
pairing starts afresh.  A trailing single row emits nothing.

Scale: a key can hold a large share of all rows, so the order is never
evaluated over a whole key in one task.  Rows are cut into time buckets per
key, fine ones for keys holding a noticeable share of the rows and coarse
ones for the rest (``ordered.skew_aware_bucket``); one shuffle on ``(key, bucket)`` brings each bucket's rows together and
windows number them locally.  Everything that crosses bucket borders (the row
count before the bucket, the last segment start, the pairs already closed,
the last value and time) is derived from one summary row per bucket with
windows over the summaries, then joined back on ``(key, bucket)``.  A bucket's
pairing depends on what came before it only through the parity of the open
segment, so two passes over the rows suffice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.timecols import epoch_us
from streamtally.operators.ordered import HEAVY_SHARE, bucket_of, skew_aware_bucket

DEFAULT_BUCKET_US = 1_000_000
LOWEST = -(2 ** 63)


COARSE_BUCKET_US = 3600 * 1_000_000


def _bucket_of(us, width):
    """Time bucket of a microsecond column, never null (nulls sort first, as the
    lowest bucket), so that every branch reading the rows plans the same shuffle."""
    return F.coalesce(bucket_of(us, width), F.lit(LOWEST))


def _local_positions(rows: DataFrame, ttl_us: int | None) -> DataFrame:
    """Row numbers, previous row and in-bucket segment starts within (key, bucket)."""
    w = Window.partitionBy("key", "_b").orderBy("_ts", "seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("key", "_b")
    lagged = rows.select(
        "*",
        F.row_number().over(w).alias("_i"),
        F.lag("_ts").over(w).alias("_lag_ts"),
        F.lag("value").over(w).alias("_lag_value"),
        F.lead("_ts").over(w).alias("_lead_ts"),
    )
    if ttl_us is None:
        start = F.lit(None).cast("long")
    else:
        start = F.when(F.col("_ts") - F.col("_lag_ts") >= F.lit(ttl_us), F.col("_i").cast("long"))
    starts = lagged.withColumn("_start_i", start)
    current = starts.select(
        "*",
        F.max("_start_i").over(upto).alias("_cur_start"),
        F.min("_start_i").over(whole).alias("_first_start"),
    )
    ipos = F.col("_i") - F.col("_cur_start") + 1
    closed = current.withColumn("_iclose", F.when(ipos % 2 == 0, 1).otherwise(0))
    return closed.withColumn("_iclose_upto", F.sum("_iclose").over(upto))


def _bucket_carry(local: DataFrame, ttl_us: int | None, key_offsets: DataFrame | None = None) -> DataFrame:
    """One row per (key, bucket): what the bucket inherits from earlier buckets
    and, with ``key_offsets`` (``key, _pairs``), from earlier input."""
    summary = local.groupBy("key", "_b").agg(
        F.count(F.lit(1)).alias("_m"),
        F.min("_ts").alias("_first_ts"),
        F.max("_ts").alias("_last_ts"),
        F.max_by("value", F.struct("_ts", "seq")).alias("_last_value"),
        F.min("_start_i").alias("_first_istart"),
        F.max("_start_i").alias("_last_istart"),
        F.sum("_iclose").alias("_iclose_total"),
    )
    ws = Window.partitionBy("key").orderBy("_b")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    prev_ts = F.lag("_last_ts").over(ws)
    step1 = summary.select(
        "*",
        prev_ts.alias("_prev_ts"),
        F.lag("_last_value").over(ws).alias("_prev_value"),
        F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_before"),
        F.lead("_first_ts").over(ws).alias("_next_ts"),
    )
    first_start = F.col("_prev_ts").isNull()
    if ttl_us is not None:
        first_start = first_start | (F.col("_first_ts") - F.col("_prev_ts") >= F.lit(ttl_us))
    step2 = step1.withColumn("_first_is_start", first_start).withColumn(
        "_last_start_g",
        F.col("_before") + F.coalesce(F.col("_last_istart"),
                                      F.when(F.col("_first_is_start"), F.lit(1))))
    step3 = step2.withColumn("_carry_start", F.max("_last_start_g").over(before))
    p_in = F.when(F.col("_first_is_start"), F.lit(0)).otherwise(
        F.col("_before") - F.col("_carry_start") + 1)
    step4 = step3.withColumn("_p_in", p_in.cast("long")).withColumn(
        "_l0", F.coalesce(F.col("_first_istart") - 1, F.col("_m")))
    piece0 = F.expr("(_p_in + _l0) div 2 - _p_in div 2")
    step5 = step4.withColumn("_piece0_closes", piece0).withColumn(
        "_closes", F.col("_piece0_closes") + F.col("_iclose_total"))
    step6 = step5.withColumn("_pairs_before",
                             F.coalesce(F.sum("_closes").over(before), F.lit(0)))
    if key_offsets is not None:
        # Pairs a key closed in earlier input shift its window numbers; added
        # per bucket summary, so no row is shuffled by key alone.
        step6 = (step6.join(key_offsets.select("key", "_pairs"), "key", "left")
                 .withColumn("_pairs_before", F.col("_pairs_before") + F.coalesce(F.col("_pairs"), F.lit(0))))
    return step6.select("key", "_b", "_m", "_p_in", "_prev_value", "_piece0_closes",
                        "_pairs_before", "_prev_ts", "_next_ts")


def segment_positions(df: DataFrame, ttl_ms: int | None = None,
                      bucket_us: int = DEFAULT_BUCKET_US, ts_col: str = "arrival_ts",
                      coarse_us: int = COARSE_BUCKET_US, heavy_share: float = HEAVY_SHARE,
                      key_offsets: DataFrame | None = None) -> DataFrame:
    """Every non-null-value row with its place in the count-window run of its key.

    Adds ``pos`` (1-based position in the row's segment), ``window_no`` (the
    key's complete pairs up to and including this row, plus the key's
    ``_pairs`` in ``key_offsets`` when given), ``prev_value`` (the previous
    row's value), ``prev_ts_us`` and ``next_ts_us`` (the neighbouring rows'
    times, null at the key's ends) and ``ts_us``.  Input columns: key, seq,
    value, ``ts_col``.
    """
    ttl_us = None if ttl_ms is None else ttl_ms * 1000
    rows = (df.where(F.col("value").isNotNull())
            .select("key", "seq", "value", epoch_us(ts_col).alias("_ts")))
    # Heavy keys get ``bucket_us`` buckets, the rest ``coarse_us`` ones.
    rows = (skew_aware_bucket(rows, ["key"], F.col("_ts"), bucket_us, coarse_us, heavy_share)
            .withColumn("_b", _bucket_of(F.col("_ts"), F.col("_width"))).drop("_width"))
    local = _local_positions(rows, ttl_us)
    carry = _bucket_carry(local, ttl_us, key_offsets)
    # Every bucket has a carry row, so the join is inner: both sides then get
    # the same inferred filters and share one shuffle of the input.
    j = local.join(carry, ["key", "_b"], "inner")
    piece0 = F.col("_cur_start").isNull()
    pos = F.when(piece0, F.col("_p_in") + F.col("_i")).otherwise(F.col("_i") - F.col("_cur_start") + 1)
    closes_upto = F.when(piece0, F.expr("(_p_in + _i) div 2 - _p_in div 2")).otherwise(
        F.col("_piece0_closes") + F.col("_iclose_upto"))
    return j.select(
        "key", "seq", "value",
        F.col("_ts").alias("ts_us"),
        pos.cast("long").alias("pos"),
        (F.col("_pairs_before") + closes_upto).cast("long").alias("window_no"),
        F.when(F.col("_i") == 1, F.col("_prev_value")).otherwise(F.col("_lag_value")).alias("prev_value"),
        F.when(F.col("_i") == 1, F.col("_prev_ts")).otherwise(F.col("_lag_ts")).alias("prev_ts_us"),
        F.when(F.col("_i") == F.col("_m"), F.col("_next_ts")).otherwise(F.col("_lead_ts")).alias("next_ts_us"),
    )


def count_window_average(df: DataFrame, ttl_ms: int | None = None,
                         bucket_us: int = DEFAULT_BUCKET_US, ts_col: str = "arrival_ts",
                         coarse_us: int = COARSE_BUCKET_US, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """``key, window_no, last_seq, average`` for every complete pair.

    ``average`` is the sum of the two values divided by 2, truncated toward
    zero; ``last_seq`` is the second row's seq.  Rows with a null value are
    ignored and refresh nothing.
    """
    pos = segment_positions(df, ttl_ms, bucket_us, ts_col, coarse_us, heavy_share)
    return (pos.where(F.col("pos") % 2 == 0)
            .select("key", "window_no", F.col("seq").alias("last_seq"),
                    F.expr("(prev_value + value) div 2").alias("average")))


def pending_windows(df: DataFrame, ts_col: str = "arrival_ts") -> DataFrame:
    """Per key with an odd number of non-null rows, the value still waiting.

    Without expiry the pending row is simply the key's last row, so this is a
    plain partial aggregate: no ordering of a whole key is needed.
    """
    last = F.max_by(F.struct("seq", "value"), F.struct(ts_col, "seq"))
    per_key = (df.where(F.col("value").isNotNull())
               .groupBy("key").agg(F.count(F.lit(1)).alias("n"), last.alias("last")))
    return per_key.where(F.col("n") % 2 == 1).select(
        "key", F.col("last.seq").alias("pending_seq"), F.col("last.value").alias("pending_value"),
        F.lit(1).cast("long").alias("pending_count"))


def expired_partials(df: DataFrame, ttl_ms: int, bucket_us: int = DEFAULT_BUCKET_US,
                     ts_col: str = "arrival_ts", coarse_us: int = COARSE_BUCKET_US,
                     heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Per key, the half-filled windows that expiry discarded before a partner came.

    A row is discarded when it sits at an odd position of its segment and the
    key's next row arrives ``ttl`` or more after it, starting a new segment.
    The key's last segment is still pending at the end of input and is not
    counted.  Output: ``key, expired, dropped_value_sum``.
    """
    pos = segment_positions(df, ttl_ms, bucket_us, ts_col, coarse_us, heavy_share)
    dropped = pos.where((F.col("pos") % 2 == 1) & F.col("next_ts_us").isNotNull()
                        & (F.col("next_ts_us") - F.col("ts_us") >= F.lit(ttl_ms * 1000)))
    return dropped.groupBy("key").agg(F.count(F.lit(1)).alias("expired"),
                                      F.sum("value").alias("dropped_value_sum"))
