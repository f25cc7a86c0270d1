"""At-least-once delivery: redelivered copies and per-key arrival disorder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.timecols import epoch_us
from streamtally.operators.ordered import HEAVY_SHARE, Scan, bucket_of, ordered_scan, skew_aware_bucket

DEFAULT_SEQ_SPAN = 1 << 16
COARSE_SEQ_SPAN = 1 << 24


def redelivered(df: DataFrame, id_col: str = "seq", key_col: str = "key") -> DataFrame:
    """``id, key, copies`` for every id delivered two or more times."""
    return (df.groupBy(id_col).agg(F.first(key_col).alias(key_col),
                                   F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def arrival_disorder(df: DataFrame, key_col: str = "key", seq_col: str = "seq", ts_col: str = "arrival_ts",
                     seq_span: int = DEFAULT_SEQ_SPAN, coarse_seq_span: int = COARSE_SEQ_SPAN,
                     heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Per key: ``n_rows``, ``n_out_of_order`` and ``max_delay_us``.

    In arrival order (time, then seq) a row is out of order when an earlier row
    of its key has a larger seq.  Such an earlier row exists exactly when the
    earliest arrival among the key's rows with a larger seq is before this
    row, so one running minimum of arrival time in descending seq order
    answers both questions; the delay is the gap to that earliest arrival.
    Exact copies share seq and time, so they never make each other late.
    Heavy keys are scanned in fine seq buckets, the rest in coarse ones.
    """
    neg = (-F.col(seq_col)).alias("_neg_seq")
    rows = df.select(key_col, F.col(seq_col), epoch_us(ts_col).alias("_ts"), neg)
    rows = skew_aware_bucket(rows, [key_col], F.col("_neg_seq"), seq_span, coarse_seq_span, heavy_share)
    scanned = ordered_scan(rows, [key_col], [F.col("_neg_seq")], bucket_of(F.col("_neg_seq"), F.col("_width")),
                           [Scan("min", "_first_larger", F.col("_ts"), False)])
    late = F.col("_first_larger").isNotNull() & (F.col("_first_larger") < F.col("_ts"))
    return scanned.groupBy(key_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).cast("long").alias("n_out_of_order"),
        F.coalesce(F.max(F.when(late, F.col("_ts") - F.col("_first_larger"))), F.lit(0).cast("long"))
        .alias("max_delay_us"))
