"""Events of each split in the order in which they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.ordered import Scan, ordered_scan

DEFAULT_BUCKET_MS = 60_000


def in_time_order(marked: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Place on-time events by ``ts_ms``, then ``event_id``, within their split.

    Takes all events with their watermark ``periodic_ms`` and ``is_late``.
    Returns those that have a time and are not late, with ``position`` (from 1)
    and ``released_by``: the first event of the split after which the watermark
    had reached ``ts_ms``, null if it never did.

    Watermarks rise with the event ids, so the event that releases a time is
    the smallest id among all watermarks at or after it.  The scan runs from
    the latest time to the earliest and sees those first.
    """
    rises = marked.groupBy("split_id", F.col("periodic_ms").alias("_at")).agg(F.min("event_id").alias("_rise"))
    kept = marked.where("ts_ms is not null and not is_late").drop("periodic_ms", "is_late")
    rows = kept.withColumn("_at", F.col("ts_ms")).unionByName(rises, allowMissingColumns=True)
    is_event = F.col("_rise").isNull()
    # ~t falls as t rises, for every 64-bit t.
    back = F.bitwise_not("_at")
    scanned = ordered_scan(
        rows, ["split_id"], [back, is_event, F.bitwise_not("event_id")], F.floor(back / F.lit(bucket_ms)).cast("long"),
        [Scan("min", "released_by", F.col("_rise")), Scan("sum", "_from_end", is_event.cast("long"))])
    sizes = kept.groupBy("split_id").agg(F.count(F.lit(1)).alias("_size"))
    return (scanned.where(is_event).join(sizes, "split_id")
            .withColumn("position", F.col("_size") - F.col("_from_end") + 1)
            .select("position", *kept.columns, "released_by"))
