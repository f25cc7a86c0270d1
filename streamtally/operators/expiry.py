"""What several expiry times would do to the state of two-value count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.timecols import epoch_us
from streamtally.operators.count_window import COARSE_BUCKET_US, DEFAULT_BUCKET_US
from streamtally.operators.ordered import Scan, bucket_of, ordered_scan, skew_aware_bucket, tasks_for

MOMENTS_BUCKET_US = 60_000_000
SLICE_US = 3_600_000_000


def expiry_report(pairs: DataFrame, ttls_s: list[int]) -> DataFrame:
    """Per expiry time ``ttl_s``: the averages it yields, the waiting values it
    loses, those still waiting at the end, and ``peak_state``, the most values
    held at one moment over all keys.

    A value waits from its arrival until the key's next one, or until the expiry
    time has passed.  Null values do not count.

    All expiry times are judged in the same two scans.  The first finds each
    value's neighbours in arrival order, the second where the current stretch
    without an expiry began; whether a value waits or closes a pair follows from
    its place in that stretch.  What each scan reads twice is written once first.

    The values held are counted in slices of time at least as long as any expiry
    time.  A value then waits across one border at most, where the next slice
    counts it from its start, so no slice needs the ones before it.
    """
    at, width = F.col("at"), F.col("_width")
    rows = pairs.where(F.col("value").isNotNull()).select("key", "seq", epoch_us("arrival_ts").alias("at"))
    parts = tasks_for(pairs.sparkSession, rows.count())
    rows = skew_aware_bucket(rows, ["key"], at, DEFAULT_BUCKET_US, COARSE_BUCKET_US)
    placed = ordered_scan(rows, ["key"], [at, F.col("seq")], bucket_of(at, width),
                          [Scan("count", "place"), Scan("prev", "before", at), Scan("next", "after", at)], parts).checkpoint()
    ttls_us = {i: ttl * 1_000_000 for i, ttl in enumerate(ttls_s)}
    begins = {i: F.col("before").isNull() | (at - F.col("before") >= ttl) for i, ttl in ttls_us.items()}
    judged = ordered_scan(placed, ["key"], [F.col("place")], bucket_of(at, width),
                          [Scan("max", f"begin_{i}", F.when(new, F.col("place"))) for i, new in begins.items()], parts)

    waits = {i: (F.col("place") - F.col(f"begin_{i}")) % 2 == 0 for i in ttls_us}
    expires = {i: waits[i] & (F.col("after").isNull() | (F.col("after") - at >= ttl)) for i, ttl in ttls_us.items()}

    # What happens to the number of values held: a value arrives, and waits or
    # closes a pair; it expires, before the key's next value or after its last;
    # or it still waits at the border of a slice.
    arrives, lost, left, crosses = 0, 1, 2, 3

    def moment(when, kind, changes: dict):
        return F.struct(when.alias("at"), F.lit(kind).cast("int").alias("kind"), *[
            F.coalesce(changes.get(i, F.lit(0)), F.lit(0)).cast("int").alias(f"change_{i}") for i in ttls_us])

    arrival = moment(at, F.lit(arrives), {i: F.when(w, 1).otherwise(-1) for i, w in waits.items()})
    expiries = [F.when(expires[i], moment(at + ttl, F.when(F.col("after").isNull(), left).otherwise(lost), {i: F.lit(-1)}))
                for i, ttl in ttls_us.items()]
    span = F.lit(max([SLICE_US, *ttls_us.values()]))
    border = (bucket_of(at, span) + 1) * span
    over = {i: waits[i] & (F.least(at + ttl, F.col("after")) >= border) for i, ttl in ttls_us.items()}
    crossing = F.when(F.greatest(*over.values(), F.lit(False)),
                      moment(border, F.lit(crosses), {i: c.cast("int") for i, c in over.items()}))
    moments = judged.select(F.explode(F.array_compact(F.array(arrival, crossing, *expiries))).alias("m")).select("m.*")

    # Rows of one moment count together: the window reaches to the last of them.
    minutes = moments.select("*", bucket_of(at, span).alias("slice"), bucket_of(at, F.lit(MOMENTS_BUCKET_US)).alias("minute"))
    if parts is not None:
        minutes = minutes.repartition(2 * parts, "slice", "minute")  # about two moments for each value
    upto = Window.partitionBy("slice", "minute").orderBy("at")
    held = minutes.select("slice", "minute", "kind", *[f"change_{i}" for i in ttls_us],
                          *[F.sum(f"change_{i}").over(upto).alias(f"held_{i}") for i in ttls_us])
    kind = F.col("kind")
    per_minute = held.groupBy("slice", "minute").agg(*[c for i in ttls_us for c in (
        F.count_if((kind == arrives) & (F.col(f"change_{i}") < 0)).alias(f"pairs_{i}"),
        F.count_if((kind == lost) & (F.col(f"change_{i}") < 0)).alias(f"lost_{i}"),
        F.count_if((kind == left) & (F.col(f"change_{i}") < 0)).alias(f"left_{i}"),
        F.sum(f"change_{i}").alias(f"change_{i}"), F.max(f"held_{i}").alias(f"held_{i}"))])
    earlier = Window.partitionBy("slice").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    peaks = per_minute.select("*", *[
        (F.coalesce(F.sum(f"change_{i}").over(earlier), F.lit(0)) + F.col(f"held_{i}")).alias(f"peak_{i}") for i in ttls_us])
    totals = peaks.agg(*[f(f"{name}_{i}").alias(f"{name}_{i}") for i in ttls_us for f, name in (
        (F.sum, "pairs"), (F.sum, "lost"), (F.sum, "left"), (F.max, "peak"))]).na.fill(0)
    return totals.select(F.explode(F.array(*[F.struct(
        F.lit(ttl).alias("ttl_s"), F.col(f"pairs_{i}").alias("n_averages"), F.col(f"lost_{i}").alias("n_lost"),
        F.col(f"left_{i}").alias("n_waiting"), F.col(f"peak_{i}").alias("peak_state"))
        for i, ttl in enumerate(ttls_s)])).alias("r")).select("r.*")
