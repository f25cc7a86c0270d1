"""Watermarks as columns: periodic and punctuated policies, with late flags.

Within a split (one source partition, read in ``event_id`` order):

* periodic: ``max(0, largest non-null ts_ms so far) - delay``; it starts at
  ``-delay`` and never falls;
* punctuated: the largest non-null ``ts_ms`` so far among special events (a
  null flag counts as false), with no delay; null before the first one.

A row is late when its ``ts_ms`` is at or behind the watermark in force after
the previous row of its split; the split's first row never is, and a null
time is never late and moves nothing.

The running maxima come from ``ordered_scan``: buckets of ``event_id`` keep a
split from landing in one task, however few splits there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.ordered import Scan, ordered_scan
from streamtally.operators.ranks import medians
from streamtally.session import shared_dir

DEFAULT_DELAY_MS = 3000
DEFAULT_BUCKET_IDS = 1 << 17


def _bucket(order_col: str, span: int):
    return F.floor(F.col(order_col) / F.lit(span)).cast("long")


def watermark_scan(events: DataFrame, split_col: str = "split_id", order_col: str = "event_id",
                   ts_col: str = "ts_ms", special_col: str = "is_special",
                   bucket_span: int = DEFAULT_BUCKET_IDS) -> DataFrame:
    """Running maxima per split: ``_max_upto``, ``_max_before``, ``_n_before``,
    ``_punct_upto`` and ``_punct_before``, before any carry from earlier input."""
    ts = F.col(ts_col)
    special_ts = F.when(F.coalesce(F.col(special_col), F.lit(False)) & ts.isNotNull(), ts)
    return ordered_scan(
        events, [split_col], [F.col(order_col)], _bucket(order_col, bucket_span),
        [Scan("max", "_max_upto", ts, True),
         Scan("max", "_max_before", ts, False),
         Scan("count", "_n_before", None, False),
         Scan("max", "_punct_upto", special_ts, True),
         Scan("max", "_punct_before", special_ts, False)])


SCAN_COLUMNS = ["_max_upto", "_max_before", "_n_before", "_punct_upto", "_punct_before"]


def finish_watermarks(scanned: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, ts_col: str = "ts_ms",
                      carry_max: str | None = None, carry_punct: str | None = None,
                      carry_seen: str | None = None) -> DataFrame:
    """Watermark columns from the running maxima and, for a stream, the
    split's carry from earlier micro-batches (largest time, largest special
    time, whether any row was seen)."""
    ts = F.col(ts_col)
    zero = F.lit(0).cast("long")

    def with_carry(col: str, carry: str | None):
        return F.col(col) if carry is None else F.greatest(F.col(carry), F.col(col))

    max_upto, max_before = with_carry("_max_upto", carry_max), with_carry("_max_before", carry_max)
    punct_upto, punct_before = with_carry("_punct_upto", carry_punct), with_carry("_punct_before", carry_punct)
    seen_before = F.col("_n_before") > 0
    if carry_seen is not None:
        seen_before = seen_before | F.coalesce(F.col(carry_seen), F.lit(False))
    periodic_before = F.greatest(zero, max_before) - F.lit(delay_ms)
    late = ts.isNotNull() & seen_before & (ts <= periodic_before)
    late_p = ts.isNotNull() & punct_before.isNotNull() & (ts <= punct_before)
    return (scanned
            .withColumn("periodic_ms", (F.greatest(zero, max_upto) - F.lit(delay_ms)).cast("long"))
            .withColumn("is_late", F.coalesce(late, F.lit(False)))
            .withColumn("punctuated_ms", punct_upto)
            .withColumn("is_late_punctuated", F.coalesce(late_p, F.lit(False)))
            .drop(*SCAN_COLUMNS))


def watermark_columns(events: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, split_col: str = "split_id",
                      order_col: str = "event_id", ts_col: str = "ts_ms",
                      special_col: str = "is_special", bucket_span: int = DEFAULT_BUCKET_IDS) -> DataFrame:
    """Add ``periodic_ms``, ``is_late`` (periodic), ``punctuated_ms`` and ``is_late_punctuated``."""
    scanned = watermark_scan(events, split_col, order_col, ts_col, special_col, bucket_span)
    return finish_watermarks(scanned, delay_ms, ts_col)


def periodic_watermark(events: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, **kw) -> DataFrame:
    """``periodic_ms`` and ``is_late`` under the periodic policy."""
    ts = F.col(kw.get("ts_col", "ts_ms"))
    split_col, order_col = kw.get("split_col", "split_id"), kw.get("order_col", "event_id")
    scanned = ordered_scan(
        events, [split_col], [F.col(order_col)],
        _bucket(order_col, kw.get("bucket_span", DEFAULT_BUCKET_IDS)),
        [Scan("max", "_max_upto", ts, True),
         Scan("max", "_max_before", ts, False),
         Scan("count", "_n_before", None, False)])
    zero = F.lit(0).cast("long")
    before = F.greatest(zero, F.col("_max_before")) - F.lit(delay_ms)
    late = ts.isNotNull() & (F.col("_n_before") > 0) & (ts <= before)
    return (scanned
            .withColumn("periodic_ms", (F.greatest(zero, F.col("_max_upto")) - F.lit(delay_ms)).cast("long"))
            .withColumn("is_late", F.coalesce(late, F.lit(False)))
            .drop("_max_upto", "_max_before", "_n_before"))


def punctuated_watermark(events: DataFrame, **kw) -> DataFrame:
    """``punctuated_ms`` and ``is_late`` under the punctuated policy."""
    ts = F.col(kw.get("ts_col", "ts_ms"))
    split_col, order_col = kw.get("split_col", "split_id"), kw.get("order_col", "event_id")
    special_ts = F.when(F.coalesce(F.col(kw.get("special_col", "is_special")), F.lit(False))
                        & ts.isNotNull(), ts)
    scanned = ordered_scan(
        events, [split_col], [F.col(order_col)],
        _bucket(order_col, kw.get("bucket_span", DEFAULT_BUCKET_IDS)),
        [Scan("max", "punctuated_ms", special_ts, True),
         Scan("max", "_punct_before", special_ts, False)])
    late = ts.isNotNull() & F.col("_punct_before").isNotNull() & (ts <= F.col("_punct_before"))
    return (scanned.withColumn("is_late", F.coalesce(late, F.lit(False)))
            .drop("_punct_before"))


def watermark(events: DataFrame, policy: str = "periodic", delay_ms: int = DEFAULT_DELAY_MS,
              **kw) -> DataFrame:
    """Choose the policy; the delay applies only to the periodic one."""
    if policy == "periodic":
        return periodic_watermark(events, delay_ms, **kw)
    if policy == "punctuated":
        return punctuated_watermark(events, **kw)
    raise ValueError(f"unknown watermark policy {policy}")


CANDIDATES = [*[("periodic", delay) for delay in (0, 1000, 3000, 10_000, 60_000, 600_000)], ("punctuated", None)]


def policy_report(events: DataFrame, candidates: list[tuple[str, int | None]] | None = None,
                  bucket_span: int = DEFAULT_BUCKET_IDS) -> DataFrame:
    """What each policy and delay would do to recorded events: ``policy,
    delay_ms, n_events, n_late, median_hold_ms``.

    ``median_hold_ms`` is how far the watermark trails ``ingest_ts``.  All
    candidates are judged in one scan: a delay shifts every hold of a policy by
    the same amount, and an event is late if the undelayed watermark was ahead
    of it by the delay or more.
    """
    candidates = candidates or CANDIDATES
    spark, zero, ingest = events.sparkSession, F.lit(0).cast("long"), F.unix_millis("ingest_ts")
    delays = sorted({delay or 0 for _, delay in candidates})
    seen = F.when(F.col("_n_before") > 0, F.greatest(zero, "_max_before"))
    judged = watermark_scan(events, bucket_span=bucket_span).select("ts_ms", F.explode(F.array(
        F.struct(F.lit("periodic").alias("policy"), (ingest - F.greatest(zero, "_max_upto")).alias("hold"),
                 (seen - F.col("ts_ms")).alias("ahead")),
        F.struct(F.lit("punctuated").alias("policy"), (ingest - F.col("_punct_upto")).alias("hold"),
                 (F.col("_punct_before") - F.col("ts_ms")).alias("ahead")))).alias("p")).select("ts_ms", "p.*")
    shared_dir(spark)
    counts = judged.groupBy("policy", "hold").agg(
        F.count(F.lit(1)).alias("n"), F.count("ts_ms").alias("n_events"),
        *[F.count_if(F.col("ahead") >= d).alias(f"late_{d}") for d in delays]).checkpoint()
    totals = counts.groupBy("policy").agg(
        F.sum("n_events").alias("n_events"),
        F.map_from_arrays(F.array(*[F.lit(d).cast("long") for d in delays]),
                          F.array(*[F.sum(f"late_{d}") for d in delays])).alias("late"))
    holds = medians(counts.where("hold is not null"), "policy", "hold", "n")
    delay = F.coalesce("delay_ms", zero)
    return (spark.createDataFrame(candidates, "policy string, delay_ms bigint")
            .join(totals, "policy", "left").join(holds, "policy", "left")
            .select("policy", "delay_ms", F.coalesce("n_events", zero).alias("n_events"),
                    F.coalesce(F.col("late")[delay], zero).alias("n_late"),
                    (F.col("median") + delay).alias("median_hold_ms")))
