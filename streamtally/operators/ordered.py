"""Running aggregates in a per-group order that stay parallel under skew.

``Window.partitionBy(group).orderBy(...)`` puts every row of a group into one
task; a key holding a third of all rows would then hold a third of the job.
``ordered_scan`` splits each group into buckets of a monotone bucket column
(for example a time slice of the order column) and computes:

1. the running aggregate inside each ``(group, bucket)`` with a window,
2. one summary row per ``(group, bucket)`` with a partial aggregate,
3. the carry into each bucket with a window over the summaries, which hold
   one row per bucket rather than one per input row,
4. the result by joining the carry back on ``(group, bucket)``.

The input is shuffled once on ``(group, bucket)``; the summary shuffle and the
join move only one row per bucket, and the join reuses the input's
partitioning.  The largest task holds one bucket of one group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.session import shared_dir

BUCKET = "_bucket"


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    kind: ``count`` (rows so far), ``sum``, ``max``, ``min``, ``prev`` (the
    value on the previous row of the group) or ``next`` (on the next row).
    inclusive: whether the current row takes part (count, sum, max, min).
    """

    kind: str
    out: str
    expr: Column | None = None
    inclusive: bool = True


def ordered_scan(df: DataFrame, group: list[str], order: list[Column], bucket: Column,
                 scans: list[Scan], parts: int | None = None) -> DataFrame:
    """Add one column per ``Scan``, computed in ``order`` within each group.

    ``bucket`` must be non-decreasing along ``order`` within a group.  Ties in
    ``order`` must be rows that are equal in every scanned expression (exact
    copies), so that the result does not depend on how ties are broken.
    ``parts`` is the number of tasks that share the rows, by default the
    session's number of shuffle partitions (see ``tasks_for``).
    """
    # A bucket that can never be null keeps both branches below identical, so
    # they share one shuffle of the input; null order values sort first.
    field = df.select(bucket.alias(BUCKET)).schema[0]
    if field.nullable and isinstance(field.dataType, T.IntegralType):
        bucket = F.coalesce(bucket.cast("long"), F.lit(-(2 ** 63)))
    data = df.withColumn(BUCKET, bucket)
    if parts is not None:
        data = data.repartition(parts, *group, BUCKET)
    w = Window.partitionBy(*group, BUCKET).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ordkey = F.struct(*order)

    local, summary, carry, final = [], [], [], []
    ws = Window.partitionBy(*group).orderBy(BUCKET)
    ws_before = ws.rowsBetween(Window.unboundedPreceding, -1)
    first_in_bucket = F.col("_i") == 1
    local.append(F.row_number().over(w).alias("_i"))
    need_last = any(s.kind == "next" for s in scans)
    if need_last:
        local.append(F.count(F.lit(1)).over(Window.partitionBy(*group, BUCKET)).alias("_n"))

    for k, s in enumerate(scans):
        lc, sc, cc = f"_l{k}", f"_s{k}", f"_c{k}"
        frame = upto if s.inclusive else before
        if s.kind == "count":
            local.append((F.col("_i") if s.inclusive else F.col("_i") - 1).alias(lc))
            summary.append(F.count(F.lit(1)).alias(sc))
            carry.append(F.coalesce(F.sum(sc).over(ws_before), F.lit(0)).alias(cc))
            final.append((F.col(cc) + F.col(lc)).alias(s.out))
        elif s.kind == "sum":
            local.append(F.sum(s.expr).over(frame).alias(lc))
            summary.append(F.sum(s.expr).alias(sc))
            carry.append(F.sum(sc).over(ws_before).alias(cc))
            final.append(_add_nullable(F.col(cc), F.col(lc)).alias(s.out))
        elif s.kind in ("max", "min"):
            fn = F.max if s.kind == "max" else F.min
            pick = F.greatest if s.kind == "max" else F.least
            local.append(fn(s.expr).over(frame).alias(lc))
            summary.append(fn(s.expr).alias(sc))
            carry.append(fn(sc).over(ws_before).alias(cc))
            final.append(pick(F.col(cc), F.col(lc)).alias(s.out))
        elif s.kind == "prev":
            local.append(F.lag(s.expr).over(w).alias(lc))
            summary.append(F.max_by(s.expr, ordkey).alias(sc))
            carry.append(F.lag(sc).over(ws).alias(cc))
            final.append(F.when(first_in_bucket, F.col(cc)).otherwise(F.col(lc)).alias(s.out))
        elif s.kind == "next":
            local.append(F.lead(s.expr).over(w).alias(lc))
            summary.append(F.min_by(s.expr, ordkey).alias(sc))
            carry.append(F.lead(sc).over(ws).alias(cc))
            final.append(F.when(F.col("_i") == F.col("_n"), F.col(cc)).otherwise(F.col(lc)).alias(s.out))
        else:
            raise ValueError(f"unknown scan kind {s.kind}")

    rows = data.select("*", *local)
    sums = data.groupBy(*group, BUCKET).agg(*summary)
    if parts is not None and group:
        sums = sums.repartition(parts, *group)
    # With no group, the carry window orders the summaries alone: one row per
    # bucket, so its single partition is bounded by the bucket count.
    carried = sums.select(*group, BUCKET, *carry)
    joined = rows.join(carried, [*group, BUCKET], "inner")
    keep = [c for c in df.columns]
    return joined.select(*keep, *final)


def _add_nullable(a: Column, b: Column) -> Column:
    """a + b where a null side counts as absent (null only if both are null)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


# Rows that a task sorts at once, some 100 MB.
ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, n_rows: int) -> int | None:
    """How many tasks share so many rows, so that each one's memory stays the
    same however many rows there are; None if the session's number is enough."""
    needed = -(-n_rows // ROWS_PER_TASK)
    return needed if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


HEAVY_SHARE = 1e-5


def skew_aware_bucket(df: DataFrame, group: list[str], order_value: Column, fine: int, coarse: int,
                      heavy_share: float = HEAVY_SHARE, out: str = "_width") -> DataFrame:
    """Add ``out``, the bucket width of each row's group: ``fine`` for heavy
    groups, ``coarse`` for the rest.

    A group is heavy when it holds at least ``heavy_share`` of all rows, so
    there are at most ``1 / heavy_share`` heavy groups: that bounds the
    broadcast table.  Light groups hold few rows each and get few, coarse
    buckets (few summary rows); heavy groups are cut finely, so one bucket of
    even the largest group stays small.  Pair with ``bucket_of``.
    """
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    # The total comes from the per-group counts (the same shuffle, reused),
    # not from another pass over the rows; it is one row, so its broadcast
    # is bounded.
    total = counts.agg(F.sum("_rows").alias("_total")).withColumn("_one", F.lit(1))
    with_total = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    heavy = (with_total.where(F.col("_rows") >= F.lit(heavy_share) * F.col("_total"))
             .select(*group, F.lit(True).alias("_heavy")))
    # Written once to the shared checkpoint folder, so every branch that
    # buckets the rows reads this small table instead of recounting.
    shared_dir(df.sparkSession)
    heavy = heavy.checkpoint(eager=True)
    marked = df.join(F.broadcast(heavy), group, "left")
    width = F.when(F.col("_heavy"), F.lit(fine)).otherwise(F.lit(coarse)).cast("long")
    return marked.withColumn(out, width).drop("_heavy")


def bucket_of(value: Column, width: Column) -> Column:
    """The bucket of an order value for a per-row width (non-decreasing in the value)."""
    return F.floor(value / width).cast("long")
