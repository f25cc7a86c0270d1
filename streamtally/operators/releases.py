"""When the results of event-time windows can be published.

A window is complete once the watermark of every split has passed it.  A row
that raises its split's watermark passes a range of windows, often one but
sometimes all windows of a long gap.  Ranges are cut into aligned blocks of
1, 2, 4, ... windows, so a range takes few rows however long it is, and a
window finds all ranges over it by equal block numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.operators import watermarks

# Windows of any 64-bit time in milliseconds are numbered within 2^51.
_LEVELS = 52
_FIRST = -(1 << _LEVELS - 1)
# A block of a high level may hold every window of the table, so above this
# level each block is joined in as many parts.
_LOW_LEVELS = 12
_PARTS = 256


def _blocks(low: Column, high: Column) -> Column:
    """The aligned blocks ``(level, block)`` that make up the windows low..high.
    Block b of a level holds the windows from b * 2^level on."""
    def at(level: Column) -> Column:
        # What the lower levels leave: whole blocks from ``start`` up to ``end``.
        start = -F.call_function("shiftright", -low, level)
        end = F.call_function("shiftright", high + 1, level)
        left, right = (start < end) & (start % 2 != 0), (start < end) & (end % 2 != 0)
        return F.array(F.when(left, F.struct(level.alias("level"), start.alias("block"))),
                       F.when(right, F.struct(level.alias("level"), (end - 1).alias("block"))))

    # A range of n windows has no block of more than n.
    top = F.ceil(F.log2((high - low + 1).cast("double"))).cast("int")
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), top), at)))


def window_releases(events: DataFrame, delay_ms: int, window_ms: int,
                    bucket_span: int = watermarks.DEFAULT_BUCKET_IDS) -> DataFrame:
    """``window_start, n_events, released_at, held_by, n_missed`` of every window with events.

    ``released_at`` is the latest ``ingest_ts`` among the rows with which the
    splits pass the window, and ``held_by`` the split of that row, the smallest
    on ties.  ``n_missed`` counts the window's events ingested later.  A window
    that some split never passes is not released and misses none.  Events
    without a time belong to no window.
    """
    def passed(reached: str) -> Column:
        """The last window at or behind the watermark."""
        watermark = F.greatest(F.lit(0).cast("long"), reached) - delay_ms
        return F.floor((watermark + 1) / F.lit(window_ms)).cast("long") - 1

    scanned = watermarks.watermark_scan(events, bucket_span=bucket_span)
    before = F.when(F.col("_n_before") > 0, passed("_max_before") + 1).otherwise(F.lit(_FIRST))
    ranges = scanned.select("split_id", "ingest_ts", before.alias("low"), passed("_max_upto").alias("high"))
    latest = F.max(F.struct("ingest_ts", (-F.col("split_id")).alias("split"))).alias("latest")
    cut = F.explode(_blocks(F.col("low"), F.col("high"))).alias("b")
    blocks = (ranges.where("low <= high").select("split_id", "ingest_ts", cut)
              .groupBy("b.level", "b.block").agg(latest, F.count(F.lit(1)).alias("splits")))
    last_part = F.when(F.col("level") > _LOW_LEVELS, _PARTS - 1).otherwise(0)
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))

    number = F.floor(F.col("ts_ms") / F.lit(window_ms)).cast("long").alias("window")
    timed = events.where("ts_ms is not null").select(number, "ingest_ts")
    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level")
    over = timed.select("window").distinct().select("window", levels)
    every = events.agg(F.count_distinct("split_id").alias("every"))  # one row
    released = (over.withColumn("block", F.call_function("shiftright", F.col("window"), F.col("level")))
                .withColumn("part", F.pmod("window", last_part + 1).cast("int"))
                .join(blocks, ["level", "block", "part"]).groupBy("window")
                .agg(F.max("latest").alias("latest"), F.sum("splits").alias("splits"))
                .join(F.broadcast(every), F.col("splits") == F.col("every"))
                .select("window", F.col("latest.ingest_ts").alias("released_at"),
                        (-F.col("latest.split")).alias("held_by")))
    return (timed.join(released, "window", "left").groupBy("window", "released_at", "held_by")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("ingest_ts") > F.col("released_at")).alias("n_missed"))
            .select(F.timestamp_millis(F.col("window") * window_ms).alias("window_start"), "n_events", "released_at",
                    "held_by", "n_missed"))
