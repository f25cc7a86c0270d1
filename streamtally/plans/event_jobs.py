"""Jobs over the person event table: event records, watermarks, late data,
event-time windows and the bounded typed source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.records import event_text
from streamtally.functions.timecols import epoch_ms, ms_to_ts, now_ms, window_start_of_ms
from streamtally.operators import corrections, profiles, releases, sketches, watermarks
from streamtally.operators.ordered import Scan, ordered_scan
from streamtally.session import job_dir
from streamtally.sources.tables import read_table

DELAY_MS = 3000
WINDOW_MS = 5000


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_events")


def event_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records; a null flag reads false, a missing time takes the run's start time."""
    ev = _events(spark, tables_dir)
    return ev.select("event_id", "name", "age",
                     F.coalesce(F.col("is_special"), F.lit(False)).alias("is_special"),
                     F.coalesce(F.col("ts_ms"), now_ms()).alias("ts_ms"))


def watermark_periodic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with its split's periodic watermark (3 s delay) and late flag."""
    wm = watermarks.watermark(_events(spark, tables_dir), "periodic", DELAY_MS)
    return wm.select("event_id", "split_id", "ts_ms", "periodic_ms", "is_late")


def watermark_punctuated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with its split's punctuated watermark and late flag."""
    wm = watermarks.watermark(_events(spark, tables_dir), "punctuated")
    return wm.select("event_id", "split_id", "ts_ms", "punctuated_ms", "is_late")


def watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event unchanged and printed, with event time, periodic watermark and late flag."""
    out = job_dir(spark, "watermark_print")
    wm = watermarks.periodic_watermark(_events(spark, tables_dir), DELAY_MS)
    result = wm.select("event_id", "split_id", event_text().alias("line"),
                       ms_to_ts("ts_ms").alias("event_time"),
                       F.col("periodic_ms").alias("watermark_ms"), "is_late")
    result.write.parquet(f"{out}/events")
    printed = spark.read.schema(result.schema).parquet(f"{out}/events")
    printed.select("line").write.text(f"{out}/text")
    return printed


def final_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: events, last periodic and punctuated watermarks, late count."""
    wm = watermarks.watermark_columns(_events(spark, tables_dir), DELAY_MS)
    return wm.groupBy("split_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max("periodic_ms").alias("periodic_ms"),
        F.max("punctuated_ms").alias("punctuated_ms"),
        F.count_if("is_late").cast("long").alias("n_late"))


def late_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact name: events and those behind their split's periodic watermark."""
    wm = watermarks.periodic_watermark(_events(spark, tables_dir), DELAY_MS)
    return wm.groupBy("name").agg(F.count(F.lit(1)).alias("n_events"),
                                  F.count_if("is_late").cast("long").alias("n_late"))


def late_events_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split events into 'late' and 'on_time' outputs, written as separate folders."""
    out = f"{job_dir(spark, 'late_split')}/events"
    wm = watermarks.periodic_watermark(_events(spark, tables_dir), DELAY_MS)
    routed = wm.select("event_id", "split_id", "ts_ms",
                       F.when(F.col("is_late"), F.lit("late")).otherwise(F.lit("on_time")).alias("output"))
    routed.write.partitionBy("output").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).select("event_id", "split_id", "ts_ms", "output")


def event_time_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time events per name and 5-second window of their own event time."""
    wm = watermarks.periodic_watermark(_events(spark, tables_dir), DELAY_MS)
    kept = wm.where(F.col("ts_ms").isNotNull() & ~F.col("is_late"))
    return (kept.select(window_start_of_ms("ts_ms", WINDOW_MS).alias("window_start"), "name")
            .groupBy("window_start", "name").agg(F.count(F.lit(1)).alias("events")))


def late_event_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the on-time window counts, bring them up to date with the late
    events, and return every count that changed."""
    folder = job_dir(spark, "window_corrections")
    marked = watermarks.periodic_watermark(_events(spark, tables_dir), DELAY_MS).where("ts_ms is not null")
    counts = marked.groupBy(window_start_of_ms("ts_ms", WINDOW_MS).alias("window_start"), "name").agg(
        F.count_if(~F.col("is_late")).alias("events"), F.count_if("is_late").alias("late"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{folder}/counts")
    corrections.publish(counts.where("events > 0").drop("late"), f"{folder}/windows")
    return corrections.correct(f"{folder}/windows", counts.where("late > 0"), f"{folder}/changes")


def watermark_policy_report(spark: SparkSession, tables_dir: str,
                            candidates: list[tuple[str, int | None]] | None = None) -> DataFrame:
    """How many events each watermark policy and delay leaves late, and how long it holds results back."""
    return watermarks.policy_report(_events(spark, tables_dir), candidates)


def window_release_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each 5-second event-time window is complete, the split that holds it
    back, and the events that still miss it."""
    return releases.window_releases(_events(spark, tables_dir), DELAY_MS, WINDOW_MS)


def person_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per person, whatever case and outer white space the events give the name."""
    return profiles.person_profiles(_events(spark, tables_dir))


def approx_event_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: rows with an event time, and the median and p99 of ingest lag."""
    ev = _events(spark, tables_dir).where(F.col("ts_ms").isNotNull())
    lag = ev.select("split_id", (epoch_ms("ingest_ts") - F.col("ts_ms")).alias("lag_ms"))
    return sketches.approx_quantiles(lag, "lag_ms", ("split_id",),
                                     {"p50_lag_ms": 0.5, "p99_lag_ms": 0.99})


def bounded_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event table with each row's 1-based rank by (split_id, event_id)."""
    return rank_events(_events(spark, tables_dir))


def rank_events(ev: DataFrame) -> DataFrame:
    """``position``, each event's 1-based rank by (split_id, event_id), then the event.

    Ranks come from counts per (split, id bucket) summed in bucket order, so
    no task holds more than one bucket of rows; copies take consecutive ranks.
    """
    bucket = F.struct(F.col("split_id"), F.floor(F.col("event_id") / F.lit(1 << 17)))
    ranked = ordered_scan(ev, [], [F.col("split_id"), F.col("event_id")], bucket,
                          [Scan("count", "position")])
    return ranked.select("position", *ev.columns)


def assign_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event unchanged, with its event time taken from its own ts_ms."""
    ev = _events(spark, tables_dir)
    return ev.withColumn("event_time", ms_to_ts("ts_ms"))


def event_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event rendered as its text form."""
    return _events(spark, tables_dir).select("event_id", event_text().alias("line"))
