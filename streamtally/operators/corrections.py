"""Published window counts that late events bring up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = "_day"
COUNTS = "window_start timestamp, name string, events bigint"


def publish(counts: DataFrame, table: str) -> None:
    """Write ``window_start, name, events`` as a table with a folder for each day."""
    counts.withColumn(DAY, F.to_date("window_start")).write.partitionBy(DAY).parquet(table)


def published(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{COUNTS}, {DAY} date").parquet(table)


def correct(table: str, late: DataFrame, changes: str) -> DataFrame:
    """Add late counts to the published ones and return what changed:
    ``window_start, name, published, late, corrected``.

    Only days with late events are replaced.  Their new counts are written to
    the folder ``changes`` first, since the table's files can't be read while
    they are replaced.  Null names are one group.
    """
    spark = late.sparkSession
    news = late.select("window_start", "name", "late", F.to_date("window_start").alias(DAY))
    days = [r[0] for r in news.select(DAY).distinct().collect()]
    counts = (published(spark, table).where(F.col(DAY).isin(days)).withColumnRenamed("events", "published")
              .unionByName(news, allowMissingColumns=True).groupBy(DAY, "window_start", "name")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("published", "late")])
              .withColumn("corrected", F.col("published") + F.col("late")))
    counts.write.parquet(changes)
    new = spark.read.schema(counts.schema).parquet(changes)
    (new.select("window_start", "name", F.col("corrected").alias("events"), DAY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(table))
    return new.where("late > 0").drop(DAY)
