"""One profile per person from events that spell names differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(map(chr, [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def person(name: str) -> Column:
    """What all spellings of a name share: lower case, without white space at the ends."""
    return F.lower(F.btrim(F.col(name), F.lit(WHITE_SPACE)))


def _most_frequent(value: str) -> Column:
    """The value with the largest ``n``, the smallest on ties."""
    return F.min_by(value, F.struct(-F.col("n"), F.col(value))).alias(value)


def person_profiles(events: DataFrame) -> DataFrame:
    """Per person: ``spelling`` and ``age`` as most events give them, how many
    spellings, events and special events there are, and the first and last
    ``ingest_ts``.

    Repeated deliveries of an event count once.  Events whose name is null or
    blank belong to nobody.  A person with very many events costs one row per
    task and spelling, since events are counted before they are shuffled by person.
    """
    events = (events.dropDuplicates(["event_id"]).withColumn("person", person("name"))
              .where(F.col("person") != ""))
    spellings = (events.groupBy("person", F.col("name").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_special").alias("special"),
                      F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last")))
    ages = (events.where(F.col("age").isNotNull()).groupBy("person", "age").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("person").agg(_most_frequent("age")))
    return (spellings.groupBy("person")
            .agg(_most_frequent("spelling"), F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_events"),
                 F.sum("special").alias("n_special"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
            .join(ages, "person", "left")
            .select("person", "spelling", "n_spellings", "n_events", "n_special", "age", "first_seen", "last_seen"))
