"""Messages that name an event's person around the time of the event.

A common name may have millions of messages and events within a minute, so
they are never paired.  Time is cut into slots a little longer than the reach,
so whatever is near an event lies in its own slot or in one beside it.  Messages
stay in their slot and each event asks all three; in each slot the messages are
counted up to the event's reach and the nearest one is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = "line_id bigint, arrival_ts timestamp, pieces array<string>"
PEOPLE = "event_id bigint, name string, ingest_ts timestamp"
# Classes of names by their hash.  Every task holds the classes that have an
# event, never more than this, however many names there are.
_CLASSES = 1 << 20


def pieces(lines: DataFrame) -> DataFrame:
    """Each line's distinct pieces between single spaces."""
    found = F.array_remove(F.array_distinct(F.split("line", " ", -1)), "")
    return lines.where("line is not null").select("line_id", "arrival_ts", found.alias("pieces"))


def near_mentions(messages: DataFrame, events: DataFrame, reach_ms: int = 60_000) -> DataFrame:
    """``event_id, name, n_messages, closest_line_id`` of every event.

    ``messages`` are the rows of ``pieces``; copies of a message or an event
    count once.  A message mentions an event if one of its pieces is exactly
    the event's name, and is near if at most ``reach_ms`` before or after it.  On
    ties the smallest ``line_id`` is the closest.  A null or empty name is never
    mentioned.
    """
    reach, before, said, own, after = reach_ms * 1000, 0, 1, 2, 3
    at, kind, name_class = F.col("at"), F.col("kind"), F.pmod(F.xxhash64("name"), F.lit(_CLASSES)).alias("class")

    def slot(t):
        return F.floor(t / F.lit(reach + 1)).cast("long")

    # Most pieces are no one's name: they go before anything is shuffled.  The
    # few that only share a class with a name find no event of theirs later.
    classes = events.where("name <> ''").select(name_class).distinct()
    told = (messages.where("line_id is not null")
            .select(F.col("line_id").alias("id"), F.unix_micros("arrival_ts").alias("at"), F.explode("pieces").alias("name"))
            .withColumn("class", name_class).join(F.broadcast(classes), "class", "left_semi")
            .select("name", slot(at).alias("slot"), "at", F.lit(said).alias("kind"), "id"))

    def question(shift: int, which: int):
        return F.struct((slot(F.col("t")) + shift).alias("slot"), (F.col("t") + shift * reach).alias("at"),
                        F.lit(which).alias("kind"))

    people = events.dropDuplicates(["event_id"]).select("event_id", "name", F.unix_micros("ingest_ts").alias("t"))
    asked = (people.select("name", F.inline(F.array(question(-1, before), question(0, own), question(1, after))),
                           F.col("event_id").alias("id"))
             .where((F.col("kind") == own) | (F.col("slot").isNotNull() & (F.col("name") != ""))))

    # At equal times messages come after the start of a reach and before its end.
    in_slot = Window.partitionBy("name", "slot").orderBy("at", "kind", "id")
    so_far = in_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_slot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct("at", "kind", "id")
    message = F.when(kind == said, F.struct("at", "id"))
    latest = F.when(kind == said, F.struct("at", F.bitwise_not("id").alias("id")))  # of equal times, the smallest id
    counts = (kind == said) & ~F.lag(row).over(in_slot).eqNullSafe(row)
    rows = told.unionByName(asked).withColumn("counts", counts.cast("int"))
    rows = rows.withColumn("message", message).select(
        "name", "at", "kind", "id", F.sum("counts").over(so_far).alias("n"), F.sum("counts").over(whole).alias("n_slot"),
        F.max(latest).over(so_far).alias("last"), F.max(latest).over(whole).alias("last_in_slot"),
        F.min("message").over(whole).alias("first_in_slot"),
        F.expr("lead(message) ignore nulls over (partition by name, slot order by at, kind, id)").alias("next"))

    t = at + F.when(kind == before, reach).when(kind == after, -reach).otherwise(0)

    def near(found: str, line_id):
        gap = F.abs(F.col(f"{found}.at") - t)
        return F.when(gap <= reach, F.struct(gap.alias("gap"), line_id.alias("line_id")))

    n = F.when(kind == before, F.col("n_slot") - F.col("n")).when(kind == own, F.col("n_slot")).otherwise(F.col("n"))
    nearest = F.when(kind == before, near("last_in_slot", F.bitwise_not("last_in_slot.id"))).when(
        kind == after, near("first_in_slot", F.col("first_in_slot.id"))).otherwise(
        F.least(near("last", F.bitwise_not("last.id")), near("next", F.col("next.id"))))
    answers = (rows.where(kind != said).select(F.col("id").alias("event_id"), "name", "kind", n.alias("n"), nearest.alias("nearest"))
               .where((kind == own) | (F.col("n") > 0)))
    return (answers.groupBy("event_id", "name").agg(F.sum("n").alias("n_messages"), F.min("nearest").alias("nearest"))
            .select("event_id", "name", "n_messages", F.col("nearest.line_id").alias("closest_line_id")))
