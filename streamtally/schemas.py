"""Declared schemas of the five input tables of the stream workload."""

from pyspark.sql import types as T


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, e.g. ``seq bigint, value int``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("producer", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

KEYED_VALUES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

PERSON_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("split_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("is_special", T.BooleanType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

INT_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("source_task", T.IntegerType()),
    T.StructField("emit_ts", T.TimestampType()),
    T.StructField("value", T.IntegerType()),
])

RANGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
    T.StructField("num_splits", T.IntegerType()),
    T.StructField("stop_points", T.ArrayType(T.LongType())),
    T.StructField("requested_ts", T.TimestampType()),
])

BY_NAME = {
    "text_lines": TEXT_LINES,
    "keyed_values": KEYED_VALUES,
    "person_events": PERSON_EVENTS,
    "int_records": INT_RECORDS,
    "range_requests": RANGE_REQUESTS,
}
