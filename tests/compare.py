"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["text_lines", "keyed_values", "person_events", "int_records", "range_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (2, (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    if isinstance(v, decimal.Decimal):
        return (3, int(v)) if v == v.to_integral_value() else (4, float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (5, "nan")
        return (3, int(v)) if v.is_integer() else (4, round(v, 9))
    if isinstance(v, int):
        return (3, v)
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x) for x in v))
    return (7, str(v))


def normalized(rows) -> list[tuple]:
    """Rows as sorted, comparable tuples (nulls, timestamps and numbers made comparable)."""
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def rows_of(spark_df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in spark_df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    if columns is not None:
        assert spark_df.columns == columns, (spark_df.columns, columns)
    got, want = rows_of(spark_df), duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:3]
        raise AssertionError(f"rows differ, first: {diff}")
