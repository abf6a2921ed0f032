"""Helpers: build small line tables, and compare a frame with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame, SparkSession

from skein.sources.landing import LINE_TABLES

LANDED = dt.datetime(2026, 2, 1, 12, 0, 0)


def line_frame(spark: SparkSession, lines, path: str = "/landing/test/a.txt", landed=LANDED):
    """A landing table from ``lines`` (strings), offsets counted in UTF-8 bytes."""
    rows, offset = [], 0
    for line in lines:
        rows.append((path, offset, line, landed))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "path STRING, offset BIGINT, line STRING, landed_at TIMESTAMP")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(tables_dir: str, sql: str, tables=None) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or LINE_TABLES
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(df: DataFrame, expected_rows) -> None:
    got = normalized(df.collect())
    want = normalized(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
