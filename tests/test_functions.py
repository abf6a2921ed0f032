"""Column helpers used on their own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skein.functions import (
    fields_after_trimming,
    initial_bucket,
    integer_field,
    lenient_timestamp,
    pack_int_pair,
    tokens,
    unpack_first,
    unpack_second,
    utc_date,
)


def test_split_after_trimming(spark):
    df = spark.createDataFrame([("a\t\tb\t\t",), ("",), ("\tx",)], "s STRING")
    got = [r.f for r in df.select(fields_after_trimming(F.col("s"), "\t").alias("f")).collect()]
    assert got == [["a", "", "b"], [""], ["", "x"]]


def test_strict_integers(spark):
    df = spark.createDataFrame([("+7",), ("-0",), (" 5",), ("5.0",), ("2147483648",), ("٣",)], "s STRING")
    got = [r.i for r in df.select(integer_field(F.col("s"), "int").alias("i")).collect()]
    assert got == [7, 0, None, None, None, None]


def test_lenient_timestamp(spark):
    df = spark.createDataFrame([("1949-13-01 00:00:00",), ("1950-1-2 3:4:5x",), ("1950-01-01T00:00:00",)], "s STRING")
    got = [r.t for r in df.select(lenient_timestamp(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(1950, 1, 1), dt.datetime(1950, 1, 2, 3, 4, 5), None]


def test_tokens_and_initial(spark):
    df = spark.createDataFrame([(" JAVA\tk ",)], "s STRING")
    row = df.select(tokens("s").alias("t"), initial_bucket(F.lit("JAVA")).alias("b")).first()
    assert row.t == ["JAVA", "k"] and row.b == 1


def test_packing_round_trip_and_order(spark):
    pairs = [(-2147483648, 2147483647), (-1, -1), (0, -2147483648), (0, 0), (5, -3), (2147483647, 2147483647)]
    df = spark.createDataFrame(pairs, "a INT, b INT").select(pack_int_pair(F.col("a"), F.col("b")).alias("p"))
    rows = df.orderBy("p").select(unpack_first(F.col("p")).alias("a"), unpack_second(F.col("p")).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == sorted(pairs)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 5, 23, 30),)], "t TIMESTAMP")
    assert df.select(utc_date(F.col("t")).alias("d")).first().d == dt.date(2026, 1, 5)
