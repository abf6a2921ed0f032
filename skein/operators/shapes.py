"""Rectangles: area, squares apart from the rest, one per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.packing import pack_int_pair, unpack_first, unpack_second
from skein.operators.ordering import with_position


def classify_shapes(df: DataFrame, length: str = "length", width: str = "width") -> DataFrame:
    """Add ``area`` (64-bit, never wraps) and ``bucket`` (0 square, 1 other)."""
    return df.withColumns(
        {
            "area": F.col(length).cast("long") * F.col(width).cast("long"),
            "bucket": F.when(F.col(length) == F.col(width), F.lit(0)).otherwise(F.lit(1)),
        }
    )


def one_per_area(df: DataFrame, length: str = "length", width: str = "width") -> DataFrame:
    """``(bucket, area, length, width)``: one rectangle per bucket and area.

    The rectangle kept is the one with the smallest length, then width.  The
    two sides are packed into one order-preserving 64-bit key so that a plain
    hash aggregate with a partial ``min`` does the work.
    """
    packed = pack_int_pair(F.col(length), F.col(width))
    return (
        classify_shapes(df, length, width)
        .groupBy("bucket", "area")
        .agg(F.min(packed).alias("__sides"))
        .select(
            "bucket",
            "area",
            unpack_first(F.col("__sides")).alias(length),
            unpack_second(F.col("__sides")).alias(width),
        )
    )


def area_counts(df: DataFrame, length: str = "length", width: str = "width") -> DataFrame:
    """``(bucket, area, rectangles, shapes)``: rows and distinct sides per area.

    Two partial aggregates instead of a ``count(DISTINCT)``, which would
    expand every row.
    """
    per_shape = (
        classify_shapes(df, length, width)
        .groupBy("bucket", "area", length, width)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return per_shape.groupBy("bucket", "area").agg(
        F.sum("__n").alias("rectangles"), F.count(F.lit(1)).alias("shapes")
    )


def sort_by_area(
    df: DataFrame, length: str = "length", width: str = "width", keep_ties: bool = False
) -> DataFrame:
    """Rectangles by bucket (squares first), then ascending area, numbered by ``pos``.

    By default one rectangle is kept per bucket and area (see
    :func:`one_per_area`); ``keep_ties=True`` keeps every row, ordered by
    length and width within an area.
    """
    if keep_ties:
        return with_position(classify_shapes(df, length, width), ["bucket", "area", length, width])
    return with_position(one_per_area(df, length, width), ["bucket", "area"])
