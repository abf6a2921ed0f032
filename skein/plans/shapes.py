"""Queries over the ``rect_lines`` landing table: areas, squares, area sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators.ordering import with_position
from skein.operators.shapes import area_counts, classify_shapes, one_per_area
from skein.plans.sql_fragments import RECTS, with_
from skein.sources.landing import distinct_lines, read_lines
from skein.sources.parsers import parse_rect_lines as parse_rects


def valid_rects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rectangle lines with ``path``, ``offset``, ``length``, ``width``, copies included."""
    return parse_rects(read_lines(spark, tables_dir, "rect_lines")).select(
        "path", "offset", "length", "width"
    )


def parse_rect_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, offset, length, width)``: one row per valid distinct line."""
    return distinct_lines(valid_rects(spark, tables_dir))


def classify_rectangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, offset, length, width, area, bucket)`` for every valid line."""
    return classify_shapes(parse_rect_lines(spark, tables_dir)).select(
        "path", "offset", "length", "width", "area", "bucket"
    )


def area_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(bucket, area, length, width, pos)``: one rectangle per bucket and area, sorted.

    Repeated deliveries cannot change a minimum, so they are not removed.
    """
    kept = one_per_area(valid_rects(spark, tables_dir))
    return with_position(kept, ["bucket", "area"]).select(
        "bucket", "area", "length", "width", "pos"
    )


def sort_rectangles_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, offset, bucket, area, length, width, pos)``: all valid rectangles in area order."""
    shapes = classify_rectangles(spark, tables_dir)
    order = ["bucket", "area", "length", "width", "path", "offset"]
    return with_position(shapes, order).select(
        "path", "offset", "bucket", "area", "length", "width", "pos"
    )


def rectangle_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(bucket, area, rectangles, shapes)``."""
    return area_counts(parse_rect_lines(spark, tables_dir))


# DuckDB SQL over the landing tables (as views) stating what each query returns;
# the tests compare the queries with it.
PARSE_RECT_LINES_SQL = with_(RECTS) + "SELECT path, \"offset\", length, width FROM rects"
CLASSIFY_RECTANGLES_SQL = with_(RECTS) + """
SELECT path, "offset", length, width, area, bucket FROM rects
"""
AREA_SORT_JOB_SQL = with_(RECTS) + """
SELECT bucket, area, length, width, row_number() OVER (ORDER BY bucket, area) AS pos
FROM (SELECT bucket, area, arg_min(length, (length, width)) AS length,
             arg_min(width, (length, width)) AS width
      FROM rects GROUP BY bucket, area)
"""
SORT_RECTANGLES_BY_AREA_SQL = with_(RECTS) + """
SELECT path, "offset", bucket, area, length, width,
       row_number() OVER (ORDER BY bucket, area, length, width, path, "offset") AS pos
FROM rects
"""
RECTANGLE_AREA_COUNTS_SQL = with_(RECTS) + """
SELECT bucket, area, count(*) AS rectangles, count(DISTINCT (length, width)) AS shapes
FROM rects GROUP BY bucket, area
"""
