"""The landing tables: raw text lines exactly as they arrived.

Each line table has ``path``, ``offset``, ``line`` and ``landed_at``.  A line
is identified by (path, offset); whole files or runs of lines may have been
delivered twice, and such copies are identical in every column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLES = ("text_lines", "pair_lines", "rect_lines", "friend_lines", "reading_lines")
LINE_SCHEMA = "path STRING, offset BIGINT, line STRING, landed_at TIMESTAMP"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing line table with its four columns."""
    return read_table(spark, tables_dir, name).select("path", "offset", "line", "landed_at")


def read_landing_area(
    spark: SparkSession, tables_dir: str, names: tuple[str, ...] = LINE_TABLES
) -> DataFrame:
    """All line tables as one frame with a ``source`` column naming the table."""
    frames = [
        read_lines(spark, tables_dir, name).select(F.lit(name).alias("source"), "*")
        for name in names
    ]
    return reduce(DataFrame.unionByName, frames)


def distinct_lines(df: DataFrame) -> DataFrame:
    """Keep one row per line: copies of a line are identical in every column.

    Whatever columns ``df`` carries (the line identity plus values derived
    from the line), copies agree on all of them, so a whole-row distinct
    folds them.  That plans as a hash aggregate (strings in a sort-based
    ``first`` would need a sort on both sides of the shuffle), and the
    exchange hashes the whole row, so a file holding a large share of all
    lines still spreads over every task.
    """
    return df.distinct()


def read_stored_source(spark: SparkSession, table_path: str, source: str) -> DataFrame:
    """One table's lines from the stored lines table, copies already folded.

    The stored table (written by :func:`skein.plans.landing.ingest_landing`)
    is partitioned by ``source``, so only that table's folders are read, and
    it holds each line once, so operators over it need no further fold.
    """
    stored = spark.read.parquet(table_path)
    return stored.where(F.col("source") == source).select("path", "offset", "line", "landed_at")
