"""Queries over the ``pair_lines`` landing table: parsing, sorting, minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.ordering import with_position
from skein.operators.pairs import distinct_pairs, min_per_key
from skein.plans.sql_fragments import PAIRS, with_
from skein.sources.landing import distinct_lines, read_lines
from skein.sources.parsers import parse_pair_lines as parse_pairs
from skein.storage import checkpoint_root


def valid_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pair lines with ``path``, ``offset``, ``k`` and ``v``, copies included.

    Queries whose result does not depend on how often a line arrived (distinct
    pairs, minimums) skip the removal of copies and so save a shuffle.
    """
    return parse_pairs(read_lines(spark, tables_dir, "pair_lines")).select("path", "offset", "k", "v")


def parse_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, offset, k, v)``: one row per valid distinct line."""
    return distinct_lines(valid_pairs(spark, tables_dir))


def pair_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, v, pos)``: the distinct pairs in signed 64-bit order of k, then v."""
    return with_position(distinct_pairs(valid_pairs(spark, tables_dir)), ["k", "v"])


def group_min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, min_v)``: the smallest second value of each first value."""
    return min_per_key(valid_pairs(spark, tables_dir))


def sort_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, offset, k, v, pos)``: every valid line, repeated pairs kept."""
    return with_position(parse_pair_lines(spark, tables_dir), ["k", "v", "path", "offset"])


def pair_key_shares(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """``(k, lines, share)``: the ``top`` first values by number of valid lines.

    ``share`` is the fraction of all valid distinct lines that start with
    ``k``; ties in ``lines`` go to the smaller ``k``.  The ranking keeps a
    per-task top list and merges those (no global sort), and the total comes
    from the counts per key, which are checkpointed so that lines are parsed once.
    """
    checkpoint_root(spark)
    lines = parse_pair_lines(spark, tables_dir)
    per_key = lines.groupBy("k").agg(F.count(F.lit(1)).alias("lines")).checkpoint(eager=True)
    total = per_key.agg(F.sum("lines")).first()[0] or 0
    return (
        per_key.orderBy(F.desc("lines"), F.asc("k"))
        .limit(top)
        .withColumn("share", F.col("lines") / F.lit(max(total, 1)))
    )


def approx_distinct_pairs(spark: SparkSession, tables_dir: str, rsd: float = 0.0125) -> DataFrame:
    """``(valid_lines, pairs)``: exact valid line count and estimated distinct pairs.

    Copies are folded first (one shuffle of the small parsed rows); then a
    single aggregate counts the lines and feeds a HyperLogLog++ sketch of a
    64-bit hash of (k, v).
    """
    return parse_pair_lines(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.approx_count_distinct(F.xxhash64("k", "v"), rsd).cast("long").alias("pairs"),
    )


# DuckDB SQL over the landing tables (as views) stating what each query returns;
# the tests compare the queries with it.
PARSE_PAIR_LINES_SQL = with_(PAIRS) + "SELECT path, \"offset\", k, v FROM pairs"
PAIR_SORT_JOB_SQL = with_(PAIRS) + """
SELECT k, v, row_number() OVER (ORDER BY k, v) AS pos FROM (SELECT DISTINCT k, v FROM pairs)
"""
GROUP_MIN_JOB_SQL = with_(PAIRS) + "SELECT k, min(v) AS min_v FROM pairs GROUP BY k"
PAIR_KEY_SHARES_SQL = with_(PAIRS) + """
SELECT k, count(*) AS lines, count(*) / (SELECT count(*) FROM pairs) AS share
FROM pairs GROUP BY k ORDER BY lines DESC, k LIMIT 20
"""
SORT_ALL_PAIRS_SQL = with_(PAIRS) + """
SELECT path, "offset", k, v, row_number() OVER (ORDER BY k, v, path, "offset") AS pos FROM pairs
"""
