"""Plan shape: no Cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from skein.plans import landing, pairs, readings, shapes, text

QUERIES = {
    "word_count": text.word_count,
    "word_count_job": text.word_count_job,
    "tokenize_lines": text.tokenize_lines,
    "pair_sort_job": pairs.pair_sort_job,
    "group_min_job": pairs.group_min_job,
    "area_sort_job": shapes.area_sort_job,
    "rectangle_area_counts": shapes.rectangle_area_counts,
    "hottest_per_year": readings.hottest_per_year,
    "hottest_days_per_year": readings.hottest_days_per_year,
    "daily_max_temperature": readings.daily_max_temperature,
    "late_reading_files": readings.late_reading_files,
    "duplicate_deliveries": landing.duplicate_deliveries,
    "landing_file_inventory": landing.landing_file_inventory,
    "quarantine_bad_lines": landing.quarantine_bad_lines,
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_cartesian_product_or_python_rows(spark, data_root, name):
    plan = plan_text(QUERIES[name](spark, f"{data_root}/sf0.001"))
    for operator in FORBIDDEN:
        assert operator not in plan


def test_parallel_sort_and_partial_aggregates(spark, data_root):
    tables = f"{data_root}/sf0.001"
    plan = plan_text(pairs.group_min_job(spark, tables))
    assert "partial_min" in plan
    plan = plan_text(text.word_count(spark, tables))
    assert "partial_count" in plan


def test_key_only_queries_prune_the_line_column(spark, data_root):
    plan = plan_text(landing.duplicate_deliveries(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<path:string,offset:bigint>" in plan


@pytest.mark.parametrize(
    "query", [readings.hottest_per_year, readings.hottest_days_per_year]
)
def test_rankings_are_trimmed_before_their_shuffle(spark, data_root, query):
    plan = plan_text(query(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.fixture()
def no_small_tables(spark):
    """Plans as for tables that are too large to broadcast."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    yield
    spark.conf.set(threshold, before)


def test_phrases_broadcast_the_counts_of_common_words(spark, data_root, no_small_tables):
    plan = plan_text(text.phrase_job(spark, f"{data_root}/sf0.001"))
    assert plan.count("BroadcastHashJoin Inner") >= 2
