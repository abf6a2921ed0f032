"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter

import pytest

from skein.plans import pairs, readings, text
from tests.support import duckdb_rows
from skein.plans.sql_fragments import PAIRS, READINGS, TOKENS, with_

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_words_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    row = text.approx_distinct_words(spark, tables).first()
    words, tokens = duckdb_rows(tables, with_(TOKENS) + "SELECT count(DISTINCT word), count(*) FROM tokens")[0]
    assert row.tokens == tokens
    assert abs(row.words - words) <= 0.05 * words


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_words_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = dict(duckdb_rows(tables, with_(TOKENS) + "SELECT word, n FROM word_counts"))
    total = sum(exact.values())
    got = {r.word: r.n_est for r in text.approx_top_words(spark, tables).collect()}
    for word, n in exact.items():
        if n * 1000 >= total:
            assert word in got
        if n * 2000 < total:
            assert word not in got
    for word, n_est in got.items():
        assert abs(n_est - exact[word]) * 2000 <= total


def test_heavy_hitters_over_many_tasks(spark):
    from skein.operators.text import heavy_hitters
    from tests.support import line_frame

    # Made-up text: a few frequent words spread thinly over many partitions.
    lines = [f"w{i % 7} rare{i} w{i % 3} {'hot ' * (i % 5)}" for i in range(4000)]
    df = line_frame(spark, lines).repartition(32)
    exact = Counter(w for line in lines for w in line.split())
    total = sum(exact.values())
    got = {r.word: r.n_est for r in heavy_hitters(df, "line", 100).collect()}
    for word, n in exact.items():
        if n * 50 >= total:
            assert word in got
        if n * 100 < total:
            assert word not in got
    for word, n_est in got.items():
        assert abs(exact[word] - n_est) * 1000 <= total


def test_heavy_hitters_with_more_words_than_the_sketch_tracks(spark):
    from skein.operators.text import TRACKED, heavy_hitters
    from tests.support import line_frame

    support = 20
    # Made-up text: each line has words of its own and shares a few with others.
    lines = [f"a{i} b{i} c{i} d{i} often {'half' if i % 2 else 'other'} tenth{i % 10}" for i in range(5000)]
    exact = Counter(w for line in lines for w in line.split())
    assert len(exact) > 10 * TRACKED * support
    total = sum(exact.values())
    got = {r.word: r.n_est for r in heavy_hitters(line_frame(spark, lines).repartition(8), "line", support).collect()}
    assert {w for w, n in exact.items() if n * support >= 2 * total} <= got.keys()
    assert all(exact[word] * support >= total for word in got)
    assert all(abs(exact[word] - n_est) * 10 * support <= total for word, n_est in got.items())


def test_heavy_hitters_of_an_empty_table(spark):
    from skein.operators.text import heavy_hitters
    from tests.support import line_frame

    assert heavy_hitters(line_frame(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_pairs_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    row = pairs.approx_distinct_pairs(spark, tables).first()
    lines, distinct = duckdb_rows(tables, with_(PAIRS) + "SELECT count(*), count(DISTINCT (k, v)) FROM pairs")[0]
    assert row.valid_lines == lines
    assert abs(row.pairs - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    temps: dict[int, list[int]] = {}
    for year, temp in duckdb_rows(tables, with_(READINGS) + "SELECT year, temp_c FROM readings"):
        temps.setdefault(year, []).append(temp)
    rows = readings.approx_temperature_quantiles(spark, tables).collect()
    assert {r.year for r in rows} == set(temps)
    for r in rows:
        values = temps[r.year]
        n = len(values)
        assert r.readings == n
        assert r.p10 <= r.p50 <= r.p90
        for q, x in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(v < x for v in values) <= q * n + 0.01 * n
            assert sum(v <= x for v in values) >= q * n - 0.01 * n
