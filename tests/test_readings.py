"""Temperature readings: the sample, ranking ties, year filters and late files."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from skein.operators import readings as ops
from skein.sources.parsers import check_readings, parse_readings
from tests.support import line_frame

SAMPLE = [
    "1949-10-01 14:21:02\t34℃", "1949-10-02 14:01:02\t36℃", "1950-01-01 11:21:02\t32℃",
    "1950-10-02 12:01:02\t37℃", "1951-12-01 12:01:02\t41℃", "1950-10-02 14:21:02\t27℃",
    "1950-10-03 14:01:02\t45℃", "1951-07-02 12:01:02\t46℃",
]


def sample(spark):
    return parse_readings(line_frame(spark, SAMPLE))


def test_sample_sort(spark):
    rows = ops.sort_readings(sample(spark)).collect()
    got = [(r.bucket, r.year, r.temp_c) for r in sorted(rows, key=lambda r: r.pos)]
    assert got == [
        (0, 1950, 45), (0, 1950, 37), (0, 1950, 32), (0, 1950, 27),
        (1, 1951, 46), (1, 1951, 41), (2, 1949, 36), (2, 1949, 34),
    ]


def test_sample_hottest(spark):
    got = sorted((r.year, r.temp_c) for r in ops.hottest_per_year(sample(spark)).collect())
    assert got == [(1949, 36), (1950, 45), (1951, 46)]


def test_sample_hottest_days(spark):
    rows = ops.hottest_days(sample(spark)).collect()
    assert len(rows) == 7
    d1950 = [(r.day, r.temp_c) for r in sorted(rows, key=lambda r: (r.year, r.day_rank)) if r.year == 1950]
    assert d1950 == [(dt.date(1950, 10, 3), 45), (dt.date(1950, 10, 2), 37), (dt.date(1950, 1, 1), 32)]


def test_ties_for_the_maximum_all_appear(spark):
    df = parse_readings(line_frame(spark, ["1950-01-01 00:00:00\t9℃", "1950-06-01 00:00:00\t9℃", "1950-07-01 00:00:00\t3℃"]))
    assert ops.hottest_per_year(df).count() == 2


def test_eleven_equally_hot_days_keep_the_ten_earliest(spark):
    lines = [f"1950-03-{d:02d} 10:00:00\t20℃" for d in range(11, 0, -1)]
    rows = ops.hottest_days(parse_readings(line_frame(spark, lines))).collect()
    assert sorted(r.day.day for r in rows) == list(range(1, 11))
    assert sorted(r.day_rank for r in rows) == list(range(1, 11))


def test_year_filter_uses_rolled_over_years(spark):
    lines = ["1948-06-01 00:00:00\t1℃", "1948-13-05 00:00:00\t1℃", "1955-12-31 23:59:59\t1℃", "1956-01-01 00:00:00\t1℃"]
    kept = ops.filter_years(parse_readings(line_frame(spark, lines)))
    assert sorted(r.year for r in kept.collect()) == [1949, 1955]


def test_buckets_are_year_times_127_mod_3(spark):
    df = spark.createDataFrame([(1952,), (1949,), (1950,), (-7,)], "year INT")
    got = {r.year: r.bucket for r in ops.route_by_year(df).collect()}
    assert got == {1952: 2, 1949: 2, 1950: 0, -7: (-7 * 127) % 3}


def test_quantiles_within_rank_error(spark):
    temps = [t for t in range(-45, 50) for _ in range(1 + (t % 7))]
    lines = [f"1960-01-01 00:00:00\t{t}℃" for t in temps]
    row = ops.yearly_quantiles(parse_readings(line_frame(spark, lines))).first()
    n = len(temps)
    assert row.readings == n
    for q, x in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
        assert sum(t < x for t in temps) <= q * n + 0.01 * n
        assert sum(t <= x for t in temps) >= q * n - 0.01 * n


def late_brute_force(files):
    out = {}
    for f, g in itertools.permutations(files, 2):
        if g[1] < f[1] and g[2] > f[3]:
            out[f[0]] = out.get(f[0], 0) + 1
    return out


@pytest.fixture(params=["true", "false"])
def partitions_merged(spark, request):
    """Whether Spark merges small partitions after a shuffle."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_late_files_match_brute_force(spark, partitions_merged):
    base = dt.datetime(2026, 1, 5)
    rows, files = [], []
    # Made-up arrivals: 40 files, roughly chronological, some landing weeks late.
    for i in range(40):
        landed = base + dt.timedelta(days=(i * 7) % 40 if i % 5 == 0 else i, hours=i % 3)
        year = 1940 + i // 2
        lines = [f"{year}-0{m}-01 00:00:00\t{m}℃" for m in range(1, 1 + (i % 4) + 1)]
        path = f"/landing/readings/f{i:02d}.txt"
        offset = 0
        for line in lines + ["junk"]:
            rows.append((path, offset, line, landed))
            offset += len(line.encode()) + 1
        stamps = [dt.datetime(year, m, 1) for m in range(1, 1 + (i % 4) + 1)]
        files.append((path, landed, min(stamps), max(stamps)))
    df = spark.createDataFrame(rows, "path STRING, offset BIGINT, line STRING, landed_at TIMESTAMP")
    got = {r.path: r.overtaken_by for r in ops.late_files(check_readings(df)).collect()}
    expected = late_brute_force(files)
    assert expected, "the made-up arrivals should contain late files"
    assert got == expected


def test_daily_maxima_and_summary(spark):
    df = sample(spark)
    days = {r.day: (r.readings, r.max_temp_c) for r in ops.daily_maxima(df).collect()}
    assert days[dt.date(1950, 10, 2)] == (2, 37)
    summary = {r.year: (r.readings, r.min_temp_c, r.max_temp_c) for r in ops.yearly_summary(df).collect()}
    assert summary == {1949: (2, 34, 36), 1950: (4, 27, 45), 1951: (2, 41, 46)}
    assert df.select(F.max("ts")).first()[0] == dt.datetime(1951, 12, 1, 12, 1, 2)


def test_heat_waves_end_with_cooler_and_missing_days(spark):
    temps = {29: 31, 30: 33, 31: 33, 32: 30}  # from 29 December into the new year
    temps |= {34: 30, 35: 30, 36: 29, 37: 40, 38: 41, 40: 42}
    days = [(dt.date(1949, 11, 30) + dt.timedelta(days=n), temp) for n, temp in temps.items()]
    waves = ops.heat_waves(spark.createDataFrame(days, "day DATE, max_temp_c INT"))
    want = (dt.date(1949, 12, 29), dt.date(1950, 1, 1), 4, 33, dt.date(1949, 12, 30))
    assert [tuple(row) for row in waves.collect()] == [want]


def test_forecast_beats_monthly_means_and_ignores_later_readings(spark, data_root):
    from skein.plans.readings import distinct_readings, temperature_forecast_job

    tables_dir = f"{data_root}/sf0.01"
    rows = temperature_forecast_job(spark, tables_dir).collect()
    readings = distinct_readings(spark, tables_dir)
    assert len(rows) == readings.where("year >= 1965").count()
    means = dict(map(tuple, readings.where("year < 1965").groupBy(F.month("ts")).agg(F.avg("temp_c")).collect()))
    assert sum((r.expected_c - r.temp_c) ** 2 for r in rows) < sum((means[r.ts.month] - r.temp_c) ** 2 for r in rows)


def test_forecast_of_few_readings(spark, scratch):
    from skein.operators.forecast import expected_temperatures, learn_temperatures

    df = sample(spark)
    learn_temperatures(df.limit(1), f"{scratch}/one")
    assert {round(row.expected_c) for row in expected_temperatures(df, f"{scratch}/one").collect()} == {34}
    with pytest.raises(ValueError, match="no readings"):
        learn_temperatures(df.limit(0), f"{scratch}/none")
