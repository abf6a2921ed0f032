"""Queries over the ``reading_lines`` landing table.

Readings are parsed leniently (see :mod:`skein.sources.parsers`); invalid
lines are left out.  Where a result counts or lists individual readings, each
(path, offset) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import readings as ops
from skein.operators.forecast import expected_temperatures, learn_temperatures
from skein.plans.sql_fragments import READINGS, with_
from skein.sinks.text import write_routed
from skein.sources.files import scan_lines
from skein.sources.landing import distinct_lines, read_lines
from skein.sources.parsers import check_readings
from skein.sources.parsers import parse_readings as parse
from skein.storage import scratch_folder

FIRST_YEAR, LAST_YEAR = 1949, 1955
FORECAST_FROM = 1965


def valid_readings(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """``(path, offset, ts, year, temp_c)`` and ``more`` of valid readings, copies of a line included."""
    return parse(read_lines(spark, tables_dir, "reading_lines")).select(
        "path", "offset", "ts", "year", "temp_c", *more
    )


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, offset, ts, year, temp_c)``: each valid line once, without shuffling its text."""
    return distinct_lines(valid_readings(spark, tables_dir))


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, offset, ts, year, temp_c, line)``: one row per valid distinct line."""
    return distinct_lines(valid_readings(spark, tables_dir, "line"))


def filter_reading_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, offset, ts, year, temp_c)`` for the years 1949 to 1955."""
    return ops.filter_years(distinct_readings(spark, tables_dir), "ts", FIRST_YEAR, LAST_YEAR).select(
        "path", "offset", "ts", "year", "temp_c"
    )


def _hottest(readings: DataFrame) -> DataFrame:
    # Copies are folded after the ranking, when only the hottest rows are left.
    hot = ops.hottest_per_year(readings)
    return distinct_lines(hot.select("year", "ts", "temp_c", "path", "offset"))


def hottest_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, ts, temp_c, path, offset)``: every reading of a year's highest temperature."""
    return _hottest(valid_readings(spark, tables_dir))


def hottest_time_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`hottest_per_year`, for the years 1949 to 1955 only."""
    readings = ops.filter_years(valid_readings(spark, tables_dir), "ts", FIRST_YEAR, LAST_YEAR)
    return _hottest(readings)


def hottest_days_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, day, temp_c, day_rank)``: each year's ten hottest days.

    A day's highest reading does not depend on copies, so none are removed.
    """
    return ops.hottest_days(valid_readings(spark, tables_dir), 10)


def hottest_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`hottest_days_per_year`, for the years 1949 to 1955 only."""
    readings = ops.filter_years(valid_readings(spark, tables_dir), "ts", FIRST_YEAR, LAST_YEAR)
    return ops.hottest_days(readings, 10)


def temperature_anomaly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much warmer or colder each month was than is normal for the season."""
    return ops.monthly_anomalies(distinct_readings(spark, tables_dir))


def temperature_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days hotter than the same calendar day in all earlier years; copies can't change a maximum."""
    return ops.record_days(ops.daily_maxima(valid_readings(spark, tables_dir)).select("day", "max_temp_c"))


def heat_wave_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three or more days in a row that each reached 30 degrees; copies can't change a maximum."""
    return ops.heat_waves(ops.daily_maxima(valid_readings(spark, tables_dir)).select("day", "max_temp_c"))


def suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, offset, ts, temp_c, low_c, high_c)``: readings far outside what is usual for their month.

    One faulty value can decide a year's hottest day.
    """
    ranges = ops.usual_ranges(distinct_readings(spark, tables_dir))
    readings = valid_readings(spark, tables_dir).drop("year")
    return distinct_lines(ops.outside_ranges(readings, ranges))


def temperature_forecast_job(spark: SparkSession, tables_dir: str, first_year: int = FORECAST_FROM) -> DataFrame:
    """``(path, offset, ts, temp_c, expected_c)``: what earlier years say about each reading from ``first_year`` on."""
    readings = distinct_readings(spark, tables_dir)
    model = scratch_folder(spark, "temperature-forecast")
    learn_temperatures(readings.where(F.col("year") < first_year).select("ts", "temp_c"), model)
    return expected_temperatures(readings.where(F.col("year") >= first_year).drop("year"), model)


def daily_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, year, readings, max_temp_c)`` per calendar day."""
    return ops.daily_maxima(distinct_readings(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, day)``: calendar days without a valid reading inside each year's span.

    The span runs from the year's first to its last day with a reading.  The
    candidate days come from the per-day table (at most 366 per year), so the
    anti join works on small tables only; copies of lines change nothing.
    """
    days = valid_readings(spark, tables_dir).select("year", F.to_date("ts").alias("day")).distinct()
    spans = days.groupBy("year").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("year", F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(days, ["year", "day"], "left_anti")


def yearly_temperature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, readings, min_temp_c, max_temp_c)``."""
    return ops.yearly_summary(distinct_readings(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, readings, p10, p50, p90)`` with rank error at most ``n / 10000``."""
    return ops.yearly_quantiles(distinct_readings(spark, tables_dir), 10_000)


def late_reading_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, landed_at, newest_ts, overtaken_by)`` for files that landed late."""
    checked = check_readings(read_lines(spark, tables_dir, "reading_lines"))
    return ops.late_files(checked.select("path", "landed_at", "ts", "valid"))


def temperature_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid reading routed to one of three buckets and numbered in output order."""
    return ops.sort_readings(parse_readings(spark, tables_dir), 3).select(
        "path", "offset", "bucket", "year", "temp_c", "ts", "line", "pos"
    )


READING_OUTPUT_COLUMNS = ("year", "temp_c", "line")


def write_readings_by_bucket(readings: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``year TAB temp_c TAB line`` into ``bucket=<n>`` folders, each sorted."""
    routed = ops.route_by_year(readings, "year", 3)
    order = ("year", F.desc("temp_c"), "ts", "path", "offset")
    write_routed(routed, path, "bucket", READING_OUTPUT_COLUMNS, order, mode=mode)


def write_routed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(bucket, line)``: the valid readings written per bucket and read back.

    The bucket comes back from the folder name.
    """
    target = scratch_folder(spark, "routed-readings")
    write_readings_by_bucket(parse_readings(spark, tables_dir), target, mode="overwrite")
    return scan_lines(spark, target).select(F.col("bucket").cast("int"), "line")


# DuckDB SQL over the landing tables (as views) stating what each query returns;
# the tests compare the queries with it.
PARSE_READINGS_SQL = with_(READINGS) + """
SELECT path, "offset", ts, year, temp_c, line FROM readings
"""
FILTER_READING_YEARS_SQL = with_(READINGS) + """
SELECT path, "offset", ts, year, temp_c FROM readings WHERE year BETWEEN 1949 AND 1955
"""
HOTTEST_PER_YEAR_SQL = with_(READINGS) + """
SELECT year, ts, temp_c, path, "offset" FROM readings
QUALIFY temp_c = max(temp_c) OVER (PARTITION BY year)
"""
HOTTEST_TIME_PER_YEAR_JOB_SQL = with_(READINGS) + """
SELECT year, ts, temp_c, path, "offset" FROM readings WHERE year BETWEEN 1949 AND 1955
QUALIFY temp_c = max(temp_c) OVER (PARTITION BY year)
"""
HOTTEST_DAYS_PER_YEAR_SQL = with_(READINGS) + """
SELECT year, day, temp_c, CAST(day_rank AS INTEGER) AS day_rank FROM (
  SELECT year, day, temp_c,
         row_number() OVER (PARTITION BY year ORDER BY temp_c DESC, day) AS day_rank
  FROM (SELECT year, CAST(ts AS DATE) AS day, max(temp_c) AS temp_c FROM readings GROUP BY 1, 2))
WHERE day_rank <= 10
"""
HOTTEST_DAYS_JOB_SQL = with_(READINGS) + """
SELECT year, day, temp_c, CAST(day_rank AS INTEGER) AS day_rank FROM (
  SELECT year, day, temp_c,
         row_number() OVER (PARTITION BY year ORDER BY temp_c DESC, day) AS day_rank
  FROM (SELECT year, CAST(ts AS DATE) AS day, max(temp_c) AS temp_c FROM readings
        WHERE year BETWEEN 1949 AND 1955 GROUP BY 1, 2))
WHERE day_rank <= 10
"""
DAILY_MAX_TEMPERATURE_SQL = with_(READINGS) + """
SELECT CAST(ts AS DATE) AS day, CAST(year(CAST(ts AS DATE)) AS INTEGER) AS year,
       count(*) AS readings, max(temp_c) AS max_temp_c
FROM readings GROUP BY 1, 2
"""
READING_GAPS_SQL = with_(READINGS).rstrip() + """,
days AS (SELECT DISTINCT year, CAST(ts AS DATE) AS day FROM readings),
spans AS (SELECT year, min(day) AS first, max(day) AS last FROM days GROUP BY year),
calendar AS (
  SELECT year, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT year, day FROM calendar EXCEPT SELECT year, day FROM days
"""
YEARLY_TEMPERATURE_SUMMARY_SQL = with_(READINGS) + """
SELECT year, count(*) AS readings, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
FROM readings GROUP BY year
"""
TEMPERATURE_SORT_JOB_SQL = with_(READINGS) + """
SELECT path, "offset", bucket, year, temp_c, ts, line,
       row_number() OVER (ORDER BY bucket, year, temp_c DESC, ts, path, "offset") AS pos
FROM (SELECT CAST(((year * 127) % 3 + 3) % 3 AS INTEGER) AS bucket, * FROM readings)
"""
WRITE_ROUTED_READINGS_SQL = with_(READINGS) + """
SELECT CAST(((year * 127) % 3 + 3) % 3 AS INTEGER) AS bucket,
       CAST(year AS VARCHAR) || chr(9) || CAST(temp_c AS VARCHAR) || chr(9) || line AS line
FROM readings
"""
LATE_READING_FILES_SQL = with_(READINGS).rstrip() + """,
landed AS (SELECT path, min(landed_at) AS landed_at FROM reading_lines GROUP BY path),
files AS (
  SELECT r.path, l.landed_at, min(r.ts) AS oldest_ts, max(r.ts) AS newest_ts
  FROM readings r JOIN landed l USING (path) GROUP BY r.path, l.landed_at)
SELECT f.path, f.landed_at, f.newest_ts, count(*) AS overtaken_by
FROM files f JOIN files g ON g.landed_at < f.landed_at AND g.oldest_ts > f.newest_ts
GROUP BY f.path, f.landed_at, f.newest_ts
"""
TEMPERATURE_ANOMALY_JOB_SQL = with_(READINGS).rstrip() + """,
months AS (
  SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS readings,
         avg(temp_c) AS mean_temp_c
  FROM readings GROUP BY 1, 2)
SELECT *, avg(mean_temp_c) OVER (PARTITION BY month) AS normal_temp_c,
       mean_temp_c - avg(mean_temp_c) OVER (PARTITION BY month) AS anomaly_c
FROM months
"""
TEMPERATURE_RECORDS_JOB_SQL = with_(READINGS).rstrip() + """,
days AS (SELECT CAST(ts AS DATE) AS day, max(temp_c) AS max_temp_c FROM readings GROUP BY 1)
SELECT d.day, d.max_temp_c, max(e.max_temp_c) AS previous_max_c,
       first(e.day ORDER BY e.max_temp_c DESC, e.day) AS previous_day
FROM days d JOIN days e ON month(d.day) = month(e.day) AND day(d.day) = day(e.day) AND e.day < d.day
GROUP BY d.day, d.max_temp_c HAVING d.max_temp_c > max(e.max_temp_c)
"""
HEAT_WAVE_JOB_SQL = with_(READINGS).rstrip() + """,
hot AS (SELECT CAST(ts AS DATE) AS day, max(temp_c) AS max_temp_c FROM readings GROUP BY 1 HAVING max(temp_c) >= 30),
starts AS (SELECT day AS first_day FROM hot WHERE day - 1 NOT IN (SELECT day FROM hot)),
ends AS (SELECT day AS last_day FROM hot WHERE day + 1 NOT IN (SELECT day FROM hot)),
runs AS (
  SELECT first_day, (SELECT min(last_day) FROM ends WHERE last_day >= first_day) AS last_day FROM starts)
SELECT first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS days, max(max_temp_c) AS peak_c,
       first(day ORDER BY max_temp_c DESC, day) AS peak_day
FROM runs JOIN hot ON day BETWEEN first_day AND last_day
GROUP BY first_day, last_day HAVING count(*) >= 3
"""
SUSPECT_READINGS_SQL = with_(READINGS).rstrip() + """,
months AS (SELECT month(ts) AS month, list(temp_c ORDER BY temp_c) AS t FROM readings GROUP BY 1),
quartiles AS (
  SELECT month, CAST(t[(len(t) + 3) // 4] AS DOUBLE) AS q1, CAST(t[(3 * len(t) + 3) // 4] AS DOUBLE) AS q3 FROM months),
ranges AS (SELECT month, q1 - 1.5 * (q3 - q1) AS low_c, q3 + 1.5 * (q3 - q1) AS high_c FROM quartiles)
SELECT path, "offset", ts, temp_c, CAST(low_c AS DOUBLE), CAST(high_c AS DOUBLE)
FROM readings JOIN ranges ON month(ts) = month WHERE temp_c < low_c OR temp_c > high_c
"""
