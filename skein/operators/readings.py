"""Timestamped temperature readings: routing, rankings and summaries.

Inputs carry ``ts`` (TIMESTAMP_NTZ), ``year`` and ``temp_c`` as produced by
:func:`skein.sources.parsers.parse_readings`.  Years come from four-digit date
fields plus a bounded roll-over, so there are few of them: anything keyed by
year alone is small, and per-year work must never collect a year's readings
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.dates import year_bounds
from skein.operators.ordering import with_position
from skein.storage import checkpoint_root


def route_by_year(df: DataFrame, year: str = "year", n: int = 3) -> DataFrame:
    """Add ``bucket``: the non-negative remainder of ``year * 127`` by ``n``."""
    return df.withColumn("bucket", F.pmod(F.col(year) * F.lit(127), F.lit(n)).cast("int"))


def filter_years(df: DataFrame, ts: str = "ts", first: int = 1949, last: int = 1955) -> DataFrame:
    """Readings from 1 January ``first`` up to, not including, 1 January ``last + 1``.

    Bounds on the timestamp itself, rather than on ``year(ts)``, can be pushed
    into a columnar scan when ``ts`` is stored.
    """
    start, end = (F.lit(f"{b:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz") for b in year_bounds(first, last))
    return df.where((F.col(ts) >= start) & (F.col(ts) < end))


def hottest_per_year(df: DataFrame) -> DataFrame:
    """Every reading whose ``temp_c`` equals its year's highest, ties included.

    ``rank() <= 1`` directly after the window lets Spark trim each task to
    its own top-ranked rows per year before the shuffle (a partial window
    group limit), so one scan suffices and only local ties travel; a year
    never gathers all its readings in one task.
    """
    hottest_first = Window.partitionBy("year").orderBy(F.desc("temp_c"))
    return df.withColumn("__rank", F.rank().over(hottest_first)).where(F.col("__rank") <= 1).drop("__rank")


def daily_maxima(df: DataFrame) -> DataFrame:
    """``(day, year, readings, max_temp_c)`` per calendar day of ``ts``."""
    return (
        df.groupBy(F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.max("temp_c").alias("max_temp_c"))
        .withColumn("year", F.year("day"))
        .select("day", "year", "readings", "max_temp_c")
    )


def hottest_days(df: DataFrame, k: int = 10) -> DataFrame:
    """``(year, day, temp_c, day_rank)``: each year's ``k`` hottest calendar days.

    A day's temperature is its highest reading; ties go to the earlier day.
    A year holds at most 366 days, so each window partition is small, and the
    rank filter right after the window lets Spark trim before the shuffle.
    """
    days = df.groupBy("year", F.to_date("ts").alias("day")).agg(F.max("temp_c").alias("temp_c"))
    ranking = Window.partitionBy("year").orderBy(F.desc("temp_c"), F.asc("day"))
    return (
        days.withColumn("day_rank", F.row_number().over(ranking))
        .where(F.col("day_rank") <= k)
        .select("year", "day", "temp_c", F.col("day_rank").cast("int").alias("day_rank"))
    )


def monthly_anomalies(df: DataFrame) -> DataFrame:
    """``(year, month, readings, mean_temp_c, normal_temp_c, anomaly_c)`` per month with readings.

    ``normal_temp_c`` is the mean of the calendar month's means over all years,
    each year weighing the same.  The window sees one row a year.
    """
    months = df.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp_c").alias("mean_temp_c")
    )
    normal = F.avg("mean_temp_c").over(Window.partitionBy("month"))
    return months.withColumn("normal_temp_c", normal).withColumn(
        "anomaly_c", F.col("mean_temp_c") - F.col("normal_temp_c")
    )


def record_days(days: DataFrame) -> DataFrame:
    """``(day, max_temp_c, previous_max_c, previous_day)``: days hotter than the same day in all earlier years.

    ``days`` has one row (``day``, ``max_temp_c``) a calendar day.  The previous
    day is the earliest one that reached the broken record.  The window sees one
    row a year.
    """
    earlier = (
        Window.partitionBy(F.month("day"), F.dayofmonth("day"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hottest_first = F.struct((-F.col("max_temp_c")).alias("negated"), F.col("day").alias("day"))
    return (
        days.withColumn("__best", F.min(hottest_first).over(earlier))
        .where(F.col("max_temp_c") > -F.col("__best.negated"))
        .select(
            "day",
            "max_temp_c",
            (-F.col("__best.negated")).alias("previous_max_c"),
            F.col("__best.day").alias("previous_day"),
        )
    )


def heat_waves(days: DataFrame, hot_c: int = 30, shortest: int = 3) -> DataFrame:
    """``(first_day, last_day, days, peak_c, peak_day)``: at least ``shortest`` days in a row of ``hot_c`` or more.

    ``days`` has one row (``day``, ``max_temp_c``) a calendar day; a missing day ends a
    heat wave.  The peak is the earliest of its hottest days.
    """
    # Days in a row share the difference between their date and their number. One window
    # numbers all hot days: four-digit years have at most 3.7 million, however many readings.
    number = F.row_number().over(Window.orderBy("day"))
    return (
        days.where(F.col("max_temp_c") >= hot_c)
        .withColumn("__run", F.date_sub("day", number))
        .groupBy("__run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("max_temp_c").alias("peak_c"),
            F.min(F.struct(-F.col("max_temp_c"), "day")).getField("day").alias("peak_day"),
        )
        .where(F.col("days") >= shortest)
        .drop("__run")
    )


def usual_ranges(df: DataFrame) -> DataFrame:
    """``(month, low_c, high_c)``: the temperatures that are usual in each calendar month.

    They reach 1.5 times the distance between the quartiles beyond these.  The
    quartiles are exact: they come from the readings per temperature, so the window sees
    one row for each temperature of a month.
    """
    counts = df.groupBy(F.month("ts").alias("month"), "temp_c").agg(F.count(F.lit(1)).alias("__n"))
    month = Window.partitionBy("month")
    upto, total = F.sum("__n").over(month.orderBy("temp_c")), F.sum("__n").over(month)

    def quartile(part: int) -> Column:
        return F.min(F.when(F.col("__upto") * 4 >= F.col("__total") * part, F.col("temp_c"))).cast("double")

    return (
        counts.select("month", "temp_c", upto.alias("__upto"), total.alias("__total"))
        .groupBy("month")
        .agg(quartile(1).alias("__q1"), quartile(3).alias("__q3"))
        .select(
            "month",
            (F.col("__q1") - 1.5 * (F.col("__q3") - F.col("__q1"))).alias("low_c"),
            (F.col("__q3") + 1.5 * (F.col("__q3") - F.col("__q1"))).alias("high_c"),
        )
    )


def outside_ranges(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """The readings below or above the range of their calendar month, with its limits.

    ``ranges`` has at most twelve rows.
    """
    return (
        df.join(F.broadcast(ranges), F.month("ts") == F.col("month"))
        .where((F.col("temp_c") < F.col("low_c")) | (F.col("temp_c") > F.col("high_c")))
        .drop("month")
    )


def yearly_summary(df: DataFrame) -> DataFrame:
    """``(year, readings, min_temp_c, max_temp_c)``."""
    return df.groupBy("year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
    )


def yearly_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(year, readings, p10, p50, p90)`` with approximate percentiles.

    ``percentile_approx`` keeps a mergeable summary per task, so the shuffle
    carries one summary per year and task.  Its rank error is at most
    ``n / accuracy``.
    """
    qs = F.percentile_approx("temp_c", [0.1, 0.5, 0.9], accuracy)
    return (
        df.groupBy("year")
        .agg(F.count(F.lit(1)).alias("readings"), qs.alias("__q"))
        .select(
            "year",
            "readings",
            F.col("__q")[0].alias("p10"),
            F.col("__q")[1].alias("p50"),
            F.col("__q")[2].alias("p90"),
        )
    )


def sort_readings(df: DataFrame, n: int = 3) -> DataFrame:
    """Route by year and number rows by bucket, year, temp_c descending, ts, path, offset."""
    routed = route_by_year(df, "year", n)
    order = ["bucket", "year", F.desc("temp_c"), "ts", "path", "offset"]
    return with_position(routed, order)


def late_files(checked: DataFrame) -> DataFrame:
    """Files that landed after some file holding only newer readings.

    ``checked`` has every raw line with ``path``, ``landed_at``, ``ts`` and
    ``valid``.  For each file with a valid reading, ``overtaken_by`` counts the
    files g with an earlier landing time whose oldest reading is newer than
    this file's newest one.

    The count is a two-dimensional dominance count.  Instead of pairing every
    file with every other, landing times are ranked and each file's prefix of
    earlier ranks is cut into dyadic blocks (as in a Fenwick tree): a file
    joins at most one block per level, so the work is O(F log F) for F files.
    Within a block a running count over readings ordered newest first answers
    every query.  All blocks are sorted together and counted inside each partition;
    one number a partition carries the count of a block that goes on from the one before.
    """
    checkpoint_root(checked.sparkSession)
    valid_ts = F.when(F.col("valid"), F.col("ts"))
    files = (
        checked.groupBy("path")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.min(valid_ts).alias("oldest_ts"),
            F.max(valid_ts).alias("newest_ts"),
        )
        .where(F.col("oldest_ts").isNotNull())
        .checkpoint(eager=True)  # used twice below, but the lines are parsed once
    )
    ranks = with_position(files.select("landed_at").distinct(), ["landed_at"], "__rank1")
    ranked = files.join(ranks, "landed_at").withColumn("__rank", F.col("__rank1") - 1)
    ranked = ranked.checkpoint(eager=True)
    top = ranked.agg(F.max("__rank")).first()[0]
    levels = max(int(top or 0).bit_length(), 1)

    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("__level")
    points = ranked.select(
        level, F.col("__rank"), F.col("oldest_ts").alias("__value")
    ).select(
        "__level",
        F.expr("shiftright(__rank, __level)").alias("__block"),
        "__value",
        F.lit(1).alias("__point"),
        F.lit(None).cast("string").alias("path"),
    )
    queries = (
        ranked.select(level, "__rank", "newest_ts", "path")
        .where(F.expr("shiftright(__rank, __level) & 1") == 1)
        .select(
            "__level",
            (F.expr("shiftright(__rank, __level)") - 1).alias("__block"),
            F.col("newest_ts").alias("__value"),
            F.lit(0).alias("__point"),
            "path",
        )
    )
    # Newest first; at equal values queries precede points, so a point counts
    # only when it is strictly newer than the query's newest reading.
    block = ["__level", "__block"]
    scanned = (
        points.unionByName(queries)
        .orderBy(*block, F.desc("__value"), "__point")
        .withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()})
        .checkpoint(eager=True)  # partitions must stay as they are
    )
    in_part = Window.partitionBy("__part", *block).orderBy("__row").rowsBetween(Window.unboundedPreceding, 0)
    return (
        scanned.withColumn("__newer", F.sum("__point").over(in_part))
        .join(F.broadcast(_carried(scanned, block)), ["__part", *block], "left")
        .where(F.col("__point") == 0)
        .groupBy("path")
        .agg(F.sum(F.col("__newer") + F.coalesce("__before", F.lit(0))).alias("overtaken_by"))
        .where(F.col("overtaken_by") > 0)
        .join(ranked.select("path", "landed_at", "newest_ts"), "path")
        .select("path", "landed_at", "newest_ts", F.col("overtaken_by").cast("long"))
    )


def _carried(scanned: DataFrame, block: list[str]) -> DataFrame:
    """``(__part, *block, __before)``: the points of a block in the partitions before each that continues it.

    Blocks follow each other, so only the first one in a partition can have begun
    earlier: there is at most one row a partition.
    """
    counts = scanned.groupBy("__part", *block).agg(F.sum("__point").alias("__points"))
    parts = Window.partitionBy(*block).orderBy("__part")
    before = F.sum("__points").over(parts) - F.col("__points")
    return (
        counts.select("__part", *block, before.alias("__before"), F.row_number().over(parts).alias("__nth"))
        .where(F.col("__nth") > 1)
        .drop("__nth")
    )
