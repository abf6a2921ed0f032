"""Streaming jobs over landing line files as they arrive.

Landing files are Parquet files of raw lines (``path``, ``offset``, ``line``,
``landed_at``) dropped into a folder; the file source picks them up in order
of arrival.  Every job keeps its progress and aggregation state in its own
checkpoint folder, so it can be stopped and started again at any time
without losing or doubling input, and publishes the rows each micro-batch
changed to an upserted result table (see :mod:`skein.streaming.upsert`).

Where a result counts lines, a repeated delivery of a line must be counted once
even if the copy arrives in a much later micro-batch.  Those jobs keep no state in
Spark.  They record the lines that they have counted by landing day beside their
checkpoint (see :mod:`skein.sources.seen`), and a batch reads the record of only those
days on which its own lines landed.  What a batch counts is added to the result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.operators.readings import daily_maxima
from skein.operators.text import word_count
from skein.sources.landing import LINE_SCHEMA
from skein.sources.parsers import check_friend_lines, check_pair_lines, check_readings
from skein.sources.seen import take_new_lines
from skein.streaming.upsert import read_upserted, upsert_writer

DEFAULT_TRIGGER = {"processingTime": "1 minute"}
#: Result tables to which batches add, by key: how each column is combined.
TOTALS = {
    "word": {"n": F.sum},
    "day": {"year": F.max, "readings": F.sum, "max_temp_c": F.max},
}


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame of the raw lines in the Parquet files under ``landing_dir``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(
    changes: DataFrame, name: str, key: str, checkpoint_dir: str, result_dir: str, trigger: dict | None
) -> StreamingQuery:
    return (
        changes.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert_writer(result_dir, (key,)))
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def _start_counting(
    lines: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    name: str,
    key: str,
    checkpoint_dir: str,
    result_dir: str,
    trigger: dict | None,
) -> StreamingQuery:
    """Add ``count`` of each batch's new lines to the result table."""
    add = upsert_writer(result_dir, (key,), totals=TOTALS[key])

    def run(batch: DataFrame, batch_id: int) -> None:
        # Batches follow each other; a replayed one takes its own lines again.
        new = take_new_lines(batch, f"{checkpoint_dir}/lines", batch_id, F.col("run") < batch_id)
        add(count(new), batch_id)

    return (
        lines.writeStream.queryName(name)
        .option("checkpointLocation", f"{checkpoint_dir}/progress")
        .foreachBatch(run)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_word_count(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``(word, n)`` current in ``result_dir`` as text line files land, each line counted once."""
    lines = line_stream(spark, landing_dir, max_files_per_trigger)
    return _start_counting(lines, word_count, "word_count", "word", checkpoint_dir, result_dir, trigger)


def group_min_changes(lines: DataFrame) -> DataFrame:
    """Running ``(k, min_v)`` over a stream of pair lines; copies cannot change a minimum."""
    pairs = check_pair_lines(lines).where("valid")
    return pairs.groupBy("k").agg(F.min("v").alias("min_v"))


def start_group_min(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    quarantine_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep ``(k, min_v)`` current and append invalid pair lines to a quarantine table.

    Two queries share the source: the aggregate, with its state, and an
    append-only file sink for rejected lines, whose own log makes each
    rejected line land exactly once.
    """
    lines = line_stream(spark, landing_dir, max_files_per_trigger)
    minima = _start(group_min_changes(lines), "group_min", "k", f"{checkpoint_dir}/minima", result_dir, trigger)
    rejected = (
        check_pair_lines(lines)
        .where(~F.col("valid"))
        .select("path", "offset", "line", "landed_at")
        .writeStream.queryName("group_min_quarantine")
        .outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start(quarantine_dir)
    )
    return minima, rejected


def hottest_per_year_changes(lines: DataFrame) -> DataFrame:
    """Running ``(year, max_temp_c, first_ts)``: the year's highest reading, first time read.

    ``min`` over (-temp_c, ts) finds the highest temperature and, among its
    readings, the earliest time in one aggregate.  Readings of any year are
    accepted at any time; copies cannot change the result.
    """
    readings = check_readings(lines).where("valid")
    best = F.min(F.struct((-F.col("temp_c")).alias("neg"), F.col("ts").alias("ts"))).alias("best")
    return readings.groupBy("year").agg(best).select(
        "year", (-F.col("best.neg")).alias("max_temp_c"), F.col("best.ts").alias("first_ts")
    )


def start_hottest_per_year(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each year's highest temperature and its first time current."""
    lines = line_stream(spark, landing_dir, max_files_per_trigger)
    return _start(hottest_per_year_changes(lines), "hottest_per_year", "year", checkpoint_dir, result_dir, trigger)


def daily_counts(lines: DataFrame) -> DataFrame:
    """``(day, year, readings, max_temp_c)`` of the valid readings among these lines."""
    return daily_maxima(check_readings(lines).where("valid"))


def start_daily_max_temperature(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep every day's reading count and highest temperature current, each line counted once.

    Readings that land weeks late simply add to their own day.
    """
    lines = line_stream(spark, landing_dir, max_files_per_trigger)
    return _start_counting(lines, daily_counts, "daily_max_temperature", "day", checkpoint_dir, result_dir, trigger)


def neighbor_set_changes(lines: DataFrame) -> DataFrame:
    """Running ``(person, neighbors, degree)`` for people with two or more friends."""
    edges = check_friend_lines(lines).where("valid")
    arcs = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("person"), F.col("dst").alias("friend")),
                F.struct(F.col("dst").alias("person"), F.col("src").alias("friend")),
            )
        )
    )
    return (
        arcs.groupBy("person")
        .agg(F.collect_set("friend").alias("friends"))
        .select("person", F.sort_array("friends").alias("neighbors"), F.size("friends").alias("degree"))
        .where(F.col("degree") >= 2)
    )


def start_neighbor_sets(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each person's sorted set of distinct friends current."""
    lines = line_stream(spark, landing_dir, max_files_per_trigger)
    return _start(neighbor_set_changes(lines), "neighbor_sets", "person", checkpoint_dir, result_dir, trigger)


def read_results(spark: SparkSession, result_dir: str, keys: tuple[str, ...]) -> DataFrame:
    """The current result table of a streaming job."""
    return read_upserted(spark, result_dir, keys, TOTALS.get(keys[0]))


STREAMS = {
    "word-count": start_word_count,
    "hottest-per-year": start_hottest_per_year,
    "daily-max-temperature": start_daily_max_temperature,
    "neighbor-sets": start_neighbor_sets,
}


def main(argv: list[str] | None = None) -> int:
    """Run one streaming job until it is stopped (or, with ``--once``, until it has caught up)."""
    import argparse

    parser = argparse.ArgumentParser(prog="python -m skein.streaming.jobs")
    parser.add_argument("job", choices=sorted([*STREAMS, "group-min"]))
    parser.add_argument("--landing", required=True, help="folder where landing line files arrive")
    parser.add_argument("--checkpoint", required=True, help="folder for progress and state")
    parser.add_argument("--result", required=True, help="folder of the upserted result table")
    parser.add_argument("--quarantine", help="folder for rejected pair lines (group-min)")
    parser.add_argument("--trigger", default="1 minute", help="processing-time trigger interval")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"skein-stream-{args.job}").getOrCreate()
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    if args.job == "group-min":
        if not args.quarantine:
            parser.error("group-min needs --quarantine")
        queries = start_group_min(spark, args.landing, args.checkpoint, args.result, args.quarantine, trigger)
    else:
        queries = (STREAMS[args.job](spark, args.landing, args.checkpoint, args.result, trigger),)
    for query in queries:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())
