"""Batch jobs: read a landing line table, compute, and write text outputs.

Each job takes its input and output locations when it is launched::

    python -m skein.plans.jobs word-count --input /data/text_lines.parquet --output /out/words

Input is a landing line table (``path``, ``offset``, ``line``, ``landed_at``)
in Parquet.  Outputs are unquoted tab-separated text.  Jobs that route rows
write one folder per bucket (``bucket=0``, ``bucket=1``, ...), each sorted, so
reading a folder's part files in name order gives the stated order.  Jobs
that reject lines write them, with path and offset, to a quarantine table
(Parquet, one folder per source, replaced on each run).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import graph, pairs, readings, shapes
from skein.operators.landing import rejected_lines
from skein.operators.text import word_report
from skein.plans.incremental import landing_days, merge_days
from skein.plans.landing import QUARANTINED, ingest_landing, quarantine_bad_lines, write_quarantine
from skein.sinks.text import write_delimited, write_routed
from skein.sources.landing import distinct_lines, read_landing_area
from skein.sources.parsers import (
    check_readings,
    parse_friend_lines,
    parse_pair_lines,
    parse_readings,
    parse_rect_lines,
)


def read_input(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("path", "offset", "line", "landed_at")


def run_word_count(spark: SparkSession, input_path: str, output: str, mode: str = "error") -> None:
    """Word counts in two outputs split by first character, each sorted by word.

    Refuses to run when ``output`` exists, unless ``mode="overwrite"``.
    """
    lines = distinct_lines(read_input(spark, input_path).select("path", "offset", "line"))
    write_routed(word_report(lines, "line"), output, "bucket", ["word", "n"], ["word"], mode=mode)


def run_pair_sort(
    spark: SparkSession,
    input_path: str,
    output: str,
    quarantine: str,
    mode: str = "overwrite",
    on_error: str = "drop",
) -> None:
    """Distinct pairs as ``k TAB v`` lines in ascending order, replacing old output."""
    lines = read_input(spark, input_path)
    write_quarantine(rejected_lines(lines, "pair_lines"), quarantine, "pair_lines")
    distinct = pairs.distinct_pairs(parse_pair_lines(lines, on_error))
    write_delimited(distinct, output, ["k", "v"], mode=mode, order_by=["k", "v"])


def run_group_min(
    spark: SparkSession,
    input_path: str,
    output: str,
    quarantine: str,
    mode: str = "overwrite",
    on_error: str = "drop",
) -> None:
    """``k TAB min_v`` lines ordered by k, replacing old output."""
    lines = read_input(spark, input_path)
    write_quarantine(rejected_lines(lines, "pair_lines"), quarantine, "pair_lines")
    minima = pairs.min_per_key(parse_pair_lines(lines, on_error))
    write_delimited(minima, output, ["k", "min_v"], mode=mode, order_by=["k"])


def run_area_sort(
    spark: SparkSession,
    input_path: str,
    output: str,
    quarantine: str,
    mode: str = "overwrite",
    on_error: str = "drop",
) -> None:
    """Squares and other rectangles, one per area, as ``length TAB width`` sorted by area."""
    lines = read_input(spark, input_path)
    write_quarantine(rejected_lines(lines, "rect_lines"), quarantine, "rect_lines")
    kept = shapes.one_per_area(parse_rect_lines(lines, on_error))
    write_routed(kept, output, "bucket", ["length", "width"], ["area"], mode=mode)


def run_temperature_sort(
    spark: SparkSession,
    input_path: str,
    output: str,
    quarantine: str,
    mode: str = "overwrite",
    on_error: str = "drop",
) -> None:
    """Every valid reading as ``year TAB temp_c TAB line`` in three outputs by year.

    Lines with a readable date but an unreadable temperature are quarantined;
    other malformed lines are dropped.
    """
    lines = read_input(spark, input_path)
    checked = check_readings(lines)
    bad_temperature = checked.where(F.col("date_ok") & ~F.col("temp_ok")).select(
        F.lit("reading_temperatures").alias("source"), "path", "offset", "line"
    )
    write_quarantine(bad_temperature.distinct(), quarantine, "reading_temperatures")
    valid = distinct_lines(parse_readings(lines, on_error))
    routed = readings.route_by_year(valid, "year", 3)
    order = ["year", F.desc("temp_c"), "ts", "path", "offset"]
    write_routed(routed, output, "bucket", ["year", "temp_c", "line"], order, mode=mode)


def run_friend_suggestions(
    spark: SparkSession, input_path: str, output: str, mode: str = "error", on_error: str = "drop"
) -> None:
    """``person TAB candidate`` once per shared friend; refuses an existing output."""
    adj = graph.adjacency(parse_friend_lines(read_input(spark, input_path), on_error))
    write_delimited(graph.friend_pairs(adj), output, ["person", "candidate"], mode=mode)


def run_hottest_times(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite") -> None:
    """``year TAB ts TAB temp_c`` for each hottest reading of 1949 to 1955."""
    valid = readings.filter_years(parse_readings(read_input(spark, input_path)), "ts", 1949, 1955)
    hot = distinct_lines(readings.hottest_per_year(valid))
    write_delimited(hot, output, ["year", "ts", "temp_c"], mode=mode, order_by=["year", "ts", "path", "offset"])


def run_hottest_days(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite") -> None:
    """``year TAB day TAB temp_c TAB day_rank`` for the ten hottest days of 1949 to 1955."""
    valid = readings.filter_years(parse_readings(read_input(spark, input_path)), "ts", 1949, 1955)
    days = readings.hottest_days(valid, 10)
    write_delimited(days, output, ["year", "day", "temp_c", "day_rank"], mode=mode, order_by=["year", "day_rank"])


def run_quarantine(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite") -> None:
    """Write every rejected line of the four parsed tables under ``input_path`` (a tables folder)."""
    write_quarantine(quarantine_bad_lines(spark, input_path), output, *QUARANTINED)


def run_ingest(spark: SparkSession, input_path: str, output: str, mode: str = "append") -> None:
    """Load the landing area under ``input_path`` (a tables folder) into the stored lines table."""
    ingest_landing(read_landing_area(spark, input_path), output)


def run_merge_words(spark: SparkSession, input_path: str, output: str, mode: str = "append") -> None:
    """Merge every landing day of the text lines not yet in the word-count store at ``output``."""
    lines = read_input(spark, input_path)
    merge_days(spark, lines, output, landing_days(lines))


JOBS = {
    "word-count": run_word_count,
    "pair-sort": run_pair_sort,
    "group-min": run_group_min,
    "area-sort": run_area_sort,
    "temperature-sort": run_temperature_sort,
    "friend-suggestions": run_friend_suggestions,
    "hottest-times": run_hottest_times,
    "hottest-days": run_hottest_days,
    "quarantine": run_quarantine,
    "ingest": run_ingest,
    "merge-words": run_merge_words,
}
NEEDS_QUARANTINE = {"pair-sort", "group-min", "area-sort", "temperature-sort"}
STRICT_CAPABLE = NEEDS_QUARANTINE | {"friend-suggestions"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skein.plans.jobs", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument(
        "--input", required=True, help="landing line table (Parquet); a tables folder for quarantine and ingest"
    )
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--quarantine", help="quarantine table for rejected lines")
    parser.add_argument("--mode", help="'error' or 'overwrite'; each job has its own default")
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on the first invalid line instead of dropping it (for readings: a readable date "
        "with a bad temperature)",
    )
    args = parser.parse_args(argv)
    if args.job in NEEDS_QUARANTINE and not args.quarantine:
        parser.error(f"{args.job} needs --quarantine")
    spark = SparkSession.builder.appName(f"skein-{args.job}").getOrCreate()
    kwargs = {"mode": args.mode} if args.mode else {}
    if args.strict:
        if args.job not in STRICT_CAPABLE:
            parser.error(f"{args.job} has no strict mode")
        kwargs["on_error"] = "fail"
    if args.job in NEEDS_QUARANTINE:
        JOBS[args.job](spark, args.input, args.output, args.quarantine, **kwargs)
    else:
        JOBS[args.job](spark, args.input, args.output, **kwargs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
