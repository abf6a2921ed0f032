"""Bookkeeping over the landing area: repeats, file sizes and rejected lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.dates import LENIENT_DATE_TIME
from skein.functions.fields import fields_after_trimming, is_integer_text
from skein.sources.parsers import PARSERS, UNIT


def duplicate_deliveries(area: DataFrame) -> DataFrame:
    """``(source, path, offset, copies)`` for lines that arrived more than once.

    Only the three key columns are shuffled, after a partial count.
    """
    return (
        area.groupBy("source", "path", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def file_inventory(area: DataFrame) -> DataFrame:
    """``(source, path, lines, size_bytes, first_landed_at, last_landed_at)``.

    Repeated deliveries are folded per (source, path, offset) first, so they
    change no value; a file that holds a large share of all lines is folded
    by the partial aggregate of the second step before its shuffle.
    """
    per_line = area.groupBy("source", "path", "offset").agg(
        (F.max(F.octet_length("line")) + F.lit(1)).cast("long").alias("__bytes"),
        F.min("landed_at").alias("__first"),
        F.max("landed_at").alias("__last"),
    )
    return per_line.groupBy("source", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("__bytes").alias("size_bytes"),
        F.min("__first").alias("first_landed_at"),
        F.max("__last").alias("last_landed_at"),
    )


def first_copies(area: DataFrame) -> DataFrame:
    """``(source, path, first_path)``: the file of the same source that first brought each file's content.

    Files are the same if they have the same lines at the same offsets.  Each line
    becomes two hashes of 64 bits, and a file is known by their exclusive ors and its
    number of lines, so no text is shuffled and no file gathers in one task.  The
    first file is found by a partial aggregate, however many copies it has.
    """
    hashes = (F.xxhash64(F.lit(seed), "offset", "line").alias(f"__hash{seed}") for seed in (1, 2))
    lines = area.select("source", "path", "offset", "landed_at", *hashes).distinct()
    files = lines.groupBy("source", "path").agg(
        F.min("landed_at").alias("__landed"),
        F.count(F.lit(1)).alias("__lines"),
        F.bit_xor("__hash1").alias("__hash1"),
        F.bit_xor("__hash2").alias("__hash2"),
    )
    content = ["source", "__lines", "__hash1", "__hash2"]
    first = files.groupBy(*content).agg(F.min(F.struct("__landed", "path")).getField("path").alias("first_path"))
    return files.join(first, content).select("source", "path", "first_path")


def rejected_lines(lines: DataFrame, source: str) -> DataFrame:
    """Lines of table ``source`` that its parser rejects, once per (path, offset)."""
    checked = PARSERS[source](lines)
    return (
        checked.where(~F.col("valid"))
        .select(F.lit(source).alias("source"), "path", "offset", "line")
        .distinct()
    )


def quarantine(frames: dict[str, DataFrame]) -> DataFrame:
    """``(source, path, offset, line)`` for every rejected line of every table."""
    return reduce(DataFrame.unionByName, [rejected_lines(df, name) for name, df in frames.items()])


def _integer_fields_reason(line: F.Column, sep: str) -> F.Column:
    fields = fields_after_trimming(line, sep)
    first, second = F.get(fields, 0), F.get(fields, 1)
    return (
        F.when(F.size(fields) < 2, F.lit("field count"))
        .when(~is_integer_text(first) | ~is_integer_text(second), F.lit("not an integer"))
        .otherwise(F.lit("out of range"))
    )


def _reading_reason(line: F.Column) -> F.Column:
    fields = fields_after_trimming(line, "\t")
    first, second = F.get(fields, 0), F.get(fields, 1)
    before_unit = F.substring_index(second, UNIT, 1)
    return (
        F.when(F.size(fields) != 2, F.lit("field count"))
        .when(~F.coalesce(first.rlike(LENIENT_DATE_TIME), F.lit(False)), F.lit("bad date"))
        .when(F.instr(second, UNIT) == 0, F.lit("missing unit"))
        .when(~is_integer_text(before_unit), F.lit("bad temperature"))
        .otherwise(F.lit("out of range"))
    )


def rejection_reason(source: str, line: F.Column) -> F.Column:
    """Why a line that ``source``'s parser rejected was rejected; the first reason that applies.

    ``blank`` (only spaces and tabs), ``field count``, then for numbers
    ``not an integer`` or ``out of range``, and for readings ``bad date``,
    ``missing unit``, ``bad temperature`` or ``out of range``.
    """
    blank = line.rlike(r"^[ \t]*\z")
    if source == "pair_lines":
        detail = _integer_fields_reason(line, " ")
    elif source == "rect_lines":
        detail = _integer_fields_reason(line, "\t")
    elif source == "friend_lines":
        detail = F.lit("field count")
    elif source == "reading_lines":
        detail = _reading_reason(line)
    else:
        raise ValueError(f"no parser for {source!r}")
    return F.when(blank, F.lit("blank")).otherwise(detail)


def rejection_reasons(rejected: DataFrame) -> DataFrame:
    """``(source, reason, lines, example)`` from distinct rejected lines.

    ``example`` is the smallest rejected line of that reason in byte order.
    The classification runs on rejected lines only.
    """
    sources = [r for r in PARSERS]
    reason = F.lit(None).cast("string")
    for source in reversed(sources):
        reason = F.when(F.col("source") == source, rejection_reason(source, F.col("line"))).otherwise(reason)
    return (
        rejected.withColumn("reason", reason)
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line").alias("example"))
    )
