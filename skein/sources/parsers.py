"""Typed records from raw landing lines.

Each ``check_*`` function adds the parsed columns and a boolean ``valid`` to a
frame of raw lines without dropping anything, so that the same expressions
decide both what a job keeps and what it quarantines.  The ``parse_*``
functions keep the valid rows only, or raise on the first invalid line when
``on_error="fail"``.  Nothing here removes repeated deliveries: callers that
count lines apply :func:`skein.sources.landing.distinct_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.dates import date_time_from_parts

UNIT = "℃"  # the single character DEGREE CELSIUS

# Whole-line patterns.  Each states a table's rule on the raw line at once,
# so a row is matched a handful of times rather than split and re-split for
# every field: "drop trailing separators, then split" becomes "the second
# field ends at the next separator or at trailing separators".  ``(?s)`` lets
# the ignored tail hold any character; ``\z`` is the true end of the line.
INTEGER = r"[+-]?[0-9]+"
PAIR_LINE = rf"(?s)^({INTEGER}) ({INTEGER})(?: .*)?\z"
RECT_LINE = rf"(?s)^({INTEGER})\t({INTEGER})(?:\t.*)?\z"
# At least two fields remain after trailing tabs are dropped exactly when
# something other than a tab follows the first tab (the lookahead).
FRIEND_LINE = r"(?s)^([^\t]*)\t(?=.*[^\t])([^\t]*).*\z"
# Exactly two fields: a lenient date-time (anything after the seconds is
# ignored) and an integer followed by the unit (anything after it is ignored),
# then only trailing tabs.
READING_LINE = (
    r"(?s)^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})"
    rf"[^\t]*\t({INTEGER}){UNIT}[^\t]*\t*\z"
)
# The date-time part alone, for telling a bad temperature from a bad date.
READING_DATE = (
    r"(?s)^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})"
    r"[^\t]*\t[^\t]+\t*\z"
)


def _with_groups(df: DataFrame, line: str, pattern: str, count: int, sep: str = " ") -> DataFrame:
    """Add ``__parts``: the pattern's groups as an array, NULL when the line does not match.

    All groups come from a single regex replacement.  The array is produced
    by a one-element generator because the optimizer pushes filters through
    projections by copying the projected expression into the filter, which
    would run the regex again for every field the filter reads; a generator's
    output cannot be copied that way, so each line is matched exactly once.
    ``sep`` must be a character that no group can contain.
    """
    text = F.col(line)
    template = sep.join(f"${i}" for i in range(1, count + 1))
    groups = F.when(text.rlike(pattern), F.split(F.regexp_replace(text, pattern, template), sep, count))
    return df.select("*", F.inline(F.array(F.struct(groups.alias("__parts")))))


def check_pair_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Two integers separated by one space, after trailing spaces are dropped.

    Adds ``k`` and ``v`` (BIGINT) and ``valid``.  Fields after the second are
    ignored; a leading or doubled space, a tab, a non-ASCII digit or a value
    outside the signed 64-bit range makes the line invalid.
    """
    parts = _with_groups(df, line, PAIR_LINE, 2)
    return (
        parts.withColumns(
            {"k": F.col("__parts")[0].try_cast("bigint"), "v": F.col("__parts")[1].try_cast("bigint")}
        )
        .drop("__parts")
        .withColumn("valid", F.col("k").isNotNull() & F.col("v").isNotNull())
    )


def check_rect_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Length, tab, width, after trailing tabs are dropped; signed 32-bit values.

    Adds ``length`` and ``width`` (INT) and ``valid``.  Spaces are never
    trimmed, so padded values are invalid; zero and negative sides are valid.
    """
    parts = _with_groups(df, line, RECT_LINE, 2)
    return (
        parts.withColumns(
            {"length": F.col("__parts")[0].try_cast("int"), "width": F.col("__parts")[1].try_cast("int")}
        )
        .drop("__parts")
        .withColumn("valid", F.col("length").isNotNull() & F.col("width").isNotNull())
    )


def check_friend_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Two handles separated by a tab, after trailing tabs are dropped.

    Adds ``src`` and ``dst`` and ``valid``.  Handles are kept byte for byte,
    including the empty handle; fields after the second are ignored.
    """
    parts = _with_groups(df, line, FRIEND_LINE, 2, "\t")
    return (
        parts.withColumns({"src": F.col("__parts")[0], "dst": F.col("__parts")[1]})
        .drop("__parts")
        .withColumn("valid", F.col("src").isNotNull())
    )


def check_readings(df: DataFrame, line: str = "line") -> DataFrame:
    """``<date time><TAB><integer>℃`` with exactly two fields.

    Adds ``ts`` (TIMESTAMP_NTZ, lenient: month 13 and 30 February roll
    forward), ``year``, ``temp_c`` (INT), ``date_ok`` (two fields and a
    readable date), ``temp_ok`` and ``valid``.  The text before the first
    ``℃`` must be an optional sign and ASCII digits within 32 bits; anything
    after the unit is ignored.
    """
    parts = _with_groups(df, line, READING_LINE, 7)
    date = [F.col("__parts")[i].cast("int") for i in range(6)]
    checked = (
        parts.withColumns(
            {"ts": date_time_from_parts(*date), "temp_c": F.col("__parts")[6].try_cast("int")}
        )
        .drop("__parts")
        .withColumn("year", F.year("ts"))
        .withColumn("valid", F.col("ts").isNotNull() & F.col("temp_c").isNotNull())
    )
    # Only jobs that tell a bad temperature from a bad date read these two.
    text = F.col(line)
    date_parts = F.split(F.regexp_replace(text, READING_DATE, "$1 $2 $3 $4 $5 $6"), " ", 6)
    readable = text.rlike(READING_DATE) & date_time_from_parts(
        *[date_parts[i].cast("int") for i in range(6)]
    ).isNotNull()
    return checked.withColumn("date_ok", F.coalesce(readable, F.lit(False))).withColumn(
        "temp_ok", F.col("valid") | ~F.col("date_ok")
    )


def _keep_valid(checked: DataFrame, on_error: str, what: str) -> DataFrame:
    if on_error == "drop":
        return checked.where("valid").drop("valid")
    if on_error == "fail":
        # A filter, not a projection, so that the check cannot be pruned away.
        keep = F.when(F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {what} line: "), _describe()))
        )
        return checked.where(keep).drop("valid")
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def _describe() -> Column:
    return F.concat_ws(" ", F.col("path"), F.col("offset").cast("string"), F.col("line"))


def parse_pair_lines(df: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid pair lines with ``k`` and ``v``; see :func:`check_pair_lines`."""
    return _keep_valid(check_pair_lines(df), on_error, "pair")


def parse_rect_lines(df: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid rectangle lines with ``length`` and ``width``."""
    return _keep_valid(check_rect_lines(df), on_error, "rectangle")


def parse_friend_lines(df: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid friendship lines with ``src`` and ``dst``."""
    return _keep_valid(check_friend_lines(df), on_error, "friendship")


def parse_readings(df: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid readings with ``ts``, ``year`` and ``temp_c``.

    ``on_error="fail"`` raises only for a line with a readable date and a bad
    temperature; a wrong field count or an unreadable date is always dropped.
    """
    checked = check_readings(df)
    if on_error == "fail":
        keep = (
            F.when(~F.col("date_ok"), F.lit(False))
            .when(F.col("temp_ok"), F.lit(True))
            .otherwise(F.raise_error(F.concat(F.lit("invalid reading line: "), _describe())))
        )
        return checked.where(keep).drop("valid", "date_ok", "temp_ok")
    return _keep_valid(checked, on_error, "reading").drop("date_ok", "temp_ok")


PARSERS = {
    "pair_lines": check_pair_lines,
    "rect_lines": check_rect_lines,
    "friend_lines": check_friend_lines,
    "reading_lines": check_readings,
}
