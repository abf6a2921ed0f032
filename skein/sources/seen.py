"""A record of the lines that a job has taken in, so that each line counts once.

A copy of a line may land in a later run than the line itself, however much
later.  The record keeps each line's (path, offset) in folders by UTC landing
day and run.  Copies share their landing time, so a run reads only the days that
it brings lines of, not the whole record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.dates import utc_date
from skein.sources.landing import distinct_lines
from skein.storage import checkpoint_root

_SCHEMA = "path STRING, offset BIGINT, land_date DATE, run BIGINT"


def take_new_lines(
    lines: DataFrame, record: str, run: int, finished: Column, days: Iterable[dt.date] | None = None
) -> DataFrame:
    """The distinct ``lines`` that no finished run has taken, with ``land_date``; records them under ``run``.

    ``finished`` is a condition on the record's column ``run``.  It must not hold
    for ``run`` itself, nor for runs that stopped before their results were stored:
    their lines are still to be counted.  The lines returned are checkpointed, so reading
    them again repeats none of this.  ``days`` are all days on which they landed, if known.
    """
    checkpoint_root(lines.sparkSession)
    day = utc_date(F.col("landed_at")).alias("land_date")
    if days is None:
        days = [row.land_date for row in lines.select(day).distinct().collect()]
    new = distinct_lines(lines).select("*", day)
    if not days:
        return new
    try:
        taken = (
            lines.sparkSession.read.schema(_SCHEMA)
            .option("basePath", record)
            .parquet(f"{record}/land_date={{{','.join(map(str, days))}}}")
        )
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":  # none of these days has lines yet
            raise
    else:
        new = new.join(taken.where(finished).select("path", "offset"), ["path", "offset"], "left_anti")
    new = new.checkpoint(eager=True)
    (
        new.select("path", "offset", "land_date", F.lit(run).cast("long").alias("run"))
        .hint("rebalance", "land_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("land_date", "run")
        .parquet(record)
    )
    return new
