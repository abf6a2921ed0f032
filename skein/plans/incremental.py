"""A stored word-count table kept current by merging in newly landed lines.

Words are dealt over ``BUCKETS`` buckets by a hash.  Layout under the store folder:

- ``counts/bucket=<b>/slot=<0 or 1>/``: the words ``(word, n)`` of a bucket, after the
  last merge that changed it and after the one before.
- ``lines/``: which lines have been counted (see :mod:`skein.sources.seen`).
- ``merges/``: one file for each finished merge, with its run and the buckets it changed.

A merge counts the lines that no finished merge has counted.  It reads and writes only
the buckets with words of these lines, each into its older slot, and then records
itself in a single file.  A merge that stops earlier leaves no record, so the next one
starts again from the same slots: nothing is counted twice or lost.  A day can
be merged as often as lines land on it; only its new lines are added.

One merge runs at a time.  A reader's table stays in place during the next merge.
"""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skein.functions.dates import utc_date
from skein.operators.text import word_count
from skein.sources.landing import read_lines
from skein.sources.seen import take_new_lines
from skein.storage import scratch_folder

#: Parts of the table that are written on their own; fixed for a store's whole life.
BUCKETS = 16
_COUNTS = "word STRING, n BIGINT"
_MERGE = "run BIGINT, buckets ARRAY<INT>"


def finished_merges(spark: SparkSession, store: str) -> list[Row]:
    """``(run, buckets)`` of each finished merge; one small row a merge."""
    try:
        return spark.read.schema(_MERGE).parquet(f"{store}/merges").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":  # before the first merge
            raise
        return []


def read_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """The stored table ``(word, n)`` as of the last finished merge."""
    store = store.rstrip("/")
    return _read_buckets(spark, store, _changes(finished_merges(spark, store)))


def _changes(merges: list[Row]) -> Counter[int]:
    """How often each bucket has been changed; that tells its current slot."""
    return Counter(bucket for merge in merges for bucket in merge.buckets)


def _read_buckets(spark: SparkSession, store: str, changes: dict[int, int]) -> DataFrame:
    folders = [f"{store}/counts/bucket={bucket}/slot={times % 2}" for bucket, times in changes.items() if times]
    if not folders:
        return spark.createDataFrame([], _COUNTS)
    return spark.read.schema(_COUNTS).parquet(*folders)


def _landed_on(days: Iterable[dt.date]) -> F.Column:
    # Plain bounds on landed_at, so the scan can skip other days' row groups.
    one_day = dt.timedelta(days=1)
    bounds = []
    for day in days:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        bounds.append((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(start + one_day)))
    return reduce(lambda a, b: a | b, bounds)


def merge_days(spark: SparkSession, lines: DataFrame, store: str, days: Iterable[dt.date]) -> int:
    """Merge the text lines that landed on ``days`` (UTC) and aren't counted yet.

    Returns the number of days that had such lines.
    """
    store, days = store.rstrip("/"), sorted(set(days))
    if not days:
        return 0
    merges, run = finished_merges(spark, store), time.time_ns()
    batch = lines.where(_landed_on(days)).select("path", "offset", "line", "landed_at")
    new = take_new_lines(batch, f"{store}/lines", run, F.col("run").isin([merge.run for merge in merges]), days)
    grown = new.select("land_date").distinct().count()
    if not grown:
        return 0
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int").alias("bucket")
    counts = word_count(new, "line").select("word", F.col("n").alias("added"), bucket).checkpoint(eager=True)
    changed = sorted(row.bucket for row in counts.select("bucket").distinct().collect())
    if changed:
        changes = _changes(merges)
        stored = _read_buckets(spark, store, {number: changes[number] for number in changed})
        slots = F.array(*(F.lit((changes[number] + 1) % 2) for number in range(BUCKETS)))
        (
            stored.join(counts.drop("bucket"), "word", "full_outer")
            .select("word", (F.coalesce("n", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("n"), bucket)
            .withColumn("slot", slots[F.col("bucket")])
            .hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "slot")
            .parquet(f"{store}/counts")
        )
    record = spark.range(1, numPartitions=1).select(
        F.lit(run).cast("long").alias("run"), F.lit(changed).cast("array<int>").alias("buckets")
    )
    record.write.mode("append").parquet(f"{store}/merges")
    return grown


def landing_days(lines: DataFrame) -> list[dt.date]:
    """The UTC landing days present in ``lines``, oldest first."""
    return sorted(row.day for row in lines.select(utc_date(F.col("landed_at")).alias("day")).distinct().collect())


def word_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landing days into a new store, a few days per run, and read it.

    The first run's days are merged a second time to show that a repeated
    merge changes nothing.
    """
    lines = read_lines(spark, tables_dir, "text_lines")
    store = scratch_folder(spark, "word-count-store")
    days = landing_days(lines)
    runs = 4
    size = max(1, -(-len(days) // runs))
    for start in range(0, len(days), size):
        merge_days(spark, lines, store, days[start : start + size])
    merge_days(spark, lines, store, days[:size])
    return read_word_counts(spark, store)
