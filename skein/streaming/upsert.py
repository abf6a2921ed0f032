"""A result table kept current by the batches of a streaming query.

A batch brings either the new rows of changed keys, or amounts to add to them
(``totals`` names how to combine each such column).  It writes them into its own folder
``batch_id=<n>/whole=0``, replacing that folder if the batch is replayed after a
failure, so a replay never doubles anything.  Every ``WHOLE_EVERY`` batches the
whole table is written instead, as ``whole=1``.  Readers see, for each key, the
row of the latest batch that has it, or the totals over all batches.  They start at the
last whole table, so reads don't slow down with the number of past batches.

The newest batch may still be in writing.  So readers start at a whole table
only if a later batch has begun; until then its rows count as changes to the one
before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How to combine the rows of a key, by column.
Totals = Mapping[str, Callable[[str], Column]]
#: Batches from one whole table to the next.
WHOLE_EVERY = 50

_FOLDER = re.compile(r"/batch_id=(\d+)/whole=([01])/")


def upsert_writer(
    result_dir: str, keys: Sequence[str], whole_every: int = WHOLE_EVERY, totals: Totals | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that records one batch's changed rows."""
    root = result_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id > 0 and batch_id % whole_every == 0
        if whole:
            earlier = _recent(batch.sparkSession.read.parquet(root), batch_id).where(F.col("batch_id") < batch_id)
            changed = batch.withColumn("batch_id", F.lit(batch_id))
            batch = _combined(earlier.drop("whole").unionByName(changed), keys, totals)
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}/whole={int(whole)}")

    return write


def read_upserted(
    spark: SparkSession, result_dir: str, keys: Sequence[str], totals: Totals | None = None
) -> DataFrame:
    """The current table: for each key, the row of the latest batch that changed it, or the totals."""
    return _combined(_recent(spark.read.parquet(result_dir)).drop("whole"), keys, totals)


def _recent(history: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The batches from the last whole table before ``batch_id``, or before the newest batch, on."""
    folders = [tuple(map(int, found.groups())) for found in map(_FOLDER.search, history.inputFiles())]
    newest = max(folders)[0] if batch_id is None else batch_id
    start = max((number for number, whole in folders if whole and number < newest), default=0)
    return history.where(F.col("batch_id") >= start)


def _combined(history: DataFrame, keys: Sequence[str], totals: Totals | None) -> DataFrame:
    if totals:
        return history.groupBy(*keys).agg(*(combine(name).alias(name) for name, combine in totals.items()))
    values = [c for c in history.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("__row")
    return history.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])
