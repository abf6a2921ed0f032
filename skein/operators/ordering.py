"""Global ordering with a dense 1-based position column.

``with_position`` sorts in parallel (range partitioning, one sorted run per
task), pins the sorted rows with a reliable checkpoint so that both passes
below see the same partitions, counts the rows of each partition, and adds
every partition's starting offset.  Only one row per partition travels to
the broadcast side, so nothing grows with the data but the sorted runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.storage import checkpoint_root

_PART = "__part"
_ROW = "__row"
_START = "__start"


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "pos", task_rows: int | None = None
) -> DataFrame:
    """Return ``df`` sorted by ``order`` with ``name`` numbering rows from 1.

    The order should be total (unique keys); ties are numbered in an
    arbitrary but fixed order.  The result is physically in position order.

    With ``task_rows``, each task sorts about that many rows, whatever their number;
    ``df`` is counted for it, so it should come from stored data.
    """
    checkpoint_root(df.sparkSession)
    columns = df.columns
    if task_rows is None:
        ordered = df.orderBy(*order)
    else:
        ordered = df.repartitionByRange(df.count() // task_rows + 1, *order).sortWithinPartitions(*order)
    tagged = (
        ordered.select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_ROW))
        .checkpoint(eager=True)
    )
    starts = (
        tagged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(
            _PART,
            (F.sum("__rows").over(Window.orderBy(_PART)) - F.col("__rows")).alias(_START),
        )
    )
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row number within the partition in the lower 33.
    row_in_part = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return tagged.join(F.broadcast(starts), _PART).select(
        *columns, (F.col(_START) + row_in_part + F.lit(1)).alias(name)
    )
