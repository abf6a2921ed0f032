"""Joins that stay even when a few keys have a large part of all rows.

A shuffle join sends all rows of a key to one task.  ``spread_join`` cuts the frequent
keys of its left side into slices; ``pair_blocks`` cuts them on both sides, for joins
that pair all rows of a key with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is cut; so at most as many keys are.
PARTS = 1000
#: The two columns that name a block of ``pair_blocks``.
BLOCK_COLUMNS = ("__left", "__right")
#: The column that tells the slices of a frequent key apart.
SLICE_COLUMN = "__slice"
_SLICE, _SLICES = SLICE_COLUMN, "__slices"


def frequent_keys(counts: DataFrame, key: str, rows: str) -> DataFrame | None:
    """``(key, __slices)``: the keys with over one in ``PARTS`` of all rows, and how many such parts each has.

    ``counts`` has the number of rows of each key, in the column ``rows``.  There are fewer
    than ``PARTS`` such keys, whatever the number of rows, so the driver may hold them.
    None if there are none.
    """
    total = F.broadcast(counts.select(F.sum(rows).alias("__total")))  # one row
    parts = F.col(rows) * PARTS / F.col("__total")
    found = counts.join(total).where(parts > 1).select(key, F.ceil(parts).cast("int").alias(_SLICES))
    kept = found.collect()
    return counts.sparkSession.createDataFrame(kept, found.schema) if kept else None


def deal_rows(rows: DataFrame, frequent: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``__slice``, which deals out those with a frequent key by a hash of the whole row."""
    slices = F.coalesce(F.col(_SLICES), F.lit(1)).cast("long")
    dealt = F.pmod(F.xxhash64(*rows.columns), slices).cast("int").alias(_SLICE)
    return rows.join(F.broadcast(frequent), key, "left").select(*rows.columns, dealt)


def deal_items(rows: DataFrame, frequent: DataFrame, key: str, items: str) -> DataFrame:
    """``rows`` with ``__slice``, once for each slice of their key, with that slice's part of the array ``items``.

    An item goes to the same slice in all rows of a key, so equal items meet again.
    """
    slices = F.coalesce(F.col(_SLICES), F.lit(1))
    own = F.filter(items, lambda item: F.pmod(F.xxhash64(item), F.col(_SLICES).cast("long")) == F.col(_SLICE))
    return (
        rows.join(F.broadcast(frequent), key, "left")
        .withColumn(_SLICE, F.explode(F.sequence(F.lit(0), slices - 1)))
        .withColumn(items, F.when(slices > 1, own).otherwise(F.col(items)))
        .drop(_SLICES)
    )


def spread_join(
    rows: DataFrame, table: DataFrame, key: str, counts: DataFrame, n: str, how: str = "inner"
) -> DataFrame:
    """Joins ``rows`` with ``table``, which has each key at most once, on the column ``key``.

    Rows with a frequent key are dealt over slices, and the table's row for that key is
    copied to each slice.  ``counts`` has the number of rows of each key in the column
    ``n``; it is read at once, so it should come from stored data.  ``how`` is inner or left.
    """
    frequent = frequent_keys(counts, key, n)
    if frequent is None:
        return rows.join(table, key, how)
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SLICES), F.lit(1)) - 1)).alias(_SLICE)
    copied = table.join(F.broadcast(frequent), key, "left").select(*table.columns, copies)
    return deal_rows(rows, frequent, key).join(copied, [key, _SLICE], how).drop(_SLICE)


def pair_blocks(rows: DataFrame, size: Column, member: str, slice_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join of ``rows`` with itself that pairs all rows of a key with each other.

    ``size`` is how many rows a row's key has, and ``member`` tells them apart.  The rows of
    a key are cut into slices of about ``slice_rows``, and each pair of slices is a block that
    one task can pair on its own.  Join the sides on the key and on ``BLOCK_COLUMNS``, which
    both have besides: then no block has more than about ``slice_rows`` squared pairs,
    whatever the size of the key.
    """
    slices = F.greatest(F.ceil(size / F.lit(slice_rows)), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(member), slices.cast("long")).cast("int")
    others = F.explode(F.sequence(F.lit(0), slices - 1))
    left, right = BLOCK_COLUMNS
    return rows.select("*", own.alias(left), others.alias(right)), rows.select("*", others.alias(left), own.alias(right))
