"""Integer pairs: distinct pairs, per-key minimums and their sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.ordering import with_position


def distinct_pairs(df: DataFrame, k: str = "k", v: str = "v") -> DataFrame:
    """One row per distinct ``(k, v)``; duplicates collapse before the shuffle."""
    return df.select(k, v).distinct()


def min_per_key(df: DataFrame, k: str = "k", v: str = "v") -> DataFrame:
    """``(k, min_v)``: the smallest ``v`` of each ``k``.

    A partial ``min`` runs before the exchange, so a key that starts a large
    share of all rows sends one value per task, not all its rows.
    """
    return df.groupBy(k).agg(F.min(v).alias("min_v"))


def sort_pairs(df: DataFrame, k: str = "k", v: str = "v", distinct: bool = True) -> DataFrame:
    """Pairs in ascending order of ``k``, then ``v``, numbered by ``pos``.

    With ``distinct`` (the default) each pair appears once; otherwise every
    row stays and equal pairs are numbered in an arbitrary but fixed order.
    """
    rows = distinct_pairs(df, k, v) if distinct else df
    return with_position(rows, [k, v])
