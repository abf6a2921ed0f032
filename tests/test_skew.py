"""Joins on keys that have a large part of all rows: complete results, and no slice or block much too large."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.operators import skew


def hub_rows(spark, hub: int = 600, others: int = 200):
    return spark.range(hub + others).select(
        F.when(F.col("id") < hub, F.lit("hub")).otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("k"), "id"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_a_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "PARTS", 8)
    rows = hub_rows(spark).unionByName(spark.createDataFrame([(None, -1), ("alone", -2)], "k STRING, id LONG"))
    table = spark.createDataFrame([("hub", 1), ("unused", 2), *((f"k{i}", i) for i in range(40))], "k STRING, w INT")
    counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = Counter(map(tuple, skew.spread_join(rows, table, "k", counts, "n", how).select("k", "id", "w").collect()))
    assert got == Counter(map(tuple, rows.join(table, "k", how).select("k", "id", "w").collect()))
    assert skew.spread_join(rows.limit(0), table, "k", counts.limit(0), "n", how).count() == 0


def test_frequent_keys_are_few_and_their_rows_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(skew, "PARTS", 8)
    rows = hub_rows(spark)
    counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    frequent = skew.frequent_keys(counts, "k", "n")
    assert [tuple(row) for row in frequent.collect()] == [("hub", 6)]
    slices = skew.deal_rows(rows, frequent, "k").groupBy("k", "__slice").count()
    assert slices.agg(F.max("count")).first()[0] < 150  # a part is 100 rows
    assert slices.where("k = 'hub'").count() == 6


def test_blocks_pair_all_rows_and_stay_small(spark):
    rows = hub_rows(spark, 300, 100).withColumn("size", F.when(F.col("k") == "hub", 300).otherwise(2))
    left, right = skew.pair_blocks(rows, F.col("size"), "id", 30)
    paired = left.join(right.withColumnRenamed("id", "other"), ["k", *skew.BLOCK_COLUMNS])
    pairs = Counter((row.k, row.id, row.other) for row in paired.select("k", "id", "other").collect())
    held = Counter((row.k, row.id) for row in rows.collect())
    want = Counter((k, a, b) for k, a in held for other, b in held if k == other)
    assert pairs == want
    blocks = paired.where("k = 'hub'").groupBy(*skew.BLOCK_COLUMNS).count()
    assert blocks.count() == 100 and blocks.agg(F.max("count")).first()[0] < 4 * 30 * 30
