"""Pairs and rectangles: the published samples and the edge cases."""

from __future__ import annotations

from skein.operators.ordering import with_position
from skein.operators.pairs import distinct_pairs, min_per_key
from skein.operators.shapes import area_counts, classify_shapes, one_per_area


def pairs_frame(spark, rows):
    return spark.createDataFrame(rows, "k BIGINT, v BIGINT")


def rects_frame(spark, rows):
    return spark.createDataFrame(rows, "length INT, width INT")


SAMPLE_PAIRS = [(3, 3), (3, 2), (3, 1), (2, 2), (2, 1), (1, 1)]


def test_sample_pair_sort(spark):
    rows = with_position(distinct_pairs(pairs_frame(spark, SAMPLE_PAIRS)), ["k", "v"]).collect()
    ordered = [(r.k, r.v) for r in sorted(rows, key=lambda r: r.pos)]
    assert ordered == [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)]


def test_sample_group_minimum(spark):
    got = sorted(tuple(r) for r in min_per_key(pairs_frame(spark, SAMPLE_PAIRS)).collect())
    assert got == [(1, 1), (2, 1), (3, 1)]


def test_repeated_pairs_collapse(spark):
    got = sorted(tuple(r) for r in distinct_pairs(pairs_frame(spark, [(1, 2), (1, 2), (1, 1)])).collect())
    assert got == [(1, 1), (1, 2)]


def test_values_two_to_the_32_apart_stay_apart(spark):
    df = pairs_frame(spark, [(1, 4294967296), (1, 0), (-3, 5), (7, -1)])
    rows = with_position(distinct_pairs(df), ["k", "v"]).collect()
    ordered = [(r.k, r.v) for r in sorted(rows, key=lambda r: r.pos)]
    assert ordered == [(-3, 5), (1, 0), (1, 4294967296), (7, -1)]


def test_hot_key_minimum(spark):
    rows = [(7, v) for v in range(5000, 0, -1)] + [(8, 3)]
    got = sorted(tuple(r) for r in min_per_key(pairs_frame(spark, rows).repartition(8)).collect())
    assert got == [(7, 1), (8, 3)]


def test_sample_area_sort(spark):
    kept = one_per_area(rects_frame(spark, [(9, 9), (4, 5), (7, 8), (1, 1), (3, 6)]))
    rows = with_position(kept, ["bucket", "area"]).collect()
    ordered = [(r.bucket, r.length, r.width) for r in sorted(rows, key=lambda r: r.pos)]
    assert ordered == [(0, 1, 1), (0, 9, 9), (1, 3, 6), (1, 4, 5), (1, 7, 8)]


def test_equal_areas_keep_the_smallest_sides(spark):
    kept = one_per_area(rects_frame(spark, [(2, 6), (3, 4), (6, 2), (2, 2), (1, 4)]))
    got = sorted((r.bucket, r.area, r.length, r.width) for r in kept.collect())
    assert got == [(0, 4, 2, 2), (1, 4, 1, 4), (1, 12, 2, 6)]


def test_negative_and_zero_sides_pack_correctly(spark):
    kept = one_per_area(rects_frame(spark, [(0, 5), (0, -7), (-2, 0), (-3, -4), (-4, -3), (2147483647, -2147483648)]))
    got = sorted((r.bucket, r.area, r.length, r.width) for r in kept.collect())
    assert got == [(1, -4611686016279904256, 2147483647, -2147483648), (1, 0, -2, 0), (1, 12, -4, -3)]


def test_large_areas_do_not_wrap(spark):
    shapes = classify_shapes(rects_frame(spark, [(50000, 50000), (1, 1)]))
    got = sorted((r.area, r.bucket) for r in shapes.collect())
    assert got == [(1, 0), (2500000000, 0)]


def test_area_counts(spark):
    counts = area_counts(rects_frame(spark, [(2, 6), (6, 2), (2, 6), (3, 4), (2, 2)]))
    got = sorted(tuple(r) for r in counts.select("bucket", "area", "rectangles", "shapes").collect())
    assert got == [(0, 4, 1, 1), (1, 12, 4, 3)]


def test_positions_survive_many_partitions(spark):
    df = pairs_frame(spark, [(i % 97, i) for i in range(3000)]).repartition(13)
    rows = with_position(df, ["k", "v"]).collect()
    assert [r.pos for r in rows] == list(range(1, 3001))
    assert [(r.k, r.v) for r in rows] == sorted((r.k, r.v) for r in rows)


def test_sort_operators_with_and_without_ties(spark):
    from skein.operators.pairs import sort_pairs
    from skein.operators.shapes import sort_by_area

    pairs = pairs_frame(spark, [(2, 1), (1, 5), (2, 1), (1, 5), (0, 9)])
    assert [(r.k, r.v, r.pos) for r in sort_pairs(pairs).collect()] == [(0, 9, 1), (1, 5, 2), (2, 1, 3)]
    assert [r.pos for r in sort_pairs(pairs, distinct=False).collect()] == [1, 2, 3, 4, 5]
    rects = rects_frame(spark, [(3, 4), (2, 6), (2, 2), (1, 4)])
    kept = [(r.bucket, r.length, r.width) for r in sort_by_area(rects).collect()]
    assert kept == [(0, 2, 2), (1, 1, 4), (1, 2, 6)]
    ties = [(r.bucket, r.length, r.width) for r in sort_by_area(rects, keep_ties=True).collect()]
    assert ties == [(0, 2, 2), (1, 1, 4), (1, 2, 6), (1, 3, 4)]
