"""Empty landing tables give empty results with the declared columns."""

from __future__ import annotations

import pytest

from skein.plans import incremental, landing, pairs, readings, shapes, text
from skein.sources.landing import LINE_SCHEMA, LINE_TABLES

QUERIES = {
    "tokenize_lines": (text.tokenize_lines, ["path", "offset", "token_no", "word"]),
    "word_count": (text.word_count, ["word", "n"]),
    "word_count_job": (text.word_count_job, ["bucket", "word", "n", "pos"]),
    "word_count_incremental": (incremental.word_count_incremental, ["word", "n"]),
    "approx_top_words": (text.approx_top_words, ["word", "n_est"]),
    "pair_sort_job": (pairs.pair_sort_job, ["k", "v", "pos"]),
    "group_min_job": (pairs.group_min_job, ["k", "min_v"]),
    "sort_all_pairs": (pairs.sort_all_pairs, ["path", "offset", "k", "v", "pos"]),
    "area_sort_job": (shapes.area_sort_job, ["bucket", "area", "length", "width", "pos"]),
    "rectangle_area_counts": (shapes.rectangle_area_counts, ["bucket", "area", "rectangles", "shapes"]),
    "temperature_sort_job": (
        readings.temperature_sort_job,
        ["path", "offset", "bucket", "year", "temp_c", "ts", "line", "pos"],
    ),
    "hottest_per_year": (readings.hottest_per_year, ["year", "ts", "temp_c", "path", "offset"]),
    "hottest_days_per_year": (readings.hottest_days_per_year, ["year", "day", "temp_c", "day_rank"]),
    "daily_max_temperature": (readings.daily_max_temperature, ["day", "year", "readings", "max_temp_c"]),
    "late_reading_files": (readings.late_reading_files, ["path", "landed_at", "newest_ts", "overtaken_by"]),
    "duplicate_deliveries": (landing.duplicate_deliveries, ["source", "path", "offset", "copies"]),
    "quarantine_bad_lines": (landing.quarantine_bad_lines, ["source", "path", "offset", "line"]),
    "rejection_reasons": (landing.rejection_reasons, ["source", "reason", "lines", "example"]),
    "landing_ingest_job": (landing.landing_ingest_job, ["source", "path", "offset", "line", "landed_at"]),
    "landing_file_inventory": (
        landing.landing_file_inventory,
        ["source", "path", "lines", "size_bytes", "first_landed_at", "last_landed_at"],
    ),
    "landing_daily_volume": (
        landing.landing_daily_volume,
        ["source", "day", "files", "lines", "size_bytes", "extra_copies"],
    ),
    "word_first_seen": (text.word_first_seen, ["word", "first_landed_at", "first_day"]),
    "word_count_by_day": (text.word_count_by_day, ["day", "word", "n"]),
    "reading_gaps": (readings.reading_gaps, ["year", "day"]),
    "pair_key_shares": (pairs.pair_key_shares, ["k", "lines", "share"]),
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for name in LINE_TABLES:
        spark.createDataFrame([], LINE_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input(spark, empty_tables, name):
    query, columns = QUERIES[name]
    df = query(spark, empty_tables)
    assert df.columns == columns
    assert df.count() == 0
