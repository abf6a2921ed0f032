"""Landing-area bookkeeping, the stored lines load and incremental word counts."""

from __future__ import annotations

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from skein.operators.landing import duplicate_deliveries, file_inventory, quarantine
from skein.plans import landing
from skein.plans.incremental import BUCKETS, merge_days, read_word_counts
from skein.plans.landing import ingest_landing, read_stored_lines, write_quarantine
from skein.sources.landing import LINE_TABLES
from tests.support import line_frame

DAY1 = dt.datetime(2026, 1, 5, 10, 0, 0)
DAY2 = dt.datetime(2026, 1, 6, 23, 30, 0)
DAY3 = dt.datetime(2026, 1, 8, 0, 15, 0)


def area(spark):
    # Made-up landing rows for the test, with a repeated delivery and a bad pair line.
    text = line_frame(spark, ["a b", "", "b"], "/landing/text/t1.txt", DAY1)
    text2 = line_frame(spark, ["c a"], "/landing/text/t2.txt", DAY2)
    copy = line_frame(spark, ["a b"], "/landing/text/t1.txt", DAY1)
    pairs = line_frame(spark, ["1 2", "x"], "/landing/pairs/p.txt", DAY3)
    frames = [text.unionByName(text2).unionByName(copy).withColumn("source", F.lit("text_lines")),
              pairs.withColumn("source", F.lit("pair_lines"))]
    return frames[0].unionByName(frames[1]).select("source", "path", "offset", "line", "landed_at")


def test_duplicates_and_inventory(spark):
    df = area(spark)
    dups = [tuple(r) for r in duplicate_deliveries(df).collect()]
    assert dups == [("text_lines", "/landing/text/t1.txt", 0, 2)]
    inv = {(r.source, r.path): (r.lines, r.size_bytes) for r in file_inventory(df).collect()}
    assert inv == {
        ("text_lines", "/landing/text/t1.txt"): (3, 4 + 1 + 2),
        ("text_lines", "/landing/text/t2.txt"): (1, 4),
        ("pair_lines", "/landing/pairs/p.txt"): (2, 4 + 2),
    }


def test_quarantine_lists_each_bad_line_once(spark):
    pairs = line_frame(spark, ["1 2", "x", "", "x"], "/p")
    rects = line_frame(spark, ["1\t2", "1 2"], "/r")
    got = sorted(tuple(r) for r in quarantine({"pair_lines": pairs.unionByName(pairs), "rect_lines": rects}).collect())
    assert got == [("pair_lines", "/p", 4, "x"), ("pair_lines", "/p", 6, ""), ("pair_lines", "/p", 7, "x"), ("rect_lines", "/r", 4, "1 2")]


def stored(spark, table):
    return sorted((r.source, r.path, r.offset, r.line) for r in read_stored_lines(spark, table).collect())


def test_ingest_resumes_and_repeats_without_doubles(spark, scratch):
    df = area(spark)
    expected = sorted({(r.source, r.path, r.offset, r.line) for r in df.collect()})
    once = f"{scratch}/once"
    ingest_landing(df, once)
    assert stored(spark, once) == expected
    ingest_landing(df, once)
    assert stored(spark, once) == expected

    parts = f"{scratch}/parts"
    ingest_landing(df, parts, through=dt.date(2026, 1, 5))
    assert len(stored(spark, parts)) == 3
    ingest_landing(df, parts, through=dt.date(2026, 1, 6))
    ingest_landing(df, parts)
    assert stored(spark, parts) == expected


def test_busy_days_are_loaded_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "TASK_BYTES", 2000)
    lines = line_frame(spark, [f"word{i}" for i in range(300)], "/landing/text/busy.txt", DAY1)
    df = lines.unionByName(lines.limit(40)).withColumn("source", F.lit("text_lines"))
    ingest_landing(df.where("offset < 900"), scratch)
    ingest_landing(df, scratch)
    assert stored(spark, scratch) == sorted({(r.source, r.path, r.offset, r.line) for r in df.collect()})
    files = list(pathlib.Path(scratch).glob("source=text_lines/land_date=2026-01-05/*.parquet"))
    assert len(files) > 3


def test_incremental_merge_is_idempotent(spark, scratch):
    lines = area(spark).where("source = 'text_lines'").drop("source")
    store = f"{scratch}/store"
    assert merge_days(spark, lines, store, [dt.date(2026, 1, 5)]) == 1
    assert merge_days(spark, lines, store, [dt.date(2026, 1, 5)]) == 0
    assert merge_days(spark, lines, store, [dt.date(2026, 1, 5), dt.date(2026, 1, 6)]) == 1
    got = {r.word: r.n for r in read_word_counts(spark, store).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_rejection_reasons_name_the_first_failing_rule(spark):
    from skein.operators.landing import quarantine, rejection_reasons

    # Made-up lines for the test, most of them deliberately malformed.
    frames = {
        "pair_lines": line_frame(spark, ["", " \t", "1", "1 x", "1 99999999999999999999", "1 2"], "/p"),
        "rect_lines": line_frame(spark, ["4 5", "4\t3000000000"], "/r"),
        "friend_lines": line_frame(spark, ["a\t", "a\tb"], "/f"),
        "reading_lines": line_frame(spark, [
            "1950-01-01 00:00:00", "junk\t5℃", "1950-01-01 00:00:00\t5", "1950-01-01 00:00:00\t5.5℃",
            "1950-01-01 00:00:00\t3000000000℃", "1950-01-01 00:00:00\t5℃",
        ], "/t"),
    }
    got = {(r.source, r.reason): r.lines for r in rejection_reasons(quarantine(frames)).collect()}
    assert got == {
        ("pair_lines", "blank"): 2, ("pair_lines", "field count"): 1, ("pair_lines", "not an integer"): 1,
        ("pair_lines", "out of range"): 1, ("rect_lines", "field count"): 1, ("rect_lines", "out of range"): 1,
        ("friend_lines", "field count"): 1, ("reading_lines", "field count"): 1, ("reading_lines", "bad date"): 1,
        ("reading_lines", "missing unit"): 1, ("reading_lines", "bad temperature"): 1,
        ("reading_lines", "out of range"): 1,
    }


def test_counting_over_the_stored_table_needs_no_fold(spark, scratch):
    from skein.operators.text import word_count
    from skein.sources.landing import read_stored_source

    table = f"{scratch}/stored"
    ingest_landing(area(spark), table)
    lines = read_stored_source(spark, table, "text_lines")
    assert lines.columns == ["path", "offset", "line", "landed_at"]
    assert {r.word: r.n for r in word_count(lines).collect()} == {"a": 2, "b": 2, "c": 1}


def test_late_files_are_stored_and_departed_ones_stay(spark, scratch):
    def lines(text, path, landed):
        return line_frame(spark, text, path, landed).withColumn("source", F.lit("text_lines"))

    table = f"{scratch}/late"
    newest, late = lines(["x y", "z"], "/landing/text/new.txt", DAY3), lines(["old"], "/landing/text/old.txt", DAY1)
    ingest_landing(newest, table)
    ingest_landing(late, table)
    ingest_landing(newest.limit(1).unionByName(late), table)
    assert [row[3] for row in stored(spark, table)] == ["x y", "z", "old"]
    assert len(stored(spark, table)) == 3


def test_a_clean_run_empties_the_quarantine(spark, scratch):
    table = f"{scratch}/bad"
    bad = quarantine({"pair_lines": line_frame(spark, ["x"], "/p"), "rect_lines": line_frame(spark, ["y"], "/r")})
    write_quarantine(bad, table, "pair_lines", "rect_lines")
    assert spark.read.parquet(table).count() == 2
    write_quarantine(bad.limit(0), table, "pair_lines")
    assert [row.source for row in spark.read.parquet(table).collect()] == ["rect_lines"]


def test_lines_landing_later_on_a_merged_day_are_added(spark, scratch):
    day = dt.date(2026, 2, 1)
    morning = line_frame(spark, ["x y"], path="/landing/text/morning.txt")
    evening = line_frame(spark, ["x z"], path="/landing/text/evening.txt", landed=dt.datetime(2026, 2, 1, 20))
    store = f"{scratch}/late-lines"
    assert merge_days(spark, morning, store, [day]) == 1
    both = morning.union(evening).union(morning)
    assert merge_days(spark, both, store, [day]) == 1
    assert merge_days(spark, both, store, [day]) == 0
    # The first file leaves the landing area; what it held stays counted.
    assert merge_days(spark, evening, store, [day]) == 0
    assert dict(map(tuple, read_word_counts(spark, store).collect())) == {"x": 2, "y": 1, "z": 1}


def test_a_merge_that_stopped_before_its_record_counts_nothing(spark, scratch):
    from skein.sources.seen import take_new_lines

    store = f"{scratch}/stopped"
    lines = line_frame(spark, ["x y", "y"])
    # What a stopped merge leaves: recorded lines and changed buckets, but no finished merge.
    take_new_lines(lines, f"{store}/lines", 1, F.lit(False))
    wrong = spark.createDataFrame([("x", 9)], "word STRING, n BIGINT")
    for bucket in range(BUCKETS):
        wrong.write.parquet(f"{store}/counts/bucket={bucket}/slot=1")
    assert read_word_counts(spark, store).count() == 0
    assert merge_days(spark, lines, store, [dt.date(2026, 2, 1)]) == 1
    assert dict(map(tuple, read_word_counts(spark, store).collect())) == {"x": 1, "y": 2}


def test_a_small_merge_leaves_other_buckets_as_they_are(spark, scratch):
    def files(store):
        return {path: path.stat().st_mtime_ns for path in pathlib.Path(store, "counts").rglob("*.parquet")}

    store, many = f"{scratch}/buckets", " ".join(f"w{i}" for i in range(500))
    merge_days(spark, line_frame(spark, [many], path="/many"), store, [dt.date(2026, 2, 1)])
    before = files(store)
    assert len({path.parts[-3] for path in before}) == BUCKETS
    counts = {f"w{i}": 1 for i in range(500)}
    for n in range(2, 5):  # the same bucket changes from slot to slot
        merge_days(spark, line_frame(spark, ["w7 w7"], path=f"/few{n}"), store, [dt.date(2026, 2, 1)])
        counts["w7"] += 2
        assert dict(map(tuple, read_word_counts(spark, store).collect())) == counts
    after = files(store)
    changed = {path.parts[-3] for path in before.keys() | after.keys() if before.get(path) != after.get(path)}
    assert len(changed) == 1


def test_blank_lines_are_taken_without_changing_words(spark, scratch):
    store, day = f"{scratch}/blank", [dt.date(2026, 2, 1)]
    assert merge_days(spark, line_frame(spark, ["", "  "]), store, day) == 1
    assert merge_days(spark, line_frame(spark, ["", "  "]), store, day) == 0
    assert read_word_counts(spark, store).count() == 0


def test_index_lookup(spark, scratch):
    from skein.plans.text import files_with_word, store_index

    lines = line_frame(spark, ["a b", "b b"], path="/one").union(line_frame(spark, ["b", "c"], path="/two"))
    store_index(lines, f"{scratch}/index")
    rows = [tuple(row) for row in files_with_word(spark, f"{scratch}/index", "b").collect()]
    assert rows == [("b", "/one", 3, 0, 2), ("b", "/two", 1, 0, 3)]


def test_words_of_busy_days_count_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "TASK_BYTES", 2000)
    lines = line_frame(spark, [f"word{i % 7} all" for i in range(210)], "/landing/text/busy.txt", DAY1)
    for name in LINE_TABLES:
        rows = lines.unionByName(lines.limit(50)) if name == "text_lines" else lines.limit(0)
        rows.write.parquet(f"{scratch}/{name}.parquet")
    counts = landing.stored_lines_word_count(spark, scratch).collect()
    want = {("text_lines", "all", 210), *(("text_lines", f"word{i}", 30) for i in range(7))}
    assert len(counts) == len(want) and {tuple(row) for row in counts} == want
