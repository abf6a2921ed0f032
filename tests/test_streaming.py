"""Streaming jobs over landing files that arrive in several parts, with restarts."""

from __future__ import annotations

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from skein.streaming import jobs

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)
SCHEMA = "path STRING, offset BIGINT, line STRING, landed_at TIMESTAMP"
ONCE = {"availableNow": True}


def land(spark, folder, rows):
    # The tests land made-up line files.
    spark.createDataFrame(rows, SCHEMA).repartition(1).write.mode("append").parquet(folder)


def run(query):
    for q in query if isinstance(query, tuple) else (query,):
        q.awaitTermination()
        assert q.exception() is None


def test_word_count_counts_late_copies_once(spark, scratch):
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out"
    first = [("/a", 0, "x y x", T0), ("/a", 6, "", T0), ("/b", 0, "Y", T0 + dt.timedelta(hours=1))]
    land(spark, landing, first)
    run(jobs.start_word_count(spark, landing, ckpt, out, ONCE, 1))
    # A copy of /b:0 (same landing time) arrives after a restart, with new lines.
    land(spark, landing, [("/b", 0, "Y", T0 + dt.timedelta(hours=1)), ("/c", 0, "x z", T0 + dt.timedelta(hours=2))])
    run(jobs.start_word_count(spark, landing, ckpt, out, ONCE, 1))
    got = {r.word: r.n for r in jobs.read_results(spark, out, ("word",)).collect()}
    assert got == {"x": 3, "y": 1, "Y": 1, "z": 1}


def test_group_min_never_rises_and_quarantines(spark, scratch):
    landing, ckpt, out, bad = (f"{scratch}/{n}" for n in ("landing", "ckpt", "out", "bad"))
    land(spark, landing, [("/p", 0, "7 5", T0), ("/p", 4, "7 x", T0), ("/p", 8, "8 1", T0)])
    run(jobs.start_group_min(spark, landing, ckpt, out, bad, ONCE, 1))
    land(spark, landing, [("/q", 0, "7 9", T0 + dt.timedelta(days=1)), ("/q", 4, "7 -2", T0 + dt.timedelta(days=1))])
    run(jobs.start_group_min(spark, landing, ckpt, out, bad, ONCE, 1))
    got = {r.k: r.min_v for r in jobs.read_results(spark, out, ("k",)).collect()}
    assert got == {7: -2, 8: 1}
    assert [(r.path, r.offset) for r in spark.read.parquet(bad).collect()] == [("/p", 4)]


def test_readings_accept_late_files(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [("/r1", 0, "1960-05-01 10:00:00\t20℃", T0), ("/r1", 26, "1960-05-01 11:00:00\t25℃", T0)])
    ckpt_h, out_h, ckpt_d, out_d = (f"{scratch}/{n}" for n in ("ch", "oh", "cd", "od"))
    run(jobs.start_hottest_per_year(spark, landing, ckpt_h, out_h, ONCE, 1))
    run(jobs.start_daily_max_temperature(spark, landing, ckpt_d, out_d, ONCE, 1))
    # Weeks later a file of older readings lands, plus a copy of an earlier line.
    late = T0 + dt.timedelta(days=30)
    land(spark, landing, [
        ("/r0", 0, "1959-03-01 09:00:00\t30℃", late),
        ("/r0", 26, "1960-05-01 08:00:00\t25℃", late),
        ("/r1", 0, "1960-05-01 10:00:00\t20℃", T0),
    ])
    run(jobs.start_hottest_per_year(spark, landing, ckpt_h, out_h, ONCE, 1))
    run(jobs.start_daily_max_temperature(spark, landing, ckpt_d, out_d, ONCE, 1))
    hot = {r.year: (r.max_temp_c, r.first_ts) for r in jobs.read_results(spark, out_h, ("year",)).collect()}
    assert hot == {1959: (30, dt.datetime(1959, 3, 1, 9)), 1960: (25, dt.datetime(1960, 5, 1, 8))}
    days = {r.day: (r.readings, r.max_temp_c) for r in jobs.read_results(spark, out_d, ("day",)).collect()}
    assert days == {dt.date(1959, 3, 1): (1, 30), dt.date(1960, 5, 1): (3, 25)}


def test_neighbor_sets_grow(spark, scratch):
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out"
    land(spark, landing, [("/f", 0, "a\tb", T0), ("/f", 4, "a\tc", T0)])
    run(jobs.start_neighbor_sets(spark, landing, ckpt, out, ONCE, 1))
    first = {r.person: list(r.neighbors) for r in jobs.read_results(spark, out, ("person",)).collect()}
    assert first == {"a": ["b", "c"]}
    land(spark, landing, [("/g", 0, "b\ta", T0 + dt.timedelta(days=2)), ("/g", 4, "b\td", T0 + dt.timedelta(days=2))])
    run(jobs.start_neighbor_sets(spark, landing, ckpt, out, ONCE, 1))
    got = {r.person: (list(r.neighbors), r.degree) for r in jobs.read_results(spark, out, ("person",)).collect()}
    assert got == {"a": (["b", "c"], 2), "b": (["a", "d"], 2)}


def test_command_line_runs_once(spark, scratch):
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out"
    land(spark, landing, [("/a", 0, "x x y", T0)])
    assert jobs.main(["word-count", "--landing", landing, "--checkpoint", ckpt, "--result", out, "--once"]) == 0
    got = {r.word: r.n for r in jobs.read_results(spark, out, ("word",)).collect()}
    assert got == {"x": 2, "y": 1}


def test_files_dated_weeks_back_count_and_late_copies_do_not(spark, scratch):
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out"
    old = T0 - dt.timedelta(days=40)
    for rows in ([("/old", 0, "x", old)], [("/new", 0, "x y", T0)], [("/late", 0, "x z", old), ("/old", 0, "x", old)]):
        land(spark, landing, rows)
        run(jobs.start_word_count(spark, landing, ckpt, out, ONCE, 1))
    got = {r.word: r.n for r in jobs.read_results(spark, out, ("word",)).collect()}
    assert got == {"x": 3, "y": 1, "z": 1}


def test_a_batch_reads_only_the_days_it_holds(spark, scratch):
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out"
    for days in range(3):
        land(spark, landing, [(f"/day{days}", 0, "x y", T0 + dt.timedelta(days=days))])
        run(jobs.start_word_count(spark, landing, ckpt, out, ONCE, 1))
    # An unreadable record of another day must not matter.
    for path in pathlib.Path(ckpt, "lines", f"land_date={T0.date()}").rglob("*.parquet"):
        path.write_bytes(b"deliberately corrupted for the test")
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    land(spark, landing, [("/day2", 0, "x y", T0 + dt.timedelta(days=2)), ("/new", 0, "x", T0 + dt.timedelta(days=2))])
    run(jobs.start_word_count(spark, landing, ckpt, out, ONCE, 1))
    assert {r.word: r.n for r in jobs.read_results(spark, out, ("word",)).collect()} == {"x": 4, "y": 3}


def test_a_replayed_batch_counts_once(spark, scratch):
    from skein.operators.text import word_count
    from skein.sources.seen import take_new_lines
    from skein.streaming.upsert import upsert_writer

    record, out = f"{scratch}/lines", f"{scratch}/out"
    add = upsert_writer(out, ("word",), whole_every=2, totals=jobs.TOTALS["word"])
    for batch_id in (0, 1, 1, 2, 2, 3):
        batch = spark.createDataFrame([(f"/{batch_id}", 0, "x", T0), ("/0", 0, "x", T0)], SCHEMA)
        add(word_count(take_new_lines(batch, record, batch_id, F.col("run") < batch_id)), batch_id)
    assert {r.word: r.n for r in jobs.read_results(spark, out, ("word",)).collect()} == {"x": 4}
