"""Readers and writers: text, compressed text, SequenceFiles, routed outputs."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from skein.sinks.text import write_delimited, write_routed
from skein.sources.files import list_files, scan_compressed, scan_lines, scan_sequence_file

ODD_LINES = ["plain", "", "   ", "tab\there", "vt\u000bff\u000c", "ünï 😀", "  lead and trail  "]


def test_text_round_trip_keeps_blank_and_odd_lines(spark, scratch):
    folder = f"{scratch}/text"
    spark.createDataFrame([(x,) for x in ODD_LINES], "value STRING").write.text(folder)
    got = sorted(r.line for r in scan_lines(spark, folder).collect())
    assert got == sorted(ODD_LINES)


def test_single_file_final_newline_adds_no_line(spark, scratch):
    path = f"{scratch}/one.txt"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("a\n\nb\n")
    assert [r.line for r in scan_lines(spark, path).collect()] == ["a", "", "b"]


def test_compressed_by_suffix(spark, scratch):
    folder = f"{scratch}/mixed"
    df = spark.createDataFrame([(x,) for x in ODD_LINES], "value STRING")
    df.write.option("compression", "gzip").text(folder)
    df.write.mode("append").option("compression", "bzip2").text(folder)
    with gzip.open(f"{folder}/extra.log.gz", "wt", encoding="utf-8") as handle:
        handle.write("from gzip\n")
    got = sorted(r.line for r in scan_compressed(spark, folder).collect())
    assert got == sorted(ODD_LINES * 2 + ["from gzip"])


def test_unknown_suffix_is_refused_by_name(spark, scratch):
    folder = f"{scratch}/unknown"
    spark.createDataFrame([("x",)], "value STRING").write.option("compression", "gzip").text(folder)
    with open(f"{folder}/data.zz", "wb") as handle:
        handle.write(b"\x00\x01\x02")
    with pytest.raises(ValueError, match="data.zz"):
        scan_compressed(spark, folder)


def test_sequence_file_types_come_from_the_header(spark, scratch):
    folder = f"{scratch}/seq"
    spark.sparkContext.parallelize([(1, "a\tb"), (2, ""), (3, "ünï")], 2).saveAsSequenceFile(folder)
    df = scan_sequence_file(spark, folder)
    assert df.schema.simpleString() == "struct<record_key:bigint,record_value:string>"
    assert sorted(tuple(r) for r in df.collect()) == [(1, "a\tb"), (2, ""), (3, "ünï")]


def test_file_listing(spark, scratch):
    folder = f"{scratch}/listing"
    os.makedirs(folder)
    for name, body in (("a.txt", "abc\n"), ("b.txt", "de\n")):
        with open(f"{folder}/{name}", "w") as handle:
            handle.write(body)
    got = sorted((os.path.basename(r.path), r.size_bytes) for r in list_files(spark, folder).collect())
    assert got == [("a.txt", 4), ("b.txt", 3)]


def test_delimited_write_modes(spark, scratch):
    target = f"{scratch}/pairs"
    spark.createDataFrame([("old",)], "value STRING").write.text(target)
    df = spark.createDataFrame([(1, -2), (3, None)], "k BIGINT, v BIGINT")
    with pytest.raises(AnalysisException):
        write_delimited(df, target, ["k", "v"])
    assert [r.line for r in scan_lines(spark, target).collect()] == ["old"]
    write_delimited(df, target, ["k", "v"], mode="overwrite")
    assert sorted(r.line for r in scan_lines(spark, target).collect()) == ["1\t-2", "3\t"]


def test_routed_outputs_are_sorted_per_folder(spark, scratch):
    target = f"{scratch}/routed"
    rows = [(i % 3, (i * 7919) % 1000, f"r{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "bucket INT, key INT, name STRING").repartition(7)
    write_routed(df, target, "bucket", ["key", "name"], ["key", "name"])
    for bucket in range(3):
        folder = f"{target}/bucket={bucket}"
        keys = []
        for name in sorted(os.listdir(folder)):
            if name.startswith("part-"):
                with open(f"{folder}/{name}", encoding="utf-8") as handle:
                    keys += [(int(line.split("\t")[0]), line.split("\t")[1]) for line in handle.read().splitlines()]
        assert keys == sorted((k, n) for b, k, n in rows if b == bucket)
    back = scan_lines(spark, target)
    assert back.count() == 3000 and set(back.columns) == {"line", "bucket"}


def test_delimited_scan_types_and_errors(spark, scratch):
    from skein.sources.files import scan_delimited

    path = f"{scratch}/edges.txt"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("a\t1\tx\n\t2\n b \t+3\t\nc\t\nd\t4.0\ne\t2147483648\n\n")
    rows = scan_delimited(spark, path, "name STRING, n INT", on_error="drop").collect()
    assert sorted((r.name, r.n) for r in rows) == [("", 2), (" b ", 3), ("a", 1)]
    with pytest.raises(Exception, match="invalid delimited line"):
        scan_delimited(spark, path, "name STRING, n INT").collect()


def test_ingest_text_keeps_lines(spark, scratch):
    from skein.sinks.text import ingest_text

    source = f"{scratch}/landing"
    spark.createDataFrame([(x,) for x in ODD_LINES], "value STRING").write.text(source)
    ingest_text(spark, source, f"{scratch}/stored")
    got = sorted(r.line for r in spark.read.parquet(f"{scratch}/stored").collect())
    assert got == sorted(ODD_LINES)
    with pytest.raises(AnalysisException):
        ingest_text(spark, source, f"{scratch}/stored")
