"""Tokens and word counts, including the sample text and its two buckets."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators import text
from skein.operators.ordering import with_position
from skein.operators.text import tokenize, word_count, word_report
from tests.support import line_frame

SAMPLE = [
    "hello boy,i'am a student.", "", "i like computer.", "", "hello world is first program.", "",
    "JAVA is a develop language.", "", "HELLO WORLD.",
]


def test_only_five_separators_split(spark):
    df = line_frame(spark, ["a\u000bb c\u00a0d\u000ce f\u3000g\th\ri\nj"])
    words = [r.word for r in tokenize(df).orderBy("token_no").collect()]
    assert words == ["a\u000bb", "c\u00a0d", "e", "f\u3000g", "h", "i", "j"]


def test_token_numbers_and_blank_lines(spark):
    df = line_frame(spark, ["  two  words ", "", " \t ", "one"])
    rows = [(r.offset, r.token_no, r.word) for r in tokenize(df, keep=("offset",)).collect()]
    assert sorted(rows) == [(0, 1, "two"), (0, 2, "words"), (19, 1, "one")]


def test_sample_word_report(spark):
    report = word_report(line_frame(spark, SAMPLE))
    got = sorted((r.bucket, r.word, r.n) for r in report.collect())
    bucket0 = {
        "WORLD.": 1, "a": 2, "boy,i'am": 1, "computer.": 1, "develop": 1, "first": 1, "hello": 2,
        "i": 1, "is": 2, "language.": 1, "like": 1, "program.": 1, "student.": 1, "world": 1,
    }
    expected = sorted([(0, w, n) for w, n in bucket0.items()] + [(1, "HELLO", 1), (1, "JAVA", 1)])
    assert got == expected
    assert sum(r[2] for r in got) == 19


def test_buckets_compare_the_first_character_only(spark):
    df = line_frame(spark, ["JAVA J 1 K a é Zeta zeta 😀"])
    got = {r.word: r.bucket for r in word_report(df).collect()}
    assert got == {"JAVA": 1, "J": 1, "1": 1, "K": 0, "a": 0, "é": 0, "Zeta": 0, "zeta": 0, "😀": 0}


def test_counts_keep_case_and_sum_to_tokens(spark):
    df = line_frame(spark, ["Zeta zeta zeta. zeta", "ZETA zeta"])
    got = {r.word: r.n for r in word_count(df).collect()}
    assert got == {"Zeta": 1, "zeta": 3, "zeta.": 1, "ZETA": 1}


def test_positions_follow_byte_order(spark):
    df = line_frame(spark, ["b a é Z z 😀 ä"])
    rows = with_position(word_report(df), ["bucket", "word"]).collect()
    ordered = [r.word for r in sorted(rows, key=lambda r: r.pos)]
    assert ordered == sorted(ordered, key=lambda w: w.encode("utf-8"))
    assert sorted(r.pos for r in rows) == list(range(1, len(rows) + 1))


def test_empty_input_keeps_schema(spark):
    df = line_frame(spark, []).limit(0)
    report = word_report(df)
    assert report.columns == ["bucket", "word", "n"]
    assert report.count() == 0


def test_index_of_a_large_file_and_copied_lines(spark, monkeypatch):
    monkeypatch.setattr(text, "TASK_BYTES", 64)
    lines = ["a b", "b c b", "", "a a d"] * 20
    large = line_frame(spark, lines, "/landing/test/large.txt")
    rows = large.union(large).union(line_frame(spark, ["b e"], "/landing/test/small.txt"))
    index = text.inverted_index(rows)
    assert sorted(tuple(r) for r in index.collect()) == [
        ("a", "/landing/test/large.txt", 60, 0), ("b", "/landing/test/large.txt", 60, 0),
        ("b", "/landing/test/small.txt", 1, 0), ("c", "/landing/test/large.txt", 20, 4),
        ("d", "/landing/test/large.txt", 20, 11), ("e", "/landing/test/small.txt", 1, 0),
    ]


def test_number_of_tasks_follows_the_text(spark, monkeypatch):
    monkeypatch.setattr(text, "TASK_BYTES", 1000)
    rows = line_frame(spark, [f"word{i}" for i in range(2000)])
    assert text.inverted_index(rows).rdd.getNumPartitions() >= 32
    index = spark.range(1000).select(F.col("id").alias("word"))
    ordered = with_position(index, [F.desc("word")], task_rows=50)
    assert ordered.rdd.getNumPartitions() > 16
    assert all(r.word + r.pos == 1000 for r in ordered.collect())


def test_keywords_with_common_and_rare_words(spark, monkeypatch):
    files = ["all x x y", "all x z z", "all y w"]
    rows = reduce(DataFrame.union, [line_frame(spark, [f], f"/landing/test/{i}.txt") for i, f in enumerate(files)])
    found = [sorted(tuple(r) for r in text.keywords(rows, k=2).collect())]
    monkeypatch.setattr(text, "COMMON_WORDS", 5)  # of nine rows; so words of two files are common
    found.append(sorted(tuple(r) for r in text.keywords(rows, k=2).collect()))
    one, two = round(math.log(3), 6), round(math.log(3 / 2), 6)
    expected = [
        ("/landing/test/0.txt", "x", 2, 2, round(2 * math.log(3 / 2), 6), 1), ("/landing/test/0.txt", "y", 1, 2, two, 2),
        ("/landing/test/1.txt", "x", 1, 2, two, 2), ("/landing/test/1.txt", "z", 2, 1, round(2 * math.log(3), 6), 1),
        ("/landing/test/2.txt", "w", 1, 1, one, 1), ("/landing/test/2.txt", "y", 1, 2, two, 2),
    ]
    assert found == [expected, expected]


@pytest.mark.parametrize("common", [1, 20, 100_000])
def test_phrases_with_common_and_rare_words(spark, monkeypatch, common):
    monkeypatch.setattr(text, "COMMON_WORDS", common)  # none, some or all of the words are common
    draw = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    lines = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(40)], k=draw.randrange(9))) for _ in range(200)]
    lines += ["a a a", "a a a", "once only", "\tW0  w0 ", "", None]
    pairs = Counter(pair for line in lines for pair in itertools.pairwise((line or "").split()))
    before, after = Counter(), Counter()
    for (first, second), n in pairs.items():
        before[first] += n
        after[second] += n
    want = {(a, b): (n, n * pairs.total() / (before[a] * after[b])) for (a, b), n in pairs.items()}
    rows = text.phrases(spark.createDataFrame([(line,) for line in lines], "line STRING")).collect()
    assert len(rows) == len(want)
    assert {(r.first_word, r.second_word): (r.n, pytest.approx(r.lift)) for r in rows} == want


def test_no_phrases_without_neighbours(spark):
    lines = spark.createDataFrame([("alone",), ("",), (None,)], "line STRING")
    assert text.phrases(lines).collect() == text.phrases(lines.limit(0)).collect() == []
