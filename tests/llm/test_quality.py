"""Quality rules: statistics against plain definitions, and the order of the cascade."""

from __future__ import annotations

import re

from skein.llm import quality
from skein.llm.queries import document_quality
from tests.llm.support import by_id, documents

PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None,
    "",
    " \n\t ",
    PROSE,
    "same words here " * 30,
    PROSE + "\n" + PROSE + "\nlast",
    " ".join(f"| cell{i} |" for i in range(60)),
    PROSE.upper(),
    "a b c d\x1ce f\x0bg " + PROSE,
    "ab ab ab ab",
    "é" * 100_000,
]


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_statistics_follow_their_definitions(spark):
    found = by_id(quality.quality_report(documents(spark, TEXTS)))
    for i, text in enumerate(TEXTS):
        row = found[i]
        want = plain(text)
        assert tuple(row[name] for name in quality.STATISTICS) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert [i for i in found if found[i].kept] == [3, 8]


def test_tables_match_definitions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = by_id(document_quality(spark, folder))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        if len(text or "") < 5000:
            assert tuple(found[i][name] for name in quality.STATISTICS) == plain(text)


def test_filter_keeps_columns_and_repeated_rows(spark):
    docs = documents(spark, [PROSE, "short", None]).withColumnRenamed("lang", "kept")
    kept = quality.keep_good(docs.union(docs))
    assert kept.columns == docs.columns
    assert [row.doc_id for row in kept.collect()] == [0, 0]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_rules_that_reject_more_per_second_come_first(spark):
    docs = documents(spark, ["short"] * 40 + [PROSE] * 10)
    ordered = quality.order_rules(docs, fraction=1.0)
    assert {rule.name for rule in ordered} == {rule.name for rule in quality.DEFAULT_RULES}
    assert ordered[0].name == "too_short"
