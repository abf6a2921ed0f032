"""Benchmark overlap against a direct search for every window."""

from __future__ import annotations

import hashlib
import re

from skein.llm import decontamination
from skein.llm.queries import benchmark_overlap
from tests.llm.support import by_id, documents, saved

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
ITEMS = [(0, ITEM), (1, "Rare Words"), (2, None), (3, "..."), (4, ITEM), (5, "a b a b a b a b a b a b a b a b"), (6, "École été")]
FILLER = " ".join(f"filler{i}" for i in range(300))
TEXTS = [
    None,
    "",
    ITEM,
    f"{FILLER} {ITEM.upper()}! {FILLER}",
    f"x {ITEM.replace(' fifteen', '')} y",
    "two " + ITEM.replace("seven", "7even"),
    ITEM.split(" ", 1)[1] + " " + ITEM,
    "rare, words rare; rare words",
    "a b " * 20,
    "école été École Été",
    "École\tété",
    "one two three",
    " ".join(reversed(ITEM.split())),
]


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def direct(text: str | None, items) -> tuple[int, int, list[str]]:
    own, hit, found = words(text), set(), set()
    places = {}
    for item_id, item in items:
        terms = words(item)
        size = min(13, len(terms))
        for i in range(len(terms) - size + 1 if terms else 0):
            places.setdefault(tuple(terms[i : i + size]), set()).add(str(item_id))
    for size in {len(window) for window in places}:
        for i in range(len(own) - size + 1):
            if ids := places.get(tuple(own[i : i + size])):
                hit.update(range(i, i + size))
                found |= ids
    return len(own), len(hit), sorted(found)


def check(rows: dict, texts: dict, items) -> None:
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        n_words, n_hit, ids = direct(text, items)
        row = rows[i]
        assert (row.n_words, row.n_hit, row.n_items) == (n_words, n_hit, len(ids)), text and text[:80]
        assert row.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
        assert row.n_near_items >= row.n_items


def test_small_texts(spark, tmp_path):
    tests = spark.createDataFrame(ITEMS, "item_id LONG, text STRING")
    folder = saved(spark, tmp_path, documents=documents(spark, TEXTS), benchmark=tests)
    rows = by_id(benchmark_overlap(spark, folder))
    check(rows, dict(enumerate(TEXTS)), ITEMS)
    assert rows[5].n_near_items > rows[5].n_items  # one word differs


def test_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    read = lambda name: [(r[0], r.text) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    check(by_id(benchmark_overlap(spark, folder)), dict(read("documents")), read("benchmark"))


def test_contaminated_rows_go(spark):
    docs = documents(spark, [ITEM, FILLER, None, ""])
    tests = spark.createDataFrame(ITEMS, "item_id LONG, text STRING")
    kept = decontamination.drop_contaminated(docs.union(docs), tests)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 1, 2, 2, 3, 3]
    assert decontamination.drop_contaminated(docs, tests.limit(0)).count() == 4
    assert decontamination.drop_contaminated(docs.limit(0), tests).count() == 0
