"""The near-duplicate join against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from skein.llm import jaccard
from skein.llm.queries import near_duplicate_classes
from tests.llm.support import by_id, documents


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().split()
    size = min(5, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def direct(texts: dict) -> tuple[dict, dict, set]:
    """Class and number of links of each text, and all links, by comparing all pairs."""
    members = defaultdict(list)
    for i, text in texts.items():
        members[shingle_set(text) or i].append(i)
    sets = [s for s in members if isinstance(s, frozenset)]
    root, links, pairs = {s: s for s in members}, defaultdict(int), set()

    def top(s):
        while root[s] is not s:
            s = root[s]
        return s

    for k, a in enumerate(sets):
        for b in sets[:k]:
            if min(len(a), len(b)) >= 0.8 * max(len(a), len(b)) and 10 * len(a & b) >= 8 * len(a | b):
                links[a] += 1
                links[b] += 1
                pairs.add((min(members[a]), min(members[b])))
                root[top(a)] = top(b)
    lowest = defaultdict(lambda: float("inf"))
    for s, ids in members.items():
        lowest[top(s)] = min(lowest[top(s)], *ids)
    classes = {i: lowest[top(s)] for s, ids in members.items() for i in ids}
    return classes, {i: links[s] for s, ids in members.items() for i in ids}, pairs


def edited(words: list[str], draw: random.Random, n: int) -> str:
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
    return " ".join(words)


def test_large_group_of_near_copies(spark):
    draw = random.Random(3)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    other = [f"v{draw.randrange(5000)}" for _ in range(150)]
    texts = [edited(base, draw, 1) for _ in range(600)] + [" ".join(base)] * 50
    texts += [" ".join(base[:40] + [f"x{i}_{k}" for k in range(80)]) for i in range(80)]
    texts += [edited(other, draw, 2) for _ in range(20)] + [None, None, "", "one two", "two one", "one  two\n"]
    classes, links, _ = direct(dict(enumerate(texts)))
    rows = by_id(jaccard.near_duplicates(documents(spark, texts)))
    assert {i: row.class_id for i, row in rows.items()} == classes
    assert all(row.n_links <= links[i] for i, row in rows.items())
    assert sum(row.n_links for row in rows.values()) >= jaccard.RECALL * sum(links.values())


def test_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    classes, links, pairs = direct(texts)
    rows = by_id(near_duplicate_classes(spark, folder))
    assert rows.keys() == texts.keys()
    joined = sum(rows[a].class_id == rows[b].class_id for a, b in pairs)
    assert joined >= jaccard.RECALL * len(pairs)
    assert sum(row.n_links for row in rows.values()) >= jaccard.RECALL * sum(links.values())
    assert all(row.n_links <= links[i] for i, row in rows.items())
    for i, row in rows.items():
        assert classes[i] == classes[row.class_id]


def test_one_of_each_class_stays(spark):
    base = [f"w{i}" for i in range(100)]
    texts = [None, " ".join(base), " ".join(base), " ".join(base[:-1]), "something else entirely", ""]
    docs = documents(spark, texts).withColumnRenamed("source", "class_id")
    kept = jaccard.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 4, 5]
    assert jaccard.drop_near_duplicates(docs.limit(0)).count() == 0


def test_likely_rows_leave_out_most_others(spark):
    table = spark.range(40_000, numPartitions=4).select((F.col("id") + (F.col("id") % 4) * 2**33).alias("row"), "id")
    wanted = table.where(F.col("id") % 40 == 0).select("row")
    likely = jaccard._likely_rows(table, wanted)
    assert likely.columns == table.columns
    assert likely.join(wanted, "row", "left_semi").count() == 1000
    assert likely.count() < 10_000
    assert jaccard._likely_rows(table, wanted.limit(0)).count() == 0
