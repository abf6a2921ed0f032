"""Properties on generated inputs: exact counts, symmetry, partition independence."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skein.operators import graph as graph_ops
from skein.operators.ordering import with_position
from skein.operators.text import word_count
from tests.support import line_frame

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
ALPHABET = st.sampled_from(list("aAzZ.,é😀1 \t\f\u000b 　"))
LINES = st.lists(st.text(ALPHABET, max_size=12), max_size=25)


@SETTINGS
@given(lines=LINES, parts=st.integers(min_value=1, max_value=9))
def test_word_count_matches_a_plain_split(spark, lines, parts):
    df = line_frame(spark, lines).repartition(parts)
    got = {r.word: r.n for r in word_count(df).collect()}
    expected = Counter(w for line in lines for w in re.findall(r"[^ \t\n\r\f]+", line))
    assert got == dict(expected)


EDGES = st.lists(st.tuples(st.sampled_from("abcdefg"), st.sampled_from("abcdefgh")), max_size=30)


@SETTINGS
@given(edges=EDGES, parts=st.integers(min_value=1, max_value=7))
def test_suggestion_bag_is_symmetric_and_sized_by_degrees(spark, edges, parts):
    df = spark.createDataFrame(edges, "src STRING, dst STRING").repartition(parts)
    adj = graph_ops.adjacency(df)
    bag = Counter((r.person, r.candidate) for r in graph_ops.friend_pairs(adj).collect())
    friends = defaultdict(set)
    for a, b in edges:
        friends[a].add(b)
        friends[b].add(a)
    assert sum(bag.values()) == sum(len(f) * (len(f) - 1) for f in friends.values())
    assert bag == Counter({(c, p): n for (p, c), n in bag.items()})


@SETTINGS
@given(values=st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=11))
def test_positions_are_dense_and_ordered(spark, values, parts):
    rows = [(v, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k BIGINT, i INT").repartition(parts)
    got = with_position(df, ["k", "i"]).collect()
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    assert [(r.k, r.i) for r in got] == sorted(rows)
