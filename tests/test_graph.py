"""Friendship graph: suggestions, counts, rankings and circles against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from skein.operators import graph as ops
from skein.operators import skew


def edges_frame(spark, edges):
    return spark.createDataFrame(edges, "src STRING, dst STRING")


def friend_sets(edges):
    friends = defaultdict(set)
    for a, b in edges:
        friends[a].add(b)
        friends[b].add(a)
    return friends


def brute_pairs(edges):
    bag = Counter()
    for _, fs in friend_sets(edges).items():
        for p, c in itertools.permutations(sorted(fs), 2):
            bag[(p, c)] += 1
    return bag


SAMPLE = [("hadoop", "hello"), ("hdfs", "world"), ("tom", "cat"), ("cat", "dog"), ("hello", "world"), ("hello", "hdfs")]


def test_sample_suggestions(spark):
    adj = ops.adjacency(edges_frame(spark, SAMPLE))
    got = Counter((r.person, r.candidate) for r in ops.friend_pairs(adj).collect())
    assert got == brute_pairs(SAMPLE)
    assert sum(got.values()) == 12


def test_cycle_and_repeats(spark):
    cycle = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a")]
    got = Counter((r.person, r.candidate) for r in ops.friend_pairs(ops.adjacency(edges_frame(spark, cycle))).collect())
    assert got == Counter({("a", "c"): 2, ("c", "a"): 2, ("b", "d"): 2, ("d", "b"): 2})
    repeats = [("a", "b"), ("b", "a"), ("a", "b")]
    assert ops.friend_pairs(ops.adjacency(edges_frame(spark, repeats))).count() == 0
    selfish = [("a", "a"), ("a", "b")]
    got = Counter((r.person, r.candidate) for r in ops.friend_pairs(ops.adjacency(edges_frame(spark, selfish))).collect())
    assert got == Counter({("a", "b"): 1, ("b", "a"): 1})


def random_graph(seed=7, people=60, edges=400):
    rng = random.Random(seed)
    names = [f"u{i}" for i in range(people)] + ["", "U1", "u1 "]
    # One popular handle befriends most people, to exercise the salted split.
    out = [("hub", n) for n in names if rng.random() < 0.8]
    out += [(rng.choice(names), rng.choice(names)) for _ in range(edges)]
    return out


def test_random_graph_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ops, "SLICE", 4)
    edges = random_graph()
    adj = ops.adjacency(edges_frame(spark, edges))
    bag = brute_pairs(edges)
    got = Counter((r.person, r.candidate) for r in ops.friend_pairs(adj).collect())
    assert got == bag

    friends = friend_sets(edges)
    mutual = {(p, c): n for (p, c), n in bag.items() if c not in friends[p]}
    got_mutual = {(r.person, r.candidate): r.shared for r in ops.mutual_friend_counts(adj).collect()}
    assert got_mutual == mutual

    top = ops.top_suggestions(ops.mutual_friend_counts(adj), 3).collect()
    by_person = defaultdict(list)
    for (p, c), n in mutual.items():
        by_person[p].append((-n, c.encode("utf-8"), c))
    expected = {(p, c, -n, i + 1) for p, cs in by_person.items() for i, (n, _, c) in enumerate(sorted(cs)[:3])}
    assert {(r.person, r.candidate, r.shared, r.rank) for r in top} == expected


@pytest.mark.parametrize("parts", [4, 1000])
@pytest.mark.parametrize("by_person", [False, True])
def test_shared_friends_are_counted_in_tasks_of_bounded_size(spark, monkeypatch, by_person, parts):
    monkeypatch.setattr(ops, "TASK_PAIRS", 100)
    monkeypatch.setattr(skew, "PARTS", parts)  # few or many people have their candidates dealt out
    edges = random_graph()
    friends = friend_sets(edges)
    counts = ops.mutual_friend_counts(ops.adjacency(edges_frame(spark, edges)), by_person)
    want = {(p, c): n for (p, c), n in brute_pairs(edges).items() if c not in friends[p]}
    rows = counts.collect()
    assert len(rows) == len(want) and {(r.person, r.candidate): r.shared for r in rows} == want
    assert counts.rdd.getNumPartitions() >= sum(len(f) ** 2 for f in friends.values()) // 100


def test_pairs_who_are_friends_later_are_marked_where_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(skew, "PARTS", 100)
    edges = random_graph()
    friends = friend_sets(edges)
    later_edges = random_graph(seed=8, edges=100) + [("a", "b")]
    later = friend_sets(later_edges)
    shared = brute_pairs(edges)
    adj, later_adj = (ops.adjacency(edges_frame(spark, e)) for e in (edges, later_edges))
    rows = ops.mutual_friend_counts(adj, later=later_adj).collect()
    pairs = {pair for pair in shared} | {(p, c) for p in later for c in later[p] if p != c}
    want = {(p, c, shared[p, c], c in later[p]) for p, c in pairs if c not in friends[p]}
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


def backtest(edges, later_edges):
    friends, later, shared = friend_sets(edges), friend_sets(later_edges), brute_pairs(edges)
    found = defaultdict(lambda: [0, 0])
    for p, c in itertools.combinations(sorted(friends), 2):
        if c not in friends[p]:
            found[shared[p, c]][0] += 1
            found[shared[p, c]][1] += c in later[p]
    return {(n, *counts) for n, counts in found.items()}


def test_backtest_against_brute_force(spark):
    edges = random_graph(people=80, edges=150) + [("x", "x"), ("y", "z"), ("z", "y")]
    # Friends before and after, without a shared friend, repeated, and people who only come later.
    later = random_graph(seed=8, people=90, edges=100) + [("x", "y"), ("y", "x"), ("y", "z"), ("new", "x"), ("x", "x")]
    adj, later_adj = (ops.adjacency(edges_frame(spark, e)) for e in (edges, later))
    rows = ops.suggestion_backtest(adj, later_adj).collect()
    want = backtest(edges, later)
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


def test_backtest_of_missing_handles_and_empty_graphs(spark):
    def run(edges, later):
        frames = (ops.adjacency(edges_frame(spark, e)) for e in (edges, later))
        return set(map(tuple, ops.suggestion_backtest(*frames).collect()))

    # A missing handle counts as one person, who has no friends.
    early = [("a", "b"), ("b", "c"), ("c", None), (None, None), ("d", "d")]
    assert run(early, [("a", "c"), (None, "a"), ("d", "a")]) == {(0, 7, 1), (1, 1, 1)}
    assert run([], [("a", "b")]) == set()
    assert run([("a", "b"), ("b", "c")], []) == {(1, 1, 0)}


def test_arcs_of_repeated_looped_and_missing_ends(spark):
    edges = [("a", "b"), ("b", "a"), ("a", "b"), ("c", "c"), ("c", "c"), ("", "a"), ("B", "b")]
    edges += [(None, "a"), ("a", None), (None, None)]
    rows = [tuple(row) for row in ops.adjacency(edges_frame(spark, edges)).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {arc for a, b in edges for arc in ((a, b), (b, a))}


def test_people_are_named_by_their_numbers(spark):
    people = spark.createDataFrame([("", 1), ("a", 2), ("b", 3)], "person STRING, number INT")
    best = spark.createDataFrame([(1, 2, 5, 1), (3, 2, 5, 1), (3, 1, 4, 2)], "person INT, candidate INT, shared BIGINT, rank INT")
    named = ops.name_people(best, people)
    assert named.columns == ["person", "candidate", "shared", "rank"]
    assert sorted(map(tuple, named.collect())) == [("", "a", 5, 1), ("b", "", 4, 2), ("b", "a", 5, 1)]


def test_neighbor_sets_histogram_and_volume(spark):
    edges = random_graph(seed=3)
    adj = ops.adjacency(edges_frame(spark, edges))
    friends = friend_sets(edges)
    sets = {r.person: (list(r.neighbors), r.degree) for r in ops.neighbor_sets(adj).collect()}
    expected = {p: (sorted(fs, key=lambda s: s.encode("utf-8")), len(fs)) for p, fs in friends.items() if len(fs) >= 2}
    assert sets == expected
    hist = {r.degree: r.persons for r in ops.degree_histogram(adj).collect()}
    assert hist == dict(Counter(len(fs) for fs in friends.values()))
    vol = ops.suggestion_volume(adj).first()
    degrees = [len(fs) for fs in friends.values()]
    assert (vol.persons, vol.arcs, vol.suggestion_rows, vol.max_degree) == (
        len(degrees), sum(degrees), sum(d * (d - 1) for d in degrees), max(degrees)
    )


def union_find_circles(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted((ra, rb), key=lambda s: s.encode("utf-8"))
            parent[hi] = lo
    return {x: find(x) for x in list(parent)}


def test_circles_against_union_find(spark):
    rng = random.Random(11)
    # A long chain, several small groups, self-loops and an isolated pair.
    edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(120)]
    edges += [(f"g{rng.randrange(40)}", f"g{rng.randrange(40)}") for _ in range(50)]
    edges += [("solo", "solo"), ("x", "y"), ("Y", "x")]
    got = {r.person: r.circle for r in ops.connected_components(ops.adjacency(edges_frame(spark, edges))).collect()}
    assert got == union_find_circles(edges)


def test_distances_against_breadth_first_search(spark):
    draw = random.Random(5)
    edges = [(f"p{draw.randrange(60)}", f"p{draw.randrange(60)}") for _ in range(70)]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(6)] + [("chain0", "p1"), ("far", "away")]
    edges += [("p1", f"p{i}") for i in range(12)]
    friends = friend_sets(edges)
    adj = ops.adjacency(edges_frame(spark, edges))
    start = ops.most_connected(adj)
    assert start == min(friends, key=lambda p: (-len(friends[p]), p))
    steps, level = {start: 0}, {start}
    while level:
        level = {f for p in level for f in friends[p]} - steps.keys()
        steps.update(dict.fromkeys(level, max(steps.values()) + 1))
    want = {
        (p, n, min((f for f in friends[p] if steps[f] == n - 1), default=None)) for p, n in steps.items()
    }
    rows = [tuple(row) for row in ops.distances(adj, start).collect()]
    assert len(rows) == len(want) and set(rows) == want
