"""Undirected friendship graphs: adjacency, suggestions and circles.

Handles are compared as exact text.  Friendships are undirected: a line
(a, b) makes each the other's friend, repeats in either direction count once,
and (a, a) makes a their own friend.

A few people may have a very large number of friends, so every operator that
works per person either aggregates partially before the shuffle or splits a
person's friends over several tasks (see :mod:`skein.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.ordering import with_position
from skein.operators.skew import (
    BLOCK_COLUMNS,
    SLICE_COLUMN,
    deal_items,
    frequent_keys,
    pair_blocks,
    spread_join,
)
from skein.storage import checkpoint_root, scratch_folder

# Friends per slice in friend_pairs: a popular person's list is split into slices
# of about this many, and no task expands more than two slices into pairs at a time.
SLICE = 2048
#: Pairs that a task of mutual_friend_counts makes and counts in memory.
TASK_PAIRS = 2_000_000
# How mutual_friend_counts knows two people: by a shared friend, as later friends or as friends.
_SHARED, _LATER, _FRIENDS = range(3)


def symmetrize_edges(df: DataFrame, src: str = "src", dst: str = "dst", loops_once: bool = False) -> DataFrame:
    """Each edge in both directions, repeats kept, in one scan; self-loops come twice unless ``loops_once``."""
    there = F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))
    back = F.struct(F.col(dst).alias("src"), F.col(src).alias("dst"))
    both = F.array(there, back)
    if loops_once:
        both = F.when(F.col(src).eqNullSafe(F.col(dst)), F.array(there)).otherwise(both)
    return df.select(F.inline(both))


def adjacency(df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(person, friend)``: distinct directed arcs of the undirected graph.

    Repeats are folded with the smaller handle first, so each friendship is shuffled
    once, not once for each direction.  The exchange hashes both handles, so a
    popular person's friendships spread over every task.
    """
    ends = F.sort_array(F.array(src, dst))
    edges = df.select(ends[0].alias("src"), ends[1].alias("dst")).distinct()
    return symmetrize_edges(edges, loops_once=True).select(
        F.col("src").alias("person"), F.col("dst").alias("friend")
    )


def degrees(adj: DataFrame) -> DataFrame:
    """``(person, degree)`` from distinct arcs, counted with a partial aggregate."""
    return adj.groupBy("person").agg(F.count(F.lit(1)).cast("int").alias("degree"))


def neighbor_sets(arcs: DataFrame, min_degree: int = 2) -> DataFrame:
    """``(person, neighbors, degree)`` for people with at least ``min_degree`` friends.

    ``arcs`` holds ``(person, friend)`` rows, repeats allowed.  ``neighbors``
    is sorted in UTF-8 byte order.  The set is the result itself; each task
    sends one partial set per person, merged after the shuffle, so repeats
    never travel.
    """
    return (
        arcs.groupBy("person")
        .agg(F.sort_array(F.collect_set("friend")).alias("neighbors"))
        .withColumn("degree", F.size("neighbors"))
        .where(F.col("degree") >= min_degree)
    )


def degree_histogram(adj: DataFrame) -> DataFrame:
    """``(degree, persons)``."""
    return degrees(adj).groupBy("degree").agg(F.count(F.lit(1)).alias("persons"))


def suggestion_volume(adj: DataFrame) -> DataFrame:
    """One row: persons, arcs, suggestion rows (sum of d(d-1)) and the largest degree."""
    d = degrees(adj)
    return d.agg(
        F.count(F.lit(1)).alias("persons"),
        F.coalesce(F.sum(F.col("degree").cast("long")), F.lit(0)).alias("arcs"),
        F.coalesce(
            F.sum(F.col("degree").cast("long") * (F.col("degree").cast("long") - 1)), F.lit(0)
        ).cast("long").alias("suggestion_rows"),
        F.max("degree").alias("max_degree"),
    )


def with_degrees(adj: DataFrame) -> DataFrame:
    """``(person, friend, degree)``, pinned with a reliable checkpoint.

    Both sides of the self-join in :func:`friend_pairs` read the arcs;
    pinning them once avoids re-reading and re-folding the raw lines for each.  The arcs are spread
    by a hash of the whole arc over the session's shuffle partitions first:
    the expansion that follows is much larger than its input, so it must
    not inherit a partition count sized for the input alone.
    """
    parts = int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _join_degrees(adj).repartition(parts, "person", "friend").checkpoint(eager=True)


def _join_degrees(adj: DataFrame) -> DataFrame:
    checkpoint_root(adj.sparkSession)
    arcs = adj.checkpoint(eager=True)
    known = degrees(arcs).checkpoint(eager=True)
    return spread_join(arcs, known, "person", known, "degree")


def friend_pairs(adj: DataFrame, linked: DataFrame | None = None) -> DataFrame:
    """``(via, person, candidate)`` for every ordered pair of distinct friends of ``via``.

    This is the bag of "people you may know": d(d-1) rows for a person of
    degree d, so it is quadratic in degree by definition.  To keep one
    popular person from landing in one task, each person's friends are cut
    into ``ceil(d / SLICE)`` slices, and each pair of slices is expanded on its
    own.  A task's share is thus at most about ``SLICE`` squared pairs at a time,
    however popular the person; the copies add about ``2 d^2 / SLICE`` rows, small
    next to the d^2 output.  ``linked`` is :func:`with_degrees` of ``adj``
    when the caller already has it.
    """
    linked = with_degrees(adj) if linked is None else linked
    friends = linked.select(F.col("person").alias("via"), "friend", "degree")
    members, candidates = pair_blocks(friends, F.col("degree"), "friend", SLICE)
    return (
        members.withColumnRenamed("friend", "person")
        .join(candidates.withColumnRenamed("friend", "candidate"), ["via", *BLOCK_COLUMNS])
        .where(F.col("person") != F.col("candidate"))
        .select("via", "person", "candidate")
    )


def mutual_friend_counts(adj: DataFrame, by_person: bool = False, later: DataFrame | None = None) -> DataFrame:
    """``(person, candidate, shared)`` for pairs who are not friends.

    Not pairs but lists of friends are shuffled: people get the friends of each of their
    friends as arrays, so that equal pairs meet in one task, which makes and counts them.
    The number of tasks follows the number of pairs, about ``TASK_PAIRS`` each.  People
    also get their own friends, marked, to leave them out.  Candidates of a person with a
    large part of all pairs are dealt over several tasks.

    Only the larger handle of a pair is sent to the smaller one, and the result has both
    directions.  With ``by_person``, everyone gets all of their candidates instead:
    twice the data, but what follows for each person needs no shuffle of the pairs.

    ``later`` holds the arcs of a later graph and is read twice.  With it, the result has
    ``befriended``, true for pairs who are friends there; those who share no friend are
    included with 0.  They are looked up where the pairs are counted, so no pair is shuffled for it.
    """
    linked = _join_degrees(adj).checkpoint(eager=True)
    is_own = F.col("person") == F.col("via")
    offered = _friend_lists(linked).select(
        "person", "candidates", F.when(is_own, _FRIENDS).otherwise(_SHARED).alias("__link")
    )
    sent = linked.select(F.col("friend").alias("person"), F.col("degree").cast("long").alias("pairs"))
    if later is not None:
        offered = offered.unionByName(
            later.select("person", F.array("friend").alias("candidates"), F.lit(_LATER).alias("__link"))
        )
        sent = sent.unionByName(later.select("person", F.lit(1).cast("long").alias("pairs")))
    volumes = sent.groupBy("person").agg(F.sum("pairs").alias("pairs")).checkpoint(eager=True)
    pairs = volumes.agg(F.sum("pairs")).first()[0] or 0
    tasks = max(int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pairs // TASK_PAIRS))
    frequent = frequent_keys(volumes, "person", "pairs")

    if not by_person:
        larger = F.filter("candidates", lambda candidate: candidate > F.col("person"))
        offered = offered.withColumn("candidates", larger).where(F.size("candidates") > 0)
    place = ["person"]
    if frequent is not None:
        offered = deal_items(offered, frequent, "person", "candidates")
        place.append(SLICE_COLUMN)
    columns = ["shared"] if later is None else ["shared", "befriended"]
    counts = (
        offered.repartition(tasks, *place)
        .select(*place, F.explode("candidates").alias("candidate"), "__link")
        .where(F.col("person") != F.col("candidate"))
        .groupBy(*place, "candidate")
        .agg(F.count_if(F.col("__link") == _SHARED).alias("shared"), F.max("__link").alias("__link"))
        .where(F.col("__link") < _FRIENDS)
        .withColumn("befriended", F.col("__link") == _LATER)
        .select("person", "candidate", *columns)
    )
    if by_person:
        return counts
    back = F.struct(F.col("candidate").alias("person"), F.col("person").alias("candidate"), *columns)
    return counts.select(F.inline(F.array(F.struct("person", "candidate", *columns), back)))


def _friend_lists(linked: DataFrame) -> DataFrame:
    """``(via, person, candidates)``: the friends of ``via``, for each of them and for ``via``, about ``SLICE`` a row.

    ``linked`` has the columns of :func:`with_degrees`.  A popular person's friends are cut into
    slices, and each pair of slices is a block of its own, as in :func:`friend_pairs`.
    """
    friends = linked.select(F.col("person").alias("via"), "friend", "degree")
    members, others = pair_blocks(friends, F.col("degree"), "friend", SLICE)
    left, right = (F.col(name) for name in BLOCK_COLUMNS)
    # A slice paired with itself needs its rows only once.
    roles = members.withColumn("__member", F.lit(True)).withColumn("__other", left == right).unionByName(
        others.where(left != right).withColumn("__member", F.lit(False)).withColumn("__other", F.lit(True))
    )
    blocks = roles.groupBy("via", *BLOCK_COLUMNS).agg(
        F.collect_list(F.when(F.col("__member"), F.col("friend"))).alias("members"),
        F.collect_list(F.when(F.col("__other"), F.col("friend"))).alias("candidates"),
    )
    readers = F.when(left == right, F.concat("members", F.array("via"))).otherwise(F.col("members"))
    return blocks.select("via", F.explode(readers).alias("person"), "candidates")


def number_people(adj: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(person, number)`` in the order of handles, and the arcs with numbers in place of handles.

    Numbers compare as the handles do, and take far less room in lists of friends.
    """
    checkpoint_root(adj.sparkSession)
    arcs = adj.checkpoint(eager=True)
    known = degrees(arcs).checkpoint(eager=True)
    people = with_position(known.select("person"), ["person"], "number").checkpoint(eager=True)
    if people.count() < 2**31:
        people = people.withColumn("number", F.col("number").cast("int"))
    ends = people.withColumnRenamed("number", "__from")
    half = spread_join(arcs.where(F.col("person") <= F.col("friend")), ends, "person", known, "degree")
    others = people.select(F.col("person").alias("friend"), F.col("number").alias("__to"))
    known = known.withColumnRenamed("person", "friend")
    numbered = spread_join(half.select("friend", "__from"), others, "friend", known, "degree")
    return people, adjacency(numbered, "__from", "__to")


def name_people(suggestions: DataFrame, people: DataFrame) -> DataFrame:
    """``suggestions`` with the handles of ``person`` and ``candidate`` in place of their numbers.

    Rankings keep a person's rows in one task, so persons are named first, where the rows
    are.  A hash join spares those tasks another sort; they have far fewer people than pairs.
    """
    columns = suggestions.columns

    def handles(end: str) -> DataFrame:
        return people.select(F.col("number").alias(end), F.col("person").alias("__handle"))

    named = suggestions.join(handles("person").hint("shuffle_hash"), "person")
    named = named.drop("person").withColumnRenamed("__handle", "person").join(handles("candidate"), "candidate")
    return named.drop("candidate").withColumnRenamed("__handle", "candidate").select(*columns)


def top_suggestions(mutual: DataFrame, k: int = 10) -> DataFrame:
    """``(person, candidate, shared, rank)``: each person's ``k`` best candidates.

    Ranked by shared friends descending, then candidate.  The rank filter
    follows the window directly, so each task keeps at most ``k`` rows per
    person before the shuffle.
    """
    ranking = Window.partitionBy("person").orderBy(F.desc("shared"), F.asc("candidate"))
    return (
        mutual.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("person", "candidate", "shared", F.col("rank").cast("int").alias("rank"))
    )


def suggestion_backtest(adj: DataFrame, later: DataFrame) -> DataFrame:
    """``(shared, pairs, befriended)``: how well shared friends predict new friendships.

    ``adj`` and ``later`` are the distinct arcs of the early and of the later
    graph.  Each unordered pair of people of the early graph who aren't friends
    there counts under its number of shared friends; ``befriended`` of the pairs
    are friends in the later graph.  Other pairs without a shared friend are never
    made: their number is what remains of all pairs.  Handles are replaced by
    numbers first, since lists of friends are most of what is shuffled.
    """
    people, arcs = number_people(adj)
    arcs = arcs.checkpoint(eager=True)
    new = later.where(F.col("person") < F.col("friend"))
    for end in ("person", "friend"):
        numbers = people.select(F.col("person").alias(end), F.col("number").alias("__number"))
        new = new.join(numbers, end).drop(end).withColumnRenamed("__number", end)
    counts = mutual_friend_counts(arcs, later=new.checkpoint(eager=True))
    sharing = (
        counts.where(F.col("person") < F.col("candidate"))
        .groupBy("shared")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if("befriended").alias("befriended"))
    )
    # Each count is also taken off the pairs without a shared friend.
    none = F.lit(0).cast("long")
    taken = F.struct(none.alias("shared"), (-F.col("pairs")).alias("pairs"), none.alias("befriended"))
    both = sharing.select(F.inline(F.array(F.struct("shared", "pairs", "befriended"), taken)))
    n = people.count()
    rest = [(0, n * (n - 1) // 2 - arcs.where(F.col("person") < F.col("friend")).count(), 0)]
    return (
        both.unionByName(adj.sparkSession.createDataFrame(rest, "shared BIGINT, pairs BIGINT, befriended BIGINT"))
        .groupBy("shared")
        .agg(F.sum("pairs").alias("pairs"), F.sum("befriended").alias("befriended"))
        .where(F.col("pairs") > 0)
    )


def most_connected(adj: DataFrame) -> str | None:
    """The person with the most friends, the smallest handle on a tie; None without people."""
    top = degrees(adj).orderBy(F.desc("degree"), "person").first()
    return top.person if top else None


def distances(adj: DataFrame, start: str) -> DataFrame:
    """``(person, steps, introducer)``: the fewest friendships from ``start`` to everyone within reach.

    ``introducer`` is the smallest handle among the friends one step nearer.
    Each round joins the people found last with their arcs.  Their friends are at
    most one step nearer or farther, so only the last two rounds are compared
    to find who is new.  Every round is written to a folder of its own, which
    keeps the plans short however far the chains reach.  ``adj`` is read in each
    round, so it should be checkpointed or stored.
    """
    spark = adj.sparkSession
    folder = scratch_folder(spark, "distances")
    arcs = adj.select(F.col("person").alias("via"), F.col("friend").alias("person"))
    schema = "person STRING, introducer STRING"

    def found(steps: int) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{folder}/steps={steps}")

    spark.createDataFrame([(start, None)], schema).write.parquet(f"{folder}/steps=0")
    steps = 0
    while not found(steps).isEmpty():
        friends = (
            arcs.join(found(steps).select(F.col("person").alias("via")), "via")
            .groupBy("person")
            .agg(F.min("via").alias("introducer"))
        )
        for known in range(max(steps - 1, 0), steps + 1):
            friends = friends.join(found(known).select("person"), "person", "left_anti")
        steps += 1
        friends.write.parquet(f"{folder}/steps={steps}")
    return spark.read.schema(f"{schema}, steps INT").parquet(folder).select("person", "steps", "introducer")


def connected_components(adj: DataFrame) -> DataFrame:
    """``(person, circle)``: each person with the smallest handle of their circle.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014) until every
    component is a star around its smallest member; the number of rounds
    grows with the logarithm of the graph size.  Both steps are a partial
    ``min`` per node plus a join that spreads nodes with very many edges, and each step's edges are
    checkpointed to the reliable checkpoint folder to keep the plan short.
    """
    people = adj.select("person").distinct()
    edges = (
        adj.where(F.col("person") != F.col("friend"))
        .select(F.greatest("person", "friend").alias("u"), F.least("person", "friend").alias("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    while not _is_star_forest(edges):
        edges = _large_star(edges).checkpoint(eager=True)
        edges = _small_star(edges).checkpoint(eager=True)
    return (
        people.join(edges, people["person"] == edges["u"], "left")
        .select("person", F.coalesce(F.col("v"), F.col("person")).alias("circle"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node with a parent has exactly one, and every parent is a root.

    Edges run from the larger to the smaller handle, so each component is
    then a star around its smallest member.  One shuffle over the nodes.
    """
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("inn"))
    )
    bad = (
        ends.groupBy("node")
        .agg(F.sum("out").alias("out"), F.max("inn").alias("inn"))
        .where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inn") > 0)))
    )
    return bad.limit(1).count() == 0


def _with_smallest(edges: DataFrame) -> DataFrame:
    """The edges with ``m``, the smallest ``v`` of their ``u``.

    In the last rounds nearly all edges may have the same ``u``; they are spread.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("edges"))
    return spread_join(edges, low.select("u", "m"), "u", low.select("u", "edges"), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node around u.

    Repeated edges in the output are left for the small-star step, whose
    distinct removes them anyway.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        _with_smallest(both)
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    linked = _with_smallest(down)
    return (
        linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(linked.select("u", F.col("m").alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )
