"""Near-duplicate texts: a chosen-path join on word shingles.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles is at least ``THRESHOLD``.

The join splits the sets recursively.  In a run, texts whose sets share a
sampled token, the smallest under a hash of that run and level, go to the same
bucket; so similar sets mostly stay together and others part.  After
``MIN_DEPTH`` splits, buckets of at most ``SMALL`` texts are compared by brute
force and larger ones are split further.  A pair at the threshold stays together
through d splits with probability THRESHOLD ** d, so texts go through further
runs until the chance that all of theirs missed such a pair is below
1 - ``RECALL``.

Sets that don't part are near copies of each other.  When ``MAX_DEPTH`` splits
leave a large bucket, it is compared as blocks of ``SMALL`` texts, two blocks a
task, which finds all of its links and holds no more than two blocks in memory.

Texts with equal sets are one class member from the start, so exact copies never
meet in a bucket.  Links are counted where they are found and shrink to at most
one edge a text before they leave the task, so no list of all pairs exists.  The
classes are the connected components of those edges.

A text of one to four words has one shingle, all of its words.  A text without
words, or a null one, has none and is linked to no other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.graph import adjacency, connected_components
from skein.storage import scratch_folder

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.99
SMALL = 256
MIN_DEPTH, MAX_DEPTH = 2, 5
#: Bits of ``_likely_rows`` for each wanted row, and the most that it uses (128 MB).
ROW_BITS, MOST_BITS = 8, 2**30
#: Runs that each text goes through, and further ones for texts in large buckets.
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - THRESHOLD**MIN_DEPTH))
MORE_RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - THRESHOLD**MAX_DEPTH)) - RUNS

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def shingles(text: str | None) -> np.ndarray:
    """The set of hashed shingles of a text, sorted."""
    data = np.frombuffer(b" " + (text or "").encode() + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_WHITE[data]))
    begins, ends = edges[::2] + 1, edges[1::2] + 1
    if not len(begins):
        return np.empty(0, dtype=np.uint64)
    # A word's hash is a difference of running sums over the whole text.
    with np.errstate(over="ignore"):
        sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)))
        inverse = _powers(_INVERSE, len(data))
        words = _mix((sums[ends - 1] - sums[begins - 1]) * inverse[begins])
        width = min(SHINGLE, len(words))
        found = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for i in range(width):
            found = found * _BASE + words[i : len(words) - width + 1 + i]
        return np.unique(_mix(found))


_LEVELS = np.uint64(0xD6E8FEB86659FD93)


def _sampled(found: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest shingle under each of several hashes."""
    with np.errstate(over="ignore"):
        return np.array([(found * m).min() for m in multipliers], dtype=np.uint64).view(np.int64)


def shingle_table(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``, written once below the checkpoint folder.

    (row, doc_id, text_key, set_key, sampled, shingles): ``text_key`` hashes doc_id and
    text, ``set_key`` is equal for equal sets,
    ``sampled`` has a token for every run and level, and ``shingles`` holds 32 bits of
    each hash, which changes a similarity by less than the set's size / 2 ** 32.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    n_levels = (RUNS + MORE_RUNS) * MAX_DEPTH
    with np.errstate(over="ignore"):
        multipliers = _mix(np.arange(1, n_levels + 1, dtype=np.uint64) * _LEVELS) | np.uint64(1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some = batch.iloc[first : first + 1000]
                rows = []
                for text in some["text"]:
                    found = shingles(text)
                    if len(found):
                        key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                        rows.append((key, _sampled(found, multipliers), found.astype(np.uint32).tobytes()))
                    else:
                        rows.append((None, None, None))
                out = pd.DataFrame(rows, columns=["set_key", "sampled", "shingles"])
                yield out.assign(doc_id=some["doc_id"].array, text_key=some["text_key"].array)

    path = scratch_folder(docs.sparkSession, "shingles")
    (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
        .mapInPandas(run, f"doc_id {kind}, text_key LONG, set_key BINARY, sampled ARRAY<LONG>, shingles BINARY")
        .withColumn("row", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    return docs.sparkSession.read.parquet(path)


def _split(members: DataFrame, first_run: int, runs: int) -> tuple[DataFrame, DataFrame]:
    """(row, run, bucket, size) of the final buckets with two or more texts, and the
    (row, sampled) of ``members`` that were in a bucket too large for brute force."""
    run = F.explode(F.sequence(F.lit(first_run), F.lit(first_run + runs - 1))).alias("run")
    left = members.select("row", "sampled", run).select(
        "row", "run", F.slice("sampled", F.col("run") * MAX_DEPTH + 1, MAX_DEPTH).alias("tokens")
    )
    final, large = None, None
    for depth in range(MIN_DEPTH, MAX_DEPTH + 1):
        placed = left.withColumn("bucket", F.xxhash64("run", F.slice("tokens", 1, depth)))
        sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
        placed = placed.join(sizes, "bucket")
        done = placed.where((F.col("size") <= SMALL) | F.lit(depth == MAX_DEPTH)).select("row", "run", "bucket", "size")
        final = done if final is None else final.union(done)
        left = placed.where(F.col("size") > SMALL).select("row", "run", "tokens").checkpoint()
        large = left if large is None else large
        if left.isEmpty():
            break
    return final, members.join(large.select("row").distinct(), "row", "left_semi")


def _likely_rows(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``row`` is in ``wanted``, and a few others.

    Each wanted row sets a bit of a broadcast bitmap, so a join with ``wanted`` needn't
    shuffle the whole table.  ``wanted`` is read twice, so it should come from stored data.
    """
    n_bits = min(MOST_BITS, max(1, ROW_BITS * wanted.count()))
    bit = F.pmod(F.xxhash64("row"), F.lit(n_bits).cast("long"))
    part, place = F.bitmap_bucket_number(bit).alias("__part"), F.bitmap_bit_position(bit)
    bitmap = wanted.groupBy(part).agg(F.bitmap_construct_agg(place).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        table.withColumn("__part", part)
        .join(F.broadcast(bitmap), "__part")
        .where(F.getbit(byte, (place % 8).cast("int")) == 1)
        .select(*table.columns)
    )


def _linked(sets: list[np.ndarray], blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j of similar sets; between two blocks only, if there are two."""
    sizes = np.array([len(s) for s in sets])
    owner, tokens = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owner, tokens = owner[order], tokens[order]
    new = np.r_[True, tokens[1:] != tokens[:-1]]
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    owner, number = owner[shared], number[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    if len(number):
        number = np.cumsum(np.r_[True, number[1:] != number[:-1]]) - 1
        for low in range(0, int(number[-1]) + 1, 4096):
            first, last = np.searchsorted(number, (low, low + 4096))
            has = np.zeros((len(sets), 4096), dtype=np.float32)
            has[owner[first:last], number[first:last] - low] = 1
            common += has @ has.T
    similar = common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    if blocks.min() != blocks.max():
        similar &= blocks[:, None] != blocks[None, :]
    return np.nonzero(np.triu(similar, 1))


def _compare(group: pd.DataFrame) -> pd.DataFrame | None:
    """(row, root, links) for the texts of one group with a link.

    A pair that shares a bucket of an earlier run was counted there.
    """
    i, j = _linked([np.unique(np.frombuffer(s, "<u4")) for s in group["shingles"]], group["block"].to_numpy())
    if not len(i):
        return None
    rows = group["row"].to_numpy()
    earlier = np.full((len(rows), RUNS + MORE_RUNS), 0, dtype=np.int64)
    run = int(group["run"].iloc[0])
    for k, places in enumerate(group["places"]):
        for place in places:
            earlier[k, place["run"]] = place["bucket"]
    counted = ((earlier[i, :run] == earlier[j, :run]) & (earlier[i, :run] != 0)).any(axis=1)
    links = np.bincount(np.r_[i[~counted], j[~counted]], minlength=len(rows))
    root = rows.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        if (root == before).all():
            break
    out = pd.DataFrame({"row": rows, "root": root, "links": links})
    return out[(out["links"] > 0) | (out["row"] != out["root"])]


def _compare_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares the runs of equal ``group``; a batch's last run may go on in the next batch."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = batch["group"].to_numpy()
        edges = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        rest = batch.iloc[edges[-2] :]
        found = [_compare(batch.iloc[a:b]) for a, b in zip(edges[:-2], edges[1:-1])]
        if found := [f for f in found if f is not None]:
            yield pd.concat(found)
    if rest is not None and (found := _compare(rest)) is not None:
        yield found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, text_key, class_row) for each row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id of the texts that links connect; ``n_links``
    counts the other sets of shingles linked to this text's own, and copies of one
    set count once.  ``text_key`` hashes doc_id and text, and ``class_row`` numbers the
    classes, also where doc_ids repeat.
    """
    table = shingle_table(docs)
    members = (
        table.where(F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min("row").alias("row"), F.min_by("sampled", "row").alias("sampled"))
        .checkpoint()
    )
    places, large = _split(members, 0, RUNS)
    more, _ = _split(large, RUNS, MORE_RUNS)
    places = places.union(more).checkpoint()
    n_blocks = F.ceil(F.col("size") / SMALL).cast("int")
    own = F.pmod(F.xxhash64("row"), n_blocks).cast("int")
    groups = (
        places.groupBy("row")
        .agg(F.collect_list(F.struct("run", "bucket", "size")).alias("places"))
        .join(_likely_rows(table.select("row", "shingles"), places), "row")
        .select("row", "shingles", "places", F.inline("places"))
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumn("group", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
        .select("group", "row", "run", "block", "places", "shingles")
    )
    found = (
        groups.repartition("group")
        .sortWithinPartitions("group")
        .mapInPandas(_compare_groups, "row LONG, root LONG, links LONG")
        .groupBy("row", "root")
        .agg(F.sum("links").alias("links"))
        .checkpoint()
    )
    edges = adjacency(found, "row", "root")
    classes = connected_components(edges).withColumnsRenamed({"person": "first_row", "circle": "class_row"})
    links = found.groupBy(F.col("row").alias("first_row")).agg(F.sum("links").alias("n_links"))
    named = (
        table.select("row", "doc_id", "text_key", "set_key")
        .join(members.select("set_key", F.col("row").alias("first_row")), "set_key", "left")
        .join(classes.join(links, "first_row"), "first_row", "left")
        .withColumn("class_row", F.coalesce("class_row", "first_row", "row"))
    )
    ids = named.groupBy("class_row").agg(F.min("doc_id").alias("class_id"))
    return named.join(ids, "class_row").select(
        "doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_key", "class_row"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each class, with all columns of ``docs``."""
    first = F.min(F.struct("doc_id", "text_key"))["text_key"].alias("text_key")
    kept = near_duplicates(docs).groupBy("class_row").agg(first).select(F.col("text_key").alias("__text_key"))
    return (
        docs.withColumn("__text_key", F.xxhash64("doc_id", "text"))
        .join(kept, "__text_key", "left_semi")
        .dropDuplicates(["__text_key"])
        .select(*docs.columns)
    )
