"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Wherever a token of either tokenizer ends at the same byte, both token sequences are cut.
The tokens between two such places form a *group*, and each token of one side in a
group is *linked* to each of the other.  A pair of ids counts once for each document
that has it linked.

Texts that occur many times are worked on once: documents are shuffled by their full
text, each distinct text is encoded and aligned, and its pairs count as often as there are
documents with it.  Tasks work on blocks of some megabytes of text and only pass on
the distinct pairs of a block, so the shuffles by pair stay small, and a pair that
nearly all documents have comes once from each block.  The counts return to the blocks
in the same way, and each text's measures are joined to the ids of its documents.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators.skew import spread_join
from skein.storage import scratch_folder

#: Bytes of text that a block holds at least, if its partition has as many.
BLOCK = 4_000_000
#: Groups with more links are reduced to distinct ids first.
LARGE = 4096
#: How byte-level vocabularies cut texts before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Side(NamedTuple):
    """One tokenizer's ids of several texts in a row, where each token ends, and how many each text has."""

    ids: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray


class Tokenizers:
    """A byte-level tokenizer (A) and one of sentence pieces (B), both on a space and the text."""

    def __init__(self, ranks: bytes, pieces: bytes):
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.a_lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, rank in vocabulary.items():
            self.a_lengths[rank] = len(token)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.b.get_piece_size())
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)])
            if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ]
        self.b_lengths = np.array([*map(len, self.b_bytes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, Side, Side]:
        """Which texts both tokenizers give back byte for byte, and the tokens of those."""
        kept, a, b = [], [], []
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1)):
            same = b"".join([self.b_bytes[i] for i in ids]) == b" " + text.encode()
            kept.append(same)
            if same:
                a.append(self.a.encode_to_numpy(" " + text, disallowed_special=()))
                b.append(np.array(ids, dtype=np.int64))
        return np.array(kept, dtype=bool), _side(a, self.a_lengths), _side(b, self.b_lengths)


def _side(texts: list[np.ndarray], lengths: np.ndarray) -> Side:
    ids = np.concatenate([np.zeros(0, np.int64), *texts]).astype(np.int64)
    return Side(ids, np.cumsum(lengths[ids]), np.array([*map(len, texts)], dtype=np.int64))


@lru_cache(maxsize=2)
def _tokenizers(ranks: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(ranks, pieces)


class Alignment(NamedTuple):
    """The groups and links of several texts."""

    n_groups: np.ndarray
    n_links: np.ndarray
    #: For each text and distinct pair of linked ids: the text, the pair's code and how often it is linked.
    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray
    #: For each text ``a1,a2|b1;a3|b2,b3``: the ids of A and of B in each group.
    groups: list[bytes]


def align(a: Side, b: Side) -> Alignment:
    """Cuts both sides, which cover the same bytes, into groups and links the tokens in each."""
    texts = len(a.sizes)
    marks = np.zeros((a.ends[-1] if len(a.ends) else 0) + 1, dtype=np.uint8)
    marks[a.ends] |= 1
    marks[b.ends] |= 2
    a_last, b_last = marks[a.ends] == 3, marks[b.ends] == 3
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    groups = int(a_last.sum())
    in_a, in_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    a_first, b_first = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    text = np.repeat(np.arange(texts), a.sizes)
    group_text = text[a_first] if groups else np.zeros(0, np.int64)
    links = in_a * in_b

    partners = np.where(links > LARGE, 0, in_b)[a_group]
    left = np.repeat(np.arange(len(a.ids)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + b_first[a_group][left]
    codes = np.sort(text[left] << 32 | a.ids[left] << 16 | b.ids[right])
    begins = np.flatnonzero(np.diff(codes, prepend=-1))
    codes, times = codes[begins], np.diff(begins, append=len(codes))
    more_codes, more_times = [codes], [times]
    for group in np.flatnonzero(links > LARGE):
        ours, our_times = np.unique(a.ids[a_first[group] :][: in_a[group]], return_counts=True)
        theirs, their_times = np.unique(b.ids[b_first[group] :][: in_b[group]], return_counts=True)
        more_codes.append((group_text[group] << 32 | ours[:, None] << 16 | theirs).ravel())
        more_times.append((our_times[:, None] * their_times).ravel())
    if len(more_codes) > 1:
        codes, places = np.unique(np.concatenate(more_codes), return_inverse=True)
        times = _sums(places, np.concatenate(more_times), len(codes))
    return Alignment(
        np.bincount(group_text, minlength=texts),
        _sums(group_text, links, texts),
        codes >> 32,
        codes & 0xFFFFFFFF,
        times,
        _written(a, b, (a_group, b_group), (a_last, b_last), (a_first, b_first), in_a),
    )


def _sums(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The whole numbers ``values`` summed by place; exact, unlike weights of ``bincount``."""
    sums = np.zeros(size, dtype=np.int64)
    np.add.at(sums, places, values)
    return sums


@lru_cache(maxsize=1)
def _numbers() -> dict[str, np.ndarray]:
    """Each id as text, followed by a separator."""
    return {end: np.array([b"%d%s" % (i, end.encode()) for i in range(1 << 16)], dtype=object) for end in ",|;"}


def _written(a: Side, b: Side, group: tuple, last: tuple, first: tuple, in_a: np.ndarray) -> list[bytes]:
    words, numbers = np.empty(len(a.ids) + len(b.ids), dtype=object), _numbers()
    a_places = np.arange(len(a.ids)) + first[1][group[0]]
    b_places = np.arange(len(b.ids)) + (first[0] + in_a)[group[1]]
    for ids, places, ends, mark in ((a.ids, a_places, last[0], "|"), (b.ids, b_places, last[1], ";")):
        words[places] = numbers[","][ids]
        words[places[ends]] = numbers[mark][ids[ends]]
    edges = [0, *np.cumsum(a.sizes + b.sizes).tolist()]
    words = words.tolist()
    return [b"".join(words[low:high])[:-1] for low, high in zip(edges, edges[1:])]


_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_texts(docs: DataFrame, ranks_path: str, pieces_path: str, digest: bool = False) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for each row of ``docs`` (doc_id, text).

    ``ranks_path`` is a byte-level vocabulary (A), ``pieces_path`` a model of sentence pieces (B),
    each with at most 65,536 ids; the driver reads both.

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of A and of B, groups and links
    - ``n_best``: links whose pair no other pair with the same id of A exceeds in documents
    - ``count_sum``: the documents of each link's pair, summed over the links
    - ``groups``: the ids in each group, as ``a1,a2|b1;a3|b2,b3``; with ``digest`` the
      SHA-256 of that in hex, which is far shorter

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have
    no tokens: zeros and an empty ``groups``.  Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    path = scratch_folder(spark, "aligned-texts")
    _aligned_blocks(spark, texts, ranks_path, pieces_path, digest).write.parquet(path)
    blocks = spark.read.parquet(path)

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "of")).select(
        "block", "place", "of.pairs", "of.documents"
    )
    same_a = Window.partitionBy(F.shiftright("pairs", 16))  # at most as many as B has ids
    counts = (
        pairs.groupBy("pairs")
        .agg(F.sum("documents").alias("total"))
        .withColumn("best", F.col("total") == F.max("total").over(same_a))
    )
    returned = (
        pairs.select("block", "place", "pairs")
        .join(counts, "pairs")
        .groupBy("block")  # a block's own pairs
        .agg(F.collect_list(F.struct("place", "total", "best")).alias("of"))
        .select("block", "of.place", "of.total", "of.best")
    )
    measures = blocks.drop("pairs", "documents", "copies").join(returned, "block").mapInPandas(
        _measure, "key BINARY, groups STRING, " + ", ".join(f"{name} LONG" for name in _MEASURES)
    )
    keyed = docs.select("doc_id", _key("text"))
    copies = blocks.select(F.inline(F.arrays_zip("keys", "copies"))).toDF("key", "copies")
    found = spread_join(keyed, measures, "key", copies, "copies", "left")
    return found.select(
        "doc_id",
        *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in _MEASURES),
        F.coalesce("groups", F.lit("")).alias("groups"),
    )


def _key(text: str):
    return F.unhex(F.sha2(text, 256)).alias("key")


def _aligned_blocks(
    spark: SparkSession, texts: DataFrame, ranks_path: str, pieces_path: str, digest: bool
) -> DataFrame:
    """A row for each block: measures of its texts, its distinct pairs with their documents, and each text's links."""
    files = []
    for path in (ranks_path, pieces_path):
        with open(path, "rb") as file:
            files.append(file.read())
    contents = spark.sparkContext.broadcast(files)

    def one_block(rows: pd.DataFrame) -> pd.DataFrame:
        kept, a, b = _tokenizers(*contents.value).encode(rows["text"].tolist())
        rows, found = rows[kept], align(a, b)
        pairs, places = np.unique(found.pair, return_inverse=True)
        written = [hashlib.sha256(text).hexdigest() if digest else text.decode() for text in found.groups]
        row = {
            "block": rows["key"].iloc[0] if len(rows) else b"",
            "pairs": pairs,
            "documents": _sums(places, rows["copies"].to_numpy()[found.text], len(pairs)),
            "keys": rows["key"].tolist(),
            "copies": rows["copies"].to_numpy(),
            "groups": written,
            "n_a": a.sizes,
            "n_b": b.sizes,
            "n_groups": found.n_groups,
            "n_links": found.n_links,
            "links": np.bincount(found.text, minlength=len(rows)),
            "link_places": places.astype("<u4").tobytes(),
            "link_times": found.times.astype("<u4").tobytes(),
        }
        return pd.DataFrame({name: [value] for name, value in row.items()}).head(len(rows))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            lengths = batch["text"].str.len().tolist()
            first = 0
            for i, length in enumerate(lengths, 1):
                size += length
                if size >= BLOCK:
                    yield one_block(pd.concat([*held, batch.iloc[first:i]]))
                    held, size, first = [], 0, i
            held.append(batch.iloc[first:])
        if size:
            yield one_block(pd.concat(held))

    return texts.select(_key("text"), "text", "copies").mapInPandas(
        run,
        "block BINARY, pairs ARRAY<LONG>, documents ARRAY<LONG>, keys ARRAY<BINARY>, copies ARRAY<LONG>, groups ARRAY<STRING>, "
        "n_a ARRAY<LONG>, n_b ARRAY<LONG>, n_groups ARRAY<LONG>, n_links ARRAY<LONG>, links ARRAY<LONG>, "
        "link_places BINARY, link_times BINARY",
    )


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The measures of each text, from its block's links and the counts of the block's pairs."""
    for batch in batches:
        for row in batch.itertuples():
            count, best = np.zeros((2, len(row.place)), dtype=np.int64)
            count[row.place], best[row.place] = row.total, row.best
            places = np.frombuffer(row.link_places, "<u4")
            times = np.frombuffer(row.link_times, "<u4").astype(np.int64)
            text = np.repeat(np.arange(len(row.keys)), row.links)
            yield pd.DataFrame(
                {
                    "key": row.keys,
                    "groups": row.groups,
                    "n_a": row.n_a,
                    "n_b": row.n_b,
                    "n_groups": row.n_groups,
                    "n_links": row.n_links,
                    "n_best": _sums(text, times * best[places], len(row.keys)),
                    "count_sum": _sums(text, times * count[places], len(row.keys)),
                }
            )
