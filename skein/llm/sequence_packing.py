"""Packing whole documents into as few training sequences as possible.

Only a document longer than a sequence is cut; all others stay in one piece.  How
many pieces there are of each length is all that the packing depends on, and those
counts fit into one small array, however many documents there are.

The counts state a linear program: a *configuration* is a list of lengths that fills
a sequence, and its variable is the number of sequences filled that way.
``solve`` raises the variables step by step.  Each length has a price.  A knapsack over
the sequence's length finds what the best configuration is worth at these prices,
and for each length a configuration that holds it and is worth nearly as much.  Each
is used as often as its scarcest length allows, in whole numbers.  Then prices are
multiplied: those of lengths that ran short fall, the others rise.  The last few
pieces, at most ``REST`` of them, are packed by best fit decreasing.  The result is
within some hundredths of a percent of the total length.

The pieces themselves never leave the executors.  A piece finds its sequence by its
number among all pieces of its length, which follows from the counts in each
partition of the stored pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.bpe import broadcast_tokenizer, text_encoder
from skein.llm.packing import pack
from skein.storage import scratch_folder

#: Pieces left to best fit decreasing: one in ``REST_SHARE``, but never more than ``REST``.
REST, REST_SHARE = 50_000, 16
#: How strongly prices follow the pieces left of each length.
STEP = 0.03
#: How much less than the best a configuration may be worth.
NEARLY = 0.002


def best_values(prices: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to the sequence's length: the most that fits in is worth, and one length to begin with.

    ``prices`` has the price of every length, ``lengths`` those that may be used.
    """
    size = len(prices) - 1
    best, first = np.zeros(size + 1), np.zeros(size + 1, dtype=np.int64)
    worth, usable = prices[lengths], np.searchsorted(lengths, np.arange(size + 1), "right")
    for room in range(1, size + 1):
        if usable[room]:
            values = best[room - lengths[: usable[room]]] + worth[: usable[room]]
            choice = values.argmax()
            best[room], first[room] = values[choice], lengths[choice]
        if best[room - 1] > best[room]:
            best[room], first[room] = best[room - 1], 0
    return best, first


def configurations(
    counts: np.ndarray, prices: np.ndarray, draw: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length with pieces left, a nearly best configuration that holds it: its lengths, and copies of each.

    Lengths are drawn by the tokens left in them, long ones more often, so that all
    lengths are used in proportion and short pieces remain for the gaps.
    """
    size = len(counts) - 1
    lengths = np.flatnonzero(counts)
    best, first = best_values(prices, lengths)
    shares = np.cumsum(counts * np.arange(size + 1.0) ** 2)
    rows, room, members = np.arange(len(lengths)), size - lengths, [(np.arange(len(lengths)), lengths)]
    while len(rows):
        drawn = np.minimum(np.searchsorted(shares, draw.random(len(room)) * shares[room], "right"), size)
        fits = (drawn <= room) & (shares[room] > 0)
        after = np.where(fits, room - drawn, 0)
        fits &= prices[drawn] + best[after] >= best[room] - NEARLY
        chosen = np.where(fits, drawn, first[room])
        going = chosen > 0
        rows, room = rows[going], room[going] - chosen[going]
        members.append((rows, chosen[going]))
    codes = np.concatenate([row * (size + 1) + length for row, length in members])
    codes, copies = np.unique(codes, return_counts=True)
    cuts = np.flatnonzero(np.diff(codes // (size + 1))) + 1
    return [*zip(np.split(codes % (size + 1), cuts), np.split(copies, cuts))]


class Slots(NamedTuple):
    """Where the pieces of each length go; one entry for each length of each configuration.

    Pieces of a length are numbered from 0.  An entry takes those from ``begin`` on,
    ``copies`` for each sequence, the first of which is ``sequence``; ``offset`` is
    where they begin there.  Entries are sorted by ``length`` and ``begin``.
    """

    length: np.ndarray
    begin: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset there of pieces with these lengths and numbers."""
        order = np.lexsort((number, length))
        places = np.empty(len(order), dtype=np.int64)
        for size, at in zip(*_runs(length[order])):
            low, high = np.searchsorted(self.length, (size, size + 1))
            places[order[at]] = low - 1 + np.searchsorted(self.begin[low:high], number[order[at]], "right")
        among = number - self.begin[places]
        copies = self.copies[places]
        return self.sequence[places] + among // copies, self.offset[places] + among % copies * length


def _runs(values: np.ndarray) -> tuple[list[int], list[slice]]:
    starts = np.flatnonzero(np.diff(values, prepend=values[:1] - 1))
    return values[starts].tolist(), [slice(a, b) for a, b in zip(starts, [*starts[1:], len(values)])]


def solve(counts: np.ndarray) -> Slots:
    """Packs ``counts[n]`` pieces of each length n into sequences of length ``len(counts) - 1``."""
    size = len(counts) - 1
    left, taken = counts.astype(np.int64), np.zeros(size + 1, dtype=np.int64)
    weights, draw = np.ones(size + 1), np.random.default_rng(0)
    rest, gap, sequences = min(REST, int(left.sum()) // REST_SHARE), 0, 0
    entries = []

    def use(lengths: np.ndarray, copies: np.ndarray, times: int) -> None:
        nonlocal sequences
        offsets = np.cumsum(lengths * copies) - lengths * copies
        entries.append((lengths, taken[lengths], copies, np.full(len(lengths), sequences), offsets))
        taken[lengths] += copies * times
        left[lengths] -= copies * times
        sequences += times

    while (before := int(left.sum())) > rest:
        was = left.copy()
        found = configurations(left, weights * np.arange(size + 1) / size, draw)
        for i in draw.permutation(len(found)):
            lengths, copies = found[i]
            copies = np.minimum(copies, left[lengths])
            lengths, copies = lengths[copies > 0], copies[copies > 0]
            if len(lengths) and lengths @ copies >= size - gap:
                use(lengths, copies, int((left[lengths] // copies).min()))
        if before - left.sum() < before / 20:
            gap = 2 * gap + 1  # full sequences run out
        change = np.log((left + 1) / (was + 1))
        weights *= np.exp(STEP * np.clip(change - change[was > 0].mean(), -1, 1))
    remaining = np.repeat(np.arange(size + 1), left)
    for members in pack(remaining.tolist(), size):
        use(*np.unique(remaining[members], return_counts=True), 1)
    columns = [np.concatenate(column) for column in zip(*entries)] if entries else [np.zeros(0, np.int64)] * 5
    order = np.lexsort((columns[1], columns[0]))
    return Slots(*(column[order] for column in columns))


def cut_texts(docs: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids, part, place)``: each text's ids and ``end_id``, cut at ``length``.

    ``place`` numbers the pieces of equal length in partition ``part``.  Both hold only
    once the rows are stored.
    """
    content = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = text_encoder(content.value), TaskContext.get().partitionId()
        places = [0] * (length + 1)
        for batch in batches:
            for first in range(0, len(batch), 500):
                some, rows, sources = batch.iloc[first : first + 500], [], []
                for source, text in enumerate(some["text"]):
                    ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), length)):
                        held = ids[start : start + length]
                        rows.append((piece, start, len(held), held.tobytes(), part, places[len(held)]))
                        places[len(held)] += 1
                        sources.append(source)
                out = pd.DataFrame(rows, columns=["piece", "start", "length", "ids", "part", "place"])
                out.insert(0, "doc_id", some["doc_id"].array.take(sources))
                yield out

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, f"doc_id {kind}, piece INT, start LONG, length LONG, ids BINARY, part INT, place LONG"
    )


def pack_sequences(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)`` for each piece of the texts of ``docs``.

    ``ids`` are the piece's token ids, unsigned and little-endian, of 32 bits; a text's
    last piece ends with ``end_id``.  The pieces of a sequence follow each other from
    offset 0 on without gaps.  Null and empty texts are just an ``end_id``.  Rows with
    the same ``doc_id`` are packed as texts of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_folder(spark, "pieces")
    cut_texts(docs, tokenizer_path, length, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces"))
    counts = np.zeros(length + 1, dtype=np.int64)
    for row in by_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # a row a length at most
        counts[row.length] = row.pieces
    slots = spark.sparkContext.broadcast(solve(counts))

    @F.pandas_udf("sequence_id LONG, offset LONG")
    def slot(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = slots.value.find(size.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part")
    starts = by_part.select("part", "length", (F.sum("pieces").over(earlier) - F.col("pieces")).alias("earlier"))
    return (
        pieces.join(starts, ["part", "length"])
        .withColumn("slot", slot("length", F.col("earlier") + F.col("place")))
        .select("doc_id", "piece", "start", "length", "ids", "slot.sequence_id", "slot.offset")
    )
