"""Sequences: every token once and in place, none too long, and hardly more than the tokens need."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import sequence_packing as packing
from skein.llm.bpe import load_tokenizer
from tests.llm.support import documents


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_knapsack_against_all_combinations():
    draw = np.random.default_rng(1)
    for _ in range(30):
        prices, lengths = draw.random(21), np.unique(draw.integers(1, 21, 4))
        best, _ = packing.best_values(prices, lengths)
        worth = [0.0]
        for room in range(1, 21):
            worth.append(max([worth[-1], *(worth[room - n] + prices[n] for n in lengths if n <= room)]))
        assert np.allclose(best, worth)


def fewest(pieces: tuple[int, ...], size: int, seen: dict) -> int:
    """The least number of sequences, by trying all partners of the first piece."""
    if not pieces:
        return 0
    if pieces not in seen:
        def filled(rest: tuple[int, ...], room: int):
            yield rest
            for i, piece in enumerate(rest):
                if piece <= room and (i == 0 or rest[i - 1] != piece):
                    yield from filled(rest[:i] + rest[i + 1 :], room - piece)

        seen[pieces] = 1 + min(fewest(rest, size, seen) for rest in set(filled(pieces[1:], size - pieces[0])))
    return seen[pieces]


def sequences(counts: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """The (offset, length) of the pieces in each sequence."""
    lengths = np.repeat(np.arange(len(counts)), counts)
    numbers = np.concatenate([np.arange(n) for n in counts])
    found = defaultdict(list)
    for length, sequence, offset in zip(lengths.tolist(), *packing.solve(counts).find(lengths, numbers)):
        found[int(sequence)].append((int(offset), length))
    return found


def check(counts: np.ndarray) -> int:
    found = sequences(counts)
    assert sum(map(len, found.values())) == counts.sum()
    for members in found.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= len(counts) - 1
    return len(found)


def test_small_sets_against_the_optimum():
    draw = np.random.default_rng(2)
    for _ in range(40):
        counts = np.bincount(draw.integers(1, 13, draw.integers(0, 11)), minlength=13)
        pieces = tuple(sorted(np.repeat(np.arange(13), counts).tolist(), reverse=True))
        assert check(counts) <= fewest(pieces, 12, {}) + 1


@pytest.mark.parametrize("factor", [1, 40])
def test_large_sets_are_nearly_full(factor):
    draw = np.random.default_rng(3)
    lengths = np.clip(draw.lognormal(4, 1, 6000).astype(int), 1, 512)
    counts = np.bincount(lengths, minlength=513) * factor
    assert check(counts) <= 1.005 * -(-(counts @ np.arange(513)) // 512) + 1


def test_one_length_and_awkward_lengths():
    assert check(np.bincount([7] * 5000, minlength=17)) == 2500
    assert check(np.bincount([9] * 1000 + [8] * 999, minlength=17)) == 1500
    assert check(np.bincount([16] * 300 + [1], minlength=17)) == 301
    assert check(np.zeros(17, dtype=int)) == 0


def test_texts_come_back_whole(spark, path):
    with open(path, encoding="utf-8") as file:
        tokenizer = load_tokenizer(file.read())
    texts = [None, "", "one two three", "word " * 1000, "x" * 3000, "İstanbul", *("a b c d e" for _ in range(200))]
    docs = documents(spark, texts).withColumn("length", F.lit("a clashing name"))
    rows = packing.pack_sequences(docs.repartition(5), path, length=64).collect()
    found, filled = defaultdict(dict), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length and row.start == 64 * row.piece
        found[row.doc_id][row.piece] = ids
        filled[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        whole = [token for piece in range(len(found[i])) for token in found[i][piece]]
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for members in filled.values():
        ends = [0, *np.cumsum([length for _, length in sorted(members)])]
        assert [offset for offset, _ in sorted(members)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_sequences(docs.limit(0), path, length=64).count() == 0


def test_repeated_rows_are_texts_of_their_own(spark, path):
    docs = documents(spark, ["one two", None])
    rows = packing.pack_sequences(docs.union(docs), path, length=8).collect()
    assert sorted(row.doc_id for row in rows) == [0, 0, 1, 1]
    assert len({(row.sequence_id, row.offset) for row in rows}) == 4
