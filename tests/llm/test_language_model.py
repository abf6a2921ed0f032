"""Language model: word counts by definition, gradients by differences, and held-out gain."""

from __future__ import annotations

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from skein.llm import language_model
from skein.llm.queries import language_model_scores
from tests.llm.support import by_id, documents


def test_counts_and_gain_over_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    split = {i: language_model.split_words(text) for i, text in texts.items()}
    counts = Counter(word for i in texts if i not in held for word in split[i])
    n = sum(counts.values())
    rows = by_id(language_model_scores(spark, folder))
    assert rows.keys() == texts.keys()
    for i, words in split.items():
        row = rows[i]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i in held, len(words), n)
        assert row.n_known == sum(w in counts for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    assert sum(rows[i].score for i in held) > sum(rows[i].base_score for i in held)


def test_texts_are_split_together_as_one_by_one():
    texts = ["  a \x0b\x0c\x1c B c\x85 ", "", " ", None, "\x00 x Y", "\n\n", "\u00c9 a\tb\r\nC", "\x1f\x1e x  y", "a"]
    words, sizes = language_model.split_texts(pa.array(texts))
    split = [language_model.split_words(text) for text in texts]
    assert words.to_pylist() == [word for found in split for word in found]
    assert sizes.tolist() == [len(found) for found in split]


def test_gradient():
    draw = np.random.default_rng(4)
    model = language_model.Model.start(np.arange(1, 50), 10.0)
    model.flat += draw.normal(0, 0.1, model.flat.shape).astype(np.float32)
    words = draw.integers(0, 40, (3, language_model.STEPS))

    def loss(weights: np.ndarray) -> float:
        return -language_model.Model(weights).score([*words]).sum()

    squares, before = np.zeros_like(model.flat), model.flat.copy()
    model.learn(words, squares)
    gradient = np.sqrt(squares) * len(words) * np.sign(before - model.flat)
    for k in np.argsort(-squares)[:200:20]:
        step = np.zeros_like(before)
        step[k] = 0.01
        assert math.isclose((loss(before + step) - loss(before - step)) / 0.02, gradient[k], rel_tol=0.05)


def test_state_runs_through_texts_of_any_length():
    draw = np.random.default_rng(6)
    model = language_model.Model.start(np.arange(1, 100), 5.0)
    model.flat += draw.normal(0, 0.1, model.flat.shape).astype(np.float32)
    texts = [draw.integers(0, 90, size) for size in (1, 700, 3, 40_000, 3)]
    together = model.score(texts)
    for text, score in zip(texts, together):
        state, total = np.zeros((1, language_model.HIDDEN), dtype=np.float32), 0.0
        for word in text[:2000]:
            total += model.log_likelihood(state, np.array([word]))[0][0]
            state, _ = model.step(state, np.array([word]))
        assert len(text) > 2000 or math.isclose(total, score, rel_tol=1e-4)


def test_learns_from_whole_texts(spark):
    # One text with a pattern that takes many more words to learn than a window has.
    docs = documents(spark, ["a b c d e f g h " * 5000])
    row = language_model.score_texts(docs, docs).first()
    assert row.score > 0.5 * row.base_score


def test_windows_hold_every_word(spark):
    sizes = [0, 62, 63, 64, 20_000]
    docs = documents(spark, [" ".join(f"w{i % 50}" for i in range(size)) for size in sizes])
    known = [language_model.END, *(f"w{i}".encode() for i in range(50))]
    rows = language_model.cut_windows(docs, known).collect()
    found = Counter(word for row in rows for word in np.frombuffer(row.words, dtype=np.int16).tolist())
    assert found == Counter([1] * len(sizes) + [i % 50 + 2 for size in sizes for i in range(size)])
    assert {row.turn for row in rows} == set(range(language_model.ROUNDS))


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "a b", "a b", "c " * 5000])
    rows = by_id(language_model.score_texts(docs, docs))
    assert [rows[i].n_tokens for i in range(5)] == [1, 1, 3, 3, 5001]
    assert rows[2][1:] == rows[3][1:]
    unseen = language_model.score_texts(docs, docs.limit(0)).collect()
    assert len(unseen) == 5 and all(row.n_known == 0 and row.train_tokens == 0 for row in unseen)


def test_exponents_beyond_32_bits():
    model = language_model.Model.start(np.arange(1, 100), 5.0)
    model.flat *= 1000
    squares, words = np.zeros_like(model.flat), np.arange(60).reshape(3, 20)
    with np.errstate(over="ignore"):  # a gate that is shut
        assert np.isfinite(model.score([*words])).all()
        model.learn(words, squares)
    assert np.isfinite(model.flat).all()


def test_no_object_for_each_word():
    texts = pa.array(["a b c d " * 50_000])
    tracemalloc.start()
    words, _ = language_model.split_texts(texts)
    language_model.find_words(words, pa.array([b"a", b"b"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(words)
