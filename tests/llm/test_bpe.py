"""Encodings against the tokenizers library's own, whole texts at once."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from skein.llm import bpe
from skein.llm.queries import token_digests
from tests.llm.support import by_id, documents

PIECES = ["the", "don't", "it's", "!!'s", "straße", "😀😀", "é", "́", " ", "\n", " ", "ing", "'", "s", "中", "9"]
PIECES += ["<|endoftext|>", "ΑΣ", "...", "hello"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    with open(path, encoding="utf-8") as file:
        return bpe.load_tokenizer(file.read())


def sample(seed: int, size: int, white: bool = True) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice([p for p in PIECES if white or not p.isspace()]) for _ in range(size))


def test_joined_halves_equal_the_whole(tokenizer):
    for seed in range(300):
        text = sample(seed, 80, white=seed % 2 == 0)
        leaves = [bpe.encode_part(tokenizer, leaf) for leaf in bpe.halves(text, 40)]
        while len(leaves) > 1:
            leaves = [bpe.join_parts(tokenizer, a, b, window=20) for a, b in zip(leaves[::2], leaves[1::2])]
        assert leaves[0].ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert leaves[0].text == text


def test_short_and_long_texts(spark, path, tokenizer):
    texts = [None, "", " \n ", "Hello, World!", sample(1, 50), sample(2, 3000), sample(3, 3000, white=False), "ab" * 5000]
    rows = by_id(bpe.encode_texts(documents(spark, texts), path, piece=500))
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == " ".join(map(str, ids)) and rows[i].n_tokens == len(ids)
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(documents(spark, texts).limit(0), path).count() == 0


def test_letters_and_signs_one_by_one(tokenizer):
    encoder = bpe.TextEncoder(tokenizer)
    signs = [chr(i) for i in range(1, 0x250)]
    texts = [f"x{sign}stanbul {sign}{sign} 1{sign}2" for sign in signs] + ["İstanbul", "''s 's's it'll9've", "<|a b|>"]
    draw = random.Random(5)
    texts += ["".join(draw.choices([*signs, *"'streveld .,0"], k=9)) for _ in range(5000)]
    for text in texts:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_memory_is_bounded_where_words_are_sentences(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY", 20_000)
    encoder, draw = bpe.TextEncoder(tokenizer), random.Random(6)
    for _ in range(50):
        text = "。 ".join("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(40)) for _ in range(5))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.held < 30_000 and sum(map(len, encoder.known)) < 30_000


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            bpe.TextEncoder(bpe.load_tokenizer(file.read()))


def test_repeated_rows_stay(spark, path):
    docs = documents(spark, ["one", "x" * 100])
    assert bpe.encode_texts(docs.union(docs), path, piece=50).count() == 4


def test_tables(spark, data_root, tokenizer):
    folder = f"{data_root}/sf0.001"
    rows = by_id(token_digests(spark, folder))
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        got = rows[row.doc_id]
        assert (got.n_tokens, got.ids_sha256) == (len(ids), digest(" ".join(map(str, ids))))
        assert got.decoded_sha256 == digest(tokenizer.decode(ids, skip_special_tokens=False))
