"""Aligned tokenizers against a brute-force version that works on one text at a time."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skein.llm import alignment
from skein.llm.queries import tokenizer_alignment
from tests.llm.support import by_id, documents


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokens():
    """The (id, bytes) of a text's tokens on both sides."""
    ours = Tokenizer.from_file(file("byte_bpe_50k.json"))
    ours.encode_special_tokens = True
    theirs = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))

    def both(text: str) -> tuple[list, list]:
        encoding, data, ends, places = ours.encode(" " + text, add_special_tokens=False), (" " + text).encode(), [], 0
        for token in encoding.tokens:  # a sign for each byte
            ends.append((places, places + len(token)))
            places += len(token)
        assert places == len(data)
        b = []
        for i in theirs.encode(text):
            piece = theirs.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if theirs.is_byte(i) else piece.replace("▁", " ").encode()))
        return [(i, data[low:high]) for i, (low, high) in zip(encoding.ids, ends)], b

    return both


def groups_of(text: str | None, tokens) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a, b = tokens(text)
    if b"".join(part for _, part in b) != (" " + text).encode():
        return []
    groups, ours, theirs, done, reached = [], [], [], 0, 0
    queue = iter(b)
    for i, part in a:
        ours.append(i)
        done += len(part)
        while reached < done:
            j, other = next(queue)
            theirs.append(j)
            reached += len(other)
        if reached == done:
            groups.append((ours, theirs))
            ours, theirs = [], []
    return groups


def brute_force(texts: dict[int, str | None], tokens) -> dict[int, tuple]:
    groups = {i: groups_of(text, tokens) for i, text in texts.items()}
    links = {i: [(a, b) for ours, theirs in found for a in ours for b in theirs] for i, found in groups.items()}
    counts = Counter(pair for pairs in links.values() for pair in set(pairs))
    best = defaultdict(int)
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    return {
        i: (
            sum(len(ours) for ours, _ in found),
            sum(len(theirs) for _, theirs in found),
            len(found),
            len(links[i]),
            sum(counts[pair] == best[pair[0]] for pair in links[i]),
            sum(counts[pair] for pair in links[i]),
            ";".join(",".join(map(str, ours)) + "|" + ",".join(map(str, theirs)) for ours, theirs in found),
        )
        for i, found in groups.items()
    }


def test_odd_texts(spark, tokens, monkeypatch):
    monkeypatch.setattr(alignment, "LARGE", 6)
    monkeypatch.setattr(alignment, "BLOCK", 60)
    texts = [None, "", " ", "\n\n  x", "Hello, world!", "▁ mark", "<|endoftext|> <s> </s>", "日本語のテキスト", "naïve café", "a\x00b"]
    texts += ["\t" * 40 + "    " * 30 + "!", "😀😀 ok", "ab" * 300, "The same text.", "don't  stop   now"] + ["The same text."] * 40
    docs = documents(spark, texts).withColumn("key", F.lit("x")).withColumn("block", F.lit(1)).repartition(3)
    rows = by_id(alignment.align_texts(docs, file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model")))
    want = brute_force(dict(enumerate(texts)), tokens)
    assert {i: tuple(row)[1:] for i, row in rows.items()} == want
    assert alignment.align_texts(docs.limit(0), file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model")).count() == 0


def test_repeated_rows_count_each(spark, tokens):
    docs = documents(spark, ["one two", "two"])
    rows = alignment.align_texts(docs.union(docs), file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model")).collect()
    want = brute_force({0: "one two", 1: "two", 2: "one two", 3: "two"}, tokens)
    assert sorted(tuple(row)[1:] for row in rows) == sorted(want.values())


def test_table(spark, data_root, tokens):
    folder = f"{data_root}/sf0.001"
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = brute_force(texts, tokens)
    for i, row in by_id(tokenizer_alignment(spark, folder)).items():
        *measures, groups = want.pop(i)
        assert tuple(row)[1:] == (*measures, groups and hashlib.sha256(groups.encode()).hexdigest())
    assert not want
