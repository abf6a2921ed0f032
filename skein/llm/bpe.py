"""Encoding texts with a byte-pair tokenizer, exactly as its library does.

``TextEncoder`` encodes ordinary texts.  No token of the tokenizer reaches over
white space, so a text's ids are those of its words in order.

A text longer than ``PIECE`` characters becomes a tree.  It is halved until the
leaves are at most that long, the leaves are encoded as rows of their own on
whatever executors are free, and neighbours are then joined pairwise up to the
root.  A cut may fall inside a word, so each join encodes a window around it
again.  If the window has a token in common with the left part and later one
with the right part, at the same characters, then the left part up to the first,
the window between them and the right part from the second are the encoding of
the whole: two successive tokens that some encoding holds side by side never
merge, whatever surrounds them.  Otherwise the window doubles; at worst it
covers both parts.  So memory and time of a task follow ``PIECE`` until the final
joins, and a text without any white space is exact as well.

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of a leaf at most; a token's place in its leaf fits 16 bits.
PIECE = 32_768
#: Characters on either side of a join that are encoded again at first.
WINDOW = 64
#: When the words held take about so many bytes, they are forgotten.
MEMORY = 160_000_000
_SHORTENED = re.compile(b"'(?:s|t|re|ve|m|ll|d)")
_NONE = np.array([], dtype=np.uint32)


@lru_cache(maxsize=4)
def load_tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def broadcast_tokenizer(spark: SparkSession, path: str):
    """The content of a tokenizer's file, which the driver reads, for all tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class PlainText:
    """Encodes texts that hold only printable ASCII, its white space and ordinary Latin letters.

    Where such a text is cut into pieces follows from neighbouring characters alone,
    and merges follow the order of the ids.  So a merge table in which a space stands
    for the end of a piece gives the tokenizer's ids, once a space follows each piece.
    Letters whose lower case is more than one letter, such as the dotted capital I,
    aren't ordinary.
    """

    SPACE, LETTER, DIGIT, SIGN = range(4)

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        suffix = model.get("end_of_word_suffix")
        if not suffix or tokenizer.normalizer is None or tokenizer.normalizer.normalize_str("A\nB") != "a b":
            raise ValueError("the tokenizer must lower case, drop white space and mark the ends of words")
        codes = {sign: bytes([byte]) for byte, sign in _byte_signs().items()}
        ranks = {}
        for name, number in model["vocab"].items():
            stem = name.removesuffix(suffix)
            if all(sign in codes for sign in stem):  # not the names of special tokens
                ranks[b"".join(map(codes.get, stem)) + b" " * (stem != name)] = number
        self.merges = tiktoken.Encoding("pieces", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        letters = filter(str.isalpha, map(chr, range(128, 0x250)))
        lowered = [x for x in letters if len(x.lower()) == 1 and tokenizer.normalizer.normalize_str(x) == x.lower()]
        self.plain = re.compile(rf"[\t-\r -~{''.join(lowered)}]*")
        self.kinds = np.full(256, self.SIGN, dtype=np.uint8)
        self.kinds[[ord(letter) for letter in string.ascii_lowercase] + [*range(128, 256)]] = self.LETTER
        self.kinds[[ord(digit) for digit in string.digits]] = self.DIGIT
        self.kinds[ord(" ")] = self.SPACE

    def fits(self, text: str) -> bool:
        return self.plain.fullmatch(text) is not None and "<|" not in text

    def encode(self, text: str) -> np.ndarray:
        data = b" ".join(text.lower().encode().split()) + b" "
        kinds = self.kinds[np.frombuffer(data, dtype=np.uint8)]
        before, after = kinds[:-1], kinds[1:]
        # A piece ends where the kind changes; each digit is a piece of its own.
        ends = ((before != after) | (after == self.DIGIT)) & (before != self.SPACE) & (after != self.SPACE)
        if b"'" in data:
            for found in _SHORTENED.finditer(data):
                if found.start() == 0 or before[found.start() - 1] != self.SIGN:
                    ends[found.start()] = False
                    ends[found.end() - 1] = after[found.end() - 1] != self.SPACE
        places = np.flatnonzero(ends) + 1
        if len(places):
            data = np.insert(np.frombuffer(data, dtype=np.uint8), places, ord(" ")).tobytes()
        return self.merges.encode_to_numpy(data.decode(), disallowed_special=()) if len(data) > 1 else _NONE


def _byte_signs() -> dict[int, str]:
    """The sign by which byte-level vocabularies name each byte: itself, or one from U+0100 on if it isn't visible."""
    seen = [byte for byte in range(256) if chr(byte).isprintable() and byte not in (0x20, 0xA0)]
    hidden = [byte for byte in range(256) if byte not in seen]
    return {byte: chr(byte) for byte in seen} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class TextEncoder:
    """Encodes whole texts, for a tokenizer that lowers case and drops white space.

    A text with other letters or signs than ``PlainText`` takes is encoded word by
    word; words are remembered until they take about ``MEMORY`` bytes.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.plain = tokenizer, PlainText(tokenizer)
        self.known: dict[bytes, np.ndarray] = {}
        self.held = 0

    def encode(self, text: str) -> np.ndarray:
        """The text's ids, as unsigned numbers of four bytes."""
        if self.plain.fits(text):
            return self.plain.encode(text)
        words = text.encode().split()
        if self.held > MEMORY:
            self.known, self.held = {}, 0
        new = [word for word in set(words) if word not in self.known]
        if new:
            # One call for all; a token belongs to the word in which it begins.
            texts = [word.decode() for word in new]
            encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            ends = np.cumsum([len(text) + 1 for text in texts])
            edges = np.searchsorted([start for start, _ in encoding.offsets], ends)
            self.known.update(zip(new, np.split(np.array(encoding.ids, dtype=np.uint32), edges[:-1])))
            self.held += sum([2 * len(word) for word in new]) + 4 * len(encoding.ids) + 300 * len(new)
        return np.concatenate([_NONE, *map(self.known.__getitem__, words)])


@lru_cache(maxsize=4)
def text_encoder(content: str) -> TextEncoder:
    """The encoder of this process, which remembers words from one task to the next."""
    return TextEncoder(load_tokenizer(content))


def id_width(tokenizer: Tokenizer) -> int:
    """Bytes that hold any id of the vocabulary."""
    return 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


class Part(NamedTuple):
    """A stretch of text with its tokens and the character at which each begins."""

    text: str
    ids: np.ndarray
    starts: np.ndarray


def encode_part(tokenizer: Tokenizer, text: str) -> Part:
    encoding = tokenizer.encode_batch([text], add_special_tokens=False)[0]
    starts = np.array([start for start, _ in encoding.offsets], dtype=np.int64)
    return Part(text, np.array(encoding.ids, dtype=np.int64), starts)


def _places(part: Part, low: int, high: int, shift: int) -> dict[tuple[int, int], int]:
    """Index of each token that begins from ``low`` to ``high``, by (start + shift, id).

    Tokens that begin at the same character, such as the bytes of one, are left out.
    """
    first, last = np.searchsorted(part.starts, (low, high))
    starts = part.starts[max(first - 1, 0) : last + 1]
    alone = np.ones(len(starts), dtype=bool)
    alone[1:] &= starts[1:] != starts[:-1]
    alone[:-1] &= starts[1:] != starts[:-1]
    offset = max(first - 1, 0)
    return {
        (int(part.starts[i]) + shift, int(part.ids[i])): i for i in range(first, last) if alone[i - offset]
    }


def join_parts(tokenizer: Tokenizer, left: Part, right: Part, window: int = WINDOW) -> Part:
    """The encoding of both texts in a row, given the encoding of each."""
    cut, size = len(left.text), len(left.text) + len(right.text)
    while True:
        low, high = max(cut - window, 0), min(cut + window, size)
        middle = encode_part(tokenizer, left.text[low:] + right.text[: high - cut])
        before, after = _places(left, low, cut, 0), _places(right, 0, high - cut, cut)
        own = sorted(_places(middle, 0, high - low, low).items(), key=lambda item: item[1])
        # Up to and with which token the left part holds, and from which the right part does.
        begin = (0, 0) if low == 0 else next(((before[k] + 1, i + 1) for k, i in own if k in before), None)
        end = (
            (len(right.ids), len(middle.ids))
            if high == size
            else next(((after[k], i) for k, i in reversed(own) if k in after), None)
        )
        if begin and end and begin[1] <= end[1]:
            return Part(
                left.text + right.text,
                np.concatenate([left.ids[: begin[0]], middle.ids[begin[1] : end[1]], right.ids[end[0] :]]),
                np.concatenate(
                    [left.starts[: begin[0]], middle.starts[begin[1] : end[1]] + low, right.starts[end[0] :] + cut]
                ),
            )
        window *= 2


def join_tree(tokenizer: Tokenizer, parts: list[Part]) -> Part:
    while len(parts) > 1:
        pairs = [join_parts(tokenizer, *parts[i : i + 2]) for i in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0]


def halves(text: str, piece: int = PIECE) -> list[str]:
    """The leaves that repeated halving leaves, of at most ``piece`` characters."""
    n = 1
    while n * piece < len(text):
        n *= 2
    return [text[len(text) * i // n : len(text) * (i + 1) // n] for i in range(n)]


_OUT = "n_tokens LONG, ids STRING, decoded STRING"


def encode_texts(docs: DataFrame, tokenizer_path: str, piece: int = PIECE) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for each row of ``docs`` (doc_id, text).

    ``ids`` are decimal numbers with a space between them; ``decoded`` is what the
    tokenizer decodes them to.  The tokenizer must be one without a decoder
    component, which puts a space between any two tokens.
    """
    content = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encode_short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(content.value)
        numbers = [str(i) for i in range(encoder.tokenizer.get_vocab_size())]
        names = [encoder.tokenizer.id_to_token(i) for i in range(len(numbers))]
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.iloc[first : first + 500]
                rows = []
                for text in some["text"]:
                    ids = encoder.encode(text).tolist()
                    rows.append((len(ids), " ".join([numbers[i] for i in ids]), " ".join([names[i] for i in ids])))
                out = pd.DataFrame(rows, columns=["n_tokens", "ids", "decoded"])
                out.insert(0, "doc_id", some["doc_id"].array)
                yield out

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                leaves = halves(text, piece)
                out = pd.DataFrame({"row": row, "leaf": range(len(leaves)), "text": leaves})
                yield out.assign(doc_id=pd.Series([doc_id] * len(out), dtype=batch["doc_id"].dtype))

    def encode_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(content.value)
        for batch in batches:
            parts = [encode_part(tokenizer, text) for text in batch["text"]]
            yield batch.assign(
                ids=[part.ids.astype("<u4").tobytes() for part in parts],
                starts=[part.starts.astype("<u2").tobytes() for part in parts],
            )

    def join_leaves(leaves: pd.DataFrame) -> pd.DataFrame:
        tokenizer = load_tokenizer(content.value)
        leaves = leaves.sort_values("leaf")
        parts = [
            Part(text, np.frombuffer(ids, "<u4").astype(np.int64), np.frombuffer(starts, "<u2").astype(np.int64))
            for text, ids, starts in zip(leaves["text"], leaves["ids"], leaves["starts"])
        ]
        ids = join_tree(tokenizer, parts).ids.tolist()
        out = leaves[["doc_id"]].head(1).reset_index(drop=True)
        return out.assign(
            n_tokens=len(ids),
            ids=" ".join(map(str, ids)),
            decoded=tokenizer.decode(ids, skip_special_tokens=False),
        )

    short = docs.where(F.length("text") <= piece).mapInPandas(encode_short, f"doc_id {kind}, {_OUT}")
    leaves = (
        docs.where(F.length("text") > piece)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInPandas(cut, f"row LONG, leaf INT, text STRING, doc_id {kind}")
        .repartition("row", "leaf")
        .mapInPandas(encode_leaves, f"row LONG, leaf INT, text STRING, doc_id {kind}, ids BINARY, starts BINARY")
    )
    return short.union(leaves.groupBy("row").applyInPandas(join_leaves, f"doc_id {kind}, {_OUT}"))
