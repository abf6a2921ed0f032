"""Packing token ids into rows of equal length, for training.

Texts are encoded, cut into pieces of at most ``length`` tokens and packed by
best fit decreasing: the longest piece first, each into the fullest row that it
still fits.  A segment tree over the free space finds that row in log2(length)
steps.  Every task packs its own texts, in groups of ``GROUP`` tokens, so that
memory stays bounded and no shuffle is needed; only the last rows of a group have
space left.

No token is lost: a long text goes on in other rows, at the token that
``begins`` names.  Null and empty texts have no tokens and appear in no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.bpe import broadcast_tokenizer, id_width, text_encoder

GROUP = 4_000_000


class FreeSpace:
    """A segment tree over the rows' free space: each node counts the rows below it."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.counts = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, space: int, change: int) -> None:
        node = self.size + space
        while node:
            self.counts[node] += change
            node //= 2

    def put(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The row with the least space from ``needed`` up, and that space."""
        counts, node = self.counts, self.size + needed
        if not counts[node]:
            # Up until a right sibling has rows, then down to its leftmost.
            while node > 1 and (node & 1 or not counts[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        space = node - self.size
        self._add(space, -1)
        return self.rows[space].pop(), space


def pack(sizes: list[int], length: int) -> list[list[int]]:
    """The indexes of the pieces in each row, by best fit decreasing."""
    rows: list[list[int]] = []
    free = FreeSpace(length)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, space = free.take(sizes[i]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if space > sizes[i]:
            free.put(row, space - sizes[i])
    return rows


def pack_texts(docs: DataFrame, tokenizer_path: str, length: int = 2048, padding: int = 0) -> DataFrame:
    """Packed rows of the texts of ``docs`` (doc_id, text).

    - ``ids``: ``length`` token ids, unsigned and little-endian, of 16 bits if the
      vocabulary allows and 32 otherwise; unused ones at the end are ``padding``
    - ``doc_ids`` and ``begins``: for each piece its text, and its first token's number there
    - ``cumulative_lengths``: 0, then where each piece ends
    - ``position_resets``: where positions start again from 0: at each piece, and at the padding
    """
    content = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def matrix_rows(pieces: list[tuple], width: int) -> pd.DataFrame:
        out = []
        for members in pack([len(piece[2]) // width for piece in pieces], length):
            chosen = [pieces[i] for i in members]
            ends = np.cumsum([0, *(len(piece[2]) // width for piece in chosen)]).tolist()
            gap = padding.to_bytes(width, "little") * (length - ends[-1])
            ids = b"".join(piece[2] for piece in chosen) + gap
            resets = ends if gap else ends[:-1]
            out.append((ids, [p[0] for p in chosen], [p[1] for p in chosen], ends, resets))
        return pd.DataFrame(out, columns=["ids", "doc_ids", "begins", "cumulative_lengths", "position_resets"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(content.value)
        width = id_width(encoder.tokenizer)
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids = encoder.encode(text).astype(f"<u{width}").tobytes()
                for low in range(0, len(ids), length * width):
                    pieces.append((doc_id, low // width, ids[low : low + length * width]))
                held += len(ids) // width
                if held >= GROUP:
                    yield matrix_rows(pieces, width)
                    pieces, held = [], 0
        if pieces:
            yield matrix_rows(pieces, width)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run,
        f"ids BINARY, doc_ids ARRAY<{kind}>, begins ARRAY<LONG>, cumulative_lengths ARRAY<INT>, "
        "position_resets ARRAY<INT>",
    )


def write_packed(packed: DataFrame, path: str) -> None:
    """Write packed rows as Parquet, replacing what ``path`` held."""
    packed.write.mode("overwrite").parquet(path)
