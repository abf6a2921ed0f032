"""Tokens of free text and the first-character routing of words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are maximal runs of characters other than these five separators:
# space, tab, line feed, carriage return and form feed.  Vertical tab, U+00A0
# and U+3000 are token characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column | str) -> Column:
    """Array of the whitespace-separated tokens of ``text``, in order."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def initial_bucket(word: Column | str, pivot: str = "J") -> Column:
    """0 when the first character's code point is above ``pivot``'s, else 1.

    Only the first character is compared, so ``"JAVA"`` goes with ``"J"`` to 1,
    while lowercase and non-ASCII words go to 0.
    """
    col = F.col(word) if isinstance(word, str) else word
    return F.when(F.substring(col, 1, 1) > F.lit(pivot), F.lit(0)).otherwise(F.lit(1))
