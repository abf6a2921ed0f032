"""Splitting delimited lines and reading strict integers from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing else.  ``\z`` rather than
# ``$``: Java's ``$`` also matches before a final line terminator.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def fields_after_trimming(line: Column | str, sep: str) -> Column:
    """Split ``line`` at every single ``sep`` after dropping trailing ``sep``s.

    Trailing separators produce no empty fields (as a split that discards
    trailing empty strings would), but empty fields in the middle stay, so
    ``"a\\t\\tb"`` gives ``["a", "", "b"]`` and ``""`` gives ``[""]``.
    """
    quoted = f"\\Q{sep}\\E"
    trimmed = F.regexp_replace(_col(line), f"(?:{quoted})+\\z", "")
    return F.split(trimmed, quoted, -1)


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an optional sign and one or more ASCII digits."""
    return F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False))


def integer_field(text: Column, type_name: str) -> Column:
    """Parse ``text`` strictly as ``int`` or ``bigint``; NULL when it is not one.

    Padding, decimals, non-ASCII digits and out-of-range values give NULL.
    """
    return F.when(is_integer_text(text), text.try_cast(type_name))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
