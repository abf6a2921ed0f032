"""Column helpers: scalar expressions built from Spark's built-in functions.

Every helper returns a ``Column`` so that it stays inside whole-stage code
generation; none of them calls Python per row.
"""

from skein.functions.fields import (
    fields_after_trimming,
    integer_field,
    is_integer_text,
)
from skein.functions.text import TOKEN_PATTERN, initial_bucket, tokens
from skein.functions.dates import lenient_timestamp, utc_date, year_bounds
from skein.functions.packing import pack_int_pair, unpack_first, unpack_second

__all__ = [
    "TOKEN_PATTERN",
    "fields_after_trimming",
    "initial_bucket",
    "integer_field",
    "is_integer_text",
    "lenient_timestamp",
    "pack_int_pair",
    "tokens",
    "unpack_first",
    "unpack_second",
    "utc_date",
    "year_bounds",
]
