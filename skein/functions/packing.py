"""Order-preserving packing of two 32-bit integers into one 64-bit key.

``min`` over the packed key picks the smallest (first, second) pair with a
plain hash aggregate; ``min(struct(...))`` would force a sort-based aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_RANGE = 2**31
_LOW_BITS = 2**32 - 1


def pack_int_pair(first: Column, second: Column) -> Column:
    """``first * 2^32 + (second + 2^31)``: orders like the pair (first, second)."""
    return F.shiftleft(first.cast("long"), 32) + (second.cast("long") + F.lit(_HALF_RANGE))


def unpack_first(packed: Column) -> Column:
    return F.shiftright(packed, 32).cast("int")


def unpack_second(packed: Column) -> Column:
    return ((packed.bitwiseAND(F.lit(_LOW_BITS))) - F.lit(_HALF_RANGE)).cast("int")
