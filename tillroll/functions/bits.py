"""Bitsets of up to 64 elements, stored in a single bigint."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at `position` (modulo 64) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63))
