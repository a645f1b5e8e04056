"""Format member ordinals as string codes."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, repeat


def member_code(ordinal: Column, max_ordinal: Column) -> Column:
    """Return the member code for `ordinal` in a mapping numbered up to `max_ordinal`.

    The ordinal is zero-padded to a width equal to the digit count of `max_ordinal` minus its own
    digit count. With 1500 members, the first is '001', the tenth '10' and the last '1500'. Digits
    are never truncated.
    """
    digits = ordinal.cast("string")
    width = length(max_ordinal.cast("string")) - length(digits)
    return concat(repeat(lit("0"), width - length(digits)), digits)
