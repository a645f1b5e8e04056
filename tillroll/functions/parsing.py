"""Strict parsers for manually entered text. Invalid values become null; input is not trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tillroll.functions.money import AMOUNT_TYPE

# Anchored with \A and \z, because $ would also accept a trailing line break.
DATE_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in the years 1900 to 9999, such as '2024-4-01'."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse a plain number with at most two decimal places, such as '-12.5'."""
    return when(text.rlike(AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))
