"""Parsers for numeric strings in exports. Spark's casts are more permissive, so a regex validates each input first."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillstream.functions.text import extract_full_match

# Accepted integer and price formats.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
HEXADECIMAL_PATTERN = (
    r"0[xX](?:[0-9a-fA-F]++\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
)
PRICE_PATTERN = (
    rf"[+-]?(?:(?:{DECIMAL_PATTERN}|{HEXADECIMAL_PATTERN})[fFdD]?|NaN|Infinity)"
)


def parse_int(column: str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, returning null on invalid input or overflow."""
    return extract_full_match(column, INTEGER_PATTERN).try_cast("int")


def parse_long(column: str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, returning null on invalid input or overflow."""
    return extract_full_match(column, INTEGER_PATTERN).try_cast("bigint")


def parse_price(column: str) -> Column:
    """Parse a price to the nearest double, returning null if it is malformed. NaN and infinities are valid."""
    return extract_full_match(column, PRICE_PATTERN).try_cast("double")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) <= sys.float_info.max, col(column))
