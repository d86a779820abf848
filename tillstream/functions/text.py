"""Whitespace trimming and blank string handling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    translate,
    when,
)

# Characters to trim: ASCII whitespace control characters and all Unicode separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_PADDING_PATTERN = r"[\t-\r\x1c-\x1f\p{Z}]*+"


def _has_visible_ascii_ends(column: str) -> Column:
    """Check if a string starts and ends with visible ASCII. Most do, and checking costs a fifth as much as trimming."""
    return expr(
        f"{column} >= '!' AND {column} < '~' AND substring(binary({column}), -1) BETWEEN X'21' AND X'7E'"
    )


def trimmed(column: str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in `trim` strips only plain spaces."""
    return when(_has_visible_ascii_ends(column), col(column)).otherwise(
        btrim(column, lit(WHITE_SPACE))
    )


def clean_text(column: str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    stripped = nullif(btrim(column, lit(WHITE_SPACE)), lit(""))
    return when(_has_visible_ascii_ends(column), col(column)).otherwise(stripped)


def extract_full_match(column: str, pattern: str) -> Column:
    """Return the trimmed string if it fully matches the pattern, otherwise an empty string."""
    return regexp_extract(
        column, rf"\A{_PADDING_PATTERN}({pattern}){_PADDING_PATTERN}\z", 1
    )


def ascii_upper(column: str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(column, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
