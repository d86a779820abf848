"""Bloom filters that avoid shuffling wide rows: a hash selects a few candidates, and only those are compared in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from tillstream.plans.joins import SizedFrame, join_lookup
from tillstream.plans.scratch import checkpoint_frame

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
BLOOM_FILTER_WORDS = 2**21

# Each hash maps to one word and three bits within it.
_WORD_INDEX_SQL = f"pmod(shiftright(hash, 18), {BLOOM_FILTER_WORDS}) AS _word"
_BIT_MASK_SQL = (
    " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    + " AS _bits"
)


def narrow_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the columns. Collisions are possible but never affect results."""
    return xxhash64(*columns).alias("hash")


class Sieve:
    """A Bloom filter of the values in column `hash`, applied map-side.

    Its size is fixed. Beyond roughly ten million hashes the false positive rate keeps rising, but there
    are never false negatives.
    """

    def __init__(self, hashes: DataFrame):
        self._words = checkpoint_frame(
            hashes.selectExpr(_WORD_INDEX_SQL, _BIT_MASK_SQL)
            .groupBy("_word")
            .agg(expr("bit_or(_bits) AS _set"))
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, hash_column: Column) -> "Sieve":
        """Build a Bloom filter of the hashes that occur in more than one row."""
        return cls(rows.groupBy(hash_column).count().where("count > 1"))

    def split(
        self, rows: DataFrame, hash_column: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose hash may be in the filter and those whose hash definitely is not."""
        probed = (
            rows.select("*", hash_column)
            .selectExpr("*", _WORD_INDEX_SQL, _BIT_MASK_SQL)
            .join(broadcast(self._words), "_word", "left")
        )
        candidates, unmatched = (
            probed.where(f"(_set & _bits = _bits) IS {truth_value}")
            for truth_value in ("TRUE", "NOT TRUE")
        )
        return candidates.select(*rows.columns), unmatched.select(*rows.columns)


def join_with_bloom_filter(
    rows: DataFrame, lookup: SizedFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an `inner`, `semi` or `anti` `join_lookup` where few rows match, shuffling only the candidate rows."""
    if lookup.fits_broadcast():
        return join_lookup(rows, lookup, on, how)
    candidates, unmatched = Sieve(lookup.frame.select(narrow_hash(*on))).split(
        rows, narrow_hash(*on)
    )
    joined = join_lookup(candidates, lookup, on, how, costly=True)
    return joined.unionByName(unmatched) if how == "anti" else joined
