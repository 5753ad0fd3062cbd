"""Pre-filter rows before a join to reduce the amount of data shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.operators.columns import with_computed_columns
from adweave.storage.scratch import materialize

KEYS_PER_WORD = 4
"""Allocates 16 bits per key, for a false positive rate below 1%."""

MAX_WORDS = 1 << 20
"""Caps the broadcast size. Exceeding the filter's capacity only raises the false positive rate."""

# The low 24 bits of a key's hash select four bits within a word; the rest select the word.
_MASK = " | ".join(
    f"shiftleft(1L, int((filter_hash >> {shift}) & 63))" for shift in range(0, 24, 6)
)


class BloomFilter:
    """A Bloom filter over materialized, single-column ``keys``, stored as a table of 64-bit words.

    DataFrames are filtered on their column with the same name and type as the key column.
    """

    def __init__(self, keys: DataFrame, max_words: int = MAX_WORDS):
        (self._key,) = keys.columns
        self._n_words = min(keys.count() // KEYS_PER_WORD + 1, max_words)
        bits_agg = F.expr(f"bit_or({_MASK}) AS filter_bits")
        self._words = materialize(
            self._hashed(keys).groupBy("filter_word").agg(bits_agg)
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus some false positives."""
        return self._where(df, is_suspect=True)

    def cleared(self, df: DataFrame) -> DataFrame:
        """Return the complement of :meth:`suspects`: rows guaranteed not to match any key."""
        return self._where(df, is_suspect=False)

    def _where(self, df: DataFrame, is_suspect: bool) -> DataFrame:
        return (
            self._hashed(df)
            .join(F.broadcast(self._words), "filter_word", "left")
            .filter(
                F.expr(f"(({_MASK}) & ~coalesce(filter_bits, 0L)) = 0") == is_suspect
            )
            .select(df.columns)
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed_df = with_computed_columns(df, filter_hash=f"xxhash64({self._key})")
        return hashed_df.withColumn(
            "filter_word", F.expr(f"pmod(filter_hash >> 24, {self._n_words})")
        )
