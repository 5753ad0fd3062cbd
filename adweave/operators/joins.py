"""Skew-resistant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.operators.sizing import fits_broadcast, estimate_size_bytes
from adweave.storage.scratch import materialize

HOT_KEY_FRACTION = 0.001
"""Keys with more than this fraction of the rows are salted, so at most 1,000 keys qualify. Milder
skew is left to adaptive query execution."""

MIN_SALTS = 64
"""Minimum number of salts per hot key. Above this, there is one salt per shuffle partition."""

MAX_PUSHDOWN_KEYS = 1000
"""Maximum number of keys to push down to the file scan as an IN predicate."""

_SAMPLE_BYTES = 4 << 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    stored: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` is inner, left, semi or anti.

    ``lookup_df`` must be file-backed, directly or through filters and aggregates, so that its size
    is known. A small table is broadcast. Otherwise a salted shuffle join spreads the rows of each
    hot key across many tasks and replicates the matching lookup rows for every salt.

    Detecting hot keys requires an extra pass over ``df``, so it is materialized first. To skip
    this, set ``stored`` if it is already cheap to re-read, or pass ``key_counts``: the join keys
    with their row counts in ``n_rows``, which are summed if a key appears more than once.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)
    if key_counts is None:
        df = df if stored else materialize(df)
        key_counts = _sample_keys(df.select(*on)).withColumn("n_rows", F.lit(1))
    is_hot_key = F.xxhash64(*on).isin(_find_hot_key_hashes(key_counts, on))
    n_salts = max(
        MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Hashing the partition ID spreads even duplicate rows and, unlike rand(), is stable on retry.
    row_hash = F.hash(F.spark_partition_id(), *_get_hashable_columns(df))
    row_salt = F.when(is_hot_key, F.pmod(row_hash, F.lit(n_salts))).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))
    # Spark's size estimate ignores the replication, so hint a sort-merge join to avoid a broadcast.
    replicated_df = lookup_df.withColumn("salt", F.explode(all_salts)).hint("merge")
    return (
        df.withColumn("salt", row_salt)
        .join(replicated_df, [*on, "salt"], how)
        .drop("salt")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``. Both must be materialized, and the keys distinct.

    Small key sets are pushed down without a shuffle and read only a few pages of key-sorted files.
    """
    (key_col,) = keys_df.columns
    key_values = [key for (key,) in keys_df.head(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return df.filter(F.col(key_col).isin(key_values))
    return lookup_join(df, keys_df, [key_col], "left_semi", stored=True).select(
        df.columns
    )


def _get_hashable_columns(df: DataFrame) -> list[str]:
    """Return quoted column names, excluding columns with maps or variants, which Spark cannot hash."""
    names = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return [f"`{name.replace('`', '``')}`" for name in names]


def _sample_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.sample(
        min(1.0, _SAMPLE_BYTES / max(estimate_size_bytes(keys_df), 1)), seed=0
    )


def _find_hot_key_hashes(key_counts: DataFrame, on: Sequence[str]) -> list[int]:
    counts_df = key_counts.groupBy(F.xxhash64(*on).alias("key")).agg(
        F.sum("n_rows").alias("count")
    )
    total_rows = counts_df.agg(F.sum("count")).scalar()
    hot_keys_df = counts_df.filter(
        F.col("count") > F.greatest(total_rows * HOT_KEY_FRACTION, F.lit(MIN_SALTS))
    )
    return [row.key for row in hot_keys_df.collect()]
