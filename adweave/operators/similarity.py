"""Approximate Jaccard similarity search that scales linearly with the number of members.

Each set is summarised by a MinHash signature. In each band, sets are sorted by a few of their
hashes, as in an LSH forest (Bawa, Condie and Ganesan, WWW 2005), so adjacent sets share the longest
hash prefix. Only adjacent sets become candidates, giving at most one pair per set and band
regardless of bucket size. Candidates whose MinHashes mostly differ are pruned, and the rest are
compared exactly.

Members and items are encoded as numeric IDs, and a typical set as a single array, so each pair
shuffles one narrow row. Sets too large for an array are compared by joining on their items.
"""

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.operators.joins import lookup_join
from adweave.operators.ordering import pair_sorted_neighbours, with_ordered_id
from adweave.storage.scratch import materialize

N_HASHES = 64
BANDS = 40
"""Number of LSH bands. A pair with similarity 0.5 shares a bucket in ten bands on average."""

MAX_LISTED = 2000
"""Maximum combined item count for two sets to be compared as arrays."""

_HASHES_PER_BAND = 2
_SORTING_HASHES = 4
# A sketch holds the two lowest bits of every MinHash.
_HASHES_PER_WORD = 32
_SKETCH_WORDS = range(N_HASHES // _HASHES_PER_WORD)
_EVEN_BITS_MASK = int("01" * _HASHES_PER_WORD, 2)


def find_similar_partners(
    memberships_df: DataFrame, threshold: float, min_items: int, bands: int = BANDS
) -> DataFrame:
    """Match each ``member`` to a ``partner`` with Jaccard ``similarity`` of at least ``threshold``.

    ``memberships_df`` must be materialized, with distinct (``member``, ``item``) rows. Members with
    fewer than ``min_items`` items are excluded. The similarity is exact, but the partner may not be
    the best match, and matches are missed for a few percent of members. More ``bands`` improve
    recall.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sets_df = build_minhash_signatures(memberships_df, min_items)
    pairs_df = materialize(
        _prune_candidates(find_candidate_pairs(sets_df, bands), sets_df, threshold)
    )

    overlaps_df = _count_overlap_by_array(
        pairs_df.filter(F.col("total") <= MAX_LISTED), sets_df
    )
    large_pairs_df = pairs_df.filter(F.col("total") > MAX_LISTED)
    if not large_pairs_df.isEmpty():
        overlaps_df = overlaps_df.union(
            _count_overlap_by_join(large_pairs_df, sets_df, memberships_df)
        )
    matches_df = overlaps_df.selectExpr(
        "a", "b", "shared / (total - shared) AS similarity"
    ).filter(F.col("similarity") >= threshold)
    # Emit each pair in both directions and keep each member's best match, ties by lowest partner.
    symmetric_pairs = "array((a AS member, b AS partner), (b AS member, a AS partner))"
    best_matches_df = (
        matches_df.selectExpr(f"inline({symmetric_pairs})", "-similarity AS distance")
        .groupBy("member")
        .agg(F.expr("min(struct(distance, partner)) AS best"))
        .selectExpr("member AS a", "best.partner AS b", "-best.distance AS similarity")
    )
    named_matches_df = _join_set_columns(best_matches_df, sets_df, "name")
    return named_matches_df.selectExpr(
        "name_a AS member", "name_b AS partner", "similarity"
    )


def build_minhash_signatures(memberships_df: DataFrame, min_items: int) -> DataFrame:
    """Materialize each member's ``name``, item count ``n`` and ``min_hashes`` signature.

    ``member`` is a numeric ID with the same sort order as ``name``. ``items`` holds the numeric
    item IDs, and is empty for sets with more than ``MAX_LISTED`` items.
    """
    item_codes_df = with_ordered_id(
        memberships_df.select("item").distinct(), "item", "code"
    )
    min_hashes = ", ".join(f"min(hash({seed}, item))" for seed in range(N_HASHES))
    sets_df = (
        lookup_join(memberships_df, item_codes_df, ["item"], stored=True)
        .selectExpr("member AS name", "xxhash64(item) AS item", "code")
        .withColumn("n", F.count("*").over(Window.partitionBy("name")))
        .filter(F.col("n") >= min_items)
        .groupBy("name", "n")
        .agg(
            F.expr(f"array({min_hashes}) AS min_hashes"),
            F.expr(
                f"sort_array(collect_list(IF(n <= {MAX_LISTED}, code, NULL))) AS items"
            ),
        )
    )
    return with_ordered_id(sets_df, "name", "member")


def find_candidate_pairs(sets_df: DataFrame, bands: int = BANDS) -> DataFrame:
    """Return the distinct pairs ``a < b`` whose signatures are adjacent in at least one band."""

    def build_band_expr(band: int) -> str:
        hash_indices = random.Random(band).sample(
            range(N_HASHES), _HASHES_PER_BAND + _SORTING_HASHES
        )
        hashes = [f"min_hashes[{i}]" for i in hash_indices]
        bucket = f"xxhash64({band}, {', '.join(hashes[:_HASHES_PER_BAND])})"
        return f"struct({bucket} AS block, {_pack_bits(hashes[_HASHES_PER_BAND:], 16)} AS finer)"

    bucketed_df = sets_df.selectExpr(
        "member", f"inline(array({', '.join(map(build_band_expr, range(bands)))}))"
    )
    # Repartition by "a" so that deduplication and the downstream join on "a" share one shuffle.
    return (
        pair_sorted_neighbours(bucketed_df, ["finer"], reach=1)
        .select("a", "b")
        .repartition("a")
        .distinct()
    )


def _join_set_columns(
    pairs_df: DataFrame, sets_df: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` from both sets onto each pair.

    A set has at most two neighbours per band, so the join keys are not skewed.
    """
    for side in "ab":
        aliased_cols = (f"{name} AS {name}_{side}" for name in columns)
        pairs_df = pairs_df.join(
            sets_df.selectExpr(f"member AS {side}", *aliased_cols).hint("merge"), side
        )
    return pairs_df


def _count_overlap_by_array(pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Count each pair's ``shared`` items by intersecting the two item arrays."""
    overlap_expr = "bigint(size(array_intersect(items_a, items_b))) AS shared"
    return _join_set_columns(pairs_df, sets_df, "items").selectExpr(
        "a", "b", "total", overlap_expr
    )


def _count_overlap_by_join(
    pairs_df: DataFrame, sets_df: DataFrame, memberships_df: DataFrame
) -> DataFrame:
    """Count ``shared`` items with a join, for sets of any size. Disjoint pairs are dropped."""
    paired_members_df = pairs_df.selectExpr("explode(array(a, b)) AS member")
    member_ids_df = materialize(
        sets_df.select("name", "member").join(paired_members_df, "member", "left_semi")
    )
    items_by_name_df = memberships_df.selectExpr("member AS name", "item")
    items_df = materialize(
        lookup_join(
            items_by_name_df, member_ids_df, ["name"], "inner", stored=True
        ).drop("name")
    )
    # Expand each pair by a's items, then match on (b, item), to avoid joining on item alone.
    items_a_df, items_b_df = (
        items_df.selectExpr(f"member AS {side}", "item") for side in "ab"
    )
    return (
        lookup_join(items_a_df, pairs_df, ["a"], "inner", stored=True)
        .join(items_b_df, ["b", "item"], "left_semi")
        .groupBy("a", "b", "total")
        .agg(F.count("*").alias("shared"))
    )


def _pack_bits(exprs: list[str], n_bits: int) -> str:
    """Return a SQL expression that packs the lowest ``n_bits`` of each value into one long."""
    mask = (1 << n_bits) - 1
    return " | ".join(
        f"shiftleft({expr} & {mask}L, {n_bits * i})" for i, expr in enumerate(exprs)
    )


def _prune_candidates(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Keep pairs whose sizes and sketches could meet ``threshold``, adding their ``total`` size."""
    hashes = [f"min_hashes[{i}]" for i in range(N_HASHES)]
    words = (
        _pack_bits(hashes[word :: len(_SKETCH_WORDS)], 2) for word in _SKETCH_WORDS
    )
    sketches_df = materialize(
        sets_df.selectExpr("member", "n", f"array({', '.join(words)}) AS sketch")
    )
    pairs_df = _join_set_columns(pairs_df, sketches_df, "n", "sketch")

    xor_exprs = (f"(sketch_a[{word}] ^ sketch_b[{word}])" for word in _SKETCH_WORDS)
    n_mismatches = " + ".join(
        f"bit_count(({x} | {x} >> 1) & {_EVEN_BITS_MASK}L)" for x in xor_exprs
    )
    p_mismatch = (1 - threshold) * 3 / 4
    max_mismatches = N_HASHES * p_mismatch + 3 * math.sqrt(
        N_HASHES * p_mismatch * (1 - p_mismatch)
    )
    return (
        pairs_df.filter(f"{n_mismatches} <= {max_mismatches}")
        .filter(F.expr("least(n_a, n_b) / greatest(n_a, n_b)") >= threshold)
        .selectExpr("a", "b", "n_a + n_b AS total")
    )
