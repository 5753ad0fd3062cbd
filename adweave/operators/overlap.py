"""Exact overlap counts between items' member sets, avoiding a full self-join on hot members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize

MAX_BITMASK_MEMBERS = 63
"""The members with the most items get one bit each in a 64-bit mask per item."""

ITEMS_PER_BLOCK = 500


def find_overlapping_items(
    memberships_df: DataFrame, min_shared: int, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` with at least ``min_shared`` members in common.

    ``memberships_df`` must be materialized, with distinct (``member``, ``item``) rows. In the
    result, ``n_both`` is the intersection size, and ``n_a`` and ``n_b`` are the two set sizes.

    The hottest members are counted with bitmasks instead of a self-join. A hot member generates
    candidate pairs only among items that also have at least ``min_shared - 1`` more frequent
    members; any other pair sharing it is either below the threshold or generated by a less frequent
    member. The remaining self-join is split into blocks, limiting each join key to about
    ``items_per_block`` squared pairs.
    """
    member_stats_df = _summarize_members(memberships_df, items_per_block)
    edges_df = materialize(
        lookup_join(memberships_df, member_stats_df, ["member"], stored=True)
    )
    item_stats_df = materialize(
        edges_df.groupBy("item")
        .agg(F.count("*").alias("n"), F.expr("coalesce(bit_or(bit), 0) AS mask"))
        .filter(F.col("n") >= min_shared)
    )
    candidate_edges_df = (
        lookup_join(
            edges_df.filter("n_blocks IS NOT NULL"),
            item_stats_df,
            ["item"],
            "inner",
            stored=True,
        )
        .filter(f"bit = 0 OR bit_count(mask & (bit - 1)) >= {min_shared - 1}")
        .selectExpr(
            "member",
            "bit",
            "item",
            "pmod(hash(item), n_blocks) AS block",
            "explode(sequence(0, n_blocks - 1)) AS other_block",
        )
    )
    left_df = candidate_edges_df.toDF("member", "bit", "item_a", "block_a", "block_b")
    right_df = candidate_edges_df.drop("bit").toDF(
        "member", "item_b", "block_b", "block_a"
    )
    pairs_df = (
        left_df.join(right_df.hint("merge"), ["member", "block_a", "block_b"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count_if(F.col("bit") == 0).alias("n_unmasked"))
    )
    for side in "ab":
        side_stats_df = item_stats_df.toDF(f"item_{side}", f"n_{side}", f"mask_{side}")
        pairs_df = lookup_join(pairs_df, side_stats_df, [f"item_{side}"], "inner")
    return pairs_df.selectExpr(
        "item_a",
        "item_b",
        "n_unmasked + bit_count(mask_a & mask_b) AS n_both",
        "n_a",
        "n_b",
    ).filter(F.col("n_both") >= min_shared)


def _summarize_members(memberships_df: DataFrame, items_per_block: int) -> DataFrame:
    """Return the block count and mask bit (0 if none) of each member with at least two items."""
    counts_df = materialize(
        memberships_df.groupBy("member").count().filter("count > 1")
    )
    hot_members = [
        row.member
        for row in counts_df.orderBy(F.desc("count"), "member").take(
            MAX_BITMASK_MEMBERS
        )
    ]
    hot_members_array = F.lit(hot_members).cast(
        f"array<{counts_df.schema['member'].dataType.simpleString()}>"
    )
    return counts_df.withColumn(
        "place", F.array_position(hot_members_array, F.col("member"))
    ).selectExpr(
        "member",
        f"CAST(ceil(count / {items_per_block}) AS INT) AS n_blocks",
        "IF(place = 0, 0L, shiftleft(1L, CAST(place AS INT) - 1)) AS bit",
    )
