"""Generate weighted tags from log rows using configurable, extensible tag families.

A family's rules derive candidate tags from a row's columns, and its dictionary may override them.
Families share a single scan of the log, and dictionaries are joined before tags are exploded, so
lookups run per row rather than per tag. Only families whose lookup tables are too large to
broadcast need a second scan, which pre-aggregates identical candidates before the join.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.operators.joins import lookup_join
from adweave.operators.sizing import fits_broadcast, fits_one_split
from adweave.plans.identity import with_person_id
from adweave.sources.ad_log import filter_identified_rows


@dataclass(frozen=True)
class TagRule:
    """A rule for tagging a log row. Each field is a Column or SQL expression over log columns."""

    tags: Column | str
    """An array of tag strings. Null elements are dropped."""

    weight: Column | str = "1"
    """The weight of each tag. If null, the rule emits no tags for the row."""

    key: Column | str | None = None
    """Optional join key for the family's dictionary."""


@dataclass(frozen=True)
class TagFamily:
    """A named group of tag rules and their lookup tables, which must be file-backed."""

    name: str
    rules: Sequence[TagRule]

    dictionary: DataFrame | None = None
    """One row per ``key``. Its ``tags`` array, which may be empty, overrides the rule's tags."""

    excluded: DataFrame | None = None
    """One row per ``tag`` to exclude from the family's output."""

    prefixes: tuple[str, ...] = ("",)
    """Every tag in the family starts with one of these, so jobs can skip irrelevant families."""

    def may_give(self, tags: Iterable[str]) -> bool:
        """Return whether this family could produce any of ``tags``, based on its prefixes."""
        return any(tag.startswith(self.prefixes) for tag in tags)

    @cached_property
    def is_light(self) -> bool:
        """Whether all of the family's lookup tables are small enough to broadcast."""
        tables = (self.dictionary, self.excluded)
        return all(table is None or fits_broadcast(table) for table in tables)


def compute_tag_weights(log: DataFrame, families: Sequence[TagFamily]) -> DataFrame:
    """Sum ``weight`` per ``user_id`` and ``tag``, merging identical tags across families."""
    return sum_weights(generate_tags(log, families), ["user_id"])


def generate_tags(
    log: DataFrame,
    families: Sequence[TagFamily],
    persons: DataFrame | None = None,
    user_counts: DataFrame | None = None,
) -> DataFrame:
    """Generate ``user_id``, ``family``, ``tag`` and ``weight`` rows, not yet summed per tag.

    If the log's ``persons`` mapping is given, ``person_id`` replaces ``user_id``. Also passing
    ``user_counts`` (``user_id``, ``n_rows``) avoids an extra scan to detect skewed join keys.
    """
    if not families or len({family.name for family in families}) != len(families):
        raise ValueError("give at least one tag family, and each a name of its own")
    id_col = "user_id" if persons is None else "person_id"
    identified_rows = filter_identified_rows(log)
    if fits_one_split(log):
        # Tagging costs far more than reading, so repartition a single row group across all cores.
        identified_rows = identified_rows.repartition(
            log.sparkSession.sparkContext.defaultParallelism, "user_id"
        )

    def generate_group_tags(group: Sequence[TagFamily]) -> DataFrame:
        candidates = generate_candidate_tags(identified_rows, group, ["user_id"])
        if persons is not None:
            candidates = with_person_id(
                candidates, persons, stored=True, key_counts=user_counts
            )
        return apply_dictionaries(candidates, group, [id_col])

    broadcast_families = [family for family in families if family.is_light]
    shuffle_families = [family for family in families if not family.is_light]
    return reduce(
        DataFrame.union,
        [
            generate_group_tags(group)
            for group in (broadcast_families, shuffle_families)
            if group
        ],
    )


def generate_candidate_tags(
    df: DataFrame, families: Sequence[TagFamily], keys: Sequence[str]
) -> DataFrame:
    """Select ``keys`` and each rule's tags, weight and lookup key. ``df`` may be streaming."""
    columns = []
    for i, (_, rule) in enumerate(_flatten_rules(families)):
        columns.append(_to_column(rule.tags).cast("array<string>").alias(f"tags_{i}"))
        columns.append(_to_column(rule.weight).cast("bigint").alias(f"weight_{i}"))
        if rule.key is not None:
            columns.append(_to_column(rule.key).alias(f"key_{i}"))
    return df.select(*keys, *columns)


def apply_dictionaries(
    candidates: DataFrame, families: Sequence[TagFamily], keys: Sequence[str]
) -> DataFrame:
    """Resolve candidates into final tag rows with ``family`` and ``weight``, not yet summed."""
    if all(family.is_light for family in families):
        candidates = candidates.withColumn("count", F.lit(1))
    else:
        candidates = candidates.groupBy(candidates.columns).count()

    rule_structs = []
    for i, (family, rule) in enumerate(_flatten_rules(families)):
        tags_expr = f"tags_{i}"
        if rule.key is not None:
            dictionary = family.dictionary.selectExpr(
                f"key AS key_{i}", f"tags AS listed_{i}"
            )
            candidates = lookup_join(candidates, dictionary, [f"key_{i}"])
            tags_expr = f"coalesce(listed_{i}, {tags_expr})"
        rule_structs.append(
            F.struct(
                F.lit(family.name).alias("family"),
                F.expr(f"weight_{i} * count AS weight"),
                F.expr(f"{tags_expr} AS tags"),
            )
        )
    # Non-outer generators would make Catalyst re-evaluate every rule to check for empty arrays.
    tagged = (
        candidates.select(*keys, F.inline_outer(F.array(*rule_structs)))
        .selectExpr(*keys, "family", "weight", "explode_outer(tags) AS tag")
        .filter("tag IS NOT NULL AND weight IS NOT NULL")
    )
    return reduce(_remove_excluded_tags, families, tagged).select(
        *keys, "family", "tag", "weight"
    )


def sum_weights(tags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``weight`` grouped by ``keys`` and ``tag``."""
    return tags.groupBy(*keys, "tag").agg(F.sum("weight").alias("weight"))


def _remove_excluded_tags(tags: DataFrame, family: TagFamily) -> DataFrame:
    if family.excluded is None:
        return tags
    keyed_tags = tags.withColumn(
        "own_tag", F.when(F.col("family") == family.name, F.col("tag"))
    )
    return lookup_join(
        keyed_tags,
        family.excluded.selectExpr("tag AS own_tag"),
        ["own_tag"],
        "left_anti",
    )


def _flatten_rules(families: Sequence[TagFamily]) -> list[tuple[TagFamily, TagRule]]:
    return [(family, rule) for family in families for rule in family.rules]


def _to_column(expression: Column | str) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression
