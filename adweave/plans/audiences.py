"""Audiences for targeting and media planning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.functions.metrics import CLICK, IMPRESSION
from adweave.operators.joins import lookup_join
from adweave.operators.overlap import find_overlapping_items
from adweave.operators.similarity import find_similar_partners
from adweave.plans.identity import count_rows_by_user, with_person_id
from adweave.plans.tagging import TagFamily, generate_tags, compute_tag_weights
from adweave.sources.ad_log import filter_identified_rows
from adweave.storage.scratch import materialize


@dataclass(frozen=True)
class AudienceRule:
    """A person qualifies if the weights of their ``scored`` tags sum to at least ``min_weight``,
    and they have all ``required`` tags and no ``excluded`` tags."""

    scored: Sequence[str] = ()
    min_weight: int = 0
    required: Sequence[str] = ()
    excluded: Sequence[str] = ()

    def __post_init__(self):
        if not (self.required or (self.scored and self.min_weight > 0)):
            raise ValueError("an audience rule must ask for at least one tag")

    @property
    def tags(self) -> list[str]:
        """All tags referenced by the rule."""
        return [*self.scored, *self.required, *self.excluded]


def select_audience(
    person_tags_df: DataFrame, persons_df: DataFrame, rule: AudienceRule
) -> DataFrame:
    """Return all identifiers of the persons who match ``rule``, with their total ``scored`` weight.

    ``person_tags_df`` has ``person_id``, ``tag`` and ``weight``, and need not be pre-aggregated.
    """

    def sum_weights(tags: Sequence[str]) -> Column:
        return F.sum(
            F.when(F.col("tag").isin(list(tags)), F.col("weight")).otherwise(0)
        )

    qualifies = sum_weights(rule.scored) >= rule.min_weight
    for tag in rule.required:
        qualifies &= sum_weights([tag]) > 0
    for tag in rule.excluded:
        qualifies &= sum_weights([tag]) <= 0

    qualified_df = materialize(
        person_tags_df.filter(F.col("tag").isin(rule.tags))
        .groupBy("person_id")
        .agg(sum_weights(rule.scored).alias("app_weight"), qualifies.alias("qualifies"))
        .filter("qualifies")
    )
    audience_df = lookup_join(
        persons_df, qualified_df, ["person_id"], "inner", stored=True
    )
    return audience_df.select("identifier", "person_id", "app_weight")


def select_audience_from_log(
    log: DataFrame,
    families: Sequence[TagFamily],
    persons_df: DataFrame,
    rule: AudienceRule,
) -> DataFrame:
    """Run :func:`select_audience` on a log, generating only the tags that ``rule`` references."""
    relevant_families = [family for family in families if family.may_give(rule.tags)]
    user_tags_df = compute_tag_weights(log, relevant_families or families).filter(
        F.col("tag").isin(rule.tags)
    )
    return select_audience(with_person_id(user_tags_df, persons_df), persons_df, rule)


def select_audience_from_profiles(
    profiles_df: DataFrame, rule: AudienceRule
) -> DataFrame:
    """Run :func:`select_audience` on person profiles, where zero-weight tags are identifiers."""
    persons_df = profiles_df.filter("weight = 0").selectExpr(
        "tag AS identifier", "person_id"
    )
    return select_audience(profiles_df, persons_df, rule)


def compute_tag_reach(
    log: DataFrame, families: Sequence[TagFamily], persons_df: DataFrame
) -> DataFrame:
    """Compute the user count, person count and total weight per family and tag.

    The most common tags cover most users, so rows are aggregated per person before grouping by tag.
    Log rows are joined to persons before being exploded into about a dozen tags each, and the tag
    rows carry numeric surrogate keys instead of string IDs.
    """
    users_df = materialize(
        count_rows_by_user(log)
        .join(persons_df.withColumnRenamed("identifier", "user_id"), "user_id")
        .withColumn("user_no", F.monotonically_increasing_id())
    )
    return (
        generate_tags(log, families, _assign_surrogate_keys(users_df), users_df)
        .groupBy("family", "tag", "person_id.person_no", "person_id.user_no")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("family", "tag", "person_no")
        .agg(F.count("*").alias("n_users"), F.sum("weight").alias("weight"))
        .groupBy("family", "tag")
        .agg(
            F.sum("n_users").alias("n_users"),
            F.expr("sum(IF(person_no IS NULL, n_users, 1)) AS n_persons"),
            F.sum("weight").alias("weight"),
        )
    )


def _assign_surrogate_keys(users_df: DataFrame) -> DataFrame:
    """Map each user's ``identifier`` to a ``person_id`` struct of ``user_no`` and ``person_no``.

    Single-user persons need no deduplication and get a null ``person_no``, so their tags can be
    combined by map-side aggregation.
    """
    multi_user_persons_df = (
        users_df.groupBy("person_id")
        .agg(F.min("user_no").alias("person_no"), F.count("*").alias("n_users"))
        .filter("n_users > 1")
    )
    keyed_users_df = lookup_join(
        users_df, materialize(multi_user_persons_df), ["person_id"], stored=True
    )
    return materialize(
        keyed_users_df.selectExpr(
            "user_id AS identifier", "struct(user_no, person_no) AS person_id"
        )
    )


def compute_tag_affinity(user_tags_df: DataFrame, min_users: int = 3) -> DataFrame:
    """Compute overlap and lift for the tag pairs shared by at least ``min_users`` users."""
    memberships_df = materialize(
        user_tags_df.selectExpr("user_id AS member", "tag AS item")
    )
    n_users = memberships_df.select("member").distinct().count()
    return find_overlapping_items(memberships_df, min_users).selectExpr(
        "item_a AS tag_a",
        "item_b AS tag_b",
        "n_both",
        "n_a",
        "n_b",
        "n_both / (n_a + n_b - n_both) AS jaccard",
        f"double(n_both) * {n_users} / (double(n_a) * n_b) AS lift",
    )


def find_similar_users(
    user_tags_df: DataFrame, threshold: float = 0.5, min_tags: int = 5
) -> DataFrame:
    """Match each user to another whose tags have a Jaccard similarity of at least ``threshold``.

    The search is approximate and may miss a few matches.
    """
    memberships_df = materialize(
        user_tags_df.selectExpr("user_id AS member", "tag AS item")
    )
    matches_df = find_similar_partners(memberships_df, threshold, min_tags)
    return matches_df.toDF("user_id", "similar_user_id", "similarity")


def compute_tag_lift(
    log: DataFrame, persons_df: DataFrame, profiles_df: DataFrame, min_persons: int = 10
) -> DataFrame:
    """Compute persons reached, clickers and click-rate lift per advertiser and tag.

    Clicks count across all devices of a person who had an impression from the advertiser. Tags with
    fewer than ``min_persons`` reached persons are excluded. Lift is relative to the advertiser's
    overall rate, and is null if the advertiser has no clickers.
    """
    user_activity_df = (
        filter_identified_rows(
            log.filter(f"({IMPRESSION} OR {CLICK}) AND advertisersid != 0")
        )
        .groupBy("advertisersid", "user_id")
        .agg(
            F.expr(f"bool_or({IMPRESSION}) AS shown"),
            F.expr(f"bool_or({CLICK}) AS clicked"),
        )
    )
    reached_df = materialize(
        with_person_id(user_activity_df, persons_df)
        .groupBy("advertisersid", "person_id")
        .agg(F.bool_or("shown").alias("shown"), F.bool_or("clicked").alias("clicked"))
        .filter("shown")
    )
    baseline_df = reached_df.groupBy("advertisersid").agg(
        F.expr("avg(int(clicked)) AS overall_share")
    )
    tag_stats_df = (
        lookup_join(
            profiles_df.filter("weight > 0").drop("weight"),
            reached_df,
            ["person_id"],
            "inner",
        )
        .groupBy("advertisersid", "tag")
        .agg(F.count("*").alias("n_reached"), F.count_if("clicked").alias("n_clickers"))
        .filter(F.col("n_reached") >= min_persons)
        .selectExpr("*", "n_clickers / n_reached AS click_share")
    )
    return lookup_join(
        tag_stats_df, materialize(baseline_df), ["advertisersid"], "inner"
    ).selectExpr(
        *tag_stats_df.columns, "try_divide(click_share, overall_share) AS lift"
    )
