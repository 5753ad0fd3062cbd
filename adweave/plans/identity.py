"""Identity resolution: map device identifiers to persons.

Identifiers that occur in the same log row are linked. A person is a connected component of the
resulting graph, with its smallest identifier as the person ID. ``persons`` is always a materialized
table with columns ``identifier`` and ``person_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.functions.identifiers import (
    ALL_IDENTIFIERS,
    DIGEST_SUFFIXES,
    RAW_ID_TYPES,
    extract_id_type,
    extract_id_value,
)
from adweave.functions.times import parse_epoch_seconds, format_epoch_seconds
from adweave.operators.components import connected_components
from adweave.operators.grouping import with_group_size
from adweave.operators.joins import filter_by_keys, lookup_join
from adweave.operators.sizing import fits_broadcast
from adweave.sources.ad_log import filter_identified_rows
from adweave.storage.scratch import materialize

PERSONS_SCHEMA = "identifier string, person_id string"
HUB_DEGREE_THRESHOLD = 20


def extract_identifier_lists(log: DataFrame) -> DataFrame:
    """Return each row's ``identifiers`` array, reusing the column if a log summary provides it."""
    identifiers_expr = (
        "identifiers" if "identifiers" in log.columns else ALL_IDENTIFIERS
    )
    return log.selectExpr(f"{identifiers_expr} AS identifiers")


def extract_identifier_links(log: DataFrame) -> DataFrame:
    """Link each log row's first identifier (``src``) to every identifier in that row (``dst``).

    The self-loop on the first identifier keeps isolated identifiers in the graph.
    """
    return (
        extract_identifier_lists(log)
        .selectExpr("get(identifiers, 0) AS src", "explode_outer(identifiers) AS dst")
        .filter("dst IS NOT NULL")
    )


def count_rows_by_user(log: DataFrame) -> DataFrame:
    """Count log rows per user."""
    return (
        filter_identified_rows(log).groupBy("user_id").agg(F.count("*").alias("n_rows"))
    )


def count_identifiers(log: DataFrame) -> DataFrame:
    """Count the rows that contain each identifier and the rows in which it comes first."""
    return (
        extract_identifier_links(log)
        .groupBy(F.col("dst").alias("identifier"))
        .agg(F.count("*").alias("n_rows"), F.expr("count_if(src = dst) AS n_first"))
        .selectExpr(
            "identifier",
            f"{extract_id_type('identifier')} AS id_kind",
            "n_rows",
            "n_first",
        )
    )


def build_edges(log: DataFrame) -> DataFrame:
    """Return distinct identifier links with their row counts, excluding self-loops."""
    links = extract_identifier_links(log).filter("src != dst")
    return links.groupBy("src", "dst").agg(F.count("*").alias("n_rows"))


def resolve_persons_from_links(
    links: DataFrame, *, in_place: bool = False
) -> DataFrame:
    """Assign a person ID to every identifier in the (``src``, ``dst``) links."""
    return connected_components(links, in_place=in_place).toDF(
        "identifier", "person_id"
    )


def resolve_persons(log: DataFrame) -> DataFrame:
    """Assign a person ID to every identifier in the log. Placeholder values are not excluded."""
    return resolve_persons_from_links(extract_identifier_links(log))


def with_person_id(df: DataFrame, persons: DataFrame, **join_options) -> DataFrame:
    """Add ``person_id`` by joining on ``user_id``, passing ``join_options`` to ``lookup_join``."""
    user_mapping = persons.withColumnRenamed("identifier", "user_id")
    return lookup_join(df, user_mapping, ["user_id"], "inner", **join_options)


def summarise_persons(log: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each person's identifier, user ID and row counts, and first and last valid times."""
    user_stats = (
        filter_identified_rows(log)
        .selectExpr(
            "user_id AS identifier", f"{parse_epoch_seconds('requestdate')} AS seconds"
        )
        .groupBy("identifier")
        .agg(
            F.count("*").alias("n"),
            F.min("seconds").alias("first"),
            F.max("seconds").alias("last"),
        )
    )
    return (
        persons.join(user_stats, "identifier", "left")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("n_identifiers"),
            F.count("n").alias("n_user_ids"),
            F.sum("n").alias("n_rows"),
            F.expr(f"{format_epoch_seconds('min(first)')} AS first_seen"),
            F.expr(f"{format_epoch_seconds('max(last)')} AS last_seen"),
        )
    )


def find_hubs(links: DataFrame, max_degree: int = HUB_DEGREE_THRESHOLD) -> DataFrame:
    """Return the identifiers with more than ``max_degree`` neighbours.

    Links always point from the higher- to the lower-priority ID type, so there are no reverse
    duplicates and an identifier's degree equals its number of distinct links to other identifiers.
    """
    endpoints_expr = "array(struct(dst AS identifier, count AS n), struct(src AS identifier, 0L AS n))"
    return (
        links.groupBy("src", "dst")
        .count()
        .selectExpr("src != dst AS is_edge", f"inline({endpoints_expr})")
        .groupBy("identifier")
        .agg(F.count_if("is_edge").alias("n_neighbours"), F.sum("n").alias("n_rows"))
        .filter(F.col("n_neighbours") > max_degree)
    )


def resolve_persons_excluding_hubs(
    log: DataFrame, max_degree: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Resolve persons, ignoring links to hubs (placeholder IDs shared by unrelated users).

    A row's remaining identifiers stay linked to each other even if its first identifier is a hub.
    """
    combinations = materialize(
        extract_identifier_lists(log)
        .distinct()
        .withColumn("combination", F.monotonically_increasing_id())
    )
    links = combinations.selectExpr(
        "combination", "get(identifiers, 0) AS src", "explode(identifiers) AS dst"
    )
    hubs = materialize(_find_hub_identifiers(links, max_degree).toDF("dst"))
    links_to_non_hubs = lookup_join(links, hubs, ["dst"], "left_anti", stored=True)
    valid_links, links_from_hubs = (
        lookup_join(links_to_non_hubs, hubs.toDF("src"), ["src"], how)
        for how in ("left_anti", "left_semi")
    )
    min_identifier = F.min("dst").over(Window.partitionBy("combination"))
    relinked = materialize(links_from_hubs.select(min_identifier.alias("src"), "dst"))
    # A broadcast join avoids a shuffle, so each combination's links stay co-located.
    return (
        resolve_persons_from_links(
            valid_links.select("src", "dst").union(relinked),
            in_place=fits_broadcast(hubs),
        )
        .withColumn("is_hub", F.lit(False))
        .union(hubs.selectExpr("dst", "dst", "true"))
    )


def _find_hub_identifiers(links: DataFrame, max_degree: int) -> DataFrame:
    """Return the same identifiers as :func:`find_hubs`, given materialized ``links``.

    The link count of an identifier's hash is an upper bound on its degree, so a prefilter that
    shuffles only numeric values eliminates most identifiers.
    """
    endpoints_expr = (
        "array((src AS identifier, dst AS other), (dst AS identifier, src AS other))"
    )
    endpoints = links.filter("src != dst").selectExpr(f"inline({endpoints_expr})")
    endpoints = endpoints.withColumn("key", F.xxhash64("identifier"))
    candidate_keys = (
        endpoints.groupBy("key")
        .count()
        .filter(F.col("count") > max_degree)
        .select("key")
    )
    return (
        lookup_join(
            endpoints, materialize(candidate_keys), ["key"], "left_semi", stored=True
        )
        .groupBy("identifier")
        .agg(F.count_distinct("other").alias("n_neighbours"))
        .filter(F.col("n_neighbours") > max_degree)
        .select("identifier")
    )


def build_digest_links(
    identifiers: DataFrame, node_col: str = "identifier"
) -> DataFrame:
    """Link each raw ``identifier`` to its logged MD5 and SHA-1 digests, ignoring digest case.

    Link endpoints are taken from ``node_col``, which may hold the identifiers' person IDs.
    """
    parsed_ids = identifiers.selectExpr(
        node_col,
        f"{extract_id_type('identifier')} AS kind",
        f"{extract_id_value('identifier')} AS value",
    )
    is_raw = F.col("kind").isin(list(RAW_ID_TYPES.values()))
    digest_structs = ", ".join(
        f"struct(concat(kind, '{suffix}') AS kind, {algorithm}(value) AS value)"
        for algorithm, suffix in DIGEST_SUFFIXES.items()
    )
    computed_digests = parsed_ids.filter(is_raw).selectExpr(
        f"{node_col} AS src", f"inline(array({digest_structs}))"
    )
    logged_digests = parsed_ids.filter(~is_raw).selectExpr(
        f"{node_col} AS dst", "kind", "lower(value) AS value"
    )
    return computed_digests.join(logged_digests, ["kind", "value"]).select("src", "dst")


def resolve_persons_by_digest(log: DataFrame) -> DataFrame:
    """Resolve persons, also linking each raw identifier to its logged digests."""
    links = materialize(extract_identifier_links(log).distinct())
    return resolve_persons_from_links(
        links.union(
            build_digest_links(links.selectExpr("dst AS identifier").distinct())
        )
    )


def compute_person_upserts(persons: DataFrame, links: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``persons`` to incorporate new ``links``.

    Each known identifier is connected to its existing person by a single link, so the graph scales
    with the new links rather than the full history. The stored mapping is only scanned: once for
    the known identifiers, and once more if any existing person was merged.
    """
    links = materialize(links.distinct())
    incoming_ids = materialize(links.selectExpr("dst AS identifier").distinct())
    existing_mapping = materialize(filter_by_keys(persons, incoming_ids))
    merged_mapping = resolve_persons_from_links(links.union(existing_mapping))
    existing_ids = existing_mapping.selectExpr(
        "explode(array(identifier, person_id)) AS identifier"
    ).distinct()
    inserts = merged_mapping.join(existing_ids, "identifier", "left_anti")
    person_merges = materialize(
        merged_mapping.filter("identifier != person_id")
        .toDF("person_id", "merged_into")
        .join(existing_mapping.select("person_id").distinct(), "person_id", "left_semi")
    )
    affected_rows = filter_by_keys(persons, person_merges.select("person_id"))
    updates = lookup_join(affected_rows, person_merges, ["person_id"], "inner")
    return inserts.union(updates.select("identifier", "merged_into"))


def find_component_members(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex of a contact graph with the ID and size of its connected component.

    An edge endpoint missing from ``vertices`` still connects other vertices and may become the
    component ID, but is not counted as a member.
    """
    components = connected_components(
        edges.selectExpr("src_id AS src", "dst_id AS dst")
    )
    members = vertices.join(
        components.toDF("vertex_id", "label"), "vertex_id", "left"
    ).selectExpr(
        "vertex_id", "coalesce(label, vertex_id) AS component_id", "full_name", "age"
    )
    members_with_size = with_group_size(
        materialize(members), ["component_id"], "n_members"
    )
    return members_with_size.select(*members.columns, "n_members")
