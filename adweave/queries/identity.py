"""Identity resolution queries: device identifiers, the identity graph and resolved persons."""

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs import identity as jobs
from adweave.operators.grouping import with_group_size
from adweave.plans import identity
from adweave.sources.dataset import Dataset
from adweave.storage.scratch import new_scratch_path


def user_first_id(spark: SparkSession, folder: str) -> DataFrame:
    """Count log rows per user, using each row's first identifier as the user key."""
    return identity.count_rows_by_user(Dataset(spark, folder).log())


def user_all_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each identifier occurs, in total and as a row's first identifier."""
    return identity.count_identifiers(Dataset(spark, folder).log())


def identity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build edges from each row's first identifier to its other identifiers."""
    return identity.build_edges(Dataset(spark, folder).log())


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each identifier to a person and add that person's identifier count."""
    persons = identity.resolve_persons(Dataset(spark, folder).log())
    with_counts = with_group_size(persons, ["person_id"], "n_identifiers")
    return with_counts.select(*persons.columns, "n_identifiers")


def identity_person_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each person's identifiers, user keys, traffic, and first and last seen times."""
    log = Dataset(spark, folder).log()
    return identity.summarise_persons(log, identity.resolve_persons(log))


def identity_hub_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find hub identifiers (more than 20 neighbours), which would merge unrelated persons."""
    return identity.find_hubs(
        identity.extract_identifier_links(Dataset(spark, folder).log())
    )


def identity_components_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each identifier to a person, ignoring links through hub identifiers."""
    return identity.resolve_persons_excluding_hubs(Dataset(spark, folder).log())


def identity_digest_components(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each identifier to a person, also matching raw identifiers to their hashes."""
    return identity.resolve_persons_by_digest(Dataset(spark, folder).log())


def identity_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming log lines into the stored persons and report which persons changed."""
    dataset = Dataset(spark, folder)
    return jobs.merge_identities(
        spark,
        dataset.path("ad_log_lines"),
        new_scratch_path(spark, "persons"),
        history=dataset.path("ad_log"),
    )


def graph_component_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find each person's connected component in the contact graph and write the member lists."""
    dataset = Dataset(spark, folder)
    return jobs.list_groups(
        spark,
        dataset.path("graph_vertices"),
        dataset.path("graph_edges"),
        new_scratch_path(spark, "groups"),
    )
