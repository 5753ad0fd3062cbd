"""Maintain the identifier-to-person mapping and export a contact graph's connected components."""

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs import stores
from adweave.jobs.stores import open_log
from adweave.plans import identity
from adweave.sources.ad_log import read_raw_log
from adweave.sources.dataset import read_table
from adweave.storage.commits import INITIAL_LABEL, get_snapshot_with_changes


def merge_identities(
    spark: SparkSession, raw_log: str, store: str, *, history: str | None = None
) -> DataFrame:
    """Upsert identities from new log lines into the person store and report additions and merges.

    ``history`` is a typed log used to bootstrap an empty store; it is read only once.
    """
    table = stores.person_store(spark, store)
    if history and not table.commits():
        table.commit(identity.resolve_persons(open_log(spark, history)), INITIAL_LABEL)
    links_df = identity.extract_identifier_links(read_raw_log(spark, raw_log))
    commit = table.commit(identity.compute_person_upserts(table.read(), links_df))
    return get_snapshot_with_changes(commit, table.history(), table.keys).selectExpr(
        "identifier", "previous.person_id AS old_person_id", "person_id", "merge_action"
    )


def list_groups(
    spark: SparkSession, vertices: str, edges: str, output: str
) -> DataFrame:
    """Write a graph's connected components as JSON Lines, one record per member with its component ID.

    Each component's records are contiguous in file order, and each includes the component size.
    The layout is the same for components of any size; large ones are written by multiple tasks.
    """
    members_df = identity.find_component_members(
        read_table(spark, "graph_vertices", vertices),
        read_table(spark, "graph_edges", edges),
    )
    output_df = members_df.select(
        "component_id", "n_members", "vertex_id", "full_name", "age"
    )
    output_df.orderBy("component_id", "vertex_id").write.json(
        output, ignoreNullFields=False
    )
    return members_df
