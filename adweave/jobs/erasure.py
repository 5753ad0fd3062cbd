"""Erase the data of persons who opt out."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs import stores
from adweave.operators.filters import BloomFilter
from adweave.plans import erasure, identity, profiles
from adweave.sources.dataset import read_identifiers, read_table
from adweave.storage.outputs import read_or_build_table
from adweave.storage.scratch import materialize


def erase_persons(
    spark: SparkSession, log: str, profile_cells: str, identifiers: str, output: str
) -> DataFrame:
    """Write copies of the log and profiles, excluding persons with the requested identifiers.

    ``identifiers`` is a Parquet table with an ``identifier`` column. ``profile_cells`` is a table
    of cells or a profile store. The inputs are not modified. Replacement ``log`` and
    ``profile_cells`` tables are written to ``output``, followed by ``receipts`` once both are
    verified. Requests for placeholder identifiers are rejected. A rerun resumes the same erasure.
    """

    def run_stage(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return read_or_build_table(spark, f"{output}/{name}", build_fn)

    input_ids_df = read_identifiers(spark, identifiers)
    requests_df = run_stage("requests", lambda: input_ids_df)
    if (
        not input_ids_df.subtract(requests_df)
        .union(requests_df.subtract(input_ids_df))
        .isEmpty()
    ):
        raise FileExistsError(f"{output} holds an erasure of other requests")

    log_df = stores.open_log(spark, log)
    store = stores.profile_store(spark, profile_cells)
    if store.commits():
        cells_df = profiles.whole_cells(store.read())
    else:
        cells_df = read_table(spark, "profile_cells", profile_cells)

    persons_df = identity.resolve_persons_excluding_hubs(log_df)
    resolved_df = materialize(erasure.resolve_requests(requests_df, persons_df))
    to_erase_df = materialize(
        erasure.find_identifiers_to_erase(resolved_df, persons_df)
    )
    combinations_df = materialize(
        erasure.find_combinations_to_erase(log_df, to_erase_df)
    )

    new_log_df = run_stage(
        "log", lambda: erasure.remove_erased_rows(log_df, combinations_df)
    )
    new_cells_df = run_stage(
        "profile_cells",
        lambda: erasure.join_erased_identifiers(cells_df, to_erase_df, "left_anti"),
    )
    output_ids_df = (
        identity.extract_identifier_links(new_log_df)
        .select("dst")
        .union(new_cells_df.select("row_key"))
    )
    erased_ids_df = to_erase_df.select("identifier")
    if (
        not BloomFilter(erased_ids_df)
        .suspects(output_ids_df.toDF("identifier"))
        .intersect(erased_ids_df)
        .isEmpty()
    ):
        raise RuntimeError(f"{output} still holds an erased identifier")
    return run_stage(
        "receipts",
        lambda: erasure.build_receipts(
            resolved_df, to_erase_df, combinations_df, cells_df
        ),
    )
