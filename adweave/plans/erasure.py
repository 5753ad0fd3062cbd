"""Identify and erase the data of persons who opt out.

Identity resolution excludes hubs, so a placeholder identifier shared by unrelated users never
triggers an erasure. All other identifiers in a log row belong to one person, so no row is counted
for two persons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.identifiers import ALL_IDENTIFIERS
from adweave.operators.filters import BloomFilter
from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize


def resolve_requests(requests_df: DataFrame, persons_df: DataFrame) -> DataFrame:
    """Map each requested ``identifier`` to its ``person_id``: itself if unknown, null for a hub."""
    return requests_df.join(persons_df, "identifier", "left").selectExpr(
        "identifier", "IF(is_hub, NULL, coalesce(person_id, identifier)) AS person_id"
    )


def find_identifiers_to_erase(
    resolved_df: DataFrame, persons_df: DataFrame
) -> DataFrame:
    """Return every ``identifier`` of the persons to erase, with its ``person_id``.

    ``resolved_df`` is the materialized output of :func:`resolve_requests`.
    """
    accepted_df = resolved_df.filter("person_id IS NOT NULL")
    person_ids_df = materialize(accepted_df.select("person_id").distinct())
    linked_ids_df = lookup_join(
        persons_df, person_ids_df, ["person_id"], "left_semi", stored=True
    )
    return linked_ids_df.select(accepted_df.columns).union(accepted_df).distinct()


def find_combinations_to_erase(log: DataFrame, erased_ids_df: DataFrame) -> DataFrame:
    """Return the log's ``identifiers`` arrays that contain an erased identifier.

    Each array comes with its ``person_id`` and log row count ``n_rows``.
    """
    identifiers_df = log.selectExpr(f"{ALL_IDENTIFIERS} AS identifiers")
    candidates_df = (
        BloomFilter(erased_ids_df.select("identifier"))
        .suspects(
            identifiers_df.withColumn("identifier", F.explode_outer("identifiers"))
        )
        .groupBy("identifiers", "identifier")
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        lookup_join(candidates_df, erased_ids_df, ["identifier"], "inner")
        .drop("identifier")
        .distinct()
    )


def remove_erased_rows(log: DataFrame, combinations_df: DataFrame) -> DataFrame:
    """Drop log rows that match the materialized ``combinations_df``, leaving the rest unchanged.

    Log rows are wide, so only Bloom filter matches are shuffled for the exact anti join.
    """
    keyed_df = log.withColumn("identifiers", F.expr(ALL_IDENTIFIERS))
    erased_keys_df = combinations_df.select("identifiers")
    bloom_filter = BloomFilter(erased_keys_df)
    candidates_df = bloom_filter.suspects(keyed_df)
    counts_df = candidates_df.selectExpr("identifiers", "1 AS n_rows")
    false_positives_df = lookup_join(
        candidates_df,
        erased_keys_df,
        ["identifiers"],
        "left_anti",
        key_counts=counts_df,
    )
    return (
        bloom_filter.cleared(keyed_df)
        .unionByName(false_positives_df)
        .select(log.columns)
    )


def join_erased_identifiers(
    cells_df: DataFrame, erased_ids_df: DataFrame, how: str
) -> DataFrame:
    """Join profile cells to the erased identifiers.

    Use ``inner`` for the cells to delete, or ``left_anti`` for the cells to retain.
    """
    erased_keys_df = erased_ids_df.withColumnRenamed("identifier", "row_key")
    return lookup_join(cells_df, erased_keys_df, ["row_key"], how, stored=True)


def build_receipts(
    resolved_df: DataFrame,
    erased_ids_df: DataFrame,
    combinations_df: DataFrame,
    cells_df: DataFrame,
) -> DataFrame:
    """Return each request's ``outcome`` and its person's erased identifier, row and cell counts."""
    count_cols = ["n_identifiers", "n_log_rows", "n_cells"]
    totals_df = materialize(
        erased_ids_df.selectExpr("person_id", "1L", "0L", "0L")
        .toDF("person_id", *count_cols)
        .union(combinations_df.selectExpr("person_id", "0L", "n_rows", "0L"))
        .union(
            join_erased_identifiers(cells_df, erased_ids_df, "inner").selectExpr(
                "person_id", "0L", "0L", "1L"
            )
        )
        .groupBy("person_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return lookup_join(resolved_df, totals_df, ["person_id"], stored=True).selectExpr(
        "identifier",
        "IF(person_id IS NULL, 'refused', 'erased') AS outcome",
        "person_id",
        *(f"coalesce({name}, 0) AS {name}" for name in count_cols),
    )
