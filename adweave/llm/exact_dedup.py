"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Every input partition becomes a sorted run with one entry per digest, holding the best row and a
count. Each round merges ``fan_in`` adjacent runs into the first of them, as in a binomial tree,
until one run is left. Runs are partitioned across tasks by digest, so no run has to fit on one
executor, and a text with a billion duplicates is a single entry per run. Texts are read once and
are never shuffled.

To guard against hash collisions, entries are merged only if they match on both the SHA-256 digest
and ``witness``, an independent checksum of the text and its length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.llm.tables import select_doc_texts, exclude_docs
from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize

_DEDUP_KEYS = ["digest", "witness"]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    fan_in: int = 16,
) -> DataFrame:
    """Return each ``doc_id`` with ``keep_id``, ``group_size``, ``kept`` and the binary ``digest``.

    Texts are duplicates if they are identical after ``normalise``. Each group keeps the text with
    the most code points before normalisation, with ties broken by smallest id.

    Null texts are treated as empty, and empty texts are duplicates of each other. Long texts are
    not truncated. Duplicate input rows are each counted and each produce an output row. Rows with a
    null id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    normalised = select_doc_texts(docs).select(
        "doc_id",
        F.length("text").alias("length"),
        normalise(F.col("text")).alias("plain"),
    )
    entries = materialize(
        normalised.select(
            "doc_id",
            "length",
            F.unhex(F.sha2("plain", 256)).alias("digest"),
            F.xxhash64("plain", F.octet_length("plain")).alias("witness"),
            F.spark_partition_id().alias("run"),
        )
    )
    duplicate_groups = materialize(merge_runs(entries, fan_in).filter("group_size > 1"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(
        entries.drop("length", "run"), duplicate_groups, _DEDUP_KEYS, stored=True
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge runs of materialized entries into a ``keep_id`` and ``group_size`` per distinct text."""
    if fan_in < 2:
        raise ValueError("a round must merge at least two runs")
    (last_run,) = entries.agg(F.coalesce(F.max("run"), F.lit(0))).first()
    merged = entries.select(
        "run",
        *_DEDUP_KEYS,
        F.struct(F.negative("length").alias("shortness"), "doc_id").alias("best"),
        F.lit(1).alias("group_size"),
    )
    stride = 1
    while stride <= max(last_run, 1):
        stride *= fan_in
        target_run = F.col("run") - F.col("run") % stride
        # Spark uses sort-based aggregation for the minimum of a struct: the map side sorts and
        # partially aggregates its runs, and the reduce side merges them, spilling if needed.
        merged = merged.groupBy(target_run.alias("run"), *_DEDUP_KEYS).agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
    return merged.select(
        *_DEDUP_KEYS, F.col("best.doc_id").alias("keep_id"), "group_size"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Return one copy of each row kept by :func:`find_exact_duplicates`, with all its columns.

    Only rows with a duplicate or null id are shuffled for row-level deduplication.
    """
    flagged_ids = materialize(
        find_exact_duplicates(docs, normalise)
        .filter("group_size > 1")
        .groupBy("doc_id")
        .agg(F.every("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    has_id = F.col("doc_id").isNotNull()
    retained_ids = flagged_ids.filter("kept").select("doc_id")
    duplicate_rows = docs.join(
        retained_ids, docs["doc_id"] == retained_ids["doc_id"], "left_semi"
    )
    deduplicated = duplicate_rows.union(docs.filter(~has_id)).dropDuplicates(
        ["doc_id", "text"]
    )
    return exclude_docs(docs.filter(has_id), flagged_ids).union(deduplicated)
