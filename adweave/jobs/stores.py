"""Persistent tables that jobs update across runs."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.functions.metrics import METRICS_SCHEMA
from adweave.plans.identity import PERSONS_SCHEMA
from adweave.plans.profiles import CELL_KEY, CELL_PARTS_SCHEMA
from adweave.sources.ad_log import LOG_SCHEMA, read_log
from adweave.sources.dataset import SCHEMAS
from adweave.sources.dictionaries import APP_NAMES_SCHEMA
from adweave.storage.commits import (
    COMMIT_NO,
    Commit,
    CommitTable,
    SumTable,
    UpsertTable,
)

COMPACTION_THRESHOLD = 32

_STORE_DATE_RANGE_PATTERN = re.compile(
    r"(?P<store>.+)@(?P<first>[\d-]{10})(\.\.(?P<last>[\d-]{10}))?"
)


def log_store(spark: SparkSession, path: str) -> CommitTable:
    """Return the typed log table, partitioned by ``log_day``."""
    return CommitTable(
        spark, path, f"{LOG_SCHEMA}, log_day string", partition_by=["log_day"]
    )


def open_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed log from plain Parquet, or from a :func:`log_store` with an optional date range.

    ``store@2024-06-16`` and ``store@2024-06-10..2024-06-16`` read only the matching partitions.
    """
    range_match = _STORE_DATE_RANGE_PATTERN.fullmatch(path)
    store = log_store(spark, range_match["store"] if range_match else path)
    if not store.commits():
        return read_log(spark, path)
    log_df = store.read()
    if range_match:
        log_df = log_df.filter(
            F.col("log_day").between(
                range_match["first"], range_match["last"] or range_match["first"]
            )
        )
    return log_df.drop("log_day")


def daily_metrics_store(spark: SparkSession, path: str) -> SumTable:
    """Return the table of the nine metrics aggregated by day and province."""
    schema = f"log_day string, provincename string, {METRICS_SCHEMA}"
    return SumTable(spark, path, schema, ["log_day", "provincename"])


def app_name_store(spark: SparkSession, path: str) -> UpsertTable:
    """Return the lookup table mapping app packages to display names."""
    return UpsertTable(
        spark, path, APP_NAMES_SCHEMA, ["appid"], compact_after=COMPACTION_THRESHOLD
    )


def area_store(spark: SparkSession, path: str) -> UpsertTable:
    """Return the business area cache, keyed by geohash."""
    return UpsertTable(
        spark,
        path,
        SCHEMAS["area_cache"],
        ["geohash"],
        compact_after=COMPACTION_THRESHOLD,
    )


def person_store(spark: SparkSession, path: str) -> UpsertTable:
    """Return the identifier-to-person mapping table."""
    return UpsertTable(
        spark, path, PERSONS_SCHEMA, ["identifier"], compact_after=COMPACTION_THRESHOLD
    )


class RunTable(UpsertTable):
    """An upsert table whose key includes ``run_day``.

    Each run's files contain a single day, so reading one day skips other files without partition
    directories, and compaction has no benefit. Only days written more than once need merging.
    """

    def _fold(self, history_df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        run_days_df = history_df.groupBy("run_day").agg(
            (F.min(COMMIT_NO) < F.max(COMMIT_NO)).alias("rerun")
        )
        rerun_days = [day for day, _ in run_days_df.filter("rerun").collect()]
        is_rerun = F.col("run_day").isin(rerun_days)
        single_run_df = history_df.filter(~is_rerun).select(*self.columns)
        if not rerun_days:
            return single_run_df
        return single_run_df.union(super()._fold(history_df.filter(is_rerun), commits))


def profile_store(spark: SparkSession, path: str) -> RunTable:
    """Return the table of profile cells."""
    return RunTable(
        spark, path, CELL_PARTS_SCHEMA, CELL_KEY, sort_by=["run_day", "row_key"]
    )


def profile_owner_store(spark: SparkSession, path: str) -> RunTable:
    """Return the per-run identifier-to-person mapping stored with the person profiles at ``path``."""
    schema = f"{PERSONS_SCHEMA}, run_day string"
    keys = ["run_day", "identifier"]
    return RunTable(spark, f"{path}/owners", schema, keys, sort_by=keys)


def reach_store(spark: SparkSession, path: str) -> CommitTable:
    """Return the table of distinct-user sketches per app and day."""
    return CommitTable(
        spark, path, "appid string, log_day string, n_rows bigint, users binary"
    )
