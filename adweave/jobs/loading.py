"""Ingest raw log files and dictionaries into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.functions.times import extract_log_day
from adweave.jobs import stores
from adweave.jobs.stores import open_log
from adweave.plans import quality
from adweave.sources.ad_log import parse_log, read_raw_log
from adweave.sources.dictionaries import read_app_names
from adweave.sources.lines import read_lines
from adweave.storage.commits import COMMIT_NO, INITIAL_LABEL
from adweave.storage.deliveries import DeliveryManifest
from adweave.storage.outputs import replace_table
from adweave.storage.scratch import materialize


def log_to_parquet(spark: SparkSession, raw_log: str, output: str) -> DataFrame:
    """Parse complete raw log lines into a typed Parquet table, overwriting any existing output."""
    return replace_table(read_raw_log(spark, raw_log), output)


def validate_log_files(spark: SparkSession, raw_log: str, quarantine: str) -> DataFrame:
    """Report data quality per input file and quarantine the lines that ingestion would drop."""
    rejected_df = read_lines(spark, raw_log, where=quality.IS_TOO_SHORT)
    replace_table(quality.with_field_count(rejected_df), quarantine)
    return quality.validate_files(read_lines(spark, raw_log, numbered=False))


def load_log_files(
    spark: SparkSession, raw_log: str, store: str, *, history: str | None = None
) -> DataFrame:
    """Incrementally load new files into the day-partitioned log store and return row counts per day.

    ``history`` is a typed log used to bootstrap the store. Late-arriving rows are written to the
    partition for their event date.
    """

    def with_log_day(log_df: DataFrame) -> DataFrame:
        return log_df.selectExpr("*", f"{extract_log_day('requestdate')} AS log_day")

    table = stores.log_store(spark, store)
    if history:
        table.commit(with_log_day(open_log(spark, history)), INITIAL_LABEL)
    lines_df = read_lines(spark, raw_log, numbered=False)
    DeliveryManifest(table).load(
        lines_df, lambda new_lines_df: with_log_day(parse_log(new_lines_df))
    )

    initial_commit = table.find(INITIAL_LABEL)
    is_initial_load = F.col(COMMIT_NO) == (
        initial_commit.number if initial_commit else 0
    )
    return (
        table.history()
        .groupBy("log_day")
        .agg(
            F.count_if(is_initial_load).alias("n_before"),
            F.count_if(~is_initial_load).alias("n_added"),
            F.count("*").alias("n_after"),
        )
    )


def load_app_dictionary(
    spark: SparkSession, app_dictionary: str, store: str, *, label: str | None = None
) -> DataFrame:
    """Upsert the app dictionary into its lookup table, unless ``label`` is already committed."""
    table = stores.app_name_store(spark, store)
    table.commit(read_app_names(spark, app_dictionary), label)
    app_names_df = table.read()
    # Merging commits loses the size estimate that jobs need to broadcast the table, so materialize it.
    return app_names_df if len(table.live_commits()) == 1 else materialize(app_names_df)
