"""Streaming jobs for daily user tag profiles and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from adweave.functions.times import extract_log_day
from adweave.jobs.stores import COMPACTION_THRESHOLD, person_store
from adweave.plans import families
from adweave.plans.identity import (
    extract_identifier_links,
    compute_person_upserts,
    resolve_persons_from_links,
)
from adweave.plans.tagging import (
    apply_dictionaries,
    generate_candidate_tags,
    sum_weights,
)
from adweave.sources import dictionaries
from adweave.sources.ad_log import LOG_SCHEMA, filter_identified_rows
from adweave.storage.commits import SumTable
from adweave.streaming.runner import read_stream, run_stream


def stream_daily_profiles(
    spark: SparkSession,
    log: str,
    app_dictionary: str,
    stop_words: str,
    device_dictionary: str,
    folder: str,
) -> DataFrame:
    """Accumulate tag weights by user and event date as log files arrive."""
    keys = ["user_id", "log_day"]
    table = SumTable(
        spark,
        f"{folder}/profiles",
        "user_id string, log_day string, tag string, weight bigint",
        [*keys, "tag"],
        partition_by=["log_day"],
        compact_after=COMPACTION_THRESHOLD,
    )
    tag_families = families.build_default_families(
        dictionaries.read_app_names(spark, app_dictionary),
        dictionaries.read_device_codes(spark, device_dictionary),
        dictionaries.read_stop_words(spark, stop_words),
    )

    def add_weights(candidates_df: DataFrame, label: str) -> None:
        table.commit(
            sum_weights(apply_dictionaries(candidates_df, tag_families, keys), keys),
            label,
        )

    log_df = filter_identified_rows(read_stream(spark, log, LOG_SCHEMA))
    dated_df = log_df.selectExpr("*", f"{extract_log_day('requestdate')} AS log_day")
    run_stream(
        generate_candidate_tags(dated_df, tag_families, keys), folder, add_weights
    )
    return table.read()


def stream_persons(spark: SparkSession, log: str, folder: str) -> DataFrame:
    """Update the identifier-to-person mapping as log files arrive."""
    table = person_store(spark, f"{folder}/persons")

    def upsert_persons(links_df: DataFrame, label: str) -> None:
        if not table.commits():
            table.commit(resolve_persons_from_links(links_df), label)
        elif not table.find(label):
            table.commit(compute_person_upserts(table.read(), links_df), label)

    run_stream(
        extract_identifier_links(read_stream(spark, log, LOG_SCHEMA)),
        folder,
        upsert_persons,
    )
    return table.read()
