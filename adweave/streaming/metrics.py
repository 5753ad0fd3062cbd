"""Streaming aggregation of the nine KPIs by hour and province."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.functions.metrics import METRICS_SCHEMA
from adweave.jobs.stores import COMPACTION_THRESHOLD
from adweave.plans.reports import build_kpi_report
from adweave.sources.ad_log import LOG_SCHEMA, filter_timestamped_rows
from adweave.storage.commits import UpsertTable
from adweave.streaming.runner import read_stream, run_stream

STATE_PARTITIONS = 4
"""A few partitions suffice: tasks pre-aggregate before the shuffle, and a year of state by hour
and province is under a million rows."""


def stream_hourly_metrics(spark: SparkSession, log: str, folder: str) -> DataFrame:
    """Update the nine KPIs by hour and province as log files arrive."""
    keys = ["hour_start", "provincename"]
    schema = f"hour_start string, provincename string, {METRICS_SCHEMA}"
    table = UpsertTable(
        spark, f"{folder}/report", schema, keys, compact_after=COMPACTION_THRESHOLD
    )
    hour_start = F.expr("concat(left(requestdate, 13), ':00:00') AS hour_start")
    totals_df = build_kpi_report(
        filter_timestamped_rows(read_stream(spark, log, LOG_SCHEMA)),
        [hour_start, "provincename"],
    )
    # A replayed batch must be recomputed for Spark to commit its state, so it cannot be skipped by
    # label. It produces the same totals, which makes the upsert idempotent.
    run_stream(
        totals_df,
        folder,
        lambda batch_df, _: table.commit(batch_df),
        state_partitions=STATE_PARTITIONS,
    )
    return table.read()
