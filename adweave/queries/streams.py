"""Streaming queries. Each runs until it has processed all available log data."""

from pyspark.sql import DataFrame, SparkSession

from adweave.sources.dataset import Dataset
from adweave.storage.scratch import new_scratch_path
from adweave.streaming import clicks, events, metrics, users


def _get_job_paths(spark: SparkSession, folder: str, *tables: str) -> list[str]:
    return [
        *map(Dataset(spark, folder).path, tables),
        new_scratch_path(spark, "stream"),
    ]


def stream_hourly_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the nine KPIs per hour and province."""
    return metrics.stream_hourly_metrics(
        spark, *_get_job_paths(spark, folder, "ad_log")
    )


def stream_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily tag profile for each user."""
    paths = _get_job_paths(
        spark, folder, "ad_log", "app_dict_lines", "stop_words", "device_dict_lines"
    )
    return users.stream_daily_profiles(spark, *paths)


def stream_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each identifier to a person."""
    return users.stream_persons(spark, *_get_job_paths(spark, folder, "ad_log"))


def stream_event_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate events, keeping each event's first line and counting its occurrences."""
    deduplicated = events.stream_distinct_events(
        spark, *_get_job_paths(spark, folder, "ad_log_lines")
    )
    return deduplicated.select(
        "line_no", "sessionid", "requestmode", "requestdate", "n_copies"
    )


def stream_show_click_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each impression to the first click that follows it within an hour."""
    return clicks.stream_matches(spark, *_get_job_paths(spark, folder, "ad_log"))


def stream_click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect users who click five or more ads within a minute, a sign of bot traffic."""
    return clicks.stream_bursts(spark, *_get_job_paths(spark, folder, "ad_log"))
