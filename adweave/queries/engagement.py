"""Queries for funnels, sessions, reach, attribution and approximate aggregates over the log."""

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs.reach import update_app_reach
from adweave.plans import engagement, estimates
from adweave.plans.identity import resolve_persons
from adweave.sources.dataset import Dataset
from adweave.storage.scratch import new_scratch_path


def ad_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funnel from request to win, impression and click for each exchange."""
    return engagement.compute_funnel(Dataset(spark, folder).log())


def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's log rows with a 30-minute inactivity timeout."""
    return engagement.sessionize(Dataset(spark, folder).log())


def person_reach_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reach and frequency per order, deduplicating persons across devices."""
    log = Dataset(spark, folder).log()
    return engagement.compute_reach_and_frequency(log, resolve_persons(log))


def click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each click to the person's last impression of that order (one-day lookback)."""
    log = Dataset(spark, folder).log()
    return engagement.attribute_clicks(log, resolve_persons(log))


def approx_app_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and overall distinct users per app from stored sketches."""
    log_path = Dataset(spark, folder).path("ad_log")
    return update_app_reach(spark, log_path, new_scratch_path(spark, "reach"))


def approx_win_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate win price quantiles per exchange and ad slot to guide bidding."""
    return estimates.estimate_win_price_quantiles(Dataset(spark, folder).log())


def approx_frequent_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Find keywords with at least 0.2% of all occurrences, as trends or stop word candidates."""
    dataset = Dataset(spark, folder)
    return estimates.find_frequent_keywords(dataset.log(), dataset.stop_words())
