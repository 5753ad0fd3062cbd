"""Model queries. Each fits a model on the dataset's log and saves it to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs import models as jobs
from adweave.sources.dataset import Dataset
from adweave.storage.scratch import new_scratch_path

FIRST_SCORED_DAY = "2024-06-15"
SEED_AUDIENCE_APP = "QelmoTV"


def _get_job_paths(spark: SparkSession, folder: str, *tables: str) -> list[str]:
    return [*map(Dataset(spark, folder).path, tables), new_scratch_path(spark, "model")]


def click_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict click probability for the last days' impressions, training on earlier days."""
    return jobs.score_clicks(
        spark, *_get_job_paths(spark, folder, "ad_log"), FIRST_SCORED_DAY
    )


def win_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the price of the last days' winning bids, training on earlier days."""
    return jobs.predict_win_prices(
        spark, *_get_job_paths(spark, folder, "ad_log"), FIRST_SCORED_DAY
    )


def user_interest_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into eight segments by the keywords of the content they view."""
    return jobs.segment_users(
        spark, *_get_job_paths(spark, folder, "ad_log", "stop_words")
    )


def lookalike_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Score how closely each user's content interests match those of the seed app's users."""
    paths = _get_job_paths(spark, folder, "ad_log", "app_dict_lines", "stop_words")
    return jobs.find_lookalikes(spark, *paths, SEED_AUDIENCE_APP)


def identity_probable_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of persons with no shared identifier whose behaviour makes a match likely."""
    return jobs.link_persons(spark, *_get_job_paths(spark, folder, "ad_log"))
