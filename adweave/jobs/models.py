"""Train models on a stored log. Each job saves its model to ``output``, which must be a new path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.jobs.stores import open_log
from adweave.models import clicks, interests, links, prices
from adweave.plans import families
from adweave.plans.tagging import compute_tag_weights
from adweave.sources.dictionaries import read_app_names, read_stop_words


def score_clicks(
    spark: SparkSession, log: str, output: str, first_day: str
) -> DataFrame:
    """Train on impressions before ``first_day`` and predict click probabilities from that day on."""
    return clicks.score_impressions(open_log(spark, log), first_day, output)


def predict_win_prices(
    spark: SparkSession, log: str, output: str, first_day: str
) -> DataFrame:
    """Train on winning bids before ``first_day`` and predict win prices from that day on."""
    return prices.predict_prices(open_log(spark, log), first_day, output)


def _load_keyword_tags(spark: SparkSession, log: str, stop_words: str) -> DataFrame:
    keyword_family = families.build_keyword_family(read_stop_words(spark, stop_words))
    return compute_tag_weights(open_log(spark, log), [keyword_family])


def segment_users(
    spark: SparkSession,
    log: str,
    stop_words: str,
    output: str,
    *,
    segments: int = interests.N_SEGMENTS,
) -> DataFrame:
    """Group users into interest segments by their keywords."""
    return interests.segment_users(
        _load_keyword_tags(spark, log, stop_words), output, segments
    )


def find_lookalikes(
    spark: SparkSession,
    log: str,
    app_dictionary: str,
    stop_words: str,
    output: str,
    app: str,
) -> DataFrame:
    """Score all users by keyword similarity to the seed audience of ``app`` users."""
    app_family = families.build_app_family(read_app_names(spark, app_dictionary))
    app_tags_df = compute_tag_weights(open_log(spark, log), [app_family])
    seed_audience_df = app_tags_df.filter(F.col("tag") == families.APP_PREFIX + app)
    return interests.score_lookalikes(
        _load_keyword_tags(spark, log, stop_words), seed_audience_df, output
    )


def link_persons(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Predict which separately resolved persons are likely to be the same individual."""
    return links.predict_links(open_log(spark, log), output)
