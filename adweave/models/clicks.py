"""Click-through rate (CTR) prediction for ad impressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.functions.identifiers import FIRST_IDENTIFIER
from adweave.functions.metrics import CLICK, IMPRESSION
from adweave.functions.text import has_text
from adweave.functions.times import format_epoch_seconds
from adweave.models import learning
from adweave.operators.joins import lookup_join
from adweave.sources.ad_log import filter_timestamped_rows
from adweave.storage.scratch import materialize

FEATURES = {
    "slot": "adspacetype",
    "media": "mediatype",
    "exchange": "adplatformproviderid",
    "advertiser": "advertisersid",
    "app_kind": "apptype",
    "advertiser_in_app_kind": "concat(advertisersid, '/', apptype)",
    "system": "client",
    "device_kind": "devicetype",
    "network": "networkmannername",
    "hour": "substring(requestdate, 12, 2)",
}
NUM_FEATURES = 1 << 15
PRIOR_STRENGTH = 5.0

SMOOTHING_IMPRESSIONS = 5
"""Number of pseudo-impressions at the global CTR used to smooth each user's CTR."""


def extract_impressions(log_df: DataFrame) -> DataFrame:
    """Return each session's first impression with its time, features and session click label."""
    events_df = filter_timestamped_rows(
        log_df.filter(f"({IMPRESSION} OR {CLICK}) AND {has_text('sessionid')}")
    )
    feature_exprs = learning.build_categorical_exprs(
        FEATURES | {"user_id": FIRST_IDENTIFIER}
    )
    impression_struct = f"struct(seconds, {', '.join(FEATURES)}, user_id)"
    return (
        events_df.selectExpr("sessionid", "requestmode", "seconds", *feature_exprs)
        .groupBy("sessionid")
        .agg(
            F.expr(f"min(IF(requestmode = 2, {impression_struct}, NULL)) AS show"),
            F.expr("max(int(requestmode = 3)) AS clicked"),
        )
        .filter("show IS NOT NULL")
        .selectExpr(
            "sessionid",
            f"{format_epoch_seconds('show.seconds')} AS show_time",
            "clicked",
            "show.*",
        )
    )


def score_impressions(
    log_df: DataFrame, first_scored_day: str, model_dir: str
) -> DataFrame:
    """Train on impressions before ``first_scored_day``; predict ``click_probability`` for the rest."""
    is_train = F.col("show_time") < first_scored_day
    impressions_df = _with_user_lift(
        materialize(extract_impressions(log_df)), is_train, model_dir
    )
    examples_df = learning.with_features(
        materialize(impressions_df), [*FEATURES, "user_lift"], NUM_FEATURES
    )
    model = learning.fit_classifier(
        examples_df.filter(is_train), "clicked", model_dir, PRIOR_STRENGTH
    )
    scored_df = learning.with_probability(
        model, examples_df.filter(~is_train), "click_probability"
    )
    scored_df = scored_df.select(
        "sessionid", "show_time", "clicked", "click_probability"
    )
    metrics_df = learning.evaluate_classifier(
        scored_df, F.col("clicked") == 1, F.col("click_probability")
    )
    learning.save_evaluation_metrics(metrics_df, model_dir)
    return scored_df


def _with_user_lift(
    impressions_df: DataFrame, is_train: Column, model_dir: str
) -> DataFrame:
    """Add ``user_lift``, the log ratio of smoothed user CTR to global CTR in the training set.

    The per-user counts are saved with the model. Training rows use leave-one-out user counts.
    """
    train_df = impressions_df.filter(is_train)
    (global_ctr,) = train_df.selectExpr(
        "(count_if(clicked = 1) + 1) / (count(*) + 2)"
    ).first()
    count_aggs = F.count("*").alias("n_shows"), F.sum("clicked").alias("n_clicks")
    train_df.filter("user_id != ''").groupBy("user_id").agg(*count_aggs).write.parquet(
        f"{model_dir}/users"
    )
    user_counts_df = impressions_df.sparkSession.read.parquet(f"{model_dir}/users")
    n_excluded = is_train.cast("int")
    smoothed_clicks = (
        F.col("n_clicks")
        - n_excluded * F.col("clicked")
        + SMOOTHING_IMPRESSIONS * global_ctr
    )
    lift = F.log(
        smoothed_clicks
        / (F.col("n_shows") - n_excluded + SMOOTHING_IMPRESSIONS)
        / global_ctr
    )
    joined_df = lookup_join(impressions_df, user_counts_df, ["user_id"], stored=True)
    return joined_df.select(
        *impressions_df.columns, F.coalesce(lift, F.lit(0)).alias("user_lift")
    )
