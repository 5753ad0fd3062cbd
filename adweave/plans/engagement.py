"""Ad engagement analyses: funnels, sessionization, reach and attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.functions.metrics import CLICK, IMPRESSION, WON
from adweave.functions.numbers import floor_div, null_to_zero
from adweave.functions.text import has_text, null_to_empty
from adweave.functions.times import SECONDS_PER_DAY, format_epoch_seconds
from adweave.operators.nearest import find_nearest_event
from adweave.plans.identity import with_person_id
from adweave.sources.ad_log import filter_identified_rows, filter_timestamped_rows
from adweave.storage.scratch import materialize

SESSION_GAP_SECONDS = 1800

_FUNNEL_STEPS = {
    "requested": "requestmode = 1",
    "won": WON,
    "shown": IMPRESSION,
    "clicked": CLICK,
}


def compute_funnel(log: DataFrame) -> DataFrame:
    """Count, per exchange, the ad opportunities that completed each step and all previous steps."""
    steps = list(_FUNNEL_STEPS)
    opportunities_df = (
        log.filter(has_text("sessionid"))
        .groupBy("sessionid")
        .agg(
            F.expr(
                f"min({null_to_zero('adplatformproviderid')}) AS adplatformproviderid"
            ),
            *(
                F.expr(f"bool_or(({condition}) IS TRUE) AS {step}")
                for step, condition in _FUNNEL_STEPS.items()
            ),
        )
    )
    return opportunities_df.groupBy("adplatformproviderid").agg(
        F.count("*").alias("n_chances"),
        *(
            F.expr(f"count_if({' AND '.join(steps[: i + 1])}) AS n_{step}")
            for i, step in enumerate(steps)
        ),
        F.expr("count_if(clicked AND NOT shown) AS n_click_without_show"),
    )


def sessionize(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each user's events into sessions wherever inactivity exceeds ``gap_seconds``.

    Events in one time bucket of ``gap_seconds`` cannot be further apart than that, so a session can
    only start at a bucket's first event. The window therefore sorts a user's buckets instead of
    their events, which bounds its size by the time range covered.
    """
    bucket_keys = ["user_id", "slot"]
    activity_df = materialize(
        filter_identified_rows(filter_timestamped_rows(log))
        .groupBy(
            "user_id",
            F.expr(f"{floor_div('seconds', gap_seconds)} AS slot"),
            F.expr(f"{null_to_empty('appid')} AS appid"),
        )
        .agg(
            F.min("seconds").alias("first"),
            F.max("seconds").alias("last"),
            F.count("*").alias("n_rows"),
            F.expr(f"count_if({CLICK}) AS n_clicks"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_seconds = F.col("first") - F.lag("last").over(user_window)
    session_starts_df = (
        activity_df.groupBy(*bucket_keys)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn(
            "opens", F.when(idle_seconds <= gap_seconds, None).otherwise(F.col("first"))
        )
        .select(*bucket_keys, F.max("opens").over(user_window).alias("start"))
    )
    return (
        activity_df.join(session_starts_df, bucket_keys)
        .groupBy("user_id", "start")
        .agg(
            F.expr(f"{format_epoch_seconds('start')} AS visit_start"),
            F.expr(f"{format_epoch_seconds('max(last)')} AS visit_end"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_clicks").alias("n_clicks"),
            F.count_distinct("appid").alias("n_apps"),
        )
        .drop("start")
    )


def compute_reach_and_frequency(log: DataFrame, persons_df: DataFrame) -> DataFrame:
    """Compute impressions, user and person reach, and frequency per ad order."""
    impressions_by_user = filter_identified_rows(
        log.filter(f"{IMPRESSION} AND adorderid != 0")
    ).groupBy("adorderid", "user_id")
    return (
        with_person_id(impressions_by_user.count(), persons_df)
        .groupBy("adorderid", "person_id")
        .agg(F.sum("count").alias("shows"), F.count("*").alias("users"))
        .groupBy("adorderid")
        .agg(
            F.sum("shows").alias("n_shows"),
            F.sum("users").alias("n_users"),
            F.count("*").alias("n_persons"),
            F.expr("count_if(shows >= 3) AS n_persons_3plus"),
            F.avg("shows").alias("frequency"),
        )
    )


def attribute_clicks(
    log: DataFrame, persons_df: DataFrame, lookback_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Attribute each click to the person's last impression of that ad order, across devices."""
    events_df = (
        filter_identified_rows(
            filter_timestamped_rows(
                log.filter(f"({IMPRESSION} OR {CLICK}) AND adorderid != 0")
            )
        )
        .groupBy("user_id", "adorderid", "requestmode", "seconds")
        .agg(F.expr(f"min({null_to_zero('adcreativeid')}) AS adcreativeid"))
    )
    attributed_df = find_nearest_event(
        with_person_id(events_df, persons_df),
        ["person_id", "adorderid"],
        probe="requestmode = 3",
        within=lookback_seconds,
        payload="adcreativeid",
    )
    return attributed_df.selectExpr(
        "person_id",
        "adorderid",
        f"{format_epoch_seconds('seconds')} AS click_time",
        f"{format_epoch_seconds('match_seconds')} AS show_time",
        "match_payload AS adcreativeid",
        "seconds - match_seconds AS delay_seconds",
    )
