"""Streaming impression-to-click attribution and click burst detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.functions.metrics import CLICK, IMPRESSION
from adweave.functions.text import has_text
from adweave.functions.times import SECONDS_PER_HOUR, format_epoch_seconds
from adweave.jobs.stores import COMPACTION_THRESHOLD
from adweave.operators.nearest import find_nearest_event
from adweave.sources.ad_log import (
    LOG_SCHEMA,
    filter_identified_rows,
    filter_timestamped_rows,
)
from adweave.storage.commits import UpsertTable
from adweave.streaming.history import EventHistory
from adweave.streaming.runner import read_stream, run_stream

BURST_WINDOW = 60
BURST_SLIDE = 30


def stream_matches(
    spark: SparkSession, log: str, folder: str, *, within: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Match each impression to its session's first click in the next ``within`` seconds.

    Unmatched impressions are stored with a null click time and updated when the click arrives.
    Events may arrive out of order.
    """
    history = EventHistory(
        spark,
        f"{folder}/events",
        "sessionid string, is_show boolean",
        "sessionid",
        within,
    )
    table = UpsertTable(
        spark,
        f"{folder}/matches",
        "sessionid string, show_time string, click_time string, delay_seconds bigint",
        ["sessionid", "show_time"],
        compact_after=COMPACTION_THRESHOLD,
    )

    def upsert_matches(batch_df: DataFrame, label: str) -> None:
        events_df = history.add(batch_df, label).filter("starts_here OR NOT is_show")
        matches_df = find_nearest_event(
            events_df.withColumnRenamed("slot", "show_slot"),
            ["sessionid", "show_slot"],
            probe="is_show",
            within=within,
            forward=True,
        ).selectExpr(
            "sessionid",
            f"{format_epoch_seconds('seconds')} AS show_time",
            f"{format_epoch_seconds('match_seconds')} AS click_time",
            "match_seconds - seconds AS delay_seconds",
        )
        table.commit(matches_df, label)

    events_df = (
        filter_timestamped_rows(read_stream(spark, log, LOG_SCHEMA))
        .filter(f"({IMPRESSION} OR {CLICK}) AND {has_text('sessionid')}")
        .selectExpr("sessionid", "requestmode = 2 AS is_show", "seconds")
    )
    run_stream(events_df, folder, upsert_matches)
    return table.read()


def stream_bursts(
    spark: SparkSession, log: str, folder: str, *, min_clicks: int = 5
) -> DataFrame:
    """Alert when a user clicks at least ``min_clicks`` distinct ads in a one-minute window.

    Sliding windows start at :00 and :30. Counts only grow, so alerts are updated but never
    retracted.
    """
    history = EventHistory(
        spark,
        f"{folder}/clicks",
        "user_id string, sessionid string",
        "user_id",
        BURST_WINDOW,
    )
    table = UpsertTable(
        spark,
        f"{folder}/alerts",
        "user_id string, window_start string, n_clicks bigint",
        ["user_id", "window_start"],
        compact_after=COMPACTION_THRESHOLD,
    )
    offsets = ", ".join(map(str, range(0, BURST_WINDOW, BURST_SLIDE)))

    def upsert_alerts(batch_df: DataFrame, label: str) -> None:
        alerts_df = (
            history.add(batch_df, label)
            .selectExpr("*", f"explode(array({offsets})) AS offset")
            .selectExpr("*", f"slot * {BURST_WINDOW} + offset AS start")
            .filter(f"seconds >= start AND seconds < start + {BURST_WINDOW}")
            .groupBy("user_id", "start")
            .agg(F.count_distinct("sessionid").alias("n_clicks"))
            .filter(F.col("n_clicks") >= min_clicks)
            .selectExpr(
                "user_id",
                f"{format_epoch_seconds('start')} AS window_start",
                "n_clicks",
            )
        )
        table.commit(alerts_df, label)

    clicks_df = read_stream(spark, log, LOG_SCHEMA).filter(
        f"requestmode = 3 AND {has_text('sessionid')}"
    )
    run_stream(
        filter_identified_rows(filter_timestamped_rows(clicks_df)).select(
            "user_id", "sessionid", "seconds"
        ),
        folder,
        upsert_alerts,
    )
    return table.read()
