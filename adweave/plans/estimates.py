"""Bounded-size summaries for aggregates whose exact computation would retain every value."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.metrics import WON
from adweave.functions.numbers import finite_or_null, null_to_zero
from adweave.functions.text import split_keywords, null_to_empty
from adweave.operators.joins import lookup_join
from adweave.sources.ad_log import filter_identified_rows, filter_timestamped_rows
from adweave.storage.scratch import materialize

ALL_DAYS = "all"
SKETCH_PRECISION = 14
"""2^14 registers give a standard error of 0.8% and use at most about 8 kB."""

QUANTILE_ACCURACY = 1000
"""A quantile's relative rank error is at most ``1 / QUANTILE_ACCURACY``."""


def reach_sketches(log: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the users per app and day."""
    return (
        filter_identified_rows(filter_timestamped_rows(log))
        .selectExpr(
            f"{null_to_empty('appid')} AS appid",
            "left(requestdate, 10) AS log_day",
            "user_id",
        )
        .groupBy("appid", "log_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )


def estimate_app_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct users per app, for each day and for ``all`` days, using only the sketches.

    Sketches for the same app and day are merged, so sketches of late-arriving data can be appended.
    """
    periods = F.expr(f"explode(array(log_day, '{ALL_DAYS}'))")
    return (
        sketches_df.withColumn("log_day", periods)
        .groupBy("appid", "log_day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_win_price_quantiles(log: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile winning price per exchange and ad slot type."""
    group_keys = ["adplatformproviderid", "adspacetype"]
    quantiles = F.percentile_approx("winprice", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        log.filter(f"{WON} AND {finite_or_null('winprice')} > 0")
        .groupBy(*(F.expr(f"{null_to_zero(key)} AS {key}") for key in group_keys))
        .agg(F.count("*").alias("n_wins"), quantiles.alias("q"))
        .selectExpr(*group_keys, "n_wins", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_frequent_keywords(
    log: DataFrame, stop_words_df: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return keywords that make up at least ``min_share`` of occurrences, excluding stop words.

    Callers only need approximate counts, but these are exact: each task shuffles one count per
    word, and the final aggregation is distributed, unlike a merge of frequent-item sketches.
    """
    words_df = (
        log.selectExpr(f"explode({split_keywords('keywords')}) AS word")
        .groupBy("word")
        .count()
    )
    counts_df = materialize(lookup_join(words_df, stop_words_df, ["word"], "left_anti"))
    total = counts_df.agg(F.sum("count")).scalar()
    # Use Decimal because floating-point rounding could drop a keyword exactly at the threshold.
    frequent_df = counts_df.filter(F.col("count") >= total * Decimal(str(min_share)))
    return frequent_df.toDF("keyword", "approx_count")
