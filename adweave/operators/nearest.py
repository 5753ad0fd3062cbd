"""As-of join with a time tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.functions.numbers import floor_div


def find_nearest_event(
    df: DataFrame,
    keys: Sequence[str],
    *,
    probe: str,
    within: int,
    forward: bool = False,
    payload: str = "0",
) -> DataFrame:
    """Match each probe to the nearest event with the same key up to ``within`` seconds earlier.

    ``df`` must contain ``keys`` and ``seconds``. The SQL predicate ``probe`` is true for probes and
    false for events. Set ``forward`` to search after the probe instead. Both bounds are inclusive.
    Returns one row per distinct key and probe time, with ``match_seconds`` and ``match_payload``
    (the minimum ``payload`` among the events in that second). Both are null if no event matches.

    Time is split into buckets of ``within`` seconds, and each event is assigned to its own bucket
    and the adjacent one. Probes and events are first deduplicated per second, so a window partition
    holds at most ``3 * within`` rows regardless of key skew.
    """
    direction = -1 if forward else 1
    bucket = floor_div("seconds", within)
    bucketed_df = (
        df.selectExpr(*keys, "seconds", f"{probe} AS is_probe", f"{payload} AS payload")
        .groupBy(*keys, "seconds", "is_probe")
        .agg(F.min("payload").alias("payload"))
        .selectExpr(
            "*",
            f"explode(IF(is_probe, array({bucket}), array({bucket}, {bucket} + {direction}))) AS slot",
        )
    )
    running_window = (
        Window.partitionBy(*keys, "slot")
        .orderBy(F.col("seconds") * direction, "is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest_event = F.expr(
        "last(IF(is_probe, NULL, struct(seconds, payload)), true)"
    ).over(running_window)
    within_tolerance = f"abs(closest.seconds - seconds) <= {within}"
    return (
        bucketed_df.withColumn("closest", nearest_event)
        .filter("is_probe")
        .selectExpr(
            *keys,
            "seconds",
            f"IF({within_tolerance}, closest.seconds, NULL) AS match_seconds",
            f"IF({within_tolerance}, closest.payload, NULL) AS match_payload",
        )
    )
