"""Event history for recomputing windowed results when late events arrive."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.functions.numbers import floor_div
from adweave.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from adweave.jobs.stores import COMPACTION_THRESHOLD
from adweave.operators.joins import lookup_join
from adweave.storage.commits import CommitTable
from adweave.storage.scratch import materialize

KEY_BUCKETS = 256
MAX_RANGES = 200
"""Maximum number of cell ranges in a scan predicate. Above this, the closest ranges are merged."""

_CELLS_PER_DAY = KEY_BUCKETS * SECONDS_PER_DAY // SECONDS_PER_HOUR


class EventHistory:
    """The full event history for results computed per key over ``window_seconds``.

    Time is divided into slots of ``window_seconds``. A window starting in one slot depends on that
    slot and the next, so a new event invalidates the results for its own and the previous slot.

    Events are partitioned by day and sorted by ``cell``, which encodes the hour followed by the
    key's hash bucket. Each batch filters on the affected cells, so Parquet page skipping limits the
    cost of a late event to a few pages rather than a full daily partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, window_seconds: int
    ):
        if window_seconds > SECONDS_PER_DAY:
            raise ValueError("the span must not exceed a day")
        self.key = key
        self.span = window_seconds
        self.table = CommitTable(
            spark,
            path,
            f"{schema}, seconds bigint, cell bigint, day string",
            partition_by=["day"],
            sort_by=["cell"],
            compact_after=COMPACTION_THRESHOLD,
        )

    def add(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Commit a batch and return the events needed to recompute the affected results.

        In the output, ``slot`` is the slot being recomputed and ``starts_here`` indicates whether
        the event itself falls in that slot.
        """
        bucketed_df = batch_df.distinct().selectExpr(
            "*",
            f"{self._cell(floor_div('seconds', SECONDS_PER_HOUR))} AS cell",
            f"string({floor_div('seconds', SECONDS_PER_DAY)}) AS day",
        )
        new_events_df = self.table.scan([self.table.commit(bucketed_df, label)])
        slot_expr = floor_div("seconds", self.span)
        explode_expr = f"explode(array({slot_expr} - 1, {slot_expr})) AS slot"
        affected_slots_df = materialize(
            new_events_df.selectExpr(self.key, explode_expr).distinct()
        )
        events_df = self.around(affected_slots_df).selectExpr("*", explode_expr)
        matched_df = lookup_join(
            events_df, affected_slots_df, [self.key, "slot"], "left_semi", stored=True
        )
        return matched_df.selectExpr("*", f"slot = {slot_expr} AS starts_here")

    def around(self, affected_slots_df: DataFrame) -> DataFrame:
        """Read the events in all cells that may be needed to recompute the given keys and slots."""
        start_expr = f"slot * {self.span}"
        first_hour, last_hour = (
            floor_div(f"({start_expr} + {n})", SECONDS_PER_HOUR)
            for n in (0, 2 * self.span - 1)
        )
        hours_df = affected_slots_df.selectExpr(
            self.key, f"explode(sequence({first_hour}, {last_hour})) AS hour"
        )
        cells = sorted(
            row[0]
            for row in hours_df.selectExpr(self._cell("hour")).distinct().collect()
        )
        day_filter = F.col("day").isin({str(cell // _CELLS_PER_DAY) for cell in cells})
        cell_filter = " OR ".join(
            f"cell >= {low} AND cell <= {high}"
            for low, high in _merge_into_ranges(cells)
        )
        return self.table.read(day_filter & F.expr(cell_filter or "false")).drop(
            "cell", "day"
        )

    def _cell(self, hour_expr: str) -> str:
        return (
            f"{hour_expr} * {KEY_BUCKETS} + pmod(xxhash64({self.key}), {KEY_BUCKETS})"
        )


def _merge_into_ranges(cells: Sequence[int]) -> list[tuple[int, int]]:
    """Merge sorted cells into at most ``MAX_RANGES`` inclusive ranges, split at the widest gaps."""
    gaps = [(before, after) for before, after in pairwise(cells) if after - before > 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [*cells[:1], *(bound for gap in widest_gaps for bound in gap), *cells[-1:]]
    )
    return list(zip(bounds[::2], bounds[1::2]))
