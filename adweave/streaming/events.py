"""Deduplicate redelivered log lines and retried callbacks by ad opportunity and event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.functions.numbers import null_to_zero, read_int
from adweave.functions.text import has_text
from adweave.jobs.stores import COMPACTION_THRESHOLD
from adweave.operators.joins import lookup_join
from adweave.sources.ad_log import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    split_valid_lines,
    parse_log,
    raw_field_expr,
)
from adweave.sources.dataset import SCHEMAS
from adweave.storage.commits import CommitTable, UpsertTable
from adweave.storage.scratch import materialize
from adweave.streaming.runner import read_stream, run_stream

# Lines without a session ID are keyed by line number, so each is a separate event.
_EVENT_KEY = f"struct(sessionid, requestmode, IF({has_text('sessionid')}, 0, line_no) AS lone) AS event"


class EventTable:
    """A table of deduplicated events with all log columns.

    An event's full row is written once, and rewritten only if a duplicate with a lower ``line_no``
    arrives. Other updates go to a narrow corrections table that holds a line's new ``n_copies``,
    or 0 as a tombstone if an earlier line has superseded it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        count_schema = "line_no bigint, n_copies bigint"
        self.rows = CommitTable(
            spark,
            f"{folder}/events",
            f"{count_schema}, {LOG_SCHEMA}",
            compact_after=COMPACTION_THRESHOLD,
        )
        self.corrections = UpsertTable(
            spark,
            f"{folder}/corrections",
            count_schema,
            ["line_no"],
            compact_after=COMPACTION_THRESHOLD,
        )

    def read(self) -> DataFrame:
        """Return deduplicated events. Shuffles only if corrections are too large to broadcast."""
        return self._corrected(self.rows.read()).select(
            "line_no", "n_copies", *LOG_COLUMNS
        )

    def add(self, lines_df: DataFrame, label: str) -> None:
        """Ingest a batch of ``event``, ``line_no`` and ``line``, resuming it if interrupted."""
        if self.corrections.find(label):
            return
        # Deduplicate the raw lines first to avoid parsing duplicates.
        deduped_df = lines_df.groupBy("event").agg(
            F.min("line_no").alias("line_no"),
            F.count("*").alias("n_new"),
            F.min_by("line", "line_no").alias("line"),
        )
        metadata_cols = ["line_no", "n_copies"]
        prior_commits = [
            commit for commit in self.rows.live_commits() if commit.label != label
        ]
        if not prior_commits:
            self.rows.commit(
                parse_log(
                    deduped_df.withColumnRenamed("n_new", "n_copies"), metadata_cols
                ),
                label,
            )
            return

        deduped_df = materialize(deduped_df)
        stored_df = self.rows.scan(prior_commits).selectExpr(_EVENT_KEY, *metadata_cols)
        matched_df = lookup_join(
            stored_df, deduped_df.select("event"), ["event"], "left_semi", stored=True
        )
        existing_df = self._corrected(materialize(matched_df)).selectExpr(
            "event", "line_no AS known_line", "n_copies AS n_known"
        )
        merged_df = deduped_df.join(existing_df, "event", "left").selectExpr(
            "*",
            "n_new + coalesce(n_known, 0) AS n_copies",
            "line_no < known_line AS replaces",
        )
        self.rows.commit(
            parse_log(merged_df.filter("replaces IS NOT FALSE"), metadata_cols), label
        )
        corrections_df = merged_df.filter("known_line IS NOT NULL").selectExpr(
            "known_line AS line_no", "IF(replaces, 0, n_copies) AS n_copies"
        )
        self.corrections.commit(corrections_df, label)

    def _corrected(self, df: DataFrame) -> DataFrame:
        if not self.corrections.commits():
            return df
        corrections_df = materialize(
            self.corrections.read().toDF("line_no", "corrected")
        )
        return (
            lookup_join(df, corrections_df, ["line_no"], stored=True)
            .withColumn("n_copies", F.coalesce("corrected", "n_copies"))
            .filter("n_copies > 0")
        )


def stream_distinct_events(
    spark: SparkSession, log_lines: str, folder: str
) -> DataFrame:
    """Maintain a deduplicated event table from a stream of globally numbered raw log lines."""
    table = EventTable(spark, folder)
    lines_df = split_valid_lines(
        read_stream(spark, log_lines, SCHEMAS["ad_log_lines"])
    ).selectExpr(
        "line_no",
        "line",
        f"{raw_field_expr('sessionid')} AS sessionid",
        f"{null_to_zero(read_int(raw_field_expr('requestmode')))} AS requestmode",
    )
    run_stream(lines_df.selectExpr(_EVENT_KEY, "line_no", "line"), folder, table.add)
    return table.read()
