"""Fault-tolerant, append-only Parquet tables with one directory per commit.

Each write goes to a new ``commit_no=N/commit_label=L`` directory and becomes visible once Spark
writes its ``_SUCCESS`` marker. Commits are immutable, so an interrupted write cannot lose data.
Writes are idempotent by label, and their cost scales with the batch size rather than the table
size. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adweave.functions.text import null_to_empty
from adweave.operators.joins import lookup_join
from adweave.storage import files
from adweave.storage.scratch import materialize

COMMIT_NO = "commit_no"
INITIAL_LABEL = "initial"
"""Commit label for a table's initial load."""

_MARKER_PATH = re.compile(
    rf"/{COMMIT_NO}=(?P<number>\d+)/commit_label=(?P<label>[^/]*)/[^/]*$"
)
_COMPACTION_LABEL = re.compile(r"compacted-(?P<first>\d+)-to-\d+")


class Commit(NamedTuple):
    """A completed write. Commit numbers increase monotonically."""

    number: int
    label: str


class CommitTable:
    """An append-only table, read as the union of its commits.

    ``partition_by`` lists the string columns that partition each commit. ``sort_by`` lists the
    columns that each file is sorted by, so filters on them can skip most Parquet pages. Once the
    table has ``compact_after`` live commits, it is compacted before the next write to bound read
    cost. Commits superseded by a compaction are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        compact_after: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.compact_after = compact_after

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        pattern = f"{self.path}/{COMMIT_NO}=*/commit_label=*/{files.SUCCESS_MARKER}"
        matches = map(_MARKER_PATH.search, files.glob(self.spark, pattern))
        return sorted(
            Commit(int(match["number"]), unquote(match["label"])) for match in matches
        )

    def _folder(self, commit: Commit) -> str:
        label = quote(commit.label, safe="")
        return f"{self.path}/{COMMIT_NO}={commit.number}/commit_label={label}"

    def live_commits(self) -> list[Commit]:
        """Return the commits not superseded by a compaction, oldest first."""
        live = []
        for commit in self.commits():
            if compaction := _COMPACTION_LABEL.fullmatch(commit.label):
                live = [
                    older for older in live if older.number < int(compaction["first"])
                ]
            live.append(commit)
        return live

    def find(self, label: str) -> Commit | None:
        """Look up a commit by label, including commits that have since been compacted."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def commit(self, df: DataFrame, label: str | None = None) -> Commit:
        """Write ``df`` as a new commit, or return the existing commit with this label."""
        label = label or uuid.uuid4().hex
        if existing_commit := self.find(label):
            return existing_commit
        if self.compact_after and len(self.live_commits()) >= self.compact_after:
            self.compact()
        return self._write(df, label)

    def compact(self) -> None:
        """Compact the most recent commits into one.

        An old commit is skipped while it is larger than all later commits combined. This limits
        write amplification: a row is rewritten roughly once each time the table doubles in size.
        """
        commits = self.live_commits()
        sizes = [
            files.total_bytes(self.spark, self._folder(commit)) for commit in commits
        ]
        while len(commits) > 2 and sizes[0] > sum(sizes[1:]):
            commits, sizes = commits[1:], sizes[1:]
        if len(commits) > 1:
            label = f"compacted-{commits[0].number}-to-{commits[-1].number}"
            self._write(self._fold(self.scan(commits), commits), label)

    def _write(self, df: DataFrame, label: str) -> Commit:
        commit_dirs = files.glob(self.spark, f"{self.path}/{COMMIT_NO}=*")
        commit_no = 1 + max(
            (int(path.rpartition("=")[2]) for path in commit_dirs), default=0
        )
        commit = Commit(commit_no, label)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        (
            df.selectExpr(*(f"`{name}`" for name in self.columns))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self._folder(commit), partitionBy=self.partition_by or None)
        )
        return commit

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the unmerged rows of ``commits``, with their ``commit_no``."""
        reader = self.spark.read.schema(
            f"{self.schema}, {COMMIT_NO} int, commit_label string"
        )
        if commits:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(*map(self._folder, commits))
        # Spark reads empty-string partition values back as null.
        return df.selectExpr(
            *(
                (
                    f"{null_to_empty(name)} AS {name}"
                    if name in self.partition_by
                    else f"`{name}`"
                )
                for name in self.columns
            ),
            COMMIT_NO,
        )

    def history(self) -> DataFrame:
        """Return the unmerged rows of all live commits, with their ``commit_no``."""
        return self.scan(self.live_commits())

    def read(
        self, predicate: Column | None = None, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read and merge ``commits``, defaulting to all live commits.

        ``predicate`` may filter on key or partition columns.
        """
        commits = self.live_commits() if commits is None else commits
        history_df = self.scan(commits)
        if predicate is not None:
            history_df = history_df.filter(predicate)
        if len(commits) > 1:
            history_df = self._fold(history_df, commits)
        return history_df.drop(COMMIT_NO)

    def _fold(self, history_df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Merge rows across commits, assuming rows within each commit are already merged."""
        return history_df


class KeyedTable(CommitTable):
    """Base class for tables where later commits update earlier rows with the same ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.keys = list(keys)
        self.values = [name for name in self.columns if name not in self.keys]


class SumTable(KeyedTable):
    """A table that sums its value columns by key across commits."""

    def _fold(self, history_df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in self.values]
        return history_df.groupBy(*self.keys).agg(*sum_exprs).select(*self.columns)


class UpsertTable(KeyedTable):
    """A table where each commit replaces all earlier rows with matching keys."""

    def _fold(self, history_df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        # The first commit is usually by far the largest. It avoids a shuffle as long as the keys
        # from later commits are small enough to broadcast.
        updates_df = history_df.filter(f"{COMMIT_NO} > {commits[0].number}")
        latest_df = materialize(
            updates_df.groupBy(*self.keys).agg(F.max(COMMIT_NO).alias("newest"))
        )
        return (
            lookup_join(history_df, latest_df, self.keys, stored=True)
            .filter(f"newest IS NULL OR newest = {COMMIT_NO}")
            .select(*self.columns)
        )


def get_snapshot_with_changes(
    commit: Commit, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a snapshot of an upsert table as of ``commit``, with row-level change metadata.

    ``merge_action`` is ``inserted``, ``updated`` or ``kept``, and ``previous`` holds the values
    before the commit. ``history_df`` must have at most one row per key and commit.
    """
    values = F.struct(
        *(name for name in history_df.columns if name not in (*keys, COMMIT_NO))
    )
    key_window = Window.partitionBy(*keys).orderBy(F.desc(COMMIT_NO))
    is_unchanged = F.col(COMMIT_NO) < commit.number
    previous_values = F.when(is_unchanged, values).otherwise(
        F.lead(values).over(key_window)
    )
    merge_action = (
        F.when(is_unchanged, "kept")
        .when(F.col("previous").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        history_df.filter(f"{COMMIT_NO} <= {commit.number}")
        .withColumns(
            {"previous": previous_values, "age": F.row_number().over(key_window)}
        )
        .filter("age = 1")
        .withColumn("merge_action", merge_action)
        .drop("age", COMMIT_NO)
    )
