"""Load each delivered log file into a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from adweave.operators.joins import lookup_join
from adweave.storage.commits import COMMIT_NO, CommitTable


class DeliveryManifest:
    """A manifest of the files loaded into ``table``, stored alongside its commits.

    Each load records its file names under a new label, then commits the data under the same label.
    A manifest entry is valid only if the table has a matching commit, so a failure between the two
    steps does not cause files to be skipped.
    """

    def __init__(self, table: CommitTable):
        self.table = table
        self._notes = CommitTable(
            table.spark, f"{table.path}/loaded_files", "file_name string"
        )

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of every file already loaded into the table."""
        committed_labels = {commit.label for commit in self.table.commits()}
        entries = [
            entry for entry in self._notes.commits() if entry.label in committed_labels
        ]
        return self._notes.scan(entries).drop(COMMIT_NO)

    def load(
        self, lines_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the lines from files not yet loaded and commit the result."""
        files_df = lines_df.select("file_name").distinct()
        entry = self._notes.commit(
            files_df.join(self.loaded_files(), "file_name", "left_anti")
        )
        new_files_df = self._notes.scan([entry]).drop(COMMIT_NO)
        if not new_files_df.isEmpty():
            new_lines_df = lookup_join(
                lines_df, new_files_df, ["file_name"], "left_semi", stored=True
            )
            self.table.commit(transform(new_lines_df), entry.label)
