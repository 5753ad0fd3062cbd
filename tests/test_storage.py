"""Tests for commit tables, output folders and database tables, including failure recovery."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from adweave.storage import outputs, scratch
from adweave.storage.commits import (
    CommitTable,
    SumTable,
    UpsertTable,
    get_snapshot_with_changes,
)
from adweave.storage.database import ReportTable
from adweave.storage.deliveries import DeliveryManifest
from tests.support import collect_sorted_rows, settings, write_text

SCHEMA = "key string, n bigint"
SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def frame(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), SCHEMA
    ).coalesce(1)


def stopping(rows):
    """Return ``rows`` with a filter that raises at execution time to simulate a failed write."""
    return rows.filter(F.assert_true(F.length("key") < 0).isNull())


def test_commit_is_idempotent_per_label(spark, tmp_path, frame):
    table = SumTable(spark, str(tmp_path), SCHEMA, ["key"])
    for label in ("day 1/a", "day 2", "day 1/a"):
        table.commit(frame(a=1), label)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_failed_commit_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, frame
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(frame(a=1, b=1))
    with pytest.raises(SPARK_JOB_ERRORS):
        table.commit(stopping(frame(a=2)), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]

    commit = table.commit(frame(a=2, c=2), "second")
    snapshot_df = get_snapshot_with_changes(commit, table.history(), table.keys)
    assert collect_sorted_rows(
        snapshot_df.select("key", "previous.n", "n", "merge_action")
    ) == [
        ("a", 1, 2, "updated"),
        ("b", 1, 1, "kept"),
        ("c", None, 2, "inserted"),
    ]


@pytest.mark.parametrize(("kind", "expected"), [(SumTable, 10), (UpsertTable, 4)])
def test_compaction_preserves_data_and_labels(spark, tmp_path, frame, kind, expected):
    table = kind(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    for n in (1, 2, 3, 4, 1):
        table.commit(frame(a=n), f"batch-{n}")
    assert len(table.live_commits()) == 2
    assert collect_sorted_rows(table.read()) == [("a", expected)]


@pytest.mark.parametrize(("kind", "expected"), [(SumTable, 7 + 15), (UpsertTable, 5)])
def test_compaction_skips_large_old_commit(spark, tmp_path, frame, kind, expected):
    table = kind(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    large_commit = table.commit(
        spark.range(5000).selectExpr("string(id) AS key", "id AS n")
    )
    for n in range(1, 6):
        table.commit(frame(**{"7": n}))
    assert table.live_commits()[0] == large_commit and len(table.live_commits()) == 3
    assert dict(table.read().collect()) == {str(n): n for n in range(5000)} | {
        "7": expected
    }


def test_partition_values_round_trip(spark, tmp_path, frame):
    input_df = frame(
        **{key: 1 for key in ("", " ", "007", "a/b", "x=%41", "2024-06-16")}
    )
    table = CommitTable(spark, str(tmp_path), SCHEMA, partition_by=["key"])
    table.commit(input_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(input_df)


def test_files_are_loaded_exactly_once_despite_failure(spark, tmp_path):
    def load_files(*file_names: str, transform=lambda df: df) -> None:
        lines_df = spark.createDataFrame(
            [(name,) for name in file_names], "file_name string"
        )
        DeliveryManifest(table).load(
            lines_df,
            lambda new_df: transform(new_df.selectExpr("file_name key", "1L n")),
        )

    table = CommitTable(spark, str(tmp_path), SCHEMA)
    load_files("a", "a")
    with pytest.raises(SPARK_JOB_ERRORS):
        load_files("a", "b", transform=stopping)
    load_files("a", "b", "c")
    load_files("c")
    assert [key for key, _ in collect_sorted_rows(table.read())] == ["a", "a", "b", "c"]


def test_outputs_overwrite_only_previous_outputs(tmp_path, frame):
    outputs.replace_table(frame(a=1), str(tmp_path / "table"))
    assert collect_sorted_rows(
        outputs.replace_table(frame(b=2), str(tmp_path / "table"))
    ) == [("b", 2)]

    unrelated_file = Path(write_text(tmp_path / "notes.txt", ["mine"]))
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            outputs.replace_table(frame(a=1), str(path))
    with pytest.raises(AnalysisException):
        outputs.write_lines(frame(a=1).toDF("line", "n"), str(tmp_path))
    assert unrelated_file.read_text() == "mine\n"


def test_failed_overwrite_preserves_previous_output(spark, tmp_path, frame):
    path = str(tmp_path / "table")
    outputs.replace_table(frame(a=1), path)
    with pytest.raises(SPARK_JOB_ERRORS):
        outputs.replace_table(stopping(frame(b=2)), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [("a", 1)]


def test_outputs_cannot_overwrite_commit_table(spark, tmp_path, frame):
    table = CommitTable(spark, str(tmp_path), SCHEMA)
    table.commit(frame(a=1))
    with pytest.raises(FileExistsError):
        outputs.replace_table(frame(b=2), str(tmp_path))
    with pytest.raises(FileExistsError):
        outputs.replace_json_folders(frame(b=2), str(tmp_path), ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_report_table_supports_replace_and_append(spark, frame):
    table = ReportTable.configured_or_embedded(spark, "someTable")
    table.replace(frame(gone=1))
    table.replace(frame(**{"a": 1, "a ": 1}))
    table.append(frame(a=1).union(frame(a=1)))
    assert sorted(table.read(spark).collect()) == [
        ("a", 1),
        ("a", 1),
        ("a", 1),
        ("a ", 1),
    ]


def test_report_table_stores_long_strings_without_truncation(spark, frame):
    table = ReportTable.configured_or_embedded(spark, "someTable")
    table.replace(frame(**{"市" * 10_000: 1}))
    assert collect_sorted_rows(table.read(spark)) == [("市" * 10_000, 1)]


def test_failed_overwrite_preserves_previous_report(spark, frame):
    table = ReportTable.configured_or_embedded(spark, "someTable")
    table.replace(frame(a=1))
    with pytest.raises(SPARK_JOB_ERRORS):
        table.replace(frame(b=2).toDF("key", "no_such_column"))
    assert collect_sorted_rows(table.read(spark)) == [("a", 1)]


def test_configured_report_table_requires_jdbc_url(spark):
    with pytest.raises(ValueError, match="jdbc.url"):
        ReportTable.configured(spark, "someTable")


def test_workspace_uses_shared_folder_and_cleans_up_only_its_own_files(spark, tmp_path):
    write_text(tmp_path / "other-job.txt", ["not ours"])
    shared_folder_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        scratch.SHARED_FOLDER_SETTING: str(tmp_path),
    }
    with settings(spark, shared_folder_conf), scratch.workspace(spark):
        outer_df = scratch.materialize(spark.range(3))
        with scratch.workspace(spark):
            assert str(tmp_path) in scratch.materialize(outer_df).inputFiles()[0]
        assert outer_df.count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["other-job.txt"]
