"""Streaming results match batch results regardless of arrival order or point of failure."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from adweave.storage.commits import CommitTable
from adweave.streaming import clicks, events, metrics, users
from tests import awkward
from tests.support import (
    CLICK,
    SHOW,
    assert_matches_sql,
    make_log_row,
    collect_sorted_rows,
    settings,
    write_table,
)

WORD_TABLES = ("app_dict_lines", "stop_words", "device_dict_lines")
EVENT_COLUMNS = ["line_no", "sessionid", "requestmode", "requestdate", "n_copies"]

STREAMS = {
    "stream_hourly_kpi": metrics.stream_hourly_metrics,
    "stream_user_profiles": users.stream_daily_profiles,
    "stream_identity_components": users.stream_persons,
    "stream_show_click_match": clicks.stream_matches,
    "stream_click_bursts": clicks.stream_bursts,
    "stream_event_dedupe": lambda *paths: events.stream_distinct_events(*paths)[
        EVENT_COLUMNS
    ],
}


def fail_after_first_commit(patch: pytest.MonkeyPatch) -> None:
    """Simulate a worst-case failure: a batch is committed to a table but not yet checkpointed."""
    original_commit = CommitTable.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped by the test")

    patch.setattr(CommitTable, "commit", commit_and_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_matches_batch_with_out_of_order_input_and_restart(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    table, rows = "ad_log", awkward.make_log_rows()
    if name == "stream_event_dedupe":
        table, rows = "ad_log_lines", awkward.make_log_lines()
    random.Random(0).shuffle(rows)
    lookup_tables = WORD_TABLES if name == "stream_user_profiles" else ()
    input_paths = [
        str(tmp_path / "feed"),
        *(f"{awkward_folder}/{lookup}.parquet" for lookup in lookup_tables),
    ]

    def ingest_part(part: int):
        write_table(table, rows[part::3], tmp_path / "feed" / f"{part}.parquet")
        return STREAMS[name](spark, *input_paths, str(tmp_path / "stream"))

    ingest_part(0)
    with monkeypatch.context() as patch:
        fail_after_first_commit(patch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            ingest_part(1)
    result_df = ingest_part(2)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, awkward_folder, name)


def test_late_click_updates_matching_impression(spark, tmp_path):
    def ingest_event(event_fields: dict, event_time: str) -> list[tuple]:
        row = make_log_row(sessionid="s", requestdate=event_time, **event_fields)
        write_table(
            "ad_log",
            [row],
            tmp_path / "feed" / f"{event_fields['requestmode']}.parquet",
        )
        return collect_sorted_rows(
            clicks.stream_matches(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
        )

    shown_at = "2024-06-10 23:30:00"
    clicked_at = "2024-06-11 00:30:00"
    assert ingest_event(SHOW, shown_at) == [("s", shown_at, None, None)]
    assert ingest_event(CLICK, clicked_at) == [("s", shown_at, clicked_at, 3600)]


def test_backlog_is_split_by_max_bytes_per_batch(spark, tmp_path):
    for part in range(3):
        row = make_log_row(requestdate="2024-06-10 10:00:00", **SHOW)
        write_table("ad_log", [row], tmp_path / "feed" / f"{part}.parquet")
    with settings(spark, {"spark.adweave.stream.maxBytesPerBatch": "1"}):
        report_df = metrics.stream_hourly_metrics(
            spark, str(tmp_path / "feed"), str(tmp_path / "out")
        )
    assert report_df.first().ad_num_show == 3
    assert len(list((tmp_path / "out" / "report").glob("commit_no=*"))) == 3
