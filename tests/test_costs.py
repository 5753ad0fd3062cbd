"""Tests for job read, shuffle and write volumes when no table is small enough to broadcast."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import md5

import pytest
from adweave.models.links import predict_links
from adweave.operators.similarity import find_similar_partners
from adweave.plans.audiences import compute_tag_reach
from adweave.plans.erasure import find_combinations_to_erase, remove_erased_rows
from adweave.plans.identity import compute_person_upserts
from adweave.plans.tagging import TagFamily, TagRule
from adweave.storage.scratch import materialize
from adweave.streaming.events import EventTable, stream_distinct_events
from adweave.streaming.history import EventHistory
from tests.support import (
    make_log_line,
    make_log_row,
    collect_sorted_rows,
    settings,
    write_table,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@contextmanager
def measured(spark) -> Iterator[Counter]:
    """Collect Spark SQL metrics for the queries run inside the block.

    On exit, the yielded counter holds the ``read``, ``shuffled`` and ``written`` row counts
    and the number of ``log scans``.
    """
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    metrics = Counter()
    baseline_id = get_last_execution_id()
    yield metrics
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        entries = as_java(store.executionMetrics(execution_id)).entrySet()
        values = {entry.getKey(): entry.getValue() for entry in entries}
        for node in as_java(store.planGraph(execution_id).allNodes()):
            category, metric_name = {
                "Scan": ("read", "number of output rows"),
                "Exchange": ("shuffled", "shuffle records written"),
                "Execute": ("written", "number of output rows"),
            }.get(node.name().split()[0], (None, None))
            for metric in as_java(node.metrics()) if category else ():
                if metric.name() == metric_name and metric.accumulatorId() in values:
                    metrics[category] += int(
                        values[metric.accumulatorId()].replace(",", "")
                    )
                    metrics["log scans"] += category == "read" and "imei" in node.desc()


def test_person_upsert_does_not_rewrite_or_shuffle_unrelated_rows(spark):
    singletons = spark.range(20_000).selectExpr(
        "string(id) AS identifier", "string(id) AS person_id"
    )
    persons = materialize(singletons)
    new_edges = spark.createDataFrame(
        [("1", "1"), ("1", "2")], "src string, dst string"
    )
    with measured(spark) as metrics:
        assert collect_sorted_rows(compute_person_upserts(persons, new_edges)) == [
            ("2", "1")
        ]
    assert 0 < metrics["written"] < 20 and metrics["shuffled"] < 100


def test_redelivered_event_does_not_duplicate_wide_row(spark, tmp_path):
    def ingest_line(line_no: int) -> tuple:
        line = (line_no, "a.log", make_log_line(sessionid="s", title=line_no))
        write_table("ad_log_lines", [line], tmp_path / "feed" / f"{line_no}.parquet")
        events = stream_distinct_events(spark, str(tmp_path / "feed"), str(tmp_path))
        n_wide_rows = EventTable(spark, str(tmp_path)).rows.read().count()
        return collect_sorted_rows(events.select("title", "n_copies")), n_wide_rows

    assert ingest_line(5) == ([("5", 1)], 1)
    assert ingest_line(6) == ([("5", 2)], 1)
    assert ingest_line(4) == ([("4", 3)], 2)
    assert ingest_line(7) == ([("4", 4)], 2)


def test_late_event_reads_only_surrounding_time_range(spark, tmp_path):
    history = EventHistory(spark, str(tmp_path), "key bigint", "key", 60)
    day_events = spark.range(3_000_000).selectExpr(
        "id % 997 AS key", "id % 86400 AS seconds"
    )
    history.add(day_events, "day")
    late_event = spark.createDataFrame([(5, 40_000)], "key long, seconds long")
    with measured(spark) as metrics:
        affected_rows = (
            history.add(late_event, "late")
            .select("key", "seconds")
            .distinct()
            .collect()
        )
    expected = history.table.read().filter(
        "key = 5 AND seconds BETWEEN 39900 AND 40079"
    )
    assert sorted(affected_rows) == sorted(
        set(expected.select("key", "seconds").collect())
    )
    assert 0 < metrics["read"] < 3_000_000 / 4


def test_similarity_join_does_not_explode_pairs_by_item(spark):
    all_memberships = spark.range(200).selectExpr(
        "id AS member", "explode(sequence(1, 400)) AS item"
    )
    memberships = materialize(all_memberships.filter("pmod(hash(member, item), 5) > 0"))
    with measured(spark) as metrics:
        assert len(find_similar_partners(memberships, 0.5, 5).collect()) == 200
    assert 0 < metrics["shuffled"] < 4 * memberships.count()


def test_link_prediction_on_skewed_ip_does_not_materialize_intermediate_joins(
    spark, tmp_path
):
    shared_ip_rows = [make_log_row(imei=str(n), ip="gateway") for n in range(1000)]
    log = spark.read.parquet(
        write_table("ad_log", shared_ip_rows, tmp_path / "log.parquet")
    )
    with measured(spark) as metrics:
        predict_links(log, str(tmp_path))
    n_pairs = spark.read.parquet(str(tmp_path / "pairs")).count()
    assert n_pairs == 8 * 1000 - 36
    assert 0 < metrics["written"] < 5 * n_pairs


def test_erasure_shuffles_few_retained_log_rows(spark, tmp_path):
    rows = [make_log_row(imei=str(n), mac=str(n)) for n in range(5000)]
    log = spark.read.parquet(write_table("ad_log", rows, tmp_path / "log.parquet"))
    erased = materialize(
        spark.range(20).selectExpr("'MC: ' || id identifier", "id person_id")
    )
    with measured(spark) as metrics:
        combinations = materialize(find_combinations_to_erase(log, erased))
        retained_rows = remove_erased_rows(log, combinations).select("imei").collect()
    assert sorted(int(row.imei) for row in retained_rows) == list(range(20, 5000))
    assert 0 < metrics["shuffled"] < 1000


def test_tag_reach_shuffles_user_tags_once_without_materializing_them(spark, tmp_path):
    rows = [make_log_row(imei=str(n)) for n in range(300)]
    log = spark.read.parquet(write_table("ad_log", rows, tmp_path / "log.parquet"))
    users = spark.range(300).selectExpr(
        "'IM: ' || id AS identifier", "greatest(id, 9) person_id"
    )
    family = TagFamily("many", [TagRule("sequence(1, 100)")])
    persons = materialize(users)
    with measured(spark) as metrics:
        reach = compute_tag_reach(log, [family], persons).collect()
    assert sorted(reach) == sorted(
        ("many", str(n), 300, 291, 300) for n in range(1, 101)
    )
    assert 0 < metrics["shuffled"] < 1.5 * 300 * 100 and metrics["written"] < 3 * 300
