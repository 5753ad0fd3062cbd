"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from adweave.plans import families, reports
from adweave.plans.tagging import compute_tag_weights
from adweave.sources.ad_log import parse_log
from adweave.sources.dataset import Dataset
from adweave.sources.responses import parse_responses


@pytest.fixture
def data(spark, awkward_folder) -> Dataset:
    return Dataset(spark, awkward_folder)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def build_all_families(data: Dataset):
    lookup_dfs = (
        data.app_names(),
        data.device_codes(),
        data.stop_words(),
        data.table("area_cache"),
    )
    return families.build_default_families(*lookup_dfs)


def test_report_prunes_columns_and_partially_aggregates_before_single_shuffle(
    data, plan_of
):
    plan = plan_of(reports.build_kpi_report(data.log(), reports.LOCATION_DIMENSIONS))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 11
    assert count_nodes(plan, "Exchange") == 1 and "partial_sum" in plan


def test_flag_predicates_are_pushed_down(data, plan_of):
    assert "EqualTo(iswin,1)" in plan_of(reports.compute_order_spend(data.log()))


def test_filters_do_not_duplicate_line_splitting_or_json_parsing(data, plan_of):
    plan = plan_of(
        parse_log(data.table("ad_log_lines")).filter("requestmode = 1 AND appid != ''")
    )
    assert plan.count("split(line") == 1 and count_nodes(plan, "Exchange") == 0
    plan = plan_of(
        parse_responses(data.table("geocode_responses")).filter("verdict = 'ok'")
    )
    assert plan.count("from_json") == 1


def test_all_tag_families_share_one_scan_and_stay_in_the_jvm(data, plan_of):
    plan = plan_of(compute_tag_weights(data.log(), build_all_families(data)))
    assert plan.count("/ad_log.parquet") == 1
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python", plan)


def test_tables_over_size_threshold_are_not_broadcast(data, plan_of, as_if_large):
    assert "Broadcast" not in plan_of(
        compute_tag_weights(data.log(), build_all_families(data))
    )


def test_window_group_limit_is_applied_before_shuffle(data, plan_of):
    plan = plan_of(reports.get_top_apps(data.log(), data.app_names()))
    assert re.search(r"row_number\(\), 10, Partial", plan)
