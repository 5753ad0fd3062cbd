"""Tests comparing named queries with their reference SQL."""

import pytest

from adweave.queries.index import discover_queries
from tests.support import assert_matches_sql, write_dataset

QUERIES = discover_queries()

# These queries use salted joins when the lookup table is too large to broadcast.
QUERIES_WITH_LARGE_JOINS = [
    "advertiser_tag_lift",
    "app_affinity",
    "app_dict_gaps",
    "daily_kpi_merge",
    "graph_component_members",
    "identity_components_guarded",
    "identity_incremental_merge",
    "poi_footfall",
    "top_apps_per_province",
]
# These queries write their results and read them back, which can fail on empty input.
QUERIES_WITH_MATERIALIZED_STAGES = [
    "app_affinity",
    "graph_component_members",
    "kpi_location_rollup",
    "location_kpi_billed_json",
    "log_incremental_load",
    "poi_footfall",
    "stream_show_click_match",
]


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_JOINS)
def test_matches_reference_sql_without_broadcast_joins(
    spark, awkward_folder, as_if_large, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_folder), awkward_folder, name)


@pytest.mark.parametrize("name", QUERIES_WITH_MATERIALIZED_STAGES)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_dataset(tmp_path)).isEmpty()
