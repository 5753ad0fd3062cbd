"""Edge-case tests for the analytics queries, checked against hand-computed results."""

import json
from hashlib import md5, sha1

import pytest

from adweave.queries.index import discover_queries
from tests.support import CLICK, SHOW, WON, make_log_row, write_dataset

REQUEST = {"requestmode": 1, "processnode": 3}
# South-west corner of geohash cell ws000000; the neighbouring cells there have different prefixes.
CELL_CORNER = {"long": "112.5", "lat": "22.5"}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(
        query_name: str, *log: dict, columns: str = "*", **tables
    ) -> list[tuple]:
        folder = write_dataset(
            tmp_path, ad_log=[make_log_row(**row) for row in log], **tables
        )
        return sorted(
            map(
                tuple,
                discover_queries()[query_name](spark, folder)[
                    columns.split()
                ].collect(),
            )
        )

    return run_query


def make_response(response_no: int, *, areas=(), points=(), status=1) -> tuple:
    component = {"businessAreas": [{"name": name} for name in areas]}
    body = {
        "status": status,
        "regeocode": {"addressComponent": component, "pois": points},
    }
    return response_no, *CELL_CORNER.values(), json.dumps(body)


def test_funnel_step_requires_all_previous_steps(answer):
    sessions = {
        "whole": [REQUEST | WON, SHOW, CLICK, CLICK],
        "never requested": [SHOW | WON, CLICK],
        "lost": [REQUEST, SHOW],
        "click without show": [REQUEST | WON, CLICK | {"adplatformproviderid": 9}],
        "　": [REQUEST],
    }
    log = [
        row | {"sessionid": session_id}
        for session_id, rows in sessions.items()
        for row in rows
    ]
    assert answer("ad_funnel", *log) == [(0, 4, 3, 2, 1, 1, 1)]


def test_gap_of_exactly_30_minutes_does_not_split_visit(answer):
    times = [
        "2024-06-10 23:45:00",
        "2024-06-11 00:15:00",
        "2024-06-11 00:45:01",
        "no time",
    ]
    log = [{"imei": "1", "requestdate": time} for time in times]
    log += [log[1] | CLICK | {"appid": None}, log[1] | {"appid": "other"}]
    assert answer("user_visits", *log) == [
        ("IM: 1", times[0], times[1], 4, 1, 2),
        ("IM: 1", times[2], times[2], 1, 0, 1),
    ]


def test_reach_merges_devices_linked_by_non_impression_row(answer):
    devices = [{"imei": "1"}, {"imei": "1"}, {"mac": "m"}, {"imei": "2"}, {}]
    impressions = [SHOW | {"adorderid": 7} | device for device in devices]
    link = {"imei": "1", "mac": "m"}
    assert answer("person_reach_frequency", link, SHOW | link, *impressions) == [
        (7, 4, 3, 2, 1, 2.0)
    ]


def test_rollup_rates_are_computed_from_subtotal_counts(answer):
    city_a, city_b = ({"provincename": None, "cityname": city} for city in ("*", "C"))
    log = [city_a | SHOW | WON, city_b | CLICK | WON | {"iswin": 0}]
    columns = "grain provincename cityname win_rate click_rate"
    assert answer("kpi_location_rollup", *log, columns=columns) == [
        ("city", "", "*", 1.0, 0.0),
        ("city", "", "C", 0.0, None),
        ("province", "", "*", 0.5, 1.0),
        ("total", "*", "*", 0.5, 1.0),
    ]


def test_cube_distinguishes_literal_asterisk_from_subtotal(answer):
    log = [
        SHOW | {"client": 1, "devicetype": 2, "ispname": name} for name in ("*", None)
    ]
    columns = "rolled_up os device_type networkmannername ispname ad_num_show"
    cube = answer("kpi_terminal_cube", *log, columns=columns)
    assert len(cube) == 8 * 2 + 8
    assert [row for row in cube if row[0] in (0, 1, 10)] == [
        (0, "android", "平板", "", "", 1),
        (0, "android", "平板", "", "*", 1),
        (1, "android", "平板", "", "*", 2),
        (10, "*", "平板", "*", "", 1),
        (10, "*", "平板", "*", "*", 1),
    ]


def test_fill_prefers_edge_neighbour_across_prefixes_over_smaller_diagonal_geohash(
    answer,
):
    south_west = "w7zzzzzz"
    south = "webpbpbp"
    west = "wkpbpbpb"
    two_cells_north = "ws000004"
    cache = [
        (south_west, "Corner"),
        (south, ""),
        (west, "Side, "),
        (two_cells_north, "Far"),
    ]
    filled = answer("area_neighbour_fill", CELL_CORNER, area_cache=cache)
    assert filled == [("ws000000", west, "Side, ", 2)]


@pytest.mark.parametrize(
    ("latest", "conflicts"), [("BAB", []), ("A", [("A,B", "A", 2)])]
)
def test_cache_conflict_requires_different_names_in_latest_successful_response(
    answer, latest, conflicts
):
    failed_response = make_response(3, areas="Y", status=0)
    responses = [
        make_response(1, areas="X"),
        make_response(2, areas=latest),
        failed_response,
    ]
    tables = {"area_cache": [("ws000000", "A,B")], "geocode_responses": responses}
    actual = answer("area_cache_conflicts", CELL_CORNER, CELL_CORNER, **tables)
    assert [row[1:] for row in actual] == conflicts


def test_poi_catalog_keeps_latest_record_even_with_empty_fields(answer):
    complete_poi = {"id": "p", "name": "Inn", "type": "stay", "businessarea": "Quay"}
    latest_poi = {"id": "p", "name": " Inn ", "type": 7, "businessarea": "[]"}
    responses = [
        make_response(
            2, points=[complete_poi, latest_poi, {"id": 5}, json.dumps(complete_poi)]
        ),
        make_response(1, points=[complete_poi]),
        make_response(3, points=[complete_poi], status=0),
    ]
    assert answer("poi_catalog", geocode_responses=responses) == [
        ("p", " Inn ", None, None, 2)
    ]


def test_footfall_uses_nearest_poi_and_breaks_ties_by_smallest_id(answer):
    locations = {
        "b": "112.5,22.5",
        "a": "112.5,22.5",
        "0": "112.5,22.5,1",
        "far": "112.5,22.4",
    }
    points = [
        {"id": poi_id, "location": location} for poi_id, location in locations.items()
    ]
    # A degree of latitude is 111,194.9 metres, so these events are 0, 990 and 1,001 metres north.
    log = [
        CELL_CORNER,
        *(CELL_CORNER | {"lat": lat, "imei": lat} for lat in ("22.5089", "22.509")),
    ]
    actual = answer(
        "poi_footfall", *log, geocode_responses=[make_response(1, points=points)]
    )
    assert actual == [("a", None, None, 2, 1, pytest.approx(0.0089 * 111_194.9 / 2))]


def test_tag_catalog_aggregates_users_persons_and_weight_separately(answer):
    devices = [{"imei": "1", "mac": "m"}, {"mac": "m"}, {"mac": "m"}, {"imei": "2"}, {}]
    log = [device | {"channelid": "9"} for device in devices]
    assert answer("tag_catalog", *log) == [("channel", "CN9", 3, 2, 4)]


def test_tag_lift_counts_clicks_only_from_persons_with_impressions(answer):
    ad = {"advertisersid": 1}
    log = [SHOW | ad | {"imei": str(n), "channelid": "AB"[n // 10]} for n in range(19)]
    log += [{"imei": "0", "mac": "m"}, CLICK | ad | {"mac": "m"}]
    log += [CLICK | ad | {"imei": "never shown", "channelid": "B"}]
    assert answer("advertiser_tag_lift", *log) == [
        (1, "CNA", 10, 1, 0.1, pytest.approx(1.9))
    ]


def test_digest_matching_is_case_insensitive_and_scoped_to_identifier_type(answer):
    md5_upper = md5(b"aB").hexdigest().upper()
    sha1_lower = sha1(b"aB").hexdigest()
    log = [{"imei": "aB"}, {"imeimd5": md5_upper}, {"imeisha1": sha1_lower}]
    log += [{"macmd5": md5_upper}, {"imei": "ab"}]
    assert dict(answer("identity_digest_components", *log)) == {
        **dict.fromkeys(
            ["IM: aB", f"IMM: {md5_upper}", f"IMS: {sha1_lower}"], "IM: aB"
        ),
        **{singleton: singleton for singleton in (f"MCM: {md5_upper}", "IM: ab")},
    }
