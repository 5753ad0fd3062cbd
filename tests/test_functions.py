"""Tests for row-level expressions, using hand-computed expected values."""

import random

import pytest

from adweave.functions import geohash, metrics, numbers, text, times
from adweave.functions.identifiers import (
    ALL_IDENTIFIERS,
    FIRST_IDENTIFIER,
    extract_id_type,
    extract_id_value,
)
from adweave.plans.reports import build_kpi_report
from tests.support import WON, make_log_df, collect_sorted_rows


def assert_expression_results(spark, expression: str, expected: dict) -> None:
    """Assert that ``expression`` maps each key of ``expected`` to its expected result.

    The keys are supplied in a string column named ``value``.
    """
    input_df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert dict(input_df.selectExpr("value", expression).collect()) == expected


def test_read_int_accepts_only_sign_and_digits(spark):
    invalid = [" 5", "5 ", "5\n", "1.0", "1e3", "abc", "", "2147483648", None]
    expected = {"5": 5, "+5": 5, "-05": -5, "-2147483648": -(2**31)} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, numbers.read_int("value"), expected)


def test_read_double_allows_padding_and_rejects_non_finite_values(spark):
    invalid = ["", "abc", "NaN", "inf", "-Infinity", "1e999", "1,5", None]
    valid = {"1e3": 1000.0, " 2.5 ": 2.5, "1d": 1.0, ".5": 0.5, "-0.0001": -0.0001}
    assert_expression_results(
        spark, numbers.read_double("value"), valid | dict.fromkeys(invalid)
    )


def test_floor_div_rounds_toward_negative_infinity(spark):
    assert_expression_results(
        spark,
        numbers.floor_div("bigint(value)", 60),
        {"59": 0, "60": 1, "-1": -1, "-60": -1},
    )


def test_blank_to_null_preserves_non_breaking_space(spark):
    blank = dict.fromkeys([None, "", " ", "\t\n", "\x1f", "　"])
    assert_expression_results(
        spark, text.blank_to_null("value"), blank | {" ": " ", " a ": " a "}
    )


def test_add_prefix_escapes_quotes_and_backslashes(spark):
    assert_expression_results(
        spark, text.add_prefix("it's\\", "value"), {"n": "it's\\n", " ": None}
    )


def test_keyword_length_counts_code_points(spark):
    expected = {
        "ab|abc|abcdefgh|abcdefghi|abc": ["abc", "abcdefgh", "abc"],
        "\U0001f600\U0001f600||   ": ["   "],
        None: None,
    }
    assert_expression_results(spark, text.split_keywords("value"), expected)


def test_malformed_or_invalid_timestamps_map_to_unknown_day(spark):
    invalid = [
        *("2023-02-29 00:00:00", "2024-06-10 24:00:00", "2024-06-10 10:00:60"),
        *(
            "0000-01-01 00:00:00",
            "2024-6-10 10:00:00",
            "2024-06-10 10:00:00\n",
            "2024-06-10",
            None,
        ),
    ]
    expected = {"2024-02-29 23:59:59": "2024-02-29"} | dict.fromkeys(invalid, "unknown")
    assert_expression_results(spark, times.extract_log_day("value"), expected)


def test_timestamps_ignore_dst_and_gregorian_cutover(spark):
    timestamps = ["2024-03-10 02:30:00", "1582-10-10 00:00:00", "0001-01-01 00:00:00"]
    assert_expression_results(
        spark,
        times.format_epoch_seconds(times.parse_epoch_seconds("value")),
        dict(zip(timestamps, timestamps)),
    )
    assert_expression_results(
        spark, times.parse_epoch_seconds("value"), {"1970-01-02 00:00:01": 86401}
    )


def compute_reference_geohash(longitude: float, latitude: float) -> str:
    ranges, bits = [[-180, 180], [-90, 90]], ""
    for step in range(40):
        midpoint = sum(ranges[step % 2]) / 2
        in_upper_half = (longitude, latitude)[step % 2] >= midpoint
        ranges[step % 2][not in_upper_half] = midpoint
        bits += "01"[in_upper_half]
    return "".join(
        geohash.GEOHASH_ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, 40, 5)
    )


X = geohash.cell_x("split(value, ',')[0]")
Y = geohash.cell_y("split(value, ',')[1]")


def test_geohash_matches_bisection_reference(spark):
    rng = random.Random(0)
    in_bounds = [(rng.uniform(73, 135), rng.uniform(3, 54)) for _ in range(200)]
    points = [(73, 3), (135, 54), *in_bounds]
    expected = {f"{x},{y}": compute_reference_geohash(x, y) for x, y in points}
    known_geohashes = {"112.5,22.5": "ws000000", "116.310003,39.991957": "wx4ew8q6"}
    invalid = dict.fromkeys(["72.99,30", "100,54.01", "abc,30", "30,100"])
    assert_expression_results(
        spark, geohash.encode_geohash(X, Y), expected | known_geohashes | invalid
    )


def test_cell_id_from_geohash_matches_cell_id_from_coordinates(spark):
    ids_match_expr = f"{geohash.geohash_to_cell_id(geohash.encode_geohash(X, Y))} = {geohash.encode_cell_id(X, Y)}"
    assert_expression_results(
        spark,
        ids_match_expr,
        dict.fromkeys(["73,3", "135,54", "116.310003,39.991957"], True),
    )
    invalid = dict.fromkeys(["WS000000", "ws00000", "ws0000000", "ws00000a", ""])
    assert_expression_results(spark, geohash.geohash_to_cell_id("value"), invalid)


def test_identifiers_are_ordered_by_priority(spark):
    log_df = make_log_df(
        spark, {"imei": " ", "idfa": "f", "mac": " 02:00", "idfasha1": "s"}
    )
    result_df = log_df.selectExpr(
        ALL_IDENTIFIERS,
        extract_id_type(FIRST_IDENTIFIER),
        extract_id_value(FIRST_IDENTIFIER),
    )
    assert tuple(result_df.first()) == (
        ["MC:  02:00", "ID: f", "IDS: s"],
        "MC",
        " 02:00",
    )


@pytest.mark.parametrize(
    ("row", "core", "billed"),
    [
        (
            {"requestmode": 1, "processnode": 4},
            {},
            {"request_num_total": 1, "request_num_valid": 1},
        ),
        ({"requestmode": 2, "iseffective": 1}, {"ad_num_show": 1}, {}),
        (
            WON | {"isbid": 0, "winprice": 2000.0},
            {},
            {"bid_num_success": 1, "ad_cost": 2.0},
        ),
        (
            WON | {"adorderid": None, "winprice": float("nan"), "adpayment": -500.0},
            {"bid_num_participate": 1},
            {"bid_num_participate": 1, "ad_payment": -0.5},
        ),
    ],
)
def test_core_and_billed_metrics_differ_on_edge_cases(spark, row, core, billed):
    for definition, expected in (
        (metrics.CORE_DEFINITION, core),
        (metrics.BILLED_DEFINITION, billed),
    ):
        (values,) = collect_sorted_rows(
            build_kpi_report(make_log_df(spark, row), [], definition)
        )
        assert {
            name: value for name, value in zip(definition, values) if value != 0
        } == expected
