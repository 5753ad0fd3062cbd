"""Tests for raw text sources. All malformed lines and JSON are synthetic test data."""

import gzip

from adweave.plans import points
from adweave.session import SETTINGS
from adweave.sources import dictionaries
from adweave.sources.ad_log import LOG_COLUMNS, parse_log
from adweave.sources.lines import read_lines
from adweave.sources.responses import parse_responses, read_bodies
from tests import awkward
from tests.support import (
    make_log_line,
    make_log_row,
    collect_sorted_rows,
    settings,
    write_text,
)


def test_log_line_parses_to_expected_row(spark, tmp_path):
    values = {"sessionid": ' "s', "requestmode": -3, "winprice": 1.25, "mediatype": 9}
    path = write_text(tmp_path / "a.log", [make_log_line(**values) + ",surplus"])
    assert parse_log(
        read_lines(spark, path, numbered=False)
    ).first().asDict() == make_log_row(**values)


def test_only_lines_with_all_fields_are_loaded(spark, tmp_path):
    lines = [
        "x" + "," * 83,
        "x" + "," * 84,
        "",
        "," * 84,
        "," * 85,
        ",".join(LOG_COLUMNS),
    ]
    log_df = parse_log(
        read_lines(spark, write_text(tmp_path / "a.log", lines)), keep=["line_no"]
    )
    assert collect_sorted_rows(
        log_df.select("line_no", "sessionid", "requestmode", "winprice")
    ) == [
        (2, "x", 0, 0.0),
        (5, "", 0, 0.0),
        (6, "sessionid", 0, 0.0),
    ]


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    write_text(tmp_path / "a.log", map(str, range(1, 501)))
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(b"1\r\n2\r\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 502
    assert all(row.line_no == int(row.line) for row in lines)


def test_app_dictionary_keeps_last_entry_per_app(spark, tmp_path):
    path = write_text(tmp_path / "apps.txt", awkward.APP_DICTIONARY)
    assert dict(dictionaries.read_app_names(spark, path).collect()) == {
        "video": "澄屿视频",
        "news": '"岚汀, 快报',
        "nameless": "",
        "": "no package",
    }


def test_device_key_without_code_is_skipped(spark, tmp_path):
    path = write_text(
        tmp_path / "devices.txt", ["1\ta", "1\tb\tc", "1\t\t", "2\t\tc", "3", "\tz"]
    )
    codes_df = dictionaries.read_device_codes(spark, path)
    assert dict(codes_df.collect()) == {"1": "b", "2": "", "": "z"}


def test_responses_are_classified_with_default_session_config(spark):
    valid_body = '{"status": "1", "regeocode": {"pois": []}}'
    expected = {
        valid_body: "ok",
        ' {"regeocode": {"a": null}, "st\\u0061tus": -2}\n': "ok",
        '{"status": 0, "status": 1, "regeocode": {"a": 1}}': "ok",
        '{"status": "0", "regeocode": {"a": 1}}': "failed",
        '{"status": true, "regeocode": {"a": 1}}': "failed",
        **{
            valid_body.replace('"1"', status): "ok"
            for status in ("1.0", "1e0", "20e-1", '"+01"')
        },
        **{
            valid_body.replace('"1"', status): "failed"
            for status in ("1.5", "0.0", '"1.0"', "[1]")
        },
        '{"status": 1, "info": "a\\"", "info": "b\\\\", "regeocode": {"a": 1, "a": 2}}': "ok",
        '{"status": 1, "regeocode": "{\\"a\\": 1}"}': "empty",
        **dict.fromkeys(
            [valid_body.replace('"', "'"), valid_body.replace("[]", "NaN")], "malformed"
        ),
        **dict.fromkeys(
            [valid_body + ',{"seal": 1}', f"{valid_body},{valid_body}", '"{}"', "1"],
            "malformed",
        ),
        "{}": "failed",
        '{"status": 1, "regeocode": []}': "empty",
        '{"status": 1, "regeocode": {}}': "empty",
        **dict.fromkeys(
            [None, "", "null", f"[{valid_body}]", valid_body[:-1]], "malformed"
        ),
        **dict.fromkeys(
            [valid_body + "x", valid_body + ",1", valid_body + "]", valid_body * 2],
            "malformed",
        ),
    }
    default_session = spark.newSession()
    for key in SETTINGS:
        default_session.conf.unset(key)
    bodies_df = default_session.createDataFrame(
        [(body,) for body in expected], "body string"
    )
    assert (
        dict(parse_responses(bodies_df).select("body", "verdict").collect()) == expected
    )


def test_pois_are_counted_from_json_lines(spark, tmp_path):
    pois_json = '[{"type": "a;;a;b|c", "businessarea": "X"}, {"type": [], "businessarea": []}, {}, "s"]'
    lines = [
        f'{{"status": {status}, "regeocode": {{"pois": {pois_json}}}}}'
        for status in (1, 0)
    ]
    bodies_df = read_bodies(
        spark, write_text(tmp_path / "bodies.txt", ["{cut", *lines])
    )
    assert dict(points.count_poi_types(bodies_df).collect()) == {
        "a": 2,
        "b|c": 1,
        "[]": 1,
    }
    assert dict(points.count_pois_by_business_area(bodies_df).collect()) == {"X": 2}


def test_poi_types_preserve_unicode_and_serialize_non_strings_as_compact_json(
    spark, tmp_path
):
    pois_json = '[{"type": "市场"}, {"type": "\\u5e02\\u573a;\\ud83d\\ude00"}, {"type": [ 1, "市" ]}]'
    line = f'{{"status": 1, "regeocode": {{"pois": {pois_json}}}}}'
    counts_df = points.count_poi_types(
        read_bodies(spark, write_text(tmp_path / "bodies.txt", [line]))
    )
    assert dict(counts_df.collect()) == {"市场": 2, "\U0001f600": 1, '[1,"市"]': 1}
