"""File-based job tests covering outputs, reruns and recovery after a restart."""

import json
from pathlib import Path

import pytest

from adweave.jobs import erasure, identity, loading
from adweave.plans.reports import LOCATION_DIMENSIONS
from adweave.storage.scratch import materialize
from tests import awkward
from tests.support import (
    SHOW,
    WON,
    make_arrow_table,
    assert_results_equal,
    make_log_line,
    make_log_row,
    read_text,
    collect_sorted_rows,
    write_table,
    write_text,
)

ROWS = [
    {
        "imei": "1",
        "mac": "m",
        "provincename": "P",
        "cityname": "C",
        "client": 1,
        "appid": "video",
    }
    | SHOW
    | WON
    | {"winprice": 1500.0, "adpayment": 2000.0, "requestdate": "2024-06-10 10:00:00"},
    {
        "mac": "m",
        "provincename": "P",
        "cityname": "C",
        "client": 3,
        "long": "73",
        "lat": "3",
    }
    | {"requestmode": 1, "processnode": 2},
]
FIRST_METRICS = "0.0,0.0,0.0,1.0,0.0,1.0,1.0,1.5,2.0"
SECOND_METRICS = "1.0,1.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0"
BOTH_METRICS = "1.0,1.0,0.0,1.0,0.0,1.0,1.0,1.5,2.0"


@pytest.fixture
def log(tmp_path) -> str:
    return write_table(
        "ad_log", [make_log_row(**row) for row in ROWS], tmp_path / "log.parquet"
    )


@pytest.fixture
def raw_log(tmp_path) -> str:
    write_text(
        tmp_path / "raw" / "first.log",
        ["cut,line", *(make_log_line(**row) for row in ROWS)],
    )
    return str(tmp_path / "raw")


@pytest.fixture
def word_files(tmp_path) -> list[str]:
    """Write the app dictionary, stop words and device dictionary, and return their paths."""
    lines_by_name = {
        "apps": awkward.APP_DICTIONARY,
        "stop": ["the"],
        "devices": ["1\tDV101"],
    }
    return [
        write_text(tmp_path / f"{name}.txt", lines)
        for name, lines in lines_by_name.items()
    ]


@pytest.fixture
def geocoded(tmp_path, awkward_folder) -> dict[str, str]:
    responses_path = f"{awkward_folder}/geocode_responses.parquet"
    return {"area_cache": str(tmp_path / "cache"), "responses": responses_path}


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_rejected_lines_are_quarantined_unchanged(spark, raw_log, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    loading.validate_log_files(spark, raw_log, quarantine_path)
    expected = [(f"file:{raw_log}/first.log", 1, "cut,line", 2)]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == expected


def test_newer_app_dictionary_is_upserted_into_lookup_table(
    spark, word_files, tmp_path
):
    store_path = str(tmp_path / "apps")
    initial_names = dict(
        loading.load_app_dictionary(spark, word_files[0], store_path).collect()
    )
    updates_path = write_text(
        tmp_path / "newer.txt", ["1\trenamed\t\t\tvideo", "2\tnew\t\t\tgame"]
    )
    names_df = loading.load_app_dictionary(spark, updates_path, store_path)
    assert sorted(names_df.collect()) == sorted(
        (initial_names | {"video": "renamed", "game": "new"}).items()
    )


def test_linking_row_merges_stored_persons_idempotently(spark, tmp_path):
    history_rows = [
        make_log_row(imei="1", mac="a"),
        make_log_row(imei="2", idfa="b"),
        make_log_row(imei="3"),
    ]
    history_path = write_table("ad_log", history_rows, tmp_path / "log.parquet")
    new_log_path = write_text(
        tmp_path / "new.log", [make_log_line(mac="a", idfa="b", openudid="c")]
    )
    store_path = str(tmp_path / "persons")
    merged_rows = collect_sorted_rows(
        identity.merge_identities(spark, new_log_path, store_path, history=history_path)
    )
    assert merged_rows == [
        ("ID: b", "ID: b", "ID: b", "kept"),
        ("IM: 1", "IM: 1", "ID: b", "updated"),
        ("IM: 2", "ID: b", "ID: b", "kept"),
        ("IM: 3", "IM: 3", "IM: 3", "kept"),
        ("MC: a", "IM: 1", "ID: b", "updated"),
        ("OD: c", None, "ID: b", "inserted"),
    ]
    rerun_rows = collect_sorted_rows(
        identity.merge_identities(spark, new_log_path, store_path)
    )
    assert rerun_rows == [
        (identifier, person, person, "kept") for identifier, _, person, _ in merged_rows
    ]


def test_lists_members_of_each_connected_component(spark, awkward_folder, tmp_path):
    input_paths = (
        f"{awkward_folder}/graph_{name}.parquet" for name in ("vertices", "edges")
    )
    identity.list_groups(spark, *input_paths, str(tmp_path / "out"))
    assert [
        (m["component_id"], m["full_name"], m["age"])
        for m in read_json_lines(tmp_path / "out")
    ] == [
        *[(-4, "Ann", 30), (-4, None, None)],
        *[(3, "", -1), (3, "Far", 5)],
        (9, "Ann", 0),
    ]


def read_ordered_lines(folder: Path) -> list[str]:
    contents = (
        part_file.read_text(encoding="utf-8")
        for part_file in sorted(list_data_files(folder))
    )
    return [line for text in contents for line in text.splitlines()]


def read_json_lines(folder: Path) -> list[dict]:
    return list(map(json.loads, read_ordered_lines(folder)))


def test_large_component_is_listed_contiguously(spark, tmp_path, as_if_large):
    paths = [str(tmp_path / name) for name in ("vertices", "edges", "out")]
    spark.range(50_002).selectExpr("id AS vertex_id").write.parquet(paths[0])
    spark.range(2, 50_001).selectExpr("0L AS src_id", "id AS dst_id").write.parquet(
        paths[1]
    )
    identity.list_groups(spark, *paths)
    labels = [
        (member["component_id"], member["n_members"])
        for member in read_json_lines(tmp_path / "out")
    ]
    assert labels == [*[(0, 50_000)] * 50_000, (1, 1), (50_001, 1)]


def test_erasure_removes_all_linked_records_and_resumes_after_interruption(
    spark, tmp_path
):
    shared_imei_rows = [make_log_row(imei="000", mac=str(n)) for n in range(21)]
    erased_rows = [
        shared_imei_rows.pop(7),
        *[make_log_row(mac="7", idfa="a")] * 2,
        make_log_row(idfa="a"),
    ]
    retained_rows = [
        *shared_imei_rows,
        make_log_row(title="nobody's"),
        make_log_row(imei="000"),
    ]
    erased_cells = [
        ("MC: 7", "day", "a,1"),
        ("MC: 7", "eve", "broken"),
        ("IM: old", "day", "a,1"),
    ]
    retained_cells = [("IM: 000", "day", "a,1"), ("MC: 8", "day", "a,,")]
    input_paths = [
        write_table("ad_log", erased_rows + retained_rows, tmp_path / "log.parquet"),
        write_table(
            "profile_cells", erased_cells + retained_cells, tmp_path / "cells.parquet"
        ),
    ]
    output_path = tmp_path / "out"

    def run_erasure(*identifiers: str) -> list[tuple]:
        requests_df = materialize(
            spark.createDataFrame(zip(identifiers), ["identifier"]).coalesce(1)
        )
        return collect_sorted_rows(
            erasure.erase_persons(
                spark, *input_paths, *requests_df.inputFiles(), str(output_path)
            )
        )

    receipts = run_erasure("ID: a", "IM: 000", "IM: old")
    initial_log_files = list_data_files(output_path / "log")
    for stage in ("profile_cells", "receipts"):
        (output_path / stage / "_SUCCESS").unlink()
    assert run_erasure("ID: a", "IM: 000", "IM: old") == receipts
    assert receipts == [
        ("ID: a", "erased", "ID: a", 2, 4, 2),
        ("IM: 000", "refused", None, 0, 0, 0),
        ("IM: old", "erased", "IM: old", 1, 0, 1),
    ]
    assert list_data_files(output_path / "log") == initial_log_files
    assert_results_equal(
        spark.read.parquet(str(output_path / "log")),
        make_arrow_table("ad_log", retained_rows),
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(output_path / "profile_cells")))
        == retained_cells
    )
    with pytest.raises(FileExistsError):
        run_erasure("MC: 8")
