"""Tests for the command-line interface."""

import os
import subprocess
import sys

import pytest

from adweave import cli
from adweave.storage.database import ReportTable
from tests.support import read_text, collect_sorted_rows, settings, write_text


def run_cli(spark, *argv) -> None:
    cli.run_command(spark, cli.parse_args([str(argument) for argument in argv]))


@pytest.mark.parametrize(
    ("job", "n_arguments"),
    [
        ("log-to-parquet", 2),
        ("location-counts-to-database", 1),
        ("location-report", 2),
        ("os-report", 2),
        ("app-report", 3),
        ("user-profile-lines", 4),
        ("user-profiles", 5),
        ("person-profiles", 5),
    ],
)
def test_rejects_invalid_argument_count(job, n_arguments):
    cli.parse_args([job, *["path"] * n_arguments])
    for invalid_count in (n_arguments - 1, n_arguments + 1):
        with pytest.raises(SystemExit):
            cli.parse_args([job, *["path"] * invalid_count])


def test_options_are_passed_to_job(spark, awkward_folder, tmp_path):
    inputs = (
        f"{awkward_folder}/{name}.parquet" for name in ("ad_log", "app_dict_lines")
    )
    run_cli(
        spark,
        "app-report",
        *inputs,
        tmp_path / "out",
        "--apps",
        "old name",
        "no package",
    )
    names = [line.split(",")[0] for line in read_text(tmp_path / "out")]
    assert names == ["no package", "old name"]


def test_options_are_cast_to_parameter_types():
    options = ["--max-neighbours", "20", "--required", "007", "DV101"]
    args = cli.parse_args(["export-audience", *["path"] * 5, *options])
    assert (args.max_neighbours, args.required) == (20, ["007", "DV101"])
    assert (
        cli.parse_args(
            ["decay-profiles", "a", "b", "--half-life-days", "3.5"]
        ).half_life_days
        == 3.5
    )


def test_missing_store_error_names_option_and_config_key(spark):
    with pytest.raises(
        SystemExit, match="--profile-store or set spark.adweave.profile_store"
    ):
        run_cli(spark, "user-profiles", *["path"] * 5)


def test_jdbc_options_are_read_from_spark_conf(spark, awkward_folder):
    table = ReportTable.configured_or_embedded(spark, "countsTable")
    jdbc_options = {"url": table.url, "countsTable": table.name, **table.properties}
    log_path = f"{awkward_folder}/ad_log.parquet"
    with settings(
        spark,
        {f"spark.adweave.jdbc.{key}": value for key, value in jdbc_options.items()},
    ):
        for _ in range(2):
            run_cli(spark, "location-counts-to-database", log_path)
    assert (
        sum(row.ct for row in table.read(spark).collect())
        == spark.read.parquet(log_path).count()
    )


def test_saves_named_query_result(spark, awkward_folder, tmp_path):
    run_cli(
        spark, "query", "device_dict_load", awkward_folder, "--save", tmp_path / "codes"
    )
    assert dict(spark.read.parquet(str(tmp_path / "codes")).collect())["1"] == "DV101"


def test_every_named_query_is_listed_with_a_description(spark):
    descriptions = dict(cli.list_queries(spark).collect())
    assert "per province and city" in descriptions["location_kpi_report"]
    assert all(descriptions.values())


def test_command_without_sink_prints_result(spark, awkward_folder, capsys):
    run_cli(
        spark, "count-points-by-area", f"{awkward_folder}/geocode_responses.parquet"
    )
    assert "|Quay " in capsys.readouterr().out


def test_sql_command_queries_dataset_tables(spark, awkward_folder, capsys):
    run_cli(
        spark,
        "sql",
        awkward_folder,
        "SELECT max(age) AS oldest FROM graph_vertices",
        "--show",
        1,
    )
    assert "|30 " in capsys.readouterr().out


def test_area_names_are_preserved_with_non_utf8_jvm_encoding(
    spark, tmp_path, pytestconfig
):
    body = '{"regeocode": {"pois": [{"businessarea": "市场"}, {"businessarea": "\\u5e02场"}]}}'
    input_path = write_text(tmp_path / "bodies.txt", [body])
    output_path = str(tmp_path / "counts")
    submit_args = (
        "--driver-java-options -Dfile.encoding=US-ASCII --conf spark.ui.enabled=false"
    )
    subprocess.run(
        [
            sys.executable,
            "-m",
            "adweave",
            "count-points-by-area",
            input_path,
            "--save",
            output_path,
        ],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell"},
        cwd=pytestconfig.rootpath,
        check=True,
        timeout=300,
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [("市场", 2)]
