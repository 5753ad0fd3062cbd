"""Command-line interface: ``python -m adweave JOB ARGUMENTS``.

A job's positional parameters become required arguments, and the argument count must match exactly.
Keyword-only parameters become options. Options without a default specify shared store locations and
fall back to the Spark configuration, e.g. ``--area-cache`` to ``spark.adweave.area_cache``.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs import (
    erasure,
    geocoding,
    identity,
    loading,
    models,
    profiles,
    reach,
    reports,
)
from adweave.queries.index import discover_queries
from adweave.session import session_builder
from adweave.sources.dataset import Dataset
from adweave.storage import scratch
from adweave.storage.outputs import replace_table
from adweave.streaming import clicks, events, metrics, users

SETTING_PREFIX = "spark.adweave."
DEFAULT_SHOW_ROWS = 100


def query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a named query on a folder of tables."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"no query {name}; choose from {', '.join(sorted(queries))}")
    return queries[name](spark, folder)


def list_queries(spark: SparkSession) -> DataFrame:
    """List the named queries and their descriptions."""
    descriptions = [
        (name, inspect.getdoc(query_fn))
        for name, query_fn in discover_queries().items()
    ]
    return spark.createDataFrame(descriptions, "name string, result string")


def sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Register a folder's tables as views and run a Spark SQL statement."""
    Dataset(spark, folder).register_views()
    return spark.sql(statement)


JOBS: Sequence[Callable] = (
    loading.log_to_parquet,
    loading.validate_log_files,
    loading.load_log_files,
    loading.load_app_dictionary,
    reports.location_counts_to_database,
    reports.location_counts_text,
    reports.location_counts_json,
    reports.location_report,
    reports.location_billing_json,
    reports.location_history,
    reports.network_report,
    reports.carrier_report,
    reports.device_type_report,
    reports.os_report,
    reports.app_report,
    reports.daily_reports,
    reports.merge_daily_metrics,
    reports.sql_report,
    reach.update_app_reach,
    identity.merge_identities,
    identity.list_groups,
    profiles.user_profiles,
    profiles.user_profile_lines,
    profiles.person_profiles,
    profiles.nightly_profiles,
    profiles.import_profile_cells,
    profiles.read_profile_cells,
    profiles.export_audience,
    profiles.export_stored_audience,
    erasure.erase_persons,
    geocoding.import_area_cache,
    geocoding.update_area_cache,
    geocoding.list_cells_to_fetch,
    geocoding.fetch_responses,
    geocoding.build_point_catalog,
    geocoding.point_footfall,
    metrics.stream_hourly_metrics,
    users.stream_daily_profiles,
    users.stream_persons,
    events.stream_distinct_events,
    clicks.stream_matches,
    clicks.stream_bursts,
    models.score_clicks,
    models.predict_win_prices,
    models.segment_users,
    models.find_lookalikes,
    models.link_persons,
)
# These jobs write no output of their own, so their first rows are printed unless --save is given.
INSPECTION_JOBS: Sequence[Callable] = (
    profiles.show_profile_store,
    profiles.look_up_profiles,
    profiles.decay_profiles,
    profiles.compare_profiles,
    geocoding.count_point_types,
    geocoding.count_points_by_area,
    query,
    list_queries,
    sql,
)


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the session and positional parameters with defaults."""
    _, *parameters = inspect.signature(job).parameters.values()
    return [p for p in parameters if p.kind is p.KEYWORD_ONLY or p.default is p.empty]


def _get_value_type(parameter: inspect.Parameter) -> type:
    """Return ``T`` for a parameter annotated as ``T``, ``T | None`` or ``Sequence[T]``."""
    type_args = get_args(parameter.annotation)
    return type_args[0] if type_args else parameter.annotation


def _add_job_parser(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    job_parser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.split("\n\n")[0],
        description=description,
    )
    job_parser.set_defaults(job=job)
    for parameter in _get_cli_parameters(job):
        if parameter.kind is not parameter.KEYWORD_ONLY:
            job_parser.add_argument(parameter.name)
            continue
        job_parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_get_value_type(parameter),
            nargs="+" if isinstance(parameter.default, tuple) else None,
            default=None if parameter.default is parameter.empty else parameter.default,
        )
    job_parser.add_argument(
        "--save", metavar="FOLDER", help="also write the result as Parquet"
    )
    job_parser.add_argument(
        "--show", metavar="ROWS", type=int, help="print the result's first rows"
    )


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the job and its arguments, exiting on invalid input before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="adweave", description="Ad-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*JOBS, *INSPECTION_JOBS):
        _add_job_parser(subparsers, job)
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, reading missing required options from the Spark configuration."""
    job_kwargs = {}
    for parameter in _get_cli_parameters(args.job):
        value = getattr(args, parameter.name)
        if value is None and parameter.default is parameter.empty:
            conf_key = SETTING_PREFIX + parameter.name
            if (value := spark.conf.get(conf_key, None)) is None:
                raise SystemExit(
                    f"give --{parameter.name.replace('_', '-')} or set {conf_key}"
                )
        job_kwargs[parameter.name] = value

    result_df = args.job(spark, **job_kwargs)
    if result_df is None:
        return
    if args.save:
        result_df = replace_table(result_df, args.save)
    if args.show or (args.job in INSPECTION_JOBS and not args.save):
        result_df.show(args.show or DEFAULT_SHOW_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, then clean up its intermediate tables."""
    args = parse_args(argv)
    with session_builder(args.job.__name__).getOrCreate() as spark, scratch.workspace(
        spark
    ):
        run_command(spark, args)
