"""Resolve grid cells to business areas from the cache, falling back to stored geocoding responses.

The geocoding service is never called here. The log is first reduced to its distinct cells, and
unresolved cells are listed for a separate fetch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.functions.geohash import (
    LATITUDE_BOUNDS,
    LONGITUDE_BOUNDS,
    cell_x,
    cell_y,
    center_latitude,
    center_longitude,
    encode_geohash,
)
from adweave.functions.identifiers import FIRST_IDENTIFIER
from adweave.functions.metrics import METRICS, build_metric_aggs, build_rollup_aggs
from adweave.functions.text import has_text
from adweave.operators.columns import with_required_columns
from adweave.sources.responses import AREAS_PATH, extract_objects, parse_responses

AREA_NAMES = f"filter(split(areas, ','), name -> {has_text('name')})"
"""The non-blank names in the comma-separated column ``areas``."""

_GEOHASH_EXPR = f"{encode_geohash('x', 'y')} AS geohash"
_HAS_AREAS = "areas != ''"


def assign_grid_cells(
    df: DataFrame, longitude: str = "`long`", latitude: str = "lat"
) -> DataFrame:
    """Add grid cell columns ``x`` and ``y``, keeping only rows located in the service region."""
    return with_required_columns(df, x=cell_x(longitude), y=cell_y(latitude))


def _aggregate_by_cell(log: DataFrame, *aggregates: Column) -> DataFrame:
    cells_df = (
        assign_grid_cells(log)
        .groupBy("x", "y")
        .agg(F.count("*").alias("n_rows"), *aggregates)
    )
    return cells_df.selectExpr("*", _GEOHASH_EXPR)


def count_by_cell(log: DataFrame) -> DataFrame:
    """Count log rows and distinct users per cell."""
    cells_df = _aggregate_by_cell(
        log, F.expr(f"count(DISTINCT {FIRST_IDENTIFIER}) AS n_users")
    )
    return cells_df.select("geohash", "n_rows", "n_users")


def extract_response_areas(responses_df: DataFrame) -> DataFrame:
    """Extract the geohash and comma-separated area names from each valid response that has any."""
    valid_df = parse_responses(
        assign_grid_cells(responses_df, "req_long", "req_lat")
    ).filter("verdict = 'ok'")
    names_expr = (
        f"filter({extract_objects(AREAS_PATH, 'name')}.name, name -> name != '')"
    )
    areas_df = with_required_columns(
        valid_df, areas=f"nullif(array_join({names_expr}, ','), '')"
    )
    return areas_df.selectExpr("response_id", _GEOHASH_EXPR, "areas")


def merge_known_areas(cache_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the known areas per cell, preferring the cache over the cell's first response."""
    cached_areas_df = cache_df.filter(_HAS_AREAS).selectExpr(
        "NULL AS response_id", "geohash", "areas"
    )
    # Cache entries take precedence because their response_id is null, and nulls sort first.
    first_entry = F.expr("min(struct(response_id, areas)) AS first")
    return (
        cached_areas_df.union(extract_response_areas(responses_df))
        .groupBy("geohash")
        .agg(first_entry)
        .selectExpr(
            "geohash",
            "first.areas",
            "IF(first.response_id IS NULL, 'cache', 'response') AS origin",
        )
    )


def resolve_cells(log: DataFrame, known_areas_df: DataFrame) -> DataFrame:
    """Return each cell in the log with its areas and their ``origin``: cache, response or none."""
    resolved_df = _aggregate_by_cell(log).join(known_areas_df, "geohash", "left")
    return resolved_df.selectExpr(
        "geohash", "areas", "coalesce(origin, 'none') AS origin"
    )


def find_newly_resolved_cells(log: DataFrame, known_areas_df: DataFrame) -> DataFrame:
    """Return the log's cells resolved only by a response, which should be added to the cache."""
    fetched_df = known_areas_df.filter("origin = 'response'").select("geohash", "areas")
    return fetched_df.join(_aggregate_by_cell(log), "geohash", "left_semi")


def _find_unresolved_cells(log: DataFrame, known_areas_df: DataFrame) -> DataFrame:
    return _aggregate_by_cell(log).join(known_areas_df, "geohash", "left_anti")


def build_fetch_list(
    log: DataFrame, known_areas_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """List the cells that still need geocoding, with counts of log rows and previous attempts."""
    attempts_df = (
        assign_grid_cells(responses_df, "req_long", "req_lat").groupBy("x", "y").count()
    )
    return (
        _find_unresolved_cells(log, known_areas_df)
        .join(attempts_df, ["x", "y"], "left")
        .selectExpr(
            "geohash",
            f"{center_longitude('x')} AS center_long",
            f"{center_latitude('y')} AS center_lat",
            "n_rows",
            "coalesce(count, 0) AS n_attempts",
        )
    )


def get_request_coordinates(cells_df: DataFrame) -> DataFrame:
    """Return ``req_long`` and ``req_lat`` for each cell from :func:`build_fetch_list`.

    Uses the cell centre, clamped to the service region, because a response for a position outside
    the region would not map to any cell.
    """

    def clamp_and_format(degrees: str, bounds: tuple[int, int]) -> str:
        return f"format_string('%.6f', greatest({bounds[0]}, least({bounds[1]}, {degrees})))"

    return cells_df.selectExpr(
        f"{clamp_and_format('center_long', LONGITUDE_BOUNDS)} AS req_long",
        f"{clamp_and_format('center_lat', LATITUDE_BOUNDS)} AS req_lat",
    )


def find_cache_conflicts(
    log: DataFrame, cache_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Return cells whose cached areas differ from the latest response, with their log row counts.

    The comparison ignores name order and duplicates.
    """
    normalized_names = f"sort_array(array_distinct({AREA_NAMES}))"
    cached_areas_df = cache_df.filter(_HAS_AREAS).selectExpr(
        "geohash", "areas AS cached_areas", f"{normalized_names} AS cached_names"
    )
    latest_areas_df = (
        extract_response_areas(responses_df)
        .groupBy("geohash")
        .agg(F.max_by("areas", "response_id").alias("areas"))
    )
    return (
        cached_areas_df.join(latest_areas_df, "geohash")
        .filter(f"cached_names != {normalized_names}")
        .join(_aggregate_by_cell(log), "geohash", "left")
        .selectExpr(
            "geohash",
            "cached_areas",
            "areas AS latest_areas",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )


def fill_from_neighbours(
    log: DataFrame, known_areas_df: DataFrame, cache_df: DataFrame
) -> DataFrame:
    """Impute areas for unresolved cells from a cached neighbour, preferring non-diagonal ones."""
    offsets = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)"
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
        if dx or dy
    )
    neighbours_df = (
        _find_unresolved_cells(log, known_areas_df)
        .selectExpr("*", f"inline(array({offsets}))")
        .selectExpr(
            "geohash",
            "dx * dy != 0 AS corner",
            f"{encode_geohash('x + dx', 'y + dy')} AS donor",
        )
    )
    return (
        neighbours_df.join(
            cache_df.filter(_HAS_AREAS).selectExpr("geohash AS donor", "areas"), "donor"
        )
        .groupBy("geohash")
        .agg(
            F.expr("min(struct(corner, donor, areas)) AS best"), F.count("*").alias("n")
        )
        .selectExpr(
            "geohash", "best.donor AS donor_geohash", "best.areas", "int(n) AS n_donors"
        )
    )


def build_area_report(log: DataFrame, known_areas_df: DataFrame) -> DataFrame:
    """Aggregate the nine metrics per business area. A row counts fully in each area of its cell."""
    return (
        _aggregate_by_cell(log, *build_metric_aggs())
        .join(known_areas_df, "geohash")
        .selectExpr(f"explode(array_distinct({AREA_NAMES})) AS business_area", *METRICS)
        .groupBy("business_area")
        .agg(*build_rollup_aggs())
    )
