"""Nearest-site search for geographic positions using grid-based spatial joins."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize

EARTH_RADIUS_METRES = 6_371_000

_SEARCH_RADIUS_FRACTIONS = (1 / 25, 1 / 5, 1)
_HAVERSINE_EXPR = f"""2 * {EARTH_RADIUS_METRES} * asin(sqrt(
    pow(sin(radians(site_latitude - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(site_latitude))
        * pow(sin(radians(site_longitude - longitude) / 2), 2)
))"""


def find_nearest_site(
    positions_df: DataFrame, sites_df: DataFrame, max_metres: float, max_latitude: float
) -> DataFrame:
    """Return each position's nearest ``site`` within ``max_metres`` and its distance in ``metres``.

    Both inputs must be materialized and have ``longitude`` and ``latitude`` columns, with
    coordinates away from the antimeridian and within ``max_latitude`` of the equator. Positions
    must be distinct; those with no site in range are dropped. Uses great-circle distance and breaks
    ties by the lowest ``site``.

    The search radius expands in steps. In dense areas a position is matched on a fine grid, which
    avoids comparing it with every site within the maximum radius.
    """
    coord_cols = ["longitude", "latitude"]
    sites_df = materialize(
        sites_df.groupBy(*coord_cols).agg(F.min("site").alias("site"))
    )
    offsets = ", ".join(f"({dx}, {dy})" for dx in (-1, 0, 1) for dy in (-1, 0, 1))
    matched_dfs = []
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        if matched_dfs:
            positions_df = materialize(
                positions_df.join(matched_dfs[-1], coord_cols, "left_anti")
            )
        x, y = _build_grid_exprs(max_metres * fraction, max_latitude)
        site_cells_df = materialize(
            sites_df.selectExpr(
                "*", f"inline(array({offsets})) AS (dx, dy)"
            ).selectExpr(
                f"{x} + dx AS x",
                f"{y} + dy AS y",
                "site",
                *(f"{c} AS site_{c}" for c in coord_cols),
            )
        )
        position_cells_df = positions_df.selectExpr(
            *coord_cols, f"{x} AS x", f"{y} AS y"
        )
        nearest_df = (
            lookup_join(
                position_cells_df, site_cells_df, ["x", "y"], "inner", stored=True
            )
            .selectExpr(*coord_cols, f"{_HAVERSINE_EXPR} AS metres", "site")
            .filter(F.col("metres") <= max_metres * fraction)
            .groupBy(*coord_cols)
            .agg(F.min(F.struct("metres", "site")).alias("nearest"))
        )
        matched_dfs.append(
            materialize(
                nearest_df.select(*coord_cols, "nearest.site", "nearest.metres")
            )
        )
    return reduce(DataFrame.union, matched_dfs)


def _build_grid_exprs(radius_metres: float, max_latitude: float) -> tuple[str, str]:
    """Return SQL expressions for a position's grid column and row.

    Cells are sized so that points within ``radius_metres`` fall in the same or adjacent cells.
    """
    lat_step = 1.001 * max(radius_metres, 1) / EARTH_RADIUS_METRES
    lon_step = math.asin(
        min(1, math.sin(min(lat_step, 1)) / math.cos(math.radians(max_latitude)))
    )
    return (
        f"floor(longitude / {math.degrees(lon_step)!r}D)",
        f"floor(latitude / {math.degrees(lat_step)!r}D)",
    )
