"""Extract and analyse points of interest (POIs) from stored geocoding responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.geohash import LATITUDE_BOUNDS, LONGITUDE_BOUNDS
from adweave.functions.identifiers import FIRST_IDENTIFIER
from adweave.functions.numbers import read_double
from adweave.functions.text import null_to_empty
from adweave.operators.columns import with_required_columns
from adweave.operators.joins import lookup_join
from adweave.operators.proximity import find_nearest_site
from adweave.sources.responses import (
    AREAS_PATH,
    POIS_PATH,
    count_objects,
    extract_objects,
    parse_responses,
)
from adweave.storage.scratch import materialize

# Maps each catalog column to its source field in a POI object.
_ATTRIBUTES = {"poi_name": "name", "poi_type": "type", "business_area": "businessarea"}


def _parse_valid_responses(responses: DataFrame) -> DataFrame:
    return parse_responses(responses).filter("verdict = 'ok'")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response's validation result and its POI and area counts (0 if invalid)."""
    count_exprs = [
        f"IF(verdict = 'ok', {count_objects(path)}, 0) AS {name}"
        for name, path in (("n_pois", POIS_PATH), ("n_areas", AREAS_PATH))
    ]
    return parse_responses(responses).selectExpr("response_id", "verdict", *count_exprs)


def count_poi_types(responses: DataFrame) -> DataFrame:
    """Count the occurrences of each ``;``-separated POI type in valid responses."""
    return (
        _parse_valid_responses(responses)
        .selectExpr(f"inline({extract_objects(POIS_PATH, 'type')})")
        .selectExpr("explode(split(type, ';')) AS poi_type")
        .filter("poi_type != ''")
        .groupBy("poi_type")
        .agg(F.count("*").alias("n"))
    )


def count_pois_by_business_area(responses: DataFrame) -> DataFrame:
    """Count POIs per business area across all parseable responses, regardless of status."""
    return (
        parse_responses(responses)
        .selectExpr(
            f"inline({extract_objects(POIS_PATH, 'businessarea')}) AS (business_area)"
        )
        .filter("business_area NOT IN ('', '[]')")
        .groupBy("business_area")
        .agg(F.count("*").alias("n"))
    )


def build_poi_catalog(responses: DataFrame, *extra_fields: str) -> DataFrame:
    """Return one row per POI with its latest attributes and the number of responses listing it."""
    pois_expr = extract_objects(
        POIS_PATH, "id", *_ATTRIBUTES.values(), *extra_fields, strings_only=True
    )
    attribute_exprs = [
        f"latest.{field} AS {name}" for name, field in _ATTRIBUTES.items()
    ]
    return (
        _parse_valid_responses(responses)
        .selectExpr("response_id", f"posexplode({pois_expr}) AS (position, mention)")
        .filter("mention.id IS NOT NULL")
        .groupBy(F.col("mention.id").alias("poi_id"))
        .agg(
            F.expr("max_by(mention, struct(response_id, position)) AS latest"),
            F.count_distinct("response_id").alias("n_responses"),
        )
        .selectExpr(
            "poi_id",
            *attribute_exprs,
            "n_responses",
            *(f"latest.{field}" for field in extra_fields),
        )
    )


def get_pois_in_region(responses: DataFrame) -> DataFrame:
    """Return the catalog POIs whose latest location is inside the service region."""
    pois = build_poi_catalog(responses, "location").filter(
        "regexp_count(location, ',') = 1"
    )
    return _filter_to_service_region(
        pois, "split_part(location, ',', 1)", "split_part(location, ',', 2)"
    )


def compute_poi_visits(
    log: DataFrame, pois: DataFrame, radius_metres: float
) -> DataFrame:
    """Aggregate the row count (``n_rows``) and total distance (``metres``) per POI and ``user_id``.

    Rows are matched to the nearest stored POI within ``radius_metres``. ``user_id`` may be null.
    """
    coord_cols = ["longitude", "latitude"]
    user_positions = materialize(
        _filter_to_service_region(log, "`long`", "lat")
        .groupBy(*coord_cols, F.expr(f"{FIRST_IDENTIFIER} AS user_id"))
        .agg(F.count("*").alias("n_rows"))
    )
    positions = materialize(user_positions.select(*coord_cols).distinct())
    sites = pois.selectExpr("poi_id AS site", *coord_cols)
    nearest_sites = find_nearest_site(
        positions, sites, radius_metres, max(LATITUDE_BOUNDS)
    )
    return (
        lookup_join(user_positions, nearest_sites, coord_cols, "inner", stored=True)
        .groupBy(F.col("site").alias("poi_id"), "user_id")
        .agg(F.sum("n_rows").alias("n_rows"), F.expr("sum(n_rows * metres) AS metres"))
    )


def compute_footfall(poi_visits: DataFrame, pois: DataFrame) -> DataFrame:
    """Return the row count, user count and mean distance per row for each visited POI."""
    totals = poi_visits.groupBy("poi_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("user_id").alias("n_users"),
        F.expr("sum(metres) / sum(n_rows) AS mean_distance"),
    )
    return pois.select("poi_id", "poi_name", "poi_type").join(totals, "poi_id")


def _filter_to_service_region(
    df: DataFrame, longitude: str, latitude: str
) -> DataFrame:
    parsed = with_required_columns(
        df, longitude=read_double(longitude), latitude=read_double(latitude)
    )
    return parsed.filter(
        parsed.longitude.between(*LONGITUDE_BOUNDS)
        & parsed.latitude.between(*LATITUDE_BOUNDS)
    )


def compute_area_poi_mix(pois: DataFrame, area_tags: DataFrame) -> DataFrame:
    """Return each business area's POI breakdown by top-level category and its tagged user count.

    ``pois`` is from :func:`build_poi_catalog`; ``area_tags`` is unique on ``user_id`` and ``tag``.
    """
    category = F.expr(
        f"substring_index({null_to_empty('poi_type')}, ';', 1) AS category"
    )
    category_counts = materialize(
        pois.filter("business_area IS NOT NULL")
        .groupBy("business_area", category)
        .agg(F.count("*").alias("n_pois"))
    )
    user_counts = area_tags.groupBy(F.col("tag").alias("business_area")).count()
    area_totals = category_counts.groupBy("business_area").agg(
        F.sum("n_pois").alias("total")
    )
    area_stats = materialize(area_totals.join(user_counts, "business_area", "left"))
    return lookup_join(
        category_counts, area_stats, ["business_area"], "inner", stored=True
    ).selectExpr(
        *category_counts.columns,
        "n_pois / total AS poi_share",
        "coalesce(count, 0) AS n_users",
    )
