"""Queries for geohash cells, business areas and points of interest (POIs)."""

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs import geocoding as jobs
from adweave.plans import areas, points
from adweave.queries.tags import tag_business_area
from adweave.sources.dataset import Dataset
from adweave.storage.scratch import new_scratch_path


def create_scratch_area_cache(dataset: Dataset) -> str:
    """Copy the dataset's area cache to a writable scratch location and return its path."""
    cache_path = new_scratch_path(dataset.spark, "area-cache")
    jobs.import_area_cache(dataset.spark, dataset.path("area_cache"), cache_path)
    return cache_path


def _load_known_areas(dataset: Dataset) -> DataFrame:
    return areas.merge_known_areas(
        dataset.table("area_cache"), dataset.table("geocode_responses")
    )


def geo_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count log rows and users per geohash cell in the service region."""
    return areas.count_by_cell(Dataset(spark, folder).log())


def geocode_response_check(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each stored response as valid, malformed, failed or empty."""
    return points.validate_responses(Dataset(spark, folder).table("geocode_responses"))


def geocode_area_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the business areas for each valid response's cell."""
    return areas.extract_response_areas(
        Dataset(spark, folder).table("geocode_responses")
    )


def area_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the business areas, and their source, for every cell in the log."""
    dataset = Dataset(spark, folder)
    return areas.resolve_cells(dataset.log(), _load_known_areas(dataset))


def area_cache_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert cells newly resolved by responses into a copy of the cache and return the result."""
    dataset = Dataset(spark, folder)
    return jobs.update_area_cache(
        spark,
        dataset.path("ad_log"),
        dataset.path("geocode_responses"),
        create_scratch_area_cache(dataset),
    )


def area_cache_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find cache entries conflicting with the latest response, which no job auto-overwrites."""
    dataset = Dataset(spark, folder)
    return areas.find_cache_conflicts(
        dataset.log(), dataset.table("area_cache"), dataset.table("geocode_responses")
    )


def geocode_fetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the cells that still need a geocoding API call."""
    dataset = Dataset(spark, folder)
    return jobs.list_cells_to_fetch(
        spark,
        dataset.path("ad_log"),
        dataset.path("geocode_responses"),
        create_scratch_area_cache(dataset),
        new_scratch_path(spark, "fetch-list"),
    )


def area_neighbour_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill unresolved cells with the areas of an adjacent cached cell to avoid API calls."""
    dataset = Dataset(spark, folder)
    return areas.fill_from_neighbours(
        dataset.log(), _load_known_areas(dataset), dataset.table("area_cache")
    )


def poi_type_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each POI type."""
    return jobs.count_point_types(
        spark, Dataset(spark, folder).path("geocode_responses")
    )


def poi_business_area_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count POIs per business area."""
    return jobs.count_points_by_area(
        spark, Dataset(spark, folder).path("geocode_responses")
    )


def poi_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the catalog of distinct POIs with their latest attributes."""
    responses_path = Dataset(spark, folder).path("geocode_responses")
    return jobs.build_point_catalog(
        spark, responses_path, new_scratch_path(spark, "points")
    )


def area_poi_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the POI category breakdown and user count for each business area."""
    catalog = points.build_poi_catalog(
        Dataset(spark, folder).table("geocode_responses")
    )
    return points.compute_area_poi_mix(catalog, tag_business_area(spark, folder))


def poi_footfall(spark: SparkSession, folder: str) -> DataFrame:
    """Count log rows and users per POI, matching each row to the nearest POI within 1 km."""
    dataset = Dataset(spark, folder)
    return jobs.point_footfall(
        spark,
        dataset.path("ad_log"),
        dataset.path("geocode_responses"),
        new_scratch_path(spark, "visitors"),
    )
