"""Queries for individual tag families and tag-based audience analysis."""

from pyspark.sql import DataFrame, SparkSession

from adweave.plans import areas, audiences, families, profiles
from adweave.plans.identity import resolve_persons
from adweave.plans.sightings import sightings_of
from adweave.plans.tagging import TagFamily, compute_tag_weights
from adweave.sources.dataset import Dataset
from adweave.storage.scratch import materialize


def _load_known_areas(dataset: Dataset) -> DataFrame:
    return materialize(
        areas.merge_known_areas(
            dataset.table("area_cache"), dataset.table("geocode_responses")
        )
    )


def _build_all_families(dataset: Dataset) -> list[TagFamily]:
    return families.build_default_families(
        dataset.app_names(),
        dataset.device_codes(),
        dataset.stop_words(),
        _load_known_areas(dataset),
    )


def _build_persons_and_tags(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    sightings = sightings_of(dataset.log())
    persons = resolve_persons(sightings)
    base_families = families.build_default_families(
        dataset.app_names(), dataset.device_codes(), dataset.stop_words()
    )
    return persons, profiles.profile_tags(
        dataset.log(), sightings, base_families, _load_known_areas(dataset), persons
    )


def tag_ad_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Tag users with the codes and names of the ad slots in their traffic."""
    return compute_tag_weights(Dataset(spark, folder).log(), [families.AD_SLOT_FAMILY])


def tag_app(spark: SparkSession, folder: str) -> DataFrame:
    """Tag users with the apps they use."""
    dataset = Dataset(spark, folder)
    return compute_tag_weights(
        dataset.log(), [families.build_app_family(dataset.app_names())]
    )


def tag_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Tag users with their traffic channels."""
    return compute_tag_weights(Dataset(spark, folder).log(), [families.CHANNEL_FAMILY])


def tag_device(spark: SparkSession, folder: str) -> DataFrame:
    """Tag users with the codes for their operating system, network type and carrier."""
    dataset = Dataset(spark, folder)
    return compute_tag_weights(
        dataset.log(), [families.build_device_family(dataset.device_codes())]
    )


def tag_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Tag users with the keywords of the content they view."""
    dataset = Dataset(spark, folder)
    return compute_tag_weights(
        dataset.log(), [families.build_keyword_family(dataset.stop_words())]
    )


def tag_region(spark: SparkSession, folder: str) -> DataFrame:
    """Tag users with the provinces and cities they are seen in."""
    return compute_tag_weights(Dataset(spark, folder).log(), [families.REGION_FAMILY])


def tag_business_area(spark: SparkSession, folder: str) -> DataFrame:
    """Tag users with the business areas near their coordinates."""
    dataset = Dataset(spark, folder)
    return compute_tag_weights(
        dataset.log(), [families.build_business_area_family(_load_known_areas(dataset))]
    )


def tag_custom_family(spark: SparkSession, folder: str) -> DataFrame:
    """Tag users by channel and a custom advertiser family weighting a click as five impressions."""
    return compute_tag_weights(
        Dataset(spark, folder).log(),
        [families.CHANNEL_FAMILY, families.build_advertiser_family()],
    )


def person_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's top three tags by weight in each family."""
    _, tags = _build_persons_and_tags(Dataset(spark, folder))
    return profiles.top_tags(tags)


def advertiser_tag_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tag's click rate lift among the persons reached by each advertiser."""
    dataset = Dataset(spark, folder)
    persons, tags = _build_persons_and_tags(dataset)
    return audiences.compute_tag_lift(
        dataset.log(), persons, profiles.person_profiles(tags, persons)
    )


def tag_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Count users and persons per tag, to size an audience before exporting it."""
    dataset = Dataset(spark, folder)
    return audiences.compute_tag_reach(
        dataset.log(), _build_all_families(dataset), resolve_persons(dataset.log())
    )


def app_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute overlap and lift for pairs of apps with at least three users in common."""
    return audiences.compute_tag_affinity(tag_app(spark, folder))


def approx_similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """For users with five or more keywords, find another with keyword Jaccard similarity >= 0.5."""
    return audiences.find_similar_users(tag_keywords(spark, folder))
