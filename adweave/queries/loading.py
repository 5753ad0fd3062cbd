"""Ingestion and data quality queries for the log and the dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs import loading
from adweave.plans import quality
from adweave.sources.dataset import Dataset
from adweave.storage.scratch import new_scratch_path


def log_text_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw lines that have all 85 fields and write them as Parquet."""
    raw_log_path = Dataset(spark, folder).path("ad_log_lines")
    return loading.log_to_parquet(spark, raw_log_path, new_scratch_path(spark, "log"))


def log_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted, rejected and suspect lines per input file, and quarantine rejected lines."""
    raw_log_path = Dataset(spark, folder).path("ad_log_lines")
    return loading.validate_log_files(
        spark, raw_log_path, new_scratch_path(spark, "quarantine")
    )


def log_number_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the empty or unparseable values that default to 0, per numeric column."""
    return quality.count_numeric_fallbacks(Dataset(spark, folder).table("ad_log_lines"))


def log_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load incoming files into the stored log and return daily row counts before and after."""
    dataset = Dataset(spark, folder)
    return loading.load_log_files(
        spark,
        dataset.path("ad_log_lines"),
        new_scratch_path(spark, "log"),
        history=dataset.path("ad_log"),
    )


def app_dict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the lookup table from app package to display name."""
    dictionary_path = Dataset(spark, folder).path("app_dict_lines")
    return loading.load_app_dictionary(
        spark, dictionary_path, new_scratch_path(spark, "app-names")
    )


def device_dict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tag code for each operating system, network type and carrier."""
    return Dataset(spark, folder).device_codes()


def app_dict_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find logged apps missing from the dictionary, with their traffic and a suggested name."""
    dataset = Dataset(spark, folder)
    return quality.find_unmapped_apps(dataset.log(), dataset.app_names())


def id_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the device identifier coverage of each exchange's traffic, by identifier format."""
    return quality.compute_identifier_coverage(Dataset(spark, folder).log())
