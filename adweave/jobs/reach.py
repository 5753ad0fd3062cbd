"""Maintain mergeable sketches of each app's distinct users."""

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs import stores
from adweave.jobs.stores import open_log
from adweave.plans import estimates
from adweave.sources.lines import FILE_NAME
from adweave.storage.deliveries import DeliveryManifest


def update_app_reach(spark: SparkSession, log: str, store: str) -> DataFrame:
    """Append a typed log's sketches to the store and estimate app reach from stored sketches only.

    Each Parquet file is ingested once, so the input folder may grow and date ranges may overlap.
    Rewriting a log creates new files, so its rows would be counted again.
    """
    table = stores.reach_store(spark, store)
    log_df = open_log(spark, log).selectExpr("*", FILE_NAME)
    DeliveryManifest(table).load(log_df, estimates.reach_sketches)
    return estimates.estimate_app_reach(table.read())
