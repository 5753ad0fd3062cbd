"""Access to a dataset folder that stores each of the platform's tables as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adweave.sources import dictionaries
from adweave.sources.ad_log import LOG_SCHEMA
from adweave.sources.responses import RESPONSES_SCHEMA
from adweave.storage import files

SCHEMAS = {
    "ad_log": LOG_SCHEMA,
    "ad_log_lines": "line_no bigint, file_name string, line string",
    "app_dict_lines": "line_no bigint, line string",
    "device_dict_lines": "line_no bigint, line string",
    "stop_words": "line_no bigint, word string",
    "geocode_responses": RESPONSES_SCHEMA,
    "area_cache": "geohash string, areas string",
    "profile_cells": "row_key string, run_day string, tag_text string",
    "graph_vertices": "vertex_id bigint, full_name string, age int",
    "graph_edges": "src_id bigint, dst_id bigint, attr int",
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read ``path`` with the schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_identifiers(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct non-null ``identifier`` values from a Parquet table."""
    return spark.read.parquet(path).select("identifier").dropna().distinct()


@dataclass(frozen=True)
class Dataset:
    """Reader for a folder's tables, with predefined schemas, and its parsed dictionaries."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def log(self) -> DataFrame:
        return self.table("ad_log")

    def app_names(self) -> DataFrame:
        return dictionaries.read_app_names(self.spark, self.path("app_dict_lines"))

    def device_codes(self) -> DataFrame:
        return dictionaries.read_device_codes(
            self.spark, self.path("device_dict_lines")
        )

    def stop_words(self) -> DataFrame:
        return dictionaries.read_stop_words(self.spark, self.path("stop_words"))

    def register_views(self) -> None:
        """Register each table present in the folder as a temporary view of the same name."""
        for name in SCHEMAS:
            if files.glob(self.spark, self.path(name)):
                self.table(name).createOrReplaceTempView(name)
