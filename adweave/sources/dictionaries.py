"""Read the tab-separated dictionaries and stop words. Values are untrimmed and case-sensitive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.sources.lines import read_lines

APP_NAMES_SCHEMA = "appid string, app_name string"


def parse_app_names(lines: DataFrame) -> DataFrame:
    """Parse ``appid`` (fifth field) and ``app_name`` (second field) from lines that have both."""
    entries = lines.selectExpr("*", r"split(line, '\t', -1) AS fields").filter(
        "size(fields) >= 5"
    )
    return _get_latest_per_key(entries, "fields[4] AS appid", "fields[1]", "app_name")


def parse_device_codes(lines: DataFrame) -> DataFrame:
    """Parse ``raw_value`` and its tag ``code``, ignoring trailing tabs and keys with no code."""
    split_expr = r"split(trim(TRAILING '\t' FROM line), '\t', -1) AS fields"
    entries = lines.selectExpr("*", split_expr).filter("size(fields) >= 2")
    return _get_latest_per_key(entries, "fields[0] AS raw_value", "fields[1]", "code")


def _get_latest_per_key(
    entries: DataFrame, key_expr: str, value_expr: str, alias: str
) -> DataFrame:
    latest_value = F.expr(
        f"max_by({value_expr}, struct(file_name, line_no)) AS {alias}"
    )
    return entries.groupBy(F.expr(key_expr)).agg(latest_value)


def read_app_names(spark: SparkSession, path: str) -> DataFrame:
    """Read the app dictionary at ``path``, keeping the last entry for each package."""
    return parse_app_names(read_lines(spark, path))


def read_device_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read the device dictionary at ``path``, keeping the last entry for each raw value."""
    return parse_device_codes(read_lines(spark, path))


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct stop words, one per line, into a ``word`` column."""
    return read_lines(spark, path, "word", numbered=False).select("word").distinct()
