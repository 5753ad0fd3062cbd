"""Read text input as a DataFrame of ``file_name``, ``line_no`` and the line text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize

FILE_NAME = "replace(_metadata.file_path, ':///', ':/') AS file_name"
"""SQL expression for the normalized path of a row's source file."""

_SPLIT_START = "_metadata.file_block_start AS split_start"


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table of lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession,
    path: str,
    column: str = "line",
    *,
    numbered: bool = True,
    where: str = "true",
) -> DataFrame:
    """Read lines from text files, or from a Parquet table if ``path`` ends in ``.parquet``.

    Text lines are numbered from 1 within each file. Numbering materializes the lines that match
    ``where``, so pass ``numbered=False`` if ``line_no`` is not needed. For text files,
    ``file_name`` is the full normalized path, since hourly file names repeat across daily folders.
    """
    if is_table(path):
        schema = f"file_name string, line_no bigint, {column} string"
        lines = spark.read.schema(schema).parquet(path).filter(where)
        return lines if numbered else lines.drop("line_no")
    raw_lines = spark.read.text(path).selectExpr(
        FILE_NAME, _SPLIT_START, f"value AS {column}"
    )
    return (
        _add_line_numbers(raw_lines, column, where)
        if numbered
        else raw_lines.drop("split_start").filter(where)
    )


def _add_line_numbers(raw_lines: DataFrame, column: str, where: str) -> DataFrame:
    """Number lines by position within their split plus the line count of the file's prior splits."""
    split_keys = ["file_name", "split_start"]
    # Collapse each split's filtered-out lines into a single row that preserves their count.
    lines = materialize(
        raw_lines.selectExpr(
            *split_keys,
            f"IF({where}, {column}, NULL) AS kept",
            "monotonically_increasing_id() AS at",
        )
        .groupBy(*split_keys, "kept", F.expr("IF(kept IS NULL, NULL, at) AS position"))
        .agg(F.count("*").alias("n_lines"), F.max("at").alias("last"))
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.sum("n_lines").alias("n_lines"), F.max("last").alias("last"))
        .select(
            *split_keys,
            (F.sum("n_lines").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    matching_lines = lines.filter("kept IS NOT NULL")
    return lookup_join(
        matching_lines, materialize(offsets), split_keys, "inner", stored=True
    ).selectExpr("file_name", "position + shift AS line_no", f"kept AS {column}")
