"""Text, JSON and Parquet outputs for users and downstream systems."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adweave.functions.text import null_to_empty
from adweave.storage import files

# Name prefixes of the files Spark creates in an output directory.
_SPARK_FILES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)
# monotonically_increasing_id() stores the row index within a partition in the lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def write_lines(lines_df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write the ``line`` column as UTF-8 text to a directory that must not already exist.

    Use ``single_file`` only for reports of bounded size.
    """
    lines_df = lines_df.select("line")
    (lines_df.repartition(1) if single_file else lines_df).write.text(path)


def write_pair_lines(pairs_df: DataFrame, path: str) -> None:
    """Write one ``key->(name,value)<tab>(name,value)`` line per key to a new directory.

    Pairs are written one at a time, so a line does not have to fit in task memory. Each pair is a
    record with ``)`` as the record separator. Files have no trailing newline.
    """
    is_line_start = F.row_number().over(Window.partitionBy("key").orderBy("name")) == 1
    is_file_start = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    line_prefix = F.concat(
        F.when(is_file_start, "").otherwise("\n"), "key", F.lit("->(")
    )
    record_prefix = F.when(F.col("opens_line"), line_prefix).otherwise("\t(")
    records_df = pairs_df.withColumn("opens_line", is_line_start).select(
        F.concat(record_prefix, "name", F.lit(","), "value")
    )
    records_df.write.option("maxRecordsPerFile", 0).text(path, lineSep=")")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a Snappy-compressed Parquet table and read it back."""
    with _staged_overwrite(df.sparkSession, path) as write_path:
        df.write.parquet(write_path, compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Reuse a complete table, or build and write it, so a pipeline can resume after a restart."""
    if files.is_complete(spark, path):
        return spark.read.parquet(path)
    return replace_table(build(), path)


def replace_json_folders(report_df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite ``path`` with JSON Lines, one file per ``name=value`` partition."""
    num_partitions = report_df.sparkSession.sparkContext.defaultParallelism
    with _staged_overwrite(report_df.sparkSession, path, by) as write_path:
        report_df.repartition(num_partitions, *by).write.partitionBy(*by).json(
            write_path
        )


def read_json_folders(
    spark: SparkSession, path: str, schema: str, by: Sequence[str]
) -> DataFrame:
    """Read the output of :func:`replace_json_folders`.

    Restores empty-string partition values, which Spark reads back as null.
    """
    df = spark.read.schema(schema).json(path)
    return df.selectExpr(
        *(
            f"{null_to_empty(name)} AS {name}" if name in by else name
            for name in df.columns
        )
    )


@contextmanager
def _staged_overwrite(
    spark: SparkSession, path: str, by: Sequence[str] = ()
) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` on success, or ``path`` if it does not exist.

    An interrupted write leaves the existing output intact, and the swap retains it as a hidden
    sibling directory. Raises ``FileExistsError`` if ``path`` contains anything other than Spark
    output with the same layout.
    """
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        yield path
        return
    allowed_prefixes = (*_SPARK_FILES, *(f"{name}=" for name in by))
    names = [entry.rpartition("/")[2] for entry in files.glob(spark, f"{path}/*")]
    if files.is_file(spark, path) or not all(
        name.startswith(allowed_prefixes) for name in names
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")

    parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    run_id = uuid.uuid4().hex[:12]
    staging_path, backup_path = (
        f"{parent}/.{name}.{state}-{run_id}" for state in ("new", "replaced")
    )
    yield staging_path
    files.rename(spark, path, backup_path)
    files.rename(spark, staging_path, path)
