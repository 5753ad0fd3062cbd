"""Helpers for reading file streams and writing them to tables with ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adweave.storage import files, scratch

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BATCH_BYTES_SETTING = "spark.adweave.stream.maxBytesPerBatch"
INTERVAL_SETTING = "spark.adweave.stream.interval"


def read_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, str(1 << 40))
    )
    # The file source requires a directory or glob, so convert a single file's path to a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def run_stream(
    stream_df: DataFrame,
    job_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
    *,
    state_partitions: int | None = None,
) -> None:
    """Call ``batch_handler`` with each micro-batch and a label that is stable across replays.

    The query stops after processing all available data, unless ``spark.adweave.stream.interval``
    sets a processing-time trigger. Column pruning does not cross the ``foreachBatch`` boundary, so
    select the required columns beforehand.
    """
    spark = stream_df.sparkSession
    interval = spark.conf.get(INTERVAL_SETTING, None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.workspace(spark):
            batch_handler(batch_df, f"batch-{batch_id}")

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _override_shuffle_partitions(spark, state_partitions):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    A streaming query copies the session config at startup and uses this setting to partition its
    state store.
    """
    if count is None:
        yield
        return
    original_count = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, count)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_count)
