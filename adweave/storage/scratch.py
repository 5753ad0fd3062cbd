"""Intermediate tables stored in the shared directory set by ``spark.checkpoint.dir``.

Tables are written as Parquet rather than cached so that they survive executor loss, truncate the
lineage of iterative jobs, and have a known size for broadcast join decisions.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adweave.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _generate_unique_name() -> str:
    return f"adweave-{uuid.uuid4().hex}"


_workspace_name = ContextVar("workspace_name", default=_generate_unique_name())


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM and share its disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adweave-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_shared_folder(spark)}/{_workspace_name.get()}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for intermediate tables and delete it on exit.

    DataFrames created in the block may read from this directory, so consume or save them before
    exiting.
    """
    name = _generate_unique_name()
    fs, workspace_dir = files.resolve_hadoop_path(
        spark, f"{_get_shared_folder(spark)}/{name}"
    )
    fs.mkdirs(workspace_dir)
    token = _workspace_name.set(name)
    try:
        yield
    finally:
        _workspace_name.reset(token)
        fs.delete(workspace_dir, True)
