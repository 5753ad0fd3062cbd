"""Size estimates and threshold checks for file-backed DataFrames."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of a file-backed DataFrame, scaled to the selected columns."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a stored table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    max_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= max_bytes


def fits_one_split(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is small enough to be read as one input split."""
    max_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return estimate_size_bytes(df) <= max_bytes
