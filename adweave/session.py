"""SparkSession settings tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    # The JVM does not JIT-compile methods above this size, so stages that process every log column
    # run faster without whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a builder preconfigured with ``SETTINGS``, which the caller can extend."""
    return SparkSession.builder.appName(f"adweave {name}").config(map=SETTINGS)
