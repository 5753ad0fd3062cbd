"""Helpers for reading corpus tables and preparing the input that all operators share."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.storage.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id. Null texts become empty."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def bounded_sample(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` rows, never more. Inputs within the limit are returned in full.

    ``row_hash`` is a hash that distinguishes rows. Each task filters its own partition, so only the
    sampled rows are shuffled.
    """
    sampled = df.filter(F.pmod(row_hash, F.lit(max(df.count(), 1))) < max_rows)
    return sampled.orderBy(row_hash).limit(max_rows)


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``. Rows with a null id are kept.

    The ids are materialized first, so Spark knows their size and avoids shuffling the texts when
    the ids are small enough to broadcast.
    """
    ids = materialize(rejected.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
