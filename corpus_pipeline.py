"""Tokenize raw documents after toxicity filtering, deduplication and benchmark decontamination.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Its result
is materialized as Parquet in the shared scratch directory, so losing an executor affects only the
current stage.

Filter stages preserve all input columns. Null and empty texts are treated as duplicates of each
other, so one is retained and produces no tokens. Identical rows are deduplicated. Rows without an
ID are scored for toxicity and tokenized, but not compared with other rows. Ties are broken by the
smallest ID, long texts are not truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from adweave.llm import decontamination, exact_dedup, jaccard_join, toxicity
from adweave.llm.queries import compute_token_digests, load_training_labels
from adweave.llm.tables import read_table
from adweave.session import session_builder
from adweave.storage.scratch import materialize, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, load_training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token IDs and a digest of the decoded text."""
    return compute_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline in its own Spark session and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    with session_builder("corpus pipeline").getOrCreate() as spark, workspace(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
