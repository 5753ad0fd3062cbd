"""Queries that run each operator with production settings over the full tables of a corpus.

Each query takes a Spark session and a corpus directory, and returns one row per document or page.
Files are written to a new path in the shared scratch directory. Large outputs are returned as
digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    line_templates,
    pii,
    sharding,
    token_files,
    toxicity,
    url_filter,
)
from adweave.llm.pii_examples import generate_examples
from adweave.llm.tables import read_table, resolve_tokenizer_path
from adweave.storage.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

N_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def remove_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents from each document's text."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    cleaned = line_templates.drop_template_lines(docs)
    return cleaned.select(
        "doc_id", "text", F.size("dropped_lines").cast("long").alias("n_dropped")
    )


def score_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag the third that is held out from training."""
    docs = read_table(spark, corpus_dir, "documents")
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, corpus_dir))
    score = model.score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def load_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Load the training labels, excluding those held out for evaluation."""
    return read_table(spark, corpus_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def shard_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the documents to shards balanced by row count, and return each document's location."""
    path = new_scratch_path(spark, "shards")
    sharding.write_shards(
        read_table(spark, corpus_dir, "documents"), path, N_SHARDS, SHARD_DIMENSIONS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.read_shards(spark, path).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def export_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write token IDs as compressed planes; return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, corpus_dir, "documents")
    token_files.write_token_files(
        docs, path, resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    stored_tokens = token_files.read_token_files(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def apply_url_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, directly or through one of its aliases."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.classify_pages(read_table(spark, corpus_dir, "pages"), rules)


def round_trip_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    return compute_token_digests(read_table(spark, corpus_dir, "documents")).drop("ids")


def compute_token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's BPE ``ids``, token count, and digests of the IDs and decoded text."""
    round_trip_result = bpe.round_trip("text", resolve_tokenizer_path(BYTE_TOKENIZER))
    ids_csv = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return docs.select("doc_id", round_trip_result.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def group_exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and mark the one to keep."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_table(spark, corpus_dir, "documents")
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def group_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 over 5-word shingles."""
    return jaccard_join.find_near_duplicates(read_table(spark, corpus_dir, "documents"))


def detect_pii(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches."""
    docs = read_table(spark, corpus_dir, "documents")
    tagger = pii.fit_tagger(generate_examples(docs))
    regex_spans = F.filter("spans", lambda span: ~span["learned"])

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    def count_regex_spans(pii_type: str) -> Column:
        return F.size(
            F.filter(regex_spans, lambda span: span["kind"] == pii_type)
        ).cast("long")

    return docs.select("doc_id", pii.find_spans("text", tagger).alias("spans")).select(
        "doc_id",
        *(
            count_regex_spans(pii_type).alias(f"n_{pii_type}")
            for pii_type in pii.REGEX_PII_TYPES
        ),
        F.sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def detect_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)
