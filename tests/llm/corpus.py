"""Small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no word sequences with text from other seeds."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("bcdfghlmnp", k=6)) for _ in range(n_words))


LONG_TEXT = "\n".join(generate_text(seed, 400) for seed in range(1000, 1800))
"""A text that exceeds a task's slice size."""

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one two three four five six"),
    (4, "one two three four five six"),
    (5, "One two  three four five six"),
    (-6, "ünïcode 文字 😀 \x00 end"),
    (None, "no id"),
    (2**62, LONG_TEXT),
]

# Names that collide with columns created by the operators.
CONFLICTING_COLUMN_NAMES = """
    row salt count value weight start range run digest length chunk group label score line tokens
    fields leaf text_key lost file shard slot curve_index spans ids words tags rule host address
""".split()


def make_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_docs_from_rows(spark, list(enumerate(texts)))


def make_docs_from_rows(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_docs(spark: SparkSession) -> DataFrame:
    metadata = {
        "lang": F.when(F.col("doc_id") > 2, "en"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return with_conflicting_columns(
        make_docs_from_rows(spark, EDGE_CASE_ROWS).withColumns(metadata)
    )


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    """Read a Parquet table's texts into a dict keyed by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].fill_null("").to_pylist()))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
