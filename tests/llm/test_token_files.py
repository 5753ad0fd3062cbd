"""Tests for lossless token file round trips and token ID parity with the tokenizers library."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adweave.llm import queries, token_files
from adweave.llm.tables import resolve_tokenizer_path
from adweave.llm.tokenizing import build_text_encoder
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_from_rows,
    generate_text,
    read_texts,
)

EOS_TOKEN_ID = 2
TEXT_FRAGMENTS = [
    *"aZ'sÉßÿ×İΣ1.,!-",
    "é",
    "́",
    " ",
    "\n",
    "\x1c",
    "　",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encoders(path):
    return build_text_encoder(
        Path(path).read_text(encoding="utf-8")
    ), Tokenizer.from_file(path)


def build_expected_stream(rows, path: str) -> list[tuple[int, int, int, bytes]]:
    """Return the expected (doc ID, offset, token count, token bytes) records, sorted by doc ID."""
    tokenizer = Tokenizer.from_file(path)
    offset = 0
    documents = []
    for doc_id, text in sorted((n, text or "") for n, text in rows if n is not None):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        documents.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return documents


def read(spark, folder, **options) -> list:
    return sorted(token_files.read_token_files(spark, str(folder), **options).collect())


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_per_word_encoding_matches_reference_tokenizer(encoders, text):
    encode, tokenizer = encoders
    assert encode(pa.array([text])).to_pylist() == [tokenizer.encode(text).ids]


def test_latin_letter_encoding_matches_reference_tokenizer(encoders):
    encode, tokenizer = encoders
    text = " ".join(f"{chr(n)} a{chr(n)}{chr(n)}b?!" for n in range(0x250))
    assert encode(pa.array([text])).to_pylist() == [tokenizer.encode(text).ids]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(("n_ids", "n_bytes"), [(1, 1), (13, 2), (64, 3), (1001, 4)])
def test_block_compression_round_trips_with_minimal_planes(plane_bits, n_ids, n_bytes):
    ids = np.random.default_rng(0).integers(256**n_bytes, size=n_ids)
    frames = token_files.compress_block(ids, plane_bits)
    assert len(frames) == n_bytes * 8 // plane_bits
    assert (
        token_files.decompress_block(frames, plane_bits, n_ids).tolist() == ids.tolist()
    )


def test_decompression_raises_on_corrupted_plane():
    (plane,) = token_files.compress_block(np.arange(200), 8)
    # Flip one bit to simulate corruption.
    corrupted = plane[:50] + bytes([plane[50] ^ 1]) + plane[51:]
    with pytest.raises(zstandard.ZstdError):
        token_files.decompress_block([corrupted], 8, 200)


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, path, tmp_path
):
    token_files.write_token_files(odd_docs, str(tmp_path / "odd"), path, EOS_TOKEN_ID)
    assert read(spark, tmp_path / "odd") == build_expected_stream(EDGE_CASE_ROWS, path)
    token_files.write_token_files(no_docs, str(tmp_path / "none"), path, EOS_TOKEN_ID)
    assert read(spark, tmp_path / "none") == []


@pytest.mark.parametrize("layout", ["by id", "mixed", "joined"])
def test_stream_is_sorted_by_doc_id_regardless_of_partitioning(spark, tmp_path, layout):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    rows = [(n, generate_text(n, n * 7 % 30)) for n in range(100)]
    docs = make_docs_from_rows(spark, rows)
    # With more files than cores, a task reads several files with non-contiguous ID ranges.
    partitioned = (
        docs.repartition(24)
        if layout == "mixed"
        else docs.repartitionByRange(24, "doc_id")
    )
    partitioned.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    if layout == "joined":
        docs = docs.join(docs.select("doc_id"), "doc_id")
    token_files.write_token_files(
        docs, str(tmp_path), path, EOS_TOKEN_ID, block_ids=50, plane_bits=1
    )
    expected = build_expected_stream(rows, path)
    assert read(spark, tmp_path) == expected
    assert read(spark, tmp_path, between=(40, 42)) == expected[40:43]


def test_sample_corpus_export_matches_reference_tokenizer(spark, sample, path):
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in build_expected_stream(read_texts(sample).items(), path)
    ]
    assert sorted(queries.export_token_ids(spark, sample).collect()) == expected


def test_order_is_preserved_when_parallelism_increases_mid_job(
    spark, path, tmp_path, monkeypatch
):
    rows = [(n * 37 % 400, generate_text(n, 20)) for n in range(400)]
    table = pa.table(list(map(list, zip(*rows))), names=["doc_id", "text"])
    pq.write_table(table, tmp_path / "docs.parquet", row_group_size=50)
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    get_ranges = token_files._id_ranges_of_splits

    def get_ranges_and_increase_parallelism(texts):
        ranges = get_ranges(texts)
        spark.conf.set(parallelism_key, "8")
        return ranges

    monkeypatch.setattr(
        token_files, "_id_ranges_of_splits", get_ranges_and_increase_parallelism
    )
    with support.settings(
        spark, {parallelism_key: "1", "spark.sql.files.openCostInBytes": "1"}
    ):
        docs = spark.read.parquet(str(tmp_path / "docs.parquet"))
        token_files.write_token_files(
            docs, str(tmp_path / "tokens"), path, EOS_TOKEN_ID
        )
    assert read(spark, tmp_path / "tokens") == build_expected_stream(rows, path)
