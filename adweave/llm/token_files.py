"""On-disk format for token ids: compressed bit or byte planes with a chunk index.

A folder holds two tables. Parquet is the container because any storage backend commits it safely:

``chunks``
    Runs of whole documents sorted by ``doc_id``, with about ``IDS_PER_CHUNK`` ids each. A chunk
    lists its ``doc_ids`` and their ``lengths``. Its ids are split into ``blocks`` of ``block_ids``
    ids, and only the last may be shorter. A block is a list of planes, least significant first,
    each stored as one Zstandard frame: plane *p* holds byte *p* of every id, or bit *p* if
    ``plane_bits`` is 1. Planes are omitted for high bytes that are zero throughout a block.
``index``
    Each chunk's first and last ``doc_id``, its ``n_ids`` and ``n_bytes``, and its ``start`` offset
    in the global token stream. It is written last, so its presence marks the folder as complete.

Consecutive chunks written by one task form a ``segment``, and each stores its ``offset`` within it.
A reader therefore needs only each segment's start from the index to compute global offsets.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adweave.llm.tables import select_doc_texts
from adweave.llm.tokenizing import build_text_encoder
from adweave.llm.words import lengths_to_offsets, iter_row_slices, unpack_lists
from adweave.operators.ordering import with_running_total
from adweave.storage.scratch import materialize

IDS_PER_CHUNK = 1 << 20
ID_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = pa.schema(
    {
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "segment": pa.int64(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "n_bytes": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "blocks": pa.list_(pa.list_(pa.binary())),
    }
)
# Rows are large and already compressed, and a reader holds a whole row group in memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def compress_block(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose a block of ids into planes and compress each plane."""
    n_bytes = max(1, math.ceil(int(ids.max()).bit_length() / 8))
    planes = ids.astype(ID_DTYPE).view(np.uint8).reshape(len(ids), -1).T[:n_bytes]
    if plane_bits == 1:
        bits = np.unpackbits(planes, axis=0, bitorder="little")
        planes = np.packbits(bits, axis=1, bitorder="little")
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decompress_block(frames: list[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Decode the output of :func:`compress_block`. A corrupt plane fails its checksum."""
    planes = np.stack(
        [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
    )
    if plane_bits == 1:
        bits = np.unpackbits(planes, axis=1, count=n_ids, bitorder="little")
        planes = np.packbits(bits, axis=0, bitorder="little")
    id_bytes = np.zeros((n_ids, ID_DTYPE.itemsize), np.uint8)
    for plane_idx, plane in enumerate(planes):
        id_bytes[:, plane_idx] = plane
    return id_bytes.view(ID_DTYPE).ravel()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> None:
    """Tokenize every text, append ``eos_id``, and write the token ids to a new folder.

    ``tokenizer_path`` is a JSON file for the tokenizers library. Truncation, padding and the
    insertion of special tokens are disabled.

    A null or empty text encodes to just ``eos_id``, and a very long text produces an oversized
    chunk. Rows with duplicate ids are all written, sorted by text. Rows with a null id are dropped,
    other columns are ignored, and empty input produces a folder with no chunks.
    """
    if plane_bits not in (1, 8):
        raise ValueError("a plane holds 1 or 8 bits of each id")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def build_chunk(doc_ids: np.ndarray, ids: np.ndarray, **fields) -> pa.RecordBatch:
        blocks = [
            compress_block(ids[start : start + block_ids], plane_bits)
            for start in range(0, len(ids), block_ids)
        ]
        fields |= {
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_ids": len(ids),
            "n_bytes": sum(len(frame) for block in blocks for frame in block),
            "doc_ids": doc_ids,
            "block_ids": block_ids,
            "plane_bits": plane_bits,
            "blocks": blocks,
        }
        return pa.RecordBatch.from_pylist([fields], _CHUNK_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(tokenizer_json)
        current_range = None
        for batch in iter_row_slices(batches):
            ids, offsets = unpack_lists(encode(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id)
            lengths = np.diff(offsets) + 1
            doc_ids = batch["doc_id"].to_numpy()
            offsets = lengths_to_offsets(lengths)
            # End a chunk when full, or at a range boundary where another task's doc ids may fall.
            range_idx = np.searchsorted(range_starts, doc_ids, "right")
            _, starts = np.unique(
                offsets[:-1] // IDS_PER_CHUNK + range_idx, return_index=True
            )
            for start, end in pairwise([*starts, len(doc_ids)]):
                if range_idx[start] != current_range:
                    current_range = range_idx[start]
                    position = {"segment": doc_ids[start], "offset": 0}
                token_ids = ids[offsets[start] : offsets[end]]
                yield build_chunk(
                    doc_ids[start:end],
                    token_ids,
                    lengths=lengths[start:end],
                    **position,
                )
                position["offset"] += len(token_ids)

    with _pin_file_splits(docs.sparkSession):
        partitioned_texts, range_starts = _partition_by_id_range(select_doc_texts(docs))
        sorted_texts = partitioned_texts.sortWithinPartitions("doc_id", "text")
        chunks = sorted_texts.mapInArrow(
            encode_partition, from_arrow_schema(_CHUNK_SCHEMA)
        )
        chunks.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/chunks")

    written_chunks = docs.sparkSession.read.parquet(f"{path}/chunks")
    segment_sizes = written_chunks.groupBy("segment").agg(F.sum("n_ids").alias("size"))
    segments, _ = with_running_total(segment_sizes, ["segment"], "size")
    index = written_chunks.join(segments, "segment").selectExpr(
        "first_doc_id",
        "last_doc_id",
        "segment",
        "n_ids",
        "n_bytes",
        "start + offset AS start",
    )
    index.write.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each ``doc_id`` with its ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers in a binary column. ``between`` selects an
    inclusive ``doc_id`` range, and only the chunks that overlap it are decompressed.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield _decode_chunk(batch.slice(row_idx, 1).to_pylist()[0])

    chunk_filter = doc_filter = F.lit(True)
    if between:
        min_id, max_id = between
        chunk_filter = (F.col("last_doc_id") >= min_id) & (
            F.col("first_doc_id") <= max_id
        )
        doc_filter = F.col("doc_id").between(min_id, max_id)
    chunks = spark.read.parquet(f"{path}/chunks").where(chunk_filter)
    index = spark.read.parquet(f"{path}/index")
    starts = materialize(
        index.groupBy("segment").agg(F.min("start").alias("segment_start"))
    )
    return (
        chunks.join(starts, "segment")
        .mapInArrow(
            decode_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
        .where(doc_filter)
    )


def _decode_chunk(chunk: dict) -> pa.RecordBatch:
    n_ids = chunk["n_ids"]
    block_ids = chunk["block_ids"]
    blocks = [
        decompress_block(
            frames, chunk["plane_bits"], min(block_ids, n_ids - block_idx * block_ids)
        )
        for block_idx, frames in enumerate(chunk["blocks"])
    ]
    offsets = lengths_to_offsets(chunk["lengths"])
    ids_per_doc = np.split(np.concatenate(blocks), offsets[1:-1])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_ids"],
            "start": chunk["segment_start"] + chunk["offset"] + offsets[:-1],
            "n_tokens": chunk["lengths"],
            "ids": [token_ids.tobytes() for token_ids in ids_per_doc],
        }
    )


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across scans in this context, even if the executor count changes.

    By default, Spark sizes splits by the number of cores currently available.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    parallelism = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    spark.conf.set(conf_key, parallelism or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def _partition_by_id_range(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the texts partitioned by id range, and the start ids that separate a task's ranges.

    No shuffle is needed if the files are already clustered by id, as most corpora are.
    """
    splits = _id_ranges_of_splits(texts)
    if splits and all(
        prev_max < next_min for (_, prev_max), (next_min, _) in pairwise(splits)
    ):
        return texts, np.array([min_id for min_id, _ in splits])
    return texts.repartitionByRange("doc_id"), np.empty(0, np.int64)


def _id_ranges_of_splits(texts: DataFrame) -> list[tuple[int, int]]:
    """Return each input split's min and max id, if the texts are read directly from one table."""
    split_cols = (
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("offset"),
    )
    try:
        doc_splits = texts.select("doc_id", *split_cols)
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return []
    ranges = (
        doc_splits.groupBy("file", "offset")
        .agg(F.min("doc_id"), F.max("doc_id"))
        .collect()
    )
    return sorted(row[2:] for row in ranges) if all(row.file for row in ranges) else []
