"""Find the word shingles that each text shares with other texts, using corpus-wide counts.

Most shingles occur once, and one row per shingle would be several times the size of the corpus.
Instead, the deduplicated texts are hash-partitioned into chunks of a few megabytes. Each chunk
shuffles its distinct shingles to counting buckets as packed arrays of four-byte keys, and receives
totals only for those that occur more than once. A shingle takes one entry per chunk regardless of
its frequency.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from adweave.llm.words import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_lists,
    iter_row_slices,
    unpack_lists,
    hash_windows,
    find_window_starts,
)

CHUNK_BYTES = 4 << 20
CHUNKS_PER_BUCKET = 2
"""Ratio of chunks to buckets, chosen so that each bucket counts about a million shingles."""


def compute_fingerprints(texts: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the ``digest`` and size (``n_bytes``) of its normalized text."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            normalized = _normalize_texts(batch["text"])
            digests = list(map(xxh3_128_digest, normalized))
            sizes = list(map(len, normalized))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": digests, "n_bytes": sizes}
            )

    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, digest binary, n_bytes long"
    )


def find_shared_shingles(
    texts: DataFrame, n_bytes: int, width: int, min_percent: int
) -> DataFrame:
    """Return the ``digest``, ``n_shingles`` and ``shared`` shingle hashes of each distinct text.

    ``shared`` lists the shingles that also occur in another text, sorted by ascending frequency and
    then by hash, so all texts use the same global order. It is empty unless they make up at least
    ``min_percent`` of the text's shingles. Buckets count by half of the hash, so the list may have
    false positives but no false negatives. ``n_shared`` is its length. When that is nonzero,
    ``outline`` is a digest of the list and the text's shingle count.

    ``n_bytes`` is the total size of the texts. Texts with no words are dropped.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    n_chunks = max(math.ceil(n_bytes / CHUNK_BYTES), cores)
    n_buckets = math.ceil(n_chunks / CHUNKS_PER_BUCKET)

    def count_chunk_shingles(chunk: pa.Table) -> pa.Table:
        shingles, _, shingle_idx = _build_shingle_sets(chunk["words"], width)
        buckets, bucket_starts = np.unique(
            (shingles >> 32) * n_buckets >> 32, return_index=True
        )
        offsets = np.append(bucket_starts, len(shingles))
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "chunk": pa.repeat(chunk["chunk"][0], len(buckets)),
                "first_place": bucket_starts,
                "keys": pack_lists(shingles.astype(np.int32), offsets),
                "counts": pack_lists(
                    np.bincount(shingle_idx).astype(np.int32), offsets
                ),
            }
        )

    def select_shared_shingles(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        shingles, text_idx, shingle_idx = _build_shingle_sets(chunk["words"], width)
        doc_freq = np.ones(len(shingles), np.int64)
        doc_freq[_flatten_chunked(counts["places"])[0]] = _flatten_chunked(
            counts["totals"]
        )[0]
        sizes = np.bincount(text_idx)
        is_shared = doc_freq[shingle_idx] > 1
        n_shared = np.bincount(text_idx[is_shared], minlength=len(sizes))
        meets_threshold = 100 * n_shared >= min_percent * sizes
        keep_mask = is_shared & meets_threshold[text_idx]
        text_idx = text_idx[keep_mask]
        shingle_idx = shingle_idx[keep_mask]
        shared = shingles[
            shingle_idx[np.lexsort((doc_freq[shingle_idx], text_idx))]
        ].view(np.int64)
        offsets = lengths_to_offsets(n_shared * meets_threshold)
        shared_digests = [
            xxh3_128_digest(shared[start:end].tobytes(), size) if start < end else None
            for (start, end), size in zip(pairwise(offsets), sizes.tolist())
        ]
        return pa.table(
            {
                "digest": chunk["digest"],
                "n_shingles": sizes,
                "shared": pack_lists(shared, offsets),
                "n_shared": np.diff(offsets),
                "outline": pa.array(shared_digests, pa.binary()),
            }
        )

    # Both consumers of this DataFrame reuse the same shuffle.
    chunks = (
        texts.select("text")
        .mapInArrow(_deduplicate_texts, "digest binary, words binary")
        .withColumn("chunk", F.pmod(F.xxhash64("digest"), F.lit(n_chunks)))
        .repartition("chunk")
        .dropDuplicates(["chunk", "digest"])
    )
    partial_counts = chunks.groupBy("chunk").applyInArrow(
        count_chunk_shingles,
        "bucket long, chunk long, first_place long, keys array<int>, counts array<int>",
    )
    total_counts = partial_counts.groupBy("bucket").applyInArrow(
        _merge_shingle_counts, "chunk long, places array<int>, totals array<int>"
    )
    schema = "digest binary, n_shingles long, shared array<long>, n_shared long, outline binary"
    cogrouped = chunks.groupBy("chunk").cogroup(total_counts.groupBy("chunk"))
    return cogrouped.applyInArrow(select_shared_shingles, schema)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the ASCII letters in each text and join its words with single spaces."""
    return [
        b" ".join(text.lower().split()) for text in texts.cast(pa.binary()).to_pylist()
    ]


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate normalized texts within a partition and compress them for the shuffle."""
    compressor = zstandard.ZstdCompressor(level=1)
    seen = {xxh3_128_digest(b"")}
    for batch in iter_row_slices(batches):
        texts_by_digest = {
            xxh3_128_digest(text): text for text in _normalize_texts(batch["text"])
        }
        if digests := [digest for digest in texts_by_digest if digest not in seen]:
            seen.update(digests)
            compressed = [
                compressor.compress(texts_by_digest[digest]) for digest in digests
            ]
            yield pa.record_batch({"digest": digests, "words": compressed})


def _build_shingle_sets(
    compressed_texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct shingles, plus parallel arrays of text and shingle indices."""
    hashes = []
    for compressed in compressed_texts.to_pylist():
        words = zstandard.decompress(compressed).split(b" ")
        words += [b""] * (width - len(words))
        hashes.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
    offsets = lengths_to_offsets(list(map(len, hashes)))
    starts = find_window_starts(offsets, width)
    shingles = hash_windows(np.concatenate(hashes), width)[starts]
    unique_shingles, shingle_idx = np.unique(shingles, return_inverse=True)
    pairs = np.sort(offsets_to_parent_indices(offsets)[starts] << 32 | shingle_idx)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return unique_shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _merge_shingle_counts(questions: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return each chunk's shingles that occur more than once."""
    keys, offsets = _flatten_chunked(questions["keys"])
    _, key_idx = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_idx, _flatten_chunked(questions["counts"])[0])[key_idx]
    shared = np.flatnonzero(totals > 1)
    index_shifts = questions["first_place"].to_numpy() - offsets[:-1]
    shingle_idx = shared + index_shifts[offsets_to_parent_indices(offsets)[shared]]
    offsets = np.searchsorted(shared, offsets)
    columns = {
        "chunk": questions["chunk"],
        "places": pack_lists(shingle_idx.astype(np.int32), offsets),
        "totals": pack_lists(
            totals[shared].clip(max=np.iinfo(np.int32).max).astype(np.int32), offsets
        ),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _flatten_chunked(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return unpack_lists(lists.combine_chunks())
