"""Detect benchmark items in documents, even if fragmented or reordered, by greedy string tiling.

A seed is an n-gram of ``min_tile`` words, and every tile begins with one. A single pass over the
corpus keeps only the spans of each document whose seeds pass a Bloom filter of benchmark seeds.
Those seeds are joined with the benchmark's to generate candidate document-item pairs, and each pair
is tiled. Only the size-capped filter is sent to every task, so the benchmark may be of any size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adweave.llm.tables import select_doc_texts, exclude_docs
from adweave.llm.tiling import greedy_string_tiling
from adweave.llm.words import (
    CachedWordEncoder,
    pack_lists,
    iter_row_slices,
    terms,
    unpack_lists,
    hash_windows,
    find_window_starts,
    word_hash,
)
from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize

MIN_TILE_LENGTH = 5
MIN_COVERAGE = 0.5

MAX_FILTER_WORDS = 1 << 22
"""Caps the Bloom filter at 32 MB. Saturation adds false positives, but never false negatives."""

_TILE_TYPE = pa.struct(
    {"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()}
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "item_id": "int64",
        "coverage": "double",
        "tiles": pa.list_(_TILE_TYPE),
    }
)


def find_tile_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE_LENGTH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return document-item pairs whose ``tiles`` have a ``coverage`` of at least ``min_coverage``.

    Pairs are keyed by ``doc_id`` and ``item_id``. Words are case-insensitive runs of letters and
    digits. A tile is a shared span of at least ``min_tile`` words, given by its start in both texts
    and its length. Tiles do not overlap and may appear in any order; they are selected longest
    first, then earliest first. Coverage is the fraction of the item's words that they cover. Items
    with identical words are deduplicated to the smallest id, and an item shorter than ``min_tile``
    never matches.
    """
    items = materialize(_prepare_benchmark_items(benchmark, min_tile))
    excerpts = materialize(
        _extract_candidate_excerpts(
            select_doc_texts(docs), _build_seed_filter(items), min_tile
        )
    )
    doc_seeds = excerpts.select(
        "doc_id", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    item_seeds = _select_prefix_filter_seeds(items, min_tile, min_coverage)
    pairs = (
        lookup_join(doc_seeds, item_seeds, ["seed"], "inner", stored=True)
        .drop("seed")
        .distinct()
    )

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [_tile_pair(pair, min_tile) for pair in batch.to_struct_array()]
            yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    return (
        lookup_join(pairs, items.drop("seeds"), ["item"], "inner")
        .join(excerpts.drop("seeds"), "doc_id")
        .mapInArrow(tile_batches, from_arrow_schema(_MATCH_SCHEMA))
        .where(F.col("coverage") >= min_coverage)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE_LENGTH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and its best benchmark match.

    The best match is the ``item_id`` from :func:`find_tile_matches` with the highest ``coverage``,
    with ties broken by smallest id. A clean document has a null ``item_id`` and 0 coverage.

    Null and empty texts never match, on either side, and long texts are not truncated. Duplicate
    input rows each produce an output row, and rows with a null id are dropped. Other columns are
    ignored. Empty ``docs`` give an empty result, and an empty benchmark marks every document clean.
    """
    best_match = F.min(F.struct(F.negative("coverage").alias("lack"), "item_id"))
    matches = find_tile_matches(docs, benchmark, min_tile, min_coverage)
    best_by_doc = matches.groupBy("doc_id").agg(best_match.alias("best"))
    return (
        select_doc_texts(docs)
        .join(best_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(-best.lack, 0) AS coverage",
            "best.item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE_LENGTH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows of ``docs`` that do not match any benchmark item."""
    return exclude_docs(
        docs, find_tile_matches(docs, benchmark, min_tile, min_coverage)
    )


def _build_word_encoder() -> CachedWordEncoder:
    return CachedWordEncoder(
        lambda words: [list(map(word_hash, terms(w))) for w in words], pa.uint64()
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_tile: int) -> DataFrame:
    """Return each distinct ``item`` with its ``item_id``, ``item_words`` and ordered ``seeds``."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = _build_word_encoder()
        for rows in iter_row_slices(batches):
            words, offsets = unpack_lists(encode_words(rows["text"]))
            starts = find_window_starts(offsets, min_tile)
            seeds = hash_windows(words, min_tile)[starts].view(np.int64)
            yield pa.record_batch(
                {
                    "item_id": rows["item_id"],
                    "item_words": pack_lists(words.view(np.int64), offsets),
                    "seeds": pack_lists(seeds, np.searchsorted(starts, offsets)),
                }
            )

    return (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .mapInArrow(
            tokenize_items, "item_id long, item_words array<long>, seeds array<long>"
        )
        .groupBy("item_words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("item_words"))
    )


def _build_seed_filter(items: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of the items' seeds and return a function that probes it.

    The function returns the indices of all matching seeds, possibly with false positives.
    """
    seeds = items.select(F.explode("seeds").alias("seed"))
    n_words = min(1 << seeds.count().bit_length(), MAX_FILTER_WORDS)
    # Each seed sets two bits in a single 64-bit word.
    nonzero_words = (
        seeds.groupBy(F.expr(f"shiftright(seed, 12) & {n_words - 1}").alias("word"))
        .agg(F.expr("bit_or(1L << int(seed & 63) | 1L << int(seed >> 6 & 63)) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def probe_filter(seeds: np.ndarray) -> np.ndarray:
        words = bitset[seeds >> 12 & n_words - 1]
        indices = np.flatnonzero(words >> (seeds & 63) & 1)
        return indices[words[indices] >> (seeds[indices] >> 6 & 63) & 1 == 1]

    return probe_filter


def _extract_candidate_excerpts(
    texts: DataFrame, probe_filter: Callable[[np.ndarray], np.ndarray], min_tile: int
) -> DataFrame:
    """Return documents with ``seeds`` that pass the filter, and their ``words`` and ``positions``.

    Only words covered by a passing seed are included.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = _build_word_encoder()
        for rows in iter_row_slices(batches):
            words, offsets = unpack_lists(encode_words(rows["text"]))
            seeds = hash_windows(words, min_tile).view(np.int64)
            starts = probe_filter(seeds)
            starts = starts[
                starts + min_tile <= offsets[np.searchsorted(offsets, starts, "right")]
            ]
            covered = _get_covered_positions(starts, min_tile)
            excerpt_offsets = np.searchsorted(covered, offsets)
            positions = covered - offsets[:-1].repeat(np.diff(excerpt_offsets))
            excerpts = {
                "doc_id": rows["doc_id"],
                "seeds": pack_lists(seeds[starts], np.searchsorted(starts, offsets)),
                "words": pack_lists(words[covered].view(np.int64), excerpt_offsets),
                "positions": pack_lists(positions.astype(np.int32), excerpt_offsets),
            }
            yield pa.record_batch(excerpts).filter(np.diff(excerpt_offsets) > 0)

    schema = "doc_id long, seeds array<long>, words array<long>, positions array<int>"
    return texts.mapInArrow(extract_excerpts, schema)


def _select_prefix_filter_seeds(
    items: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Select seeds per ``item`` such that any document reaching ``min_coverage`` contains one.

    A phrase common to many items would pair all of them with every document that contains it. To
    limit this fan-out, seeds shared by several items are dropped from an item unless they alone can
    cover ``min_coverage`` of it.
    """
    seeds = items.select(
        "item",
        F.size("item_words").alias("n_words"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    shared_flags = seeds.groupBy("seed").agg(
        (F.min("item") != F.max("item")).alias("is_stock")
    )
    flagged_seeds = materialize(
        lookup_join(
            seeds, materialize(shared_flags.where("is_stock")), ["seed"], stored=True
        )
    )
    position = F.explode(F.sequence("start", F.col("start") + min_tile - 1))
    item_flags = (
        flagged_seeds.where("is_stock")
        .select("item", "n_words", position.alias("place"))
        .groupBy("item", "n_words")
        .agg(
            (F.count_distinct("place") / F.col("n_words") >= min_coverage).alias(
                "needs_stock"
            )
        )
    )
    return materialize(
        flagged_seeds.join(item_flags, ["item", "n_words"], "left")
        .where("is_stock IS NULL OR needs_stock")
        .select("item", "seed")
        .distinct()
    )


def _get_covered_positions(starts: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct positions covered by the windows beginning at ``starts``."""
    return np.unique(starts[:, None] + np.arange(width))


def _tile_pair(pair: pa.StructScalar, min_tile: int) -> dict:
    item_words, doc_words = (
        pair[name].values.to_numpy().view(np.uint64) for name in ("item_words", "words")
    )
    # Tile only the excerpt spans that contain this item's seeds, with None as a span separator.
    is_seed = np.isin(
        hash_windows(doc_words, min_tile), hash_windows(item_words, min_tile)
    )
    covered = _get_covered_positions(np.flatnonzero(is_seed), min_tile)
    positions = pair["positions"].values.to_numpy()[covered]
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    span_words = np.insert(doc_words[covered].astype(object), gaps, None)
    positions = np.insert(positions, gaps, -1)
    tiles = greedy_string_tiling(item_words.tolist(), span_words, min_tile)
    return {
        "doc_id": pair["doc_id"].as_py(),
        "item_id": pair["item_id"].as_py(),
        "coverage": sum(tile.length for tile in tiles) / len(item_words),
        "tiles": [
            (start, positions[index], length) for start, index, length in sorted(tiles)
        ],
    }
