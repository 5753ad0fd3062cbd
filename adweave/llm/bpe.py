"""Byte-level BPE encoding and decoding, with token IDs matching the tokenizers library.

A short word is stored as two contiguous arrays: its tokens and the merge rank of each adjacent
pair. Each step scans for the lowest rank, merges that pair and updates the neighbouring ranks.
Steps are vectorized across words with the same token count, one word per matrix row. Scanning is
quadratic in word length, so long words use a heap to apply the same merges.

Each task encodes its own rows, processing each distinct word once, with no shuffle. Only the
library's pre-tokenizer is used, so that letters and digits are classified by its Unicode version.
"""

import heapq
import json
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from adweave.llm.words import (
    CachedWordEncoder,
    split_texts,
    is_ascii_space,
    lengths_to_offsets,
    pack_lists,
    slice_by_size,
    iter_text_slices,
)

SHORT_WORD_LENGTH = 64
"""Maximum word length, in bytes, for scan-based merging."""

_NO_MERGE = np.iinfo(np.int32).max
_DECODE_BATCH_SIZE = 1 << 20

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Encode text as token IDs without adding special tokens, truncating or padding.

    Null and empty strings yield no IDs. Special token strings in the text map to their token IDs.
    As a column expression, it preserves rows and other columns, even with duplicate, null or
    missing values.
    """
    vocabulary = Vocabulary(tokenizer_path)

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.encoder(), iter_text_slices(batches))

    return bpe_encode(text)


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode an array of token IDs to text, including special tokens.

    A null array is treated as empty, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    vocabulary = Vocabulary(tokenizer_path)

    @F.arrow_udf("string")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return bpe_decode(ids)


def round_trip(text: Column | str, tokenizer_path: str) -> Column:
    """Return a struct of the ``ids`` from :func:`encode` and their ``decoded`` text, in one pass."""
    vocabulary = Vocabulary(tokenizer_path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(vocabulary.encoder(), iter_text_slices(batches)):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

    return bpe_round_trip(text)


class Vocabulary:
    """Byte-level BPE lookup tables, loaded from a JSON file in the tokenizers library's format."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        token_to_id = config["model"]["vocab"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # Reserve a sentinel ID that terminates each word, never merges and decodes to an empty string.
        self.no_token = max([*token_to_id.values(), *self.special.values()]) + 1

        code_points = byte_to_code_point_table()
        self.sign_ids = np.zeros(max(code_points) + 1, np.int32)
        self.sign_ids[code_points] = [
            token_to_id[chr(code_point)] for code_point in code_points
        ]
        byte_decoder = dict(zip(code_points, range(256)))
        id_to_bytes = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in token_to_id.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.no_token + 1)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self.merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )
        pairs = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        sort_order = np.argsort(pairs)
        self.pairs = np.append(pairs[sort_order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(sort_order, _NO_MERGE).astype(np.int32)

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Build a function that encodes texts as lists of token IDs, caching results per word."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_tokens = sorted(self.special, key=len, reverse=True)
        split_on_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        ranks = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))

        def encode_segments(segments: list[str]) -> pa.ListArray:
            words = []
            special_ids_by_index = {}
            segment_offsets = [0]
            for segment in segments:
                for piece in split_on_special(segment):
                    if piece in self.special:
                        special_ids_by_index[len(words)] = self.special[piece]
                        words.append("!")
                    else:
                        words += [word for word, _ in pre_tokenize(piece)]
                segment_offsets.append(len(words))
            code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
            tokens = self.sign_ids[code_points]
            offsets = lengths_to_offsets(list(map(len, words)))
            tokens[offsets[list(special_ids_by_index)]] = list(
                special_ids_by_index.values()
            )
            ids, offsets = self.merge(tokens, offsets, ranks)
            return pack_lists(ids, offsets[segment_offsets])

        cached_encoder = CachedWordEncoder(encode_segments, pa.int32())
        return lambda texts: cached_encoder.code_lists(
            split_texts(texts.cast(pa.string()), self._starts_word)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a string."""
        id_lists = id_lists.fill_null([])
        texts = []
        for batch_slice in slice_by_size(
            id_lists.value_lengths().to_numpy(), _DECODE_BATCH_SIZE
        ):
            ids = id_lists[batch_slice].flatten().fill_null(-1).to_numpy()
            is_known = (ids >= 0) & (ids < self.no_token)
            token_bytes = self.spellings.take(np.where(is_known, ids, self.no_token))
            _, offsets, data = token_bytes.buffers()
            text_offsets = np.frombuffer(offsets, np.int32)[
                lengths_to_offsets(id_lists[batch_slice].value_lengths().to_numpy())
            ]
            texts += [
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise(text_offsets.tolist())
            ]
        return pa.array(texts, pa.string())

    def merge(
        self, tokens: np.ndarray, offsets: np.ndarray, ranks: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to the words delimited by ``offsets``; return the token IDs and new offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Write each word's merged IDs at the start of its original byte range.
        ids = np.full_like(tokens, self.no_token)
        for word_starts, merged_ids in self._merge_short(tokens, starts, lengths):
            ids[word_starts[:, None] + np.arange(merged_ids.shape[1])] = merged_ids
        for start, length in zip(
            starts[lengths > SHORT_WORD_LENGTH], lengths[lengths > SHORT_WORD_LENGTH]
        ):
            merged_ids = self._merge_long(
                tokens[start : start + length].tolist(), ranks
            )
            ids[start : start + len(merged_ids)] = merged_ids
        is_token = ids != self.no_token
        return ids[is_token], lengths_to_offsets(is_token)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], _NO_MERGE
        )

    def _merge_short(
        self, all_tokens: np.ndarray, all_starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and merged IDs of short words, grouped by final token count."""
        max_width = lengths[lengths <= SHORT_WORD_LENGTH].max(initial=0)
        starts = np.empty(0, np.int64)
        tokens = np.empty((0, max_width + 1), np.int32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            # Batch words of `width` bytes with those already merged down to `width` tokens.
            new_starts = all_starts[lengths == width]
            new_tokens = np.full((len(new_starts), width + 1), self.no_token, np.int32)
            new_tokens[:, :width] = all_tokens[new_starts[:, None] + np.arange(width)]
            starts = np.append(starts, new_starts)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            yield starts[~can_merge], tokens[~can_merge, :width]

            keep_mask = can_merge[:, None] & (
                np.arange(width + 1) != merge_pos[:, None]
            )
            starts = starts[can_merge]
            merge_pos = merge_pos[can_merge]
            tokens = tokens[keep_mask].reshape(len(merge_pos), width)
            ranks = ranks[keep_mask[:, :width]].reshape(len(merge_pos), width - 1)
            word_indices = np.arange(len(merge_pos))
            tokens[word_indices, merge_pos] = self.merged[min_ranks[can_merge]]
            # For a merge at position 0, index -1 wraps to the end-of-word sentinel, whose rank is unchanged.
            for pos in (merge_pos - 1, merge_pos):
                ranks[word_indices, pos] = self._rank(
                    tokens[word_indices, pos], tokens[word_indices, pos + 1]
                )

    def _merge_long(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        end = len(tokens)
        tokens.append(self.no_token)
        next_pos = [*range(1, end + 1), end]
        prev_pos = [end, *range(end)]

        def get_heap_key(pos: int) -> int:
            """Pack the merge rank (high bits) and position (low bits) of the pair starting at ``pos``."""
            return (
                ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]], _NO_MERGE) << 32
                | pos
            )

        heap = sorted(map(get_heap_key, range(end)))
        while (min_key := heapq.heappop(heap)) >> 32 != _NO_MERGE:
            pos = min_key & 0xFFFFFFFF
            if min_key == get_heap_key(pos):
                tokens[pos], tokens[next_pos[pos]] = (
                    int(self.merged[min_key >> 32]),
                    self.no_token,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, get_heap_key(prev_pos[pos]))
                heapq.heappush(heap, get_heap_key(pos))
        return [token for token in tokens if token != self.no_token]

    def _starts_word(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed word starts: whitespace bytes followed by a visible character."""
        is_visible = np.arange(256) > ord(" ")
        # Whitespace before a special token ends the preceding text, so it is not split like other runs.
        is_visible[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in self.special)]
        ] = False
        is_word_start = is_ascii_space(text_bytes)
        space_indices = np.flatnonzero(is_word_start)
        is_word_start[space_indices] = is_visible[
            text_bytes.take(space_indices + 1, mode="clip")
        ]
        return is_word_start


def byte_to_code_point_table() -> list[int]:
    """Map each byte to a code point: its own value if visible, otherwise a value from 256 upward."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    )
