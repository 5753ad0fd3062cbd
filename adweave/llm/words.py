"""Texts as arrays of numbers, for the steps that run inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 << 20
"""How much text a task works on at a time. A longer text is never cut: its slice is longer."""

_ROW_OVERHEAD_BYTES = 16
_SLOTS_PER_WORD = 4
_MAX_CACHE_BYTES = 16 << 20
_TERM_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}]|(?:(?![\p{Han}\p{Hiragana}])[\p{L}\p{M}\p{N}])+"
)
_FIRST_IDEOGRAPH = "\N{CJK RADICAL REPEAT}"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, total: int) -> list[slice]:
    """Consecutive runs of items whose ``sizes`` add up to about ``total``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // total, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def slice_by_text_bytes(texts: pa.Array) -> list[slice]:
    """Runs of rows with about ``SLICE_BYTES`` of text each."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        SLICE_BYTES,
    )


def iter_text_slices(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """A task's texts in slices, with null as the empty text."""
    return (
        texts[rows].fill_null("")
        for texts in columns
        for rows in slice_by_text_bytes(texts)
    )


def iter_row_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's rows in slices, measured by their column ``text``."""
    return (
        batch[rows] for batch in batches for rows in slice_by_text_bytes(batch["text"])
    )


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in one array, and the offsets at which the lists start and end."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`unpack`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where lists of these lengths start and end when they are laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def terms(text: str) -> list[str]:
    """Runs of letters and digits without case. In scripts without spaces, a sign is a term."""
    folded = text.casefold().rstrip(".,")
    is_one_term = folded.isalpha() and (
        folded.isascii() or max(folded) < _FIRST_IDEOGRAPH
    )
    return [folded] if is_one_term else _TERM_PATTERN.findall(folded)


def word_hash(word: str) -> int:
    """An unsigned 64-bit hash that is the same in every process."""
    return xxh3_64_intdigest(word.encode())


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` word hashes, at the place where the run starts."""
    n_windows = max(len(hashes) - width + 1, 0)
    mixed = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        mixed += hashes[shift : shift + n_windows]
        mixed *= _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return mixed


def find_window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """The places at which a run of ``width`` values fits within one list."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(width, offsets[-1] + width) <= ends)


def split_texts(
    texts: pa.Array, starts_piece: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Each text in pieces, without a copy. ``starts_piece`` marks bytes of the texts' UTF-8."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    is_cut = np.append(
        starts_piece(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]), True
    )
    is_cut[offsets - offsets[0]] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32) + offsets[0]
    pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data)
    return pack_lists(pieces, np.searchsorted(cuts, offsets))


class CachedWordEncoder:
    """Codes texts word by word, and remembers the words instead of asking ``code`` again.

    ``code`` gives a list of numbers for each of a list of words, and a text becomes the numbers of
    its words in order. Beyond ``max_words`` or 16 MB of them, the latest are forgotten.
    """

    def __init__(
        self,
        code: Callable[[list[str]], Iterable[Sequence[int]]],
        number_type: pa.DataType,
        max_words: int = 600_000,
    ):
        self._code = code
        self._max_words = max_words
        self._words = pa.array([None], pa.string())
        self._numbers = pa.array([[]], pa.list_(number_type))
        # For each value of a hash, the place of the last word that had it. A dict would take ten
        # times the memory.
        self._places = np.zeros(_SLOTS_PER_WORD * max_words, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Code the words between ASCII white space. Some of those may be empty."""
        spaced = split_texts(texts.cast(pa.string()).fill_null(""), is_ascii_space)
        return self.code_lists(spaced, pc.ascii_ltrim_whitespace)

    def code_lists(
        self, lists: pa.ListArray, tidy: Callable | None = None
    ) -> pa.ListArray:
        """Code lists of words, after ``tidy`` has had the distinct ones."""
        numbered = lists.values.dictionary_encode()
        places = self._learn(tidy(numbered.dictionary) if tidy else numbered.dictionary)
        by_word = self._numbers.take(places).take(numbered.indices)
        return pa.ListArray.from_arrays(
            by_word.offsets.take(lists.offsets), by_word.values
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Code the words that are new, and return the place of each word among the known ones."""
        while (
            len(self._words) > self._max_words or self._words.nbytes > _MAX_CACHE_BYTES
        ):
            kept = (len(self._words) + 1) // 2
            self._words, self._numbers = self._words[:kept], self._numbers[:kept]
            self._places[self._places >= kept] = 0
        spelled = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, spelled), np.int64, len(words)) % len(
            self._places
        )
        places = self._places[slots]
        is_new = pc.not_equal(self._words.take(places), words).fill_null(True)
        new = pc.indices_nonzero(is_new).to_numpy()
        if len(new):
            places[new] = self._places[slots[new]] = len(self._words) + np.arange(
                len(new)
            )
            numbers = pa.array(self._code(spelled[new].tolist()), self._numbers.type)
            self._words = pa.concat_arrays([self._words, words.take(new)])
            self._numbers = pa.concat_arrays([self._numbers, numbers])
        return places


def is_ascii_space(content: np.ndarray) -> np.ndarray:
    """Which bytes are a space, a tab or a line break."""
    return (content == ord(" ")) | ((content >= ord("\t")) & (content <= ord("\r")))
