"""Greedy string tiling of two sequences, using running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly select the longest non-overlapping common substring, down to ``min_length``.

    Ties are broken by earliest position in the pattern, then in the text. None never matches.
    Binary search finds the longest remaining match length, and a single scan marks all tiles of
    that length. Each scan takes linear time and memory, even on highly repetitive sequences.
    """
    pattern, text = list(pattern), list(text)

    def has_no_match(length: int) -> bool:
        return not any(_iter_first_matches(pattern, text, length))

    tiles = []
    lengths = range(min_length, min(len(pattern), len(text)) + 1)
    while lengths:
        for p, t, length in _iter_first_matches(pattern, text, lengths[-1]):
            tiles.append(Tile(p, t, length))
            pattern[p : p + length] = text[t : t + length] = [None] * length
        lengths = lengths[: bisect_left(lengths[:-1], True, key=has_no_match)]
    return tiles


def _iter_first_matches(pattern: list, text: list, length: int) -> Iterator[Tile]:
    """Yield each pattern window's first match in the text. Callers may mark it while iterating."""
    pattern_windows = list(_iter_rolling_hashes(pattern, length))
    starts_by_hash = {digest: deque() for _, digest in pattern_windows}
    for t, digest in _iter_rolling_hashes(text, length) if pattern_windows else ():
        if digest in starts_by_hash:
            starts_by_hash[digest].append(t)

    # A tile that overlaps a window of the same length must cover one of the window's endpoints.
    def is_marked(values: list, start: int) -> bool:
        return None in (values[start], values[start + length - 1])

    for p, digest in pattern_windows:
        candidates = starts_by_hash[digest]
        while candidates and is_marked(text, candidates[0]):
            candidates.popleft()
        for t in () if is_marked(pattern, p) else candidates:
            if pattern[p : p + length] == text[t : t + length]:
                yield Tile(p, t, length)
                break


def _iter_rolling_hashes(values: list, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window that does not contain None."""
    prefixes = list(
        accumulate(values, lambda h, v: (h * _BASE + (v or 0)) % _MODULUS, initial=0)
    )
    shift = pow(_BASE, width, _MODULUS)
    n_unmarked = 0
    for end, value in enumerate(values, 1):
        n_unmarked = 0 if value is None else n_unmarked + 1
        if n_unmarked >= width:
            yield end - width, (
                prefixes[end] - prefixes[end - width] * shift
            ) % _MODULUS
