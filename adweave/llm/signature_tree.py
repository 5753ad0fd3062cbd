"""Set similarity joins between signature trees, each built over a bounded number of sets.

A leaf stores one set's token bitmap and size. An internal node stores the OR of its children's
bitmaps and the range of their sizes. The overlap of two nodes' bitmaps is an upper bound on the
overlap of any two sets below them. Two trees are therefore traversed together, and a node pair is
pruned once the bound is too low even for its smallest sets. Every token has its own bit, so the
bound is exact at the leaves.
"""

from typing import NamedTuple

import numpy as np

from adweave.llm.words import offsets_to_parent_indices

FAN_OUT = 4

_WORDS_PER_BATCH = 1 << 19


class TreeLevel(NamedTuple):
    """The nodes at one level of a tree. The children of node ``n`` start at ``n * FAN_OUT``."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_bits: np.ndarray
    """The maximum popcount of any leaf bitmap under the node."""


def build_tree(
    tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, vocabulary: np.ndarray
) -> list[TreeLevel]:
    """Build a tree's levels, leaves first, from the sets that ``offsets`` delimit in ``tokens``.

    Only tokens in the sorted ``vocabulary`` are assigned bits, so it must contain every token
    common to the two trees. ``sizes`` are the full set sizes, including tokens without a bit.
    """
    bits = np.searchsorted(vocabulary, tokens).clip(max=len(vocabulary) - 1)
    in_vocabulary = vocabulary[bits] == tokens
    set_idx = offsets_to_parent_indices(offsets)[in_vocabulary]
    bits = bits[in_vocabulary]
    bitmaps = np.zeros((len(sizes), len(vocabulary) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_idx, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )

    levels = [
        TreeLevel(bitmaps, sizes, sizes, np.bincount(set_idx, minlength=len(sizes)))
    ]
    while len(levels[-1].bitmaps) > 1:
        starts = np.arange(0, len(levels[-1].bitmaps), FAN_OUT)
        reductions = zip(
            (np.bitwise_or, np.minimum, np.maximum, np.maximum), levels[-1]
        )
        levels.append(
            TreeLevel(*(ufunc.reduceat(values, starts) for ufunc, values in reductions))
        )
    return levels


def find_similar_pairs(
    left: list[TreeLevel], right: list[TreeLevel], min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel index arrays of leaf pairs with Jaccard similarity at least ``min_percent``.

    In a self-join, each pair of distinct leaves is returned once.
    """
    a = np.zeros(1, np.int64)
    b = np.zeros(1, np.int64)
    left_height = len(left) - 1
    right_height = len(right) - 1
    while True:
        if left is right:
            is_ordered = a <= b if left_height else a < b
            a, b = a[is_ordered], b[is_ordered]
        is_candidate = _may_be_similar(
            left[left_height], a, right[right_height], b, min_percent
        )
        a, b = a[is_candidate], b[is_candidate]
        height = max(left_height, right_height)
        if not height or not len(a):
            return a, b
        if left_height == height:
            left_height -= 1
            a, b = _expand_children(a, b, left[left_height])
        if right_height == height:
            right_height -= 1
            b, a = _expand_children(b, a, right[right_height])


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, child_level: TreeLevel
) -> tuple[np.ndarray, ...]:
    children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    in_bounds = children < len(child_level.bitmaps)
    return children[in_bounds], paired_nodes.repeat(FAN_OUT)[in_bounds]


def _may_be_similar(
    left: TreeLevel, a: np.ndarray, right: TreeLevel, b: np.ndarray, min_percent: int
) -> np.ndarray:
    min_overlap = -(
        -min_percent * (left.min_size[a] + right.min_size[b]) // (100 + min_percent)
    )
    is_candidate = (
        (np.minimum(left.max_bits[a], right.max_bits[b]) >= min_overlap)
        & (100 * left.max_size[a] >= min_percent * right.min_size[b])
        & (100 * right.max_size[b] >= min_percent * left.min_size[a])
    )
    candidate_pairs = np.flatnonzero(is_candidate)
    batch_size = max(1, _WORDS_PER_BATCH // left.bitmaps.shape[1])
    for start in range(0, len(candidate_pairs), batch_size):
        pairs = candidate_pairs[start : start + batch_size]
        popcounts = np.bitwise_count(left.bitmaps[a[pairs]] & right.bitmaps[b[pairs]])
        is_candidate[pairs] = (
            popcounts.sum(axis=1, dtype=np.int64) >= min_overlap[pairs]
        )
    return is_candidate
