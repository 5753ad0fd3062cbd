"""Test greedy string tiling against a brute-force reference, and contamination detection."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adweave.llm import queries
from adweave.llm.decontamination import find_contamination, find_tile_matches
from adweave.llm.tiling import greedy_string_tiling
from adweave.llm.words import terms
from tests.llm.corpus import (
    LONG_TEXT,
    make_docs,
    generate_text,
    read_texts,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.sampled_from([0, 0, 0, 1, 1, 2, None]), max_size=40)


def make_benchmark(spark, texts):
    return with_conflicting_columns(
        make_docs(spark, texts).withColumnRenamed("doc_id", "item_id")
    )


def find_reference_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_length(p: int, t: int) -> int:
        return (
            1 + match_length(p + 1, t + 1)
            if pattern[p] is not None and pattern[p] == text[t]
            else 0
        )

    while True:
        candidates = (
            (-match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        )
        neg_length, p, t = min(candidates)
        if (length := -neg_length) < min_length:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length] = text[t : t + length] = [None] * length


@settings(max_examples=500, deadline=None, database=None)
@given(pattern=SEQUENCES, text=SEQUENCES, min_length=st.integers(1, 5))
def test_tiling_matches_reference(pattern, text, min_length):
    assert greedy_string_tiling(pattern, text, min_length) == find_reference_tiles(
        pattern, text, min_length
    )


def test_tiling_handles_long_repetitive_texts():
    assert greedy_string_tiling([1] * 3000, [1] * 200_000, 5) == [(0, 0, 3000)]
    fragmented_tiles = greedy_string_tiling([1] * 3000, [1, 1, 1, 1, 1, 2] * 30_000, 5)
    assert fragmented_tiles == [(5 * n, 6 * n, 5) for n in range(600)]


def test_detects_reordered_and_reformatted_passages(spark, as_if_large):
    item = generate_text(1, 20).split()
    texts = [
        [*item[12:], "aside", *item[6:12], *item[:6]],
        [f"{word.upper()}!! |" for word in item],
        ["half", *item[:10]],
        item[:9] * 5,
        [*item[16:], *item[12:16], *item[8:12], *item[4:8], *item[:4]],
        *[item] * 100,
    ]
    docs = make_docs(spark, map(" ".join, texts))
    benchmark = make_benchmark(spark, [" ".join(item)] * 2)
    assert sorted(find_tile_matches(docs, benchmark).collect()) == [
        (0, 0, 1.0, [(0, 15, 6), (6, 9, 6), (12, 0, 8)]),
        (1, 0, 1.0, [(0, 0, 20)]),
        (2, 0, 0.5, [(0, 1, 10)]),
        *[(n, 0, 1.0, [(0, 0, 20)]) for n in range(5, 105)],
    ]


@pytest.mark.parametrize(
    ("own_words", "matched"), [(11, [(1, 2)]), (10, list(product(range(2), range(3))))]
)
def test_common_phrase_must_meet_coverage_threshold(spark, own_words, matched):
    items = [
        f"{generate_text(0, 10)} {generate_text(n, own_words)}" for n in range(1, 4)
    ]
    actual = find_tile_matches(
        make_docs(spark, [generate_text(0, 10), items[2]]), make_benchmark(spark, items)
    )
    assert sorted(row[:2] for row in actual.collect()) == matched


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    benchmark = make_benchmark(
        spark, [None, "", "end", "one two three four five", suffix]
    )
    assert sorted(find_contamination(odd_docs, benchmark).collect()) == [
        *[(n, False, 0, None) for n in (-6, 1, 2, 3)],
        *[(n, True, 1, 3) for n in (4, 4, 5)],
        (2**62, True, 1, 4),
    ]
    assert find_contamination(no_docs, benchmark).isEmpty()
    assert (
        find_contamination(odd_docs, benchmark.limit(0))
        .filter("contaminated")
        .isEmpty()
    )


def test_sample_corpus_matches_reference(spark, sample):
    def extract_ngrams(words: list[str]) -> set:
        return set(zip(*(words[offset:] for offset in range(5))))

    items = [
        (item, extract_ngrams(item))
        for item in map(terms, read_texts(sample, "benchmark").values())
    ]
    expected = {}
    for doc_id, text in read_texts(sample).items():
        words = terms(text)
        doc_ngrams = extract_ngrams(words)
        coverages = [
            sum(length for _, _, length in find_reference_tiles(item, words, 5))
            / len(item)
            for item, item_ngrams in items
            if item_ngrams & doc_ngrams
        ]
        expected[doc_id] = max(
            (coverage for coverage in coverages if coverage >= 0.5), default=0
        )
    actual = queries.detect_contamination(spark, sample).collect()
    assert {row.doc_id: row.coverage for row in actual} == expected and any(
        expected.values()
    )
