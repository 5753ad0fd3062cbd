"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from adweave.llm import jaccard_join, queries, signature_tree
from adweave.llm.plain_sql import NEAR_DUPLICATES_SQL
from adweave.llm.words import lengths_to_offsets
from tests.llm.corpus import LONG_TEXT, make_docs, generate_text, run_sql
from tests.support import assert_results_equal


def is_similar(a: set, b: set, threshold_pct: int) -> bool:
    return bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b)


def brute_force_jaccard_join(
    texts: list[str], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for words in (text.encode().lower().split() for text in texts):
        n_shingles = max(len(words) - shingle_size + 1, bool(words))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in range(n_shingles)}
        )
    component_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], threshold_pct):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(range(len(texts)), map(len, shingle_sets), component_ids, degrees))


def generate_variants(seed: int, n_words: int, n_variants: int) -> list[str]:
    """Generate a base text and its variants, each a random edit of an earlier text."""
    rng = random.Random(seed)
    texts = [generate_text(seed, n_words).split()]
    for _ in range(n_variants):
        words = list(rng.choice(texts))
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(3)] = rng.choices("xyz", k=rng.randrange(3))
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_sample_corpus_matches_reference_sql(spark, sample):
    assert_results_equal(
        queries.group_near_duplicates(spark, sample),
        run_sql(sample, NEAR_DUPLICATES_SQL),
    )


@pytest.mark.parametrize(
    ("width", "percent", "tree_leaves"), [(5, 80, 7), (2, 50, 256)]
)
def test_matches_brute_force_on_clusters_chains_and_shared_passages(
    spark, as_if_large, width, percent, tree_leaves
):
    texts = [
        *generate_variants(1, 100, 300),
        *generate_variants(2, 30, 60),
        *generate_variants(3, 6, 40),
    ]
    texts += [
        f"{generate_text(4, 40)} {generate_text(100 + n, n % 12)}" for n in range(60)
    ] + texts[:1] * 100
    actual = jaccard_join.find_near_duplicates(
        make_docs(spark, texts), width, percent, tree_leaves
    )
    assert sorted(actual.collect()) == brute_force_jaccard_join(texts, width, percent)


def test_components_are_unchanged_without_link_counts(spark, as_if_large):
    texts = [
        *generate_variants(1, 100, 300),
        *generate_variants(2, 30, 150),
        *generate_variants(3, 6, 40),
    ]
    actual = jaccard_join.find_near_duplicates(
        make_docs(spark, texts), tree_leaves=3, count_links=False
    )
    assert sorted(actual.collect()) == [
        row[:3] for row in brute_force_jaccard_join(texts, 5, 80)
    ]


def test_large_near_duplicate_cluster_needs_few_tree_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    original = generate_text(1, 200).split()
    texts = []
    for variant_id in range(3000):
        edit_positions = rng.sample(range(len(original)), rng.randint(1, 3))
        texts.append(
            " ".join(
                f"x{variant_id}" if pos in edit_positions else w
                for pos, w in enumerate(original)
            )
        )
    traverse, counts = jaccard_join._traverse, []

    def traverse_spy(trees, tree_pairs, threshold_pct):
        counts.append((trees.count(), tree_pairs.count()))
        return traverse(trees, tree_pairs, threshold_pct)

    monkeypatch.setattr(jaccard_join, "_traverse", traverse_spy)
    actual = jaccard_join.find_near_duplicates(
        make_docs(spark, texts), tree_leaves=4, count_links=False
    )
    assert {row.component_id for row in actual.collect()} == {0}
    assert all(
        n_trees > 400 and n_tree_pairs < 30 * n_trees
        for n_trees, n_tree_pairs in counts
    )


def test_templated_pages_share_one_leaf_regardless_of_similarity(spark):
    # Pages from the short templates are similar to their base text, but not to each other.
    templates = [
        f"{generate_text(1, 60)} #",
        f"{generate_text(2, 20)} # a b c",
        f"{generate_text(3, 20)} # a b c",
    ]
    n = 20_000
    texts = [
        template.replace("#", str(page)) for template in templates for page in range(n)
    ]
    actual = jaccard_join.find_near_duplicates(
        make_docs(spark, [*texts, generate_text(3, 20)])
    ).orderBy("doc_id")
    assert [row[2:] for row in actual.collect()] == [
        *[(0, n - 1)] * n,
        *[(doc_id, 0) for doc_id in range(n, 2 * n)],
        *[(2 * n, 1)] * n,
        (2 * n, n),
    ]


def test_threshold_is_inclusive_and_normalisation_is_ascii_only(spark):
    texts = [
        generate_text(1, 8),
        generate_text(1, 9),
        generate_text(2, 7),
        generate_text(2, 8),
        "A\vB",
        "a b",
        "É",
        "é",
        "a\xa0b",
    ]
    actual = sorted(
        jaccard_join.find_near_duplicates(make_docs(spark, texts)).collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8]


def test_signature_tree_pairs_match_brute_force():
    rng = random.Random(0)
    sets = [set(rng.sample(range(12), rng.randint(1, 10))) for _ in range(150)]

    def make_tree(token_sets: list[set]):
        sizes = np.array([len(token_set) for token_set in token_sets])
        tokens = np.array([token for token_set in token_sets for token in token_set])
        return signature_tree.build_tree(
            tokens, lengths_to_offsets(sizes), sizes, np.arange(12)
        )

    actual = signature_tree.find_similar_pairs(make_tree(sets[:9]), make_tree(sets), 70)
    expected = [
        (a, b) for a in range(9) for b in range(150) if is_similar(sets[a], sets[b], 70)
    ]
    assert sorted(zip(*actual)) == expected


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    long_near_duplicate = make_docs(spark, [f"{LONG_TEXT} more"])
    docs = odd_docs.unionByName(long_near_duplicate, allowMissingColumns=True)
    n_shingles = len(LONG_TEXT.split()) - 4
    assert sorted(jaccard_join.find_near_duplicates(docs).collect()) == [
        (-6, 1, -6, 0),
        (0, n_shingles + 1, 0, 1),
        *[(n, 0, n, 0) for n in (1, 2, 3)],
        *[(n, 2, 4, 2) for n in (4, 4, 5)],
        (2**62, n_shingles, 0, 1),
    ]
    assert jaccard_join.find_near_duplicates(no_docs).isEmpty()
