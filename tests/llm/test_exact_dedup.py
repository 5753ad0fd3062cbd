"""Test exact deduplication against reference SQL, and the merge tree in isolation."""

import pytest

from adweave.llm import exact_dedup, queries
from adweave.llm.plain_sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import make_docs, run_sql
from tests.support import assert_results_equal, collect_sorted_rows


def test_sample_corpus_matches_reference_sql(spark, sample):
    assert_results_equal(
        queries.group_exact_duplicates(spark, sample),
        run_sql(sample, EXACT_DUPLICATES_SQL),
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark, as_if_large):
    texts = ["ab", "a b", "a\tb", "Ab", "a\xa0b", *["hot"] * 200]
    duplicates = exact_dedup.find_exact_duplicates(make_docs(spark, texts), fan_in=2)
    actual = sorted(duplicates.drop("digest").collect())
    assert actual[:3] == [(0, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False)]
    assert actual[3:5] == [(3, 3, 1, True), (4, 4, 1, True)]
    assert actual[5:] == [(n, 5, 200, n == 5) for n in range(5, 205)]


@pytest.mark.parametrize(("fan_in", "n_merges"), [(2, 4), (3, 2), (9, 1)])
def test_merge_runs_is_sort_based_and_handles_hash_collisions(spark, fan_in, n_merges):
    # Synthetic entries for two distinct texts with colliding digests, spread over nine runs.
    entries = spark.range(18).selectExpr(
        "id AS doc_id",
        "1 AS length",
        "X'00' AS digest",
        "id % 2 AS witness",
        "int(id / 2) AS run",
    )
    merged = exact_dedup.merge_runs(entries, fan_in)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning") == n_merges
        and "HashAggregate" not in plan
    )
    assert collect_sorted_rows(merged.select("keep_id", "group_size")) == [
        (0, 9),
        (1, 9),
    ]


def test_identical_rows_are_kept_once_or_all_dropped(spark, as_if_large):
    rows = [(1, "a b"), (2, "ab"), (3, "c"), (None, "c"), (None, "d")] * 3 + [
        (4, "c"),
        (5, "e"),
    ]
    deduplicated = exact_dedup.drop_exact_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert collect_sorted_rows(deduplicated) == [
        (1, "a b"),
        (3, "c"),
        (5, "e"),
        (None, "c"),
        (None, "d"),
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = exact_dedup.find_exact_duplicates(odd_docs).select(
        "doc_id", "keep_id", "group_size"
    )
    blank_rows = [(n, 3, 3) for n in (1, 2, 3)]
    duplicate_rows = [(4, 4, 2)] * 2
    assert sorted(actual.collect()) == [
        (-6, -6, 1),
        *blank_rows,
        *duplicate_rows,
        (5, 5, 1),
        (2**62, 2**62, 1),
    ]
    deduplicated = exact_dedup.drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id")) == [
        (-6,),
        (3,),
        (4,),
        (2**62,),
        (5,),
        (None,),
    ]
    assert exact_dedup.find_exact_duplicates(no_docs).isEmpty()
