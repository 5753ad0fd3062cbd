"""Test that each pipeline stage applies its filter and retains clean documents."""

import pytest

import corpus_pipeline
from adweave.llm.tables import read_table
from adweave.storage.scratch import materialize
from tests.llm.corpus import make_docs_from_rows, generate_text, read_texts


def test_each_stage_drops_its_target_document(spark, sample):
    clean_text = generate_text(1, 200)
    # Synthetic documents: one clean document, then one for each filter, in stage order.
    injected_rows = [
        (10_000, f"{clean_text}\n"),
        (
            10_001,
            f"{generate_text(2, 30)} you stupid idiot {generate_text(3, 30)} moron",
        ),
        (10_002, clean_text),
        (10_003, f"{clean_text} and more"),
        (10_004, f"{generate_text(4, 50)} {read_texts(sample, 'benchmark')[0]}"),
    ]
    source_docs = read_table(spark, sample, "documents")
    docs = source_docs.unionByName(
        make_docs_from_rows(spark, injected_rows), allowMissingColumns=True
    )
    expected_ids = [doc_id for doc_id, _ in injected_rows]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_count, docs = docs.count(), materialize(stage(spark, docs, sample))
        del expected_ids[1]
        assert docs.schema == source_docs.schema and docs.count() > 0.8 * input_count
        assert (
            sorted(row.doc_id for row in docs.filter("doc_id >= 10000").collect())
            == expected_ids
        )


@pytest.mark.parametrize(
    ("n_rows", "kept"), [(100, {None, -6, 3, 4, 2**62}), (0, set())]
)
def test_handles_edge_cases_and_empty_input(
    spark, sample, odd_docs, tmp_path, n_rows, kept
):
    odd_docs.limit(n_rows).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample}/{name}.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(rows) == len(kept) and {row.doc_id for row in rows} == kept
    assert all(row.n_tokens == len(row.ids) > 0 for row in rows)
