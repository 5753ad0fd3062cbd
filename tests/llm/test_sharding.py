"""Test Hilbert curve indexing, shard balancing and file pruning."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adweave.llm import queries, sharding
from tests.llm.corpus import read_texts
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("n", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n, bits):
    coordinates = [
        (F.shiftright("id", axis * bits) % 2**bits).cast("int") for axis in range(n)
    ]
    grid = spark.range(2 ** (n * bits)).select(
        sharding.hilbert_index(coordinates, bits), *coordinates
    )
    curve_points = np.array(sorted(grid.collect()))
    assert curve_points[:, 0].tolist() == list(range(2 ** (n * bits)))
    assert (np.abs(np.diff(curve_points[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_under_skew(spark, as_if_large):
    docs = spark.range(1003).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', string(id % 17)) AS source",
        "id % 90 + 1 AS size",
    )
    counts = Counter(
        row.shard for row in sharding.assign_shards(docs, 10, ["source"]).collect()
    )
    assert sorted(counts) == list(range(10)) and set(counts.values()) == {100, 101}
    weighted = sharding.assign_shards(docs, 10, ["source"], F.col("size")).toPandas()
    sizes = weighted.groupby("shard")["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= 90


def test_range_filter_on_any_dimension_prunes_files(spark, tmp_path):
    docs = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "id DIV 64 AS y"
    )
    sharding.write_shards(docs, str(tmp_path), 16, ["x", "y"])
    for range_filters, n_rows, n_files in [
        ({"x": (3, 4)}, 128, 4),
        ({"y": (3, 4)}, 128, 4),
        ({"x": (3, 4), "y": (3, 4)}, 4, 1),
        ({"x": (99, 100)}, 0, 0),
    ]:
        filtered = sharding.read_shards(spark, str(tmp_path), range_filters)
        assert filtered.count() == n_rows
        assert sum("/rows/" in path for path in filtered.inputFiles()) == n_files


@pytest.mark.parametrize("n_rows", [100, 0])
def test_round_trips_edge_cases_and_empty_input(spark, odd_docs, tmp_path, n_rows):
    docs = odd_docs.limit(n_rows)
    shard_columns = ("shard", "slot", "curve_index")
    sharding.write_shards(docs, str(tmp_path), 3, queries.SHARD_DIMENSIONS)
    stored = sharding.read_shards(spark, str(tmp_path))
    assert collect_sorted_rows(stored.drop(*shard_columns)) == collect_sorted_rows(
        docs.drop(*shard_columns)
    )
    assert stored.select("shard", "slot").dropna().distinct().count() == docs.count()


def test_sample_corpus_is_sharded_evenly_in_hilbert_order(spark, sample, as_if_large):
    rows = queries.shard_documents(spark, sample).collect()
    encoded_texts = {
        doc_id: text.encode() for doc_id, text in read_texts(sample).items()
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    slots_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.curve_index, row.doc_id)):
        slots_by_shard[row.shard].append(row.slot)
    assert list(slots_by_shard.items()) == [
        (shard, list(range(len(rows) // 40))) for shard in range(40)
    ]
