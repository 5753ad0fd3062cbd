"""Connected components by iterative graph contraction.

At each level, every task finds the components of its edge partition and labels each with its
minimum node. When a node receives several labels, edges between those labels form the next,
smaller level. Once the edges fit in a single partition, its labels are final and are propagated
back through the earlier levels.

A task emits each node once, so grouping by node sees a hub at most once per task. A path graph
loses about a third of its nodes per level regardless of ID order, and clustered graphs lose far
more, so the number of levels is logarithmic and independent of the graph's diameter.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize

EDGES_PER_TASK = 500_000
"""Target edges per partition. Partitions shrink to as little as a tenth of this to use idle cores."""


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK, *, in_place: bool = False
) -> DataFrame:
    """Return a materialized mapping from ``node`` to ``component``, its minimum reachable node.

    ``edges_df`` must have non-null ``src`` and ``dst`` columns, both strings or both integers.
    Direction and duplicates are ignored, and a self-loop keeps its node in the result.

    Set ``in_place`` if the edges are read from files in a deterministic order with adjacent edges
    co-located. The first level then uses the existing partitions instead of repartitioning.
    """
    n_cores = edges_df.sparkSession.sparkContext.defaultParallelism
    levels = []
    n_partitions = None
    while n_partitions is None or n_partitions > 1:
        if levels or not in_place:
            edges_df = _partition_edges(edges_df, len(levels), n_partitions)
        level_df = _contract_graph(edges_df.select("src", "dst"), links_per_task)
        levels.append(
            level_df.filter("is_first").selectExpr("node", "smallest AS component")
        )
        edges_df = level_df.filter("NOT is_first").selectExpr(
            "smallest AS src", "node AS dst"
        )
        min_partitions = edges_df.count() / links_per_task
        n_partitions = math.ceil(max(min_partitions, min(10 * min_partitions, n_cores)))
    if n_partitions == 1:
        labels_df = _label_local_components(
            edges_df.repartition(n_partitions), links_per_task
        )
        levels.append(materialize(labels_df.toDF("node", "component")))

    components_df = levels.pop()
    for level_df in reversed(levels):
        label_updates_df = components_df.filter("node != component").toDF(
            "component", "final"
        )
        components_df = materialize(
            lookup_join(
                level_df, label_updates_df, ["component"], stored=True
            ).selectExpr("node", "coalesce(final, component) AS component")
        )
    return components_df


def _partition_edges(
    edges_df: DataFrame, seed: int, n_partitions: int | None
) -> DataFrame:
    """Deduplicate and range-partition the edges, then sort within each partition."""
    # Partition by the lower endpoint hash so that adjacent edges tend to be co-located.
    # Unlike hash partitioning, range partitioning can still split a hub's edges across tasks.
    endpoint_hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in ("src", "dst")]
    sort_keys = [F.least(*endpoint_hashes), F.greatest(*endpoint_hashes)]
    edges_df = edges_df.select("src", "dst").distinct()
    partitioned_df = (
        edges_df.repartitionByRange(n_partitions, *sort_keys)
        if n_partitions
        else edges_df.repartitionByRange(*sort_keys)
    )

    # Oversized partitions are processed in chunks. Sorting keeps chunk boundaries stable on retry.
    return partitioned_df.sortWithinPartitions(*sort_keys, "src")


def _contract_graph(edges_df: DataFrame, links_per_task: int) -> DataFrame:
    """Run one contraction level, pairing each node's ``smallest`` label with the ``node`` itself
    (the ``is_first`` row) and with each of its other labels."""
    labels_df = _label_local_components(edges_df, 2 * links_per_task)
    node_window = Window.partitionBy("node").orderBy("name")
    return materialize(
        labels_df.withColumns(
            {
                "smallest": F.first("name").over(node_window),
                "is_first": F.row_number().over(node_window) == 1,
            }
        )
        .filter("is_first OR name != smallest")
        .selectExpr("IF(is_first, node, name) AS node", "smallest", "is_first")
    )


def _label_local_components(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Label each ``node`` with its local component (``name``) per chunk of about ``max_edges`` edges.

    The executor-side functions are nested so that executors do not need this package installed.
    """

    def find_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
        parent = np.arange(n_nodes, dtype=src.dtype)
        while (is_unmerged := src != dst).any():
            src, dst = src[is_unmerged], dst[is_unmerged]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            src, dst = parent[src], parent[dst]
        return parent

    def label_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            [batch[endpoint] for endpoint in ("src", "dst") for batch in batches]
        )
        nodes = endpoints.unique().sort()
        src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        labels = nodes.take(find_roots(src, dst, len(nodes)))
        return pa.record_batch([nodes, labels], names=["node", "name"])

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += batch.num_rows
            if n_edges >= max_edges:
                yield label_chunk(buffer)
                buffer, n_edges = [], 0
        if n_edges:
            yield label_chunk(buffer)

    node_type = edges_df.schema["src"].dataType.simpleString()
    return edges_df.mapInArrow(label_partition, f"node {node_type}, name {node_type}")
