"""An exact Jaccard self-join over word shingles, by dual traversal of signature trees.

1. Documents with identical words are deduplicated into one text. Texts that share too few shingles
   with the rest of the corpus cannot match and are pruned (``shingles``).
2. Texts that differ only in shingles unique to them, such as pages from one template, have the same
   ``outline`` key and collapse into one leaf. Leaves are sorted so that similar ones are adjacent,
   then split into trees of bounded size.
3. Prefix filtering selects candidate tree pairs: they must share one of their texts' rarest
   shingles, early enough in both to satisfy the size bounds. Every similar pair does, so there are
   no false negatives.
4. Each tree is traversed against itself and its candidates (``signature_tree``). Each comparison
   emits one row per linked leaf with its link count, rather than the individual pairs.
5. Connected components over those rows give the near-duplicate groups.

Every leaf is in one tree, so every pair is evaluated once. Shingles are compared by 64-bit hashes.

A large group of varied near duplicates spans many trees that share a hot shingle. Counting its
links requires comparing all pairs of those trees, distributed across tasks. If only the groups are
needed, each tree is first compared with one hub tree. The leaves this connects form a preliminary
component (``family``), whose trees are then compared only with trees outside it.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweave.llm.shingles import compute_fingerprints, find_shared_shingles
from adweave.llm.signature_tree import build_tree, find_similar_pairs
from adweave.llm.tables import select_doc_texts, exclude_docs
from adweave.llm.words import pack_lists, unpack_lists
from adweave.operators.components import connected_components
from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize

LEAVES_PER_TREE = 256
SHINGLES_PER_TREE = 1 << 17
"""Maximum leaves and shingles per tree. A leaf over the shingle limit gets its own tree."""

PROBE_TREES_PER_GROUP = 16

HOT_SHINGLE_TREES = 8
"""A shingle in more trees than this is a hot key, and is salted into blocks of about this size."""

_NO_FAMILY = ""
_LEAF_COLUMNS = ("leaf_id", "n_docs", "n_shingles", "shared")
_TREE_SCHEMA = (
    "tree long, family string, anchor long, most_shared int, weight long,"
    " leaves array<struct<leaf_id: long, n_docs: long, n_shingles: long, shared: array<long>>>"
)


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    tree_leaves: int = LEAVES_PER_TREE,
    *,
    count_links: bool = True,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``n_links``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A document's shingles are its
    distinct n-grams of ``width`` words; a shorter document is a single shingle. Two documents are
    linked if their Jaccard similarity is at least ``percent`` (inclusive). Each connected component
    is identified by its smallest id. If ``count_links`` is false, ``n_links`` is omitted; the
    components are the same, and a large near-duplicate group takes linear work however it varies.

    Null texts and texts without words have no links. Long texts are not truncated. Duplicate input
    rows each produce an output row and link to each other. Rows with a null id are dropped, other
    columns are ignored, and empty input gives an empty result.
    """
    documents = select_doc_texts(docs)
    fingerprints = materialize(compute_fingerprints(documents))
    (n_bytes,) = fingerprints.agg(F.sum("n_bytes")).first()
    shingle_sets = materialize(
        find_shared_shingles(documents, n_bytes or 0, width, percent)
    )
    digest_groups = fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("copies")
    )
    texts = materialize(shingle_sets.drop("shared").join(digest_groups, "digest"))
    outlines = _join_outlines(texts, shingle_sets, percent, tree_leaves, count_links)
    # For texts with the same outline, the intersection is exactly that outline's shingles.
    meets_threshold = f"100 * n_shared >= {percent} * (2 * n_shingles - n_shared)"
    text_results = lookup_join(texts, outlines, ["outline"], stored=True).selectExpr(
        "digest",
        "n_shingles",
        f"coalesce(component, IF({meets_threshold}, leaf_id, text_id)) AS component_id",
        f"IF({meets_threshold}, n_docs, copies) - 1 + coalesce(n_partners, 0) AS n_links",
    )
    return lookup_join(
        fingerprints, materialize(text_results), ["digest"], stored=True
    ).selectExpr(
        "doc_id",
        "coalesce(n_shingles, 0) AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each near-duplicate component."""
    groups = find_near_duplicates(docs, width, percent, count_links=False)
    return exclude_docs(docs, groups.filter("doc_id != component_id"))


def _join_outlines(
    texts: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    tree_leaves: int,
    count_links: bool,
) -> DataFrame:
    """Return each ``outline`` with its ``leaf_id`` and ``n_docs``. Outlines linked to others also
    get a ``component`` and ``n_partners``, the number of documents in the linked outlines.
    """
    outlines = (
        texts.filter("outline IS NOT NULL")
        .groupBy("outline")
        .agg(F.min("text_id").alias("leaf_id"), F.sum("copies").alias("n_docs"))
    )
    leaves = (
        shingle_sets.drop("digest")
        .dropDuplicates(["outline"])
        .join(outlines, "outline")
    )
    trees = _build_trees(
        leaves.withColumn("family", F.lit(_NO_FAMILY)), percent, tree_leaves
    )
    links = (
        _find_similar_edges(trees, percent)
        if count_links
        else _find_spanning_edges(trees, percent, tree_leaves)
    )
    link_counts = links.groupBy("leaf_id").agg(F.sum("n_links").alias("n_partners"))
    linked_leaves = _find_components(links).join(link_counts, "leaf_id")
    return materialize(outlines.join(linked_leaves, "leaf_id", "left"))


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("leaf_id AS src", "linked_to AS dst")
    return connected_components(edges).toDF("leaf_id", "component")


def _find_similar_edges(trees: DataFrame, percent: int) -> DataFrame:
    return _traverse(trees, _find_candidate_tree_pairs(trees, percent), percent)


def _find_spanning_edges(trees: DataFrame, percent: int, tree_leaves: int) -> DataFrame:
    """Return a subset of edges with the same connected components as the full similarity graph."""
    # The text with the most shared shingles is the most likely source of the others.
    hub = F.max_by("tree", F.struct("most_shared", "weight", "tree")).alias("host")
    anchor_stats = trees.groupBy("anchor").agg(hub, F.count("*").alias("n_trees"))
    hubs = materialize(
        anchor_stats.filter(F.col("n_trees") > HOT_SHINGLE_TREES).drop("n_trees")
    )
    if hubs.isEmpty():
        return _find_similar_edges(trees, percent)
    hot_trees = lookup_join(trees, hubs, ["anchor"], "inner", stored=True)
    spoke_pairs = hot_trees.filter("tree != host").select("host", "tree")
    hub_pairs = _find_candidate_tree_pairs(hot_trees.filter("tree = host"), percent)
    initial_edges = _traverse(
        hot_trees.drop("host"), spoke_pairs.union(hub_pairs), percent
    )

    components = _find_components(initial_edges)
    component_sizes = components.groupBy("component").count()
    large_components = materialize(component_sizes.filter(F.col("count") > tree_leaves))
    membership = lookup_join(
        components, large_components, ["component"], "semi", stored=True
    )
    family = F.coalesce(F.col("component").cast("string"), F.lit(_NO_FAMILY))
    leaves = hot_trees.select(F.inline("leaves")).join(membership, "leaf_id", "left")
    rebuilt_trees = _build_trees(
        leaves.withColumn("family", family), percent, tree_leaves
    )
    other_trees = lookup_join(trees, hubs, ["anchor"], "anti", stored=True)
    return initial_edges.union(
        _find_similar_edges(rebuilt_trees.unionByName(other_trees), percent)
    )


def _build_trees(texts: DataFrame, percent: int, tree_leaves: int) -> DataFrame:
    """Group leaves into trees of bounded size, returning one row of ``leaves`` per tree.

    A tree's id is its first leaf's id, and its ``weight`` is its total count of shared shingles.
    All leaves of a tree have the same ``family`` and ``anchor``, a shingle common to near duplicates.
    """

    def split_into_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = list(
                zip(batch["family"].to_pylist(), batch["anchor"].to_pylist())
            )
            starts, weights = [], []
            for i, size in enumerate(batch["n_shared"].to_pylist()):
                if (
                    i == 0
                    or group_keys[i] != group_keys[i - 1]
                    or i - starts[-1] == tree_leaves
                    or weights[-1] + size > SHINGLES_PER_TREE
                ):
                    starts.append(i)
                    weights.append(0)
                weights[-1] += size
            leaves = pack_lists(
                batch.select(_LEAF_COLUMNS).to_struct_array(), [*starts, batch.num_rows]
            )
            first_rows = batch.select(["leaf_id", "family", "anchor", "n_shared"]).take(
                starts
            )
            names = ["tree", "family", "anchor", "most_shared", "weight", "leaves"]
            yield pa.record_batch([*first_rows.columns, weights, leaves], names)

    # The anchor is the minimum hash of a text's most frequent shingles. Edits introduce rare
    # shingles, which do not affect it.
    n_common = F.expr(f"CAST((n_shingles * {percent} + 99) DIV 100 AS int)")
    anchor = F.array_min(F.slice("shared", -n_common, n_common))
    sort_keys = ["family", "anchor", F.desc("n_shared"), "leaf_id"]
    return materialize(
        texts.select(
            *_LEAF_COLUMNS,
            "family",
            anchor.alias("anchor"),
            F.size("shared").alias("n_shared"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(split_into_trees, _TREE_SCHEMA)
    )


def _find_candidate_tree_pairs(trees: DataFrame, percent: int) -> DataFrame:
    """Return the tree pairs that may contain similar texts, skipping pairs within a ``family``.

    The tree with the greater ``weight`` is the build side (``host``).
    """
    # Positional filter: two texts can overlap only from their first common shingle onward. This
    # bounds the size of a matching text (``reach``). Beyond the prefix, no match is possible.
    prefix_length = f"size(shared) - (n_shingles * {percent} + 99) DIV 100 + 1"
    max_match_size = f"(size - position) * {100 + percent}L DIV {percent} - n_shingles"
    prefixes = materialize(
        trees.selectExpr("struct(weight, tree) AS tree", "family", "inline(leaves)")
        .selectExpr(
            "tree",
            "family",
            "n_shingles",
            "size(shared) AS size",
            f"posexplode(slice(shared, 1, CAST({prefix_length} AS int))) AS (position, shingle)",
        )
        .groupBy("shingle", "family", "tree")
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.max(F.expr(max_match_size)).alias("reach"),
        )
    )
    replicated, salted = _assign_blocks(prefixes)
    # The smaller text of a pair must have a size bound of at least its own size.
    smaller_side = replicated.filter("reach >= smallest").alias("a")
    return (
        smaller_side.join(salted.alias("b"), ["shingle", "block"])
        .filter(_are_unrelated("a.family", "b.family"))
        .filter("a.tree != b.tree AND a.smallest <= b.reach AND b.smallest <= a.reach")
        .selectExpr(
            "greatest(a.tree, b.tree).tree AS host",
            "least(a.tree, b.tree).tree AS tree",
        )
        .distinct()
    )


def _assign_blocks(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the replicated and salted sides of the prefix self-join, with ``block`` as the salt.

    The trees of a hot shingle are hashed into blocks per ``family``; all other trees go to block 0.
    The replicated side has a row for every block that a tree must be compared against.
    """
    n_blocks = F.ceil(F.count("*") / HOT_SHINGLE_TREES).alias("n_blocks")
    hot_keys = materialize(
        prefixes.groupBy("shingle", "family").agg(n_blocks).filter("n_blocks > 1")
    )
    salt = "IF(n_blocks IS NULL, 0, xxhash64(family, pmod(xxhash64(tree), n_blocks))) AS block"
    salted = lookup_join(
        prefixes, hot_keys, ["shingle", "family"], stored=True
    ).selectExpr("*", salt)
    target_keys = hot_keys.withColumnRenamed("family", "visited")
    replicas = (
        lookup_join(prefixes, target_keys, ["shingle"], "inner", stored=True)
        .filter(_are_unrelated("family", "visited"))
        .selectExpr("*", "explode(sequence(0L, n_blocks - 1)) AS number")
        .selectExpr(*prefixes.columns, "xxhash64(visited, number) AS block")
    )
    return prefixes.selectExpr("*", "0L AS block").union(replicas), salted


def _are_unrelated(family: str, other: str) -> Column:
    return (F.col(family) != F.col(other)) | (F.col(family) == _NO_FAMILY)


def _traverse(trees: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Compare each tree with itself, and each candidate tree pair in ``meetings``.

    Each comparison emits every linked ``leaf_id`` with a leaf in its component and its ``n_links``.
    """

    def compare_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edge_batches = []
            for row in batch.to_struct_array():
                is_probe = row["is_guest"].as_py()
                leaves = row["leaves"].values
                shingles, offsets = unpack_lists(leaves.field("shared"))
                if not is_probe:
                    vocabulary = np.unique(shingles)
                tree = build_tree(
                    shingles, offsets, leaves.field("n_shingles").to_numpy(), vocabulary
                )
                if not is_probe:
                    build_leaves, build_side = leaves, tree
                    if row["sitting"].as_py() > 0:
                        continue
                build_idx, probe_idx = find_similar_pairs(build_side, tree, percent)
                if len(build_idx):
                    probe_idx = probe_idx + is_probe * len(build_leaves)
                    edge_batches.append(
                        _summarize_edges(build_leaves, leaves, build_idx, probe_idx)
                    )
            if edge_batches:
                yield pa.concat_batches(edge_batches)

    # Each build-side tree is shuffled once per probe group (``sitting``), and a bounded number of
    # probe trees is streamed against it.
    probe_rank = F.row_number().over(Window.partitionBy("host").orderBy("tree"))
    probes = meetings.withColumn("sitting", F.floor(probe_rank / PROBE_TREES_PER_GROUP))
    probe_groups = (
        probes.select("host", "sitting")
        .union(trees.selectExpr("tree", "0L"))
        .distinct()
    )
    n_partitions = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        probes.unionByName(probe_groups.withColumn("tree", F.col("host")))
        .join(trees, "tree")
        .selectExpr("host", "sitting", "tree != host AS is_guest", "leaves")
        .repartition(n_partitions, "host", "sitting")
        .sortWithinPartitions("host", "sitting", "is_guest")
        .mapInArrow(compare_trees, "leaf_id long, linked_to long, n_links long")
    )


def _summarize_edges(
    build_leaves: pa.StructArray,
    probe_leaves: pa.StructArray,
    a: np.ndarray,
    b: np.ndarray,
) -> pa.RecordBatch:
    """Aggregate edges into one row per linked leaf.

    The endpoints ``a`` and ``b`` index into the concatenated leaves of both trees.
    """
    ids, n_docs = (
        np.append(build_leaves.field(name), probe_leaves.field(name))
        for name in ("leaf_id", "n_docs")
    )
    src, dst = np.append(a, b), np.append(b, a)
    labels = np.arange(len(ids))
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    n_links = np.bincount(src, n_docs[dst]).astype(np.int64)
    linked = np.flatnonzero(n_links)
    return pa.record_batch(
        {
            "leaf_id": ids[linked],
            "linked_to": ids[labels[linked]],
            "n_links": n_links[linked],
        }
    )
