"""Tests comparing distributed operators with brute-force reference implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from adweave.operators.components import connected_components
from adweave.operators.filters import BloomFilter
from adweave.operators.joins import lookup_join
from adweave.operators.nearest import find_nearest_event
from adweave.operators.ordering import pair_sorted_neighbours, with_running_total
from adweave.operators.overlap import find_overlapping_items
from adweave.operators.proximity import EARTH_RADIUS_METRES, find_nearest_site
from adweave.operators.similarity import find_similar_partners
from adweave.storage.scratch import materialize
from tests.support import collect_sorted_rows, settings


def make_materialized_df(spark, rows, schema: str):
    return materialize(spark.createDataFrame(list(rows), schema))


def find_reference_components(edges: list[tuple]) -> dict:
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((-(2**63), leaf) for leaf in range(2000, 2400)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)),
        (2**63 - 1, 2**63 - 1),
    ]
    result_df = connected_components(
        make_materialized_df(spark, edges, "src long, dst long"), links_per_task=400
    )
    assert sorted(result_df.collect()) == sorted(
        find_reference_components(edges).items()
    )


def test_string_component_ids_use_code_point_order(spark, as_if_large):
    edges = [
        ("\U0001f600", "～"),
        ("b", "B"),
        ("b", "B"),
        ("B", "b"),
        ("", " "),
        ("z", "z"),
    ]
    result_df = connected_components(
        make_materialized_df(spark, edges, "src string, dst string")
    )
    assert sorted(result_df.collect()) == sorted(
        find_reference_components(edges).items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    keys = (
        ["hot"] * 300 + ["hot but unknown"] * 300 + [None] * 300 + ["rare", "unknown"]
    )
    input_df = make_materialized_df(spark, enumerate(keys), "n int, key string")
    lookup_df = make_materialized_df(
        spark, [("hot", 1), ("rare", 2), ("unused", 3)], "key string, value int"
    )
    assert collect_sorted_rows(
        lookup_join(input_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(input_df.join(lookup_df, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = lookup_join(
        skewed_df, materialize(spark.range(30_000).toDF("key")), ["key"], "inner"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6_000


def test_salted_lookup_preserves_complex_types_and_special_column_names(
    spark, as_if_large
):
    extra_columns = [
        "map(id, 1) AS notes",
        "array(parse_json('1')) AS bodies",
        "id AS `a.b``c`",
    ]
    input_df = spark.range(3).selectExpr("id AS key", *extra_columns)
    joined_df = lookup_join(
        input_df, materialize(spark.range(2).toDF("key")), ["key"], "inner"
    )
    assert joined_df.columns == input_df.columns
    assert {row.key: row.notes for row in joined_df.collect()} == {0: {0: 1}, 1: {1: 1}}


@pytest.mark.parametrize("forward", [False, True])
def test_nearest_event_matches_brute_force(spark, forward):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("ab"),
            rng.randrange(-300, 300),
            rng.random() < 0.7,
            rng.randrange(5),
        )
        for _ in range(500)
    ]
    sign = 1 if forward else -1

    def find_expected_event(key: str, probe_time: int) -> tuple:
        events = [
            (seconds, payload)
            for k, seconds, is_probe, payload in rows
            if k == key and not is_probe
        ]
        in_window = [
            event for event in events if 0 <= sign * (event[0] - probe_time) <= 10
        ]
        return min(
            in_window,
            key=lambda event: (sign * event[0], event[1]),
            default=(None, None),
        )

    events_df = spark.createDataFrame(
        rows, "key string, seconds long, asks boolean, value int"
    )
    result_df = find_nearest_event(
        events_df, ["key"], probe="asks", within=10, forward=forward, payload="value"
    )
    probes = sorted({(key, seconds) for key, seconds, is_probe, _ in rows if is_probe})
    assert sorted(result_df.collect()) == [
        (*probe, *find_expected_event(*probe)) for probe in probes
    ]


def make_memberships(spark, items_by_member: dict):
    pairs = [
        (member, item) for member, items in items_by_member.items() for item in items
    ]
    return make_materialized_df(spark, pairs, "member int, item int")


def test_overlap_counts_include_high_degree_members(spark):
    rng = random.Random(2)
    sizes = [150, 120, 90, *(rng.randrange(1, 12) for _ in range(200))]
    items_by_member = {
        member: set(rng.sample(range(150), size)) for member, size in enumerate(sizes)
    }
    members_by_item = {
        item: {m for m, items in items_by_member.items() if item in items}
        for item in range(150)
    }
    expected = [
        (
            a,
            b,
            len(members_by_item[a] & members_by_item[b]),
            len(members_by_item[a]),
            len(members_by_item[b]),
        )
        for a, b in combinations(members_by_item, 2)
        if len(members_by_item[a] & members_by_item[b]) >= 3
    ]
    result_df = find_overlapping_items(
        make_memberships(spark, items_by_member), 3, items_per_block=4
    )
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_similarity_search_has_high_recall_and_exact_scores(spark, threshold):
    rng = random.Random(3)
    random_sets = [set(rng.sample(range(22), rng.randrange(1, 12))) for _ in range(120)]
    for size in [*range(6, 70), *range(6, 70)]:
        items = rng.sample(range(300), size)
        n_dropped = size // 4
        random_sets += [
            set(items[n_dropped:]),
            set(items[: size - n_dropped - rng.randrange(2)]),
        ]
    items_by_member = dict(
        enumerate([*random_sets, *[set(range(6))] * 150, *random_sets[-3:]])
    )

    def compute_jaccard(a: int, b: int) -> float:
        return len(items_by_member[a] & items_by_member[b]) / len(
            items_by_member[a] | items_by_member[b]
        )

    eligible = [member for member, items in items_by_member.items() if len(items) >= 5]
    expected_pairs = [
        pair
        for pair in combinations(eligible, 2)
        if compute_jaccard(*pair) >= threshold
    ]
    matches = find_similar_partners(
        make_memberships(spark, items_by_member), threshold, 5
    ).collect()
    assert len({row.member for row in matches}) >= 0.95 * len(
        {m for pair in expected_pairs for m in pair}
    )
    for member, partner, similarity in matches:
        assert partner != member and partner in eligible
        assert similarity == compute_jaccard(member, partner) >= threshold


def test_similarity_search_excludes_pairs_sharing_only_frequent_items(spark):
    rare_items_sql = "3 * id, 3 * id + 1, IF(id = 1, 0, 3 * id + 2)"
    memberships_df = spark.range(20_000).selectExpr(
        "id AS member", f"explode(array(-1, -2, -3, -4, {rare_items_sql})) AS item"
    )
    result_df = find_similar_partners(materialize(memberships_df), 0.5, 5)
    assert collect_sorted_rows(result_df) == [(0, 1, 5 / 9), (1, 0, 5 / 9)]


def test_similarity_search_matches_small_and_large_duplicate_sets(spark, as_if_large):
    items_by_member = dict(
        enumerate([*[range(6)] * 20, *[range(1000, 3000)] * 20, range(200, 260)])
    )
    matches = find_similar_partners(
        make_memberships(spark, items_by_member), 0.5, 5
    ).collect()
    assert sorted(row.member for row in matches) == list(range(40))
    assert all(
        items_by_member[member] == items_by_member[partner] and member != partner
        for member, partner, _ in matches
    )


def test_running_totals_and_neighbours_span_partitions(spark, as_if_large):
    input_df = spark.range(200).selectExpr("id AS member", "IF(id < 3, 0, 1) AS block")
    running_total_df, total = with_running_total(input_df, ["member"], "member")
    assert sorted(running_total_df.select("member", "start").collect()) == [
        (n, sum(range(n))) for n in range(200)
    ]
    assert total == sum(range(200))
    neighbour_pairs = [
        (1, a, b) for a, b in combinations(range(3, 200), 2) if b - a <= 2
    ]
    assert sorted(pair_sorted_neighbours(input_df, [], 2).collect()) == [
        (0, 0, 1),
        (0, 0, 2),
        (0, 1, 2),
        *neighbour_pairs,
    ]


@pytest.mark.parametrize(("n_rows", "reach"), [(20, 8), (100, 8), (100, 1)])
def test_neighbours_span_arrow_batches_and_small_partitions(
    spark, as_if_large, n_rows, reach
):
    input_df = spark.range(n_rows).selectExpr(
        "id AS member", "id DIV 45 AS block", "id DIV -45 AS x"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = sorted(
            pair_sorted_neighbours(input_df, [], reach, carry=["x"]).collect()
        )
    neighbour_pairs = [
        (a, b) for a, b in combinations(range(n_rows), 2) if b - a <= reach
    ]
    assert actual == [
        (a // 45, -(a // 45), a, b) for a, b in neighbour_pairs if a // 45 == b // 45
    ]


def test_similarity_is_exact_for_oversized_sets(spark):
    items_by_member = dict(
        enumerate([range(1900), range(2100), range(-9, 0), range(-10, 0)])
    )
    matches = sorted(
        find_similar_partners(
            make_memberships(spark, items_by_member), 0.5, 5
        ).collect()
    )
    assert matches == [(0, 1, 19 / 21), (1, 0, 19 / 21), (2, 3, 0.9), (3, 2, 0.9)]


@pytest.mark.parametrize(("max_words", "most_suspects"), [(1000, 1100), (20, 10_000)])
def test_bloom_filter_has_no_false_negatives_or_lost_rows_even_when_saturated(
    spark, max_words, most_suspects
):
    bloom_filter = BloomFilter(spark.range(1000), max_words)
    input_df = spark.range(10_000)
    positives = bloom_filter.suspects(input_df).collect()
    negatives = bloom_filter.cleared(input_df).collect()
    assert sorted(positives + negatives) == input_df.collect()
    assert min(negatives).id >= 1000 and len(positives) < most_suspects


def test_nearest_site_matches_brute_force(spark):
    rng = random.Random(4)

    def sample_coordinates(n: int) -> list[tuple[float, float]]:
        std_devs = rng.choices([0.001, 0.01, 0.05], k=n)
        return [
            (rng.gauss(120, std_dev), rng.gauss(53.5, std_dev)) for std_dev in std_devs
        ]

    def to_unit_vector(longitude: float, latitude: float) -> list[float]:
        lon_rad = math.radians(longitude)
        lat_rad = math.radians(latitude)
        return [
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        ]

    positions = sample_coordinates(400)
    site_coords = sample_coordinates(60) * 2
    expected = {}
    for position in positions:
        chords = (
            (math.dist(to_unit_vector(*position), to_unit_vector(*coords)), n)
            for n, coords in enumerate(site_coords)
        )
        chord, site_id = min(chords)
        if (metres := 2 * EARTH_RADIUS_METRES * math.asin(chord / 2)) <= 1000:
            expected[position] = (site_id, pytest.approx(metres))
    schema = "longitude double, latitude double"
    sites_df = make_materialized_df(
        spark,
        [(*coords, n) for n, coords in enumerate(site_coords)],
        f"{schema}, site int",
    )
    matches = find_nearest_site(
        make_materialized_df(spark, positions, schema), sites_df, 1000, 54
    ).collect()
    assert len(matches) < 400 and {row[:2]: row[2:] for row in matches} == expected
