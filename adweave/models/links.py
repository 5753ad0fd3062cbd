"""Probabilistic record linkage between separately resolved persons.

Exchanges send identifiers in different formats, so one device often resolves to several persons.
Pairs where one person has a raw identifier and the other has its digest provide ground truth. A
classifier is trained on these pairs using IP address, location, device model, app and hour
features, then scores the pairs whose identifiers cannot be compared.

A person's values for each attribute are stored as a bottom-k sketch (the smallest hashes). It is
exact for almost everyone, and an unbiased sample that never saturates for the most active persons,
so comparing two persons needs no join of their rows. Pairs far outnumber persons, so until the
pairs are saved, persons use a numeric surrogate key that preserves the sort order of their names.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.geohash import encode_cell_id, cell_x, cell_y
from adweave.functions.identifiers import (
    ALL_IDENTIFIERS,
    ID_TYPES,
    RAW_ID_TYPES,
    extract_id_type,
)
from adweave.functions.text import has_text
from adweave.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    parse_epoch_seconds,
)
from adweave.models import learning
from adweave.operators.columns import with_computed_columns
from adweave.operators.components import connected_components
from adweave.operators.grouping import top_per_group
from adweave.operators.joins import lookup_join
from adweave.operators.ordering import pair_sorted_neighbours, with_ordered_id
from adweave.plans import identity
from adweave.storage.scratch import materialize

# Nullable numeric encoding of each log attribute. A 4 x 8 cell area is about 130 x 150 metres.
MATCH_ATTRIBUTES = {
    "address": f"IF({has_text('ip')}, xxhash64(ip), NULL)",
    "place": encode_cell_id(f"({cell_x('`long`')} DIV 4)", f"({cell_y('lat')} DIV 8)"),
    "model": f"IF({has_text('device')}, xxhash64(device), NULL)",
    "app": f"IF({has_text('appid')}, xxhash64(appid), NULL)",
    "hour": f"pmod({parse_epoch_seconds('requestdate')}, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR}",
}
# Two persons share a block if any of their log rows match on all attributes of one of these keys.
BLOCKING_KEYS = (
    ("address",),
    ("place",),
    ("address", "model"),
    ("place", "model"),
    ("address", "place", "model"),
)

NEIGHBOUR_WINDOW_SIZE = 8
SKETCH_SIZE = 64
HOLDOUT_MODULUS = 5
PRIOR_STRENGTH = 0.1


def predict_links(
    log_df: DataFrame, model_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Return pairs ``person_a < person_b`` with the ``probability`` that they are the same person.

    Persons are resolved without hubs, since a cluster of unrelated users overlaps with everyone.
    ``digest_match`` is true if the identifiers confirm the link, false if they rule it out, and
    null if they are not comparable. The candidate ``pairs``, the holdout metrics and the recall
    over all digest-confirmed pairs (including those missed by blocking) are saved with the model.
    """
    resolved_df = identity.resolve_persons_excluding_hubs(log_df)
    persons_df, id_map_df = _assign_person_ids(resolved_df.filter("NOT is_hub"))
    observations_df = _extract_observations(
        log_df, id_map_df, resolved_df.filter("is_hub").drop("person_id")
    )
    profiles_df = _build_person_features(persons_df, id_map_df, observations_df)
    _build_pair_features(
        _generate_candidate_pairs(observations_df, profiles_df), profiles_df
    ).write.parquet(f"{model_dir}/pairs")
    pairs_df = log_df.sparkSession.read.parquet(f"{model_dir}/pairs")
    examples_df = pairs_df.withColumn("features", array_to_vector("features"))

    train_df = examples_df.filter("digest_match IS NOT NULL AND NOT held_out")
    model = learning.fit_classifier(train_df, "digest_match", model_dir, PRIOR_STRENGTH)
    scored_df = learning.with_probability(model, examples_df, "same")
    links_df = scored_df.filter(F.col("same") > min_probability)

    holdout_df = scored_df.filter("digest_match IS NOT NULL AND held_out")
    metrics_df = learning.evaluate_classifier(
        holdout_df, F.col("digest_match"), F.col("same")
    )
    true_pair_count_df = (
        profiles_df.groupBy("truth")
        .count()
        .selectExpr("sum(count * (count - 1) DIV 2)")
    )
    recall_cols = {
        name: F.try_divide(
            retrieved_df.selectExpr("count_if(digest_match)").scalar(), "n_proven_pairs"
        )
        for name, retrieved_df in (("candidate_recall", pairs_df), ("recall", links_df))
    }
    learning.save_evaluation_metrics(
        metrics_df.withColumn(
            "n_proven_pairs", true_pair_count_df.scalar()
        ).withColumns(recall_cols),
        model_dir,
    )
    return links_df.selectExpr(
        "person_a", "person_b", "same AS probability", "digest_match", "held_out"
    )


def _assign_person_ids(resolved_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the persons (``name``, identifier type bitmask ``kinds``, surrogate key ``person_id``)
    and a mapping from ``identifier`` to ``person_id``."""
    identifiers_df = resolved_df.selectExpr("identifier", "person_id AS name")
    id_type_literals = ", ".join(map(repr, ID_TYPES.values()))
    bit_expr = f"shiftleft(1, int(array_position(array({id_type_literals}), {extract_id_type('identifier')})) - 1)"
    masks_df = identifiers_df.groupBy("name").agg(
        F.expr(f"bit_or({bit_expr}) AS kinds")
    )
    persons_df = with_ordered_id(masks_df, "name", "person_id")
    id_map_df = lookup_join(
        identifiers_df, persons_df.drop("kinds"), ["name"], "inner", stored=True
    )
    return persons_df, materialize(id_map_df.drop("name"))


def _extract_observations(
    log_df: DataFrame, id_map_df: DataFrame, hubs_df: DataFrame
) -> DataFrame:
    """Return the distinct attribute combinations in each person's log rows.

    A row's non-hub identifiers all map to one person, so the first is enough unless it is a hub.
    """
    events_df = with_computed_columns(
        log_df, identifiers=ALL_IDENTIFIERS, **MATCH_ATTRIBUTES
    ).selectExpr("get(identifiers, 0) AS identifier", "identifiers", *MATCH_ATTRIBUTES)
    by_identifier_df = (
        lookup_join(events_df.filter("identifier IS NOT NULL"), hubs_df, ["identifier"])
        .selectExpr(
            "explode(IF(is_hub, identifiers, array(identifier))) AS identifier",
            *MATCH_ATTRIBUTES,
        )
        .distinct()
    )
    by_person_df = lookup_join(
        by_identifier_df, id_map_df, ["identifier"], "inner"
    ).drop("identifier")
    return materialize(by_person_df.distinct())


def _build_person_features(
    persons_df: DataFrame, id_map_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Build person profiles with a sketch per attribute, the ground-truth cluster from digest
    matching (``truth``), and that cluster's ``held_out`` flag."""
    hash_exprs = ", ".join(
        f"IF({attr} IS NULL, NULL, xxhash64({attr}))" for attr in MATCH_ATTRIBUTES
    )
    hashes_df = observations_df.selectExpr(
        "person_id", f"posexplode(array({hash_exprs})) AS (trait, value)"
    )
    bottom_k_df = top_per_group(
        hashes_df.distinct(),
        ["person_id", "trait"],
        [F.asc_nulls_last("value")],
        SKETCH_SIZE,
        "rank",
    )
    sketches_df = bottom_k_df.groupBy("person_id").agg(
        *(
            F.expr(
                f"sort_array(collect_list(IF(trait = {index}, value, NULL))) AS {attr}"
            )
            for index, attr in enumerate(MATCH_ATTRIBUTES)
        )
    )
    components_df = connected_components(
        identity.build_digest_links(id_map_df, "person_id")
    )
    names_df = persons_df.selectExpr("person_id AS truth", "name AS true_name")
    ground_truth_df = lookup_join(
        components_df.toDF("person_id", "truth"),
        names_df,
        ["truth"],
        "inner",
        stored=True,
    )
    holdout_expr = f"pmod(xxhash64(coalesce(true_name, name)), {HOLDOUT_MODULUS}) = 0"
    return materialize(
        sketches_df.join(persons_df, "person_id")
        .join(ground_truth_df, "person_id", "left")
        .withColumns(
            {
                "truth": F.coalesce("truth", "person_id"),
                "held_out": F.expr(holdout_expr),
            }
        )
        .drop("true_name")
    )


def _generate_candidate_pairs(
    observations_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Generate candidate pairs within each block using the sorted neighbourhood method.

    Small blocks yield all their pairs, and large ones (e.g. a carrier gateway) a fixed number per
    person. ``privacy`` has a weight per blocking key: near 1 for a small shared block, 0 for none.
    """
    block_exprs = ", ".join(
        f"IF({' IS NULL OR '.join(attrs)} IS NULL, NULL, xxhash64({key_index}, {', '.join(attrs)}))"
        for key_index, attrs in enumerate(BLOCKING_KEYS)
    )
    memberships_df = materialize(
        observations_df.selectExpr(
            "person_id AS member", f"posexplode(array({block_exprs})) AS (kind, block)"
        )
        .filter("block IS NOT NULL")
        .distinct()
    )
    block_sizes_df = materialize(
        memberships_df.groupBy("kind", "block").count().filter("count > 1")
    )
    shared_blocks_df = lookup_join(
        memberships_df.drop("kind"), block_sizes_df, ["block"], "inner", stored=True
    )
    # The first value of a sketch is a MinHash, so similar persons sort next to each other.
    sort_cols = ["model", "place", "address", "app"]
    minhashes_df = profiles_df.selectExpr(
        "person_id AS member", *(f"get({attr}, 0) AS {attr}" for attr in sort_cols)
    )
    members_df = lookup_join(shared_blocks_df, minhashes_df, ["member"], "inner")
    pairs_df = pair_sorted_neighbours(
        members_df, sort_cols, NEIGHBOUR_WINDOW_SIZE, carry=["kind", "count"]
    )
    weight_exprs = [
        f"max(IF(kind = {key_index}, 1 / log2(count), 0))"
        for key_index in range(len(BLOCKING_KEYS))
    ]
    by_pair = pairs_df.groupBy(
        F.col("a").alias("person_a"), F.col("b").alias("person_b")
    )
    return materialize(
        by_pair.agg(F.expr(f"array({', '.join(weight_exprs)}) AS privacy"))
    )


def _build_pair_features(pairs_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return the names, ``features`` and digest-based label (if any) of each materialized pair."""
    joined_df = pairs_df
    for side in "ab":
        join_key = f"person_{side}"
        side_df = profiles_df.selectExpr(
            f"person_id AS {join_key}", f"struct(*) AS {side}"
        )
        joined_df = lookup_join(
            joined_df,
            side_df,
            [join_key],
            "inner",
            key_counts=pairs_df.selectExpr(join_key, "1 AS n_rows"),
        )
    overlap_exprs = ", ".join(
        _overlap_coefficient(f"a.{attr}", f"b.{attr}") for attr in MATCH_ATTRIBUTES
    )
    return joined_df.selectExpr(
        "a.name AS person_a",
        "b.name AS person_b",
        f"IF({_have_comparable_ids('a.kinds', 'b.kinds')}, a.truth = b.truth, NULL) AS digest_match",
        "IF(a.truth <= b.truth, a.held_out, b.held_out) AS held_out",
        f"concat(array({overlap_exprs}), privacy) AS features",
    )


def _overlap_coefficient(sketch_a: str, sketch_b: str) -> str:
    """Build SQL for the overlap coefficient of two sketches over the hash range both cover."""
    last_index = SKETCH_SIZE - 1
    exceeds_cutoff = (
        f"value > least(get({sketch_a}, {last_index}), get({sketch_b}, {last_index}))"
    )
    size_exprs = ", ".join(
        f"size(filter({sketch}, value -> ({exceeds_cutoff}) IS NOT TRUE))"
        for sketch in (sketch_a, sketch_b)
    )
    return f"size(array_intersect({sketch_a}, {sketch_b})) / greatest(least({size_exprs}), 1)"


def _have_comparable_ids(mask_a: str, mask_b: str) -> str:
    """Build SQL testing whether two bitmasks share an ID type. A raw ID implies both its digests."""
    n_raw_types = len(RAW_ID_TYPES)

    def add_digest_bits(mask: str) -> str:
        raw_bits = f"({mask} & {(1 << n_raw_types) - 1})"
        return f"({mask} | shiftleft({raw_bits}, {n_raw_types}) | shiftleft({raw_bits}, {2 * n_raw_types}))"

    return f"({add_digest_bits(mask_a)} & {add_digest_bits(mask_b)}) != 0"
