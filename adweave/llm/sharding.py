"""Hilbert-curve sharding for data skipping on metadata columns. Uses only built-in Spark functions.

Each dimension is split into quantile buckets, and a row's buckets determine its Hilbert index. Rows
are sorted by that index and split into contiguous ranges: first shards, then files. A range of the
curve is compact in every dimension, so a manifest of per-file min/max statistics lets readers skip
most files when filtering on any dimension.

Ties on the index are broken by ``doc_id``, so even a skewed value shared by a third of the rows is
split across shards and tasks. Boundaries are computed from metadata alone; texts are shuffled once.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adweave.operators.joins import lookup_join
from adweave.operators.ordering import with_running_total
from adweave.storage.scratch import materialize

MAX_DIMENSIONS = 5


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates have ``bits`` bits each."""
    n_dims = len(coordinates)
    if not 1 <= n_dims <= MAX_DIMENSIONS or not 1 <= n_dims * bits <= 63:
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions and at most 63 bits in all"
        )
    transitions = F.expr(
        f"array({', '.join(map(str, _build_transition_table(n_dims)))})"
    )

    def apply_transition(state: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(state["cells"][axis], level) * (1 << axis)
            for axis in range(n_dims)
        )
        transition = transitions[F.shiftleft(state["frame"], n_dims) + corner]
        index = F.shiftleft(state["index"], n_dims) + transition % (1 << n_dims)
        return state.withField("index", index).withField(
            "frame", F.shiftright(transition, n_dims)
        )

    initial_state = F.struct(
        F.array(*coordinates).alias("cells"),
        F.lit(0).alias("frame"),
        F.expr("0L").alias("index"),
    )
    return F.aggregate(
        F.lit(list(reversed(range(bits)))), initial_state, apply_transition
    )["index"]


def _build_transition_table(n_dims: int) -> list[int]:
    """Map each (frame, corner) pair to the next frame and the corner's rank, packed into one int.

    A frame is the curve's orientation in a hypercube: its traversal axis and entry corner. Relative
    to its frame, the curve visits the corners in Gray-code order (Hamilton, 2006).
    """
    n_corners = 1 << n_dims

    def gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> n_dims - shift) % n_corners

    table = [0] * (n_dims * n_corners * n_corners)
    for frame in range(n_dims * n_corners):
        axis, entry = divmod(frame, n_corners)
        for rank in range(n_corners):
            corner = entry ^ rotate_left(gray_code(rank), axis + 1)
            next_entry = entry ^ rotate_left(gray_code(max(rank - 1, 0) & ~1), axis + 1)
            even_rank = rank + rank % 2
            next_axis = (axis + max((even_rank & -even_rank).bit_length(), 1)) % n_dims
            table[frame << n_dims | corner] = (
                next_axis << n_dims | next_entry
            ) << n_dims | rank
    return table


def quantile_bucket(
    df: DataFrame, value: Column, n_buckets: int, weight: Column
) -> Column:
    """Return an expression for the zero-based quantile bucket of each row's ``value``.

    Buckets are ascending value ranges, balanced by ``weight`` as evenly as possible without
    splitting equal values. Nulls sort first, and weights must be positive. This eagerly aggregates
    all rows and embeds each bucket's lower bound in the expression.
    """
    weights = df.groupBy(value.alias("value")).agg(F.sum(weight).alias("weight"))
    cumulative_weights, total_weight = with_running_total(
        materialize(weights), ["value"], "weight"
    )
    bucket_sql = f"CAST(2 * start + weight AS decimal(20)) * {n_buckets} DIV {2 * max(total_weight, 1)}"
    lower_bounds = cumulative_weights.groupBy(
        F.expr(bucket_sql).cast("int").alias("part")
    ).agg(F.min("value").alias("first"))
    sorted_bounds = lower_bounds.agg(
        F.sort_array(F.collect_list(F.struct("part", "first"))).alias("cuts")
    )
    # Round-trip through JSON to embed boundaries of any type as a literal.
    (boundaries_json,) = sorted_bounds.select(F.to_json("cuts")).first()
    boundaries = F.from_json(
        F.lit(boundaries_json), sorted_bounds.schema["cuts"].dataType
    )

    # Binary search. Keep the value in the accumulator so it is evaluated only once.
    def search_step(state: Column, step: Column) -> Column:
        next_index = state["at"] + step
        should_advance = F.get(boundaries, next_index)["first"] <= state["value"]
        return state.withField(
            "at", F.when(should_advance, next_index).otherwise(state["at"])
        )

    steps = [1 << power for power in reversed(range(n_buckets.bit_length()))]
    final_state = F.aggregate(
        F.lit(steps), F.struct(F.lit(0).alias("at"), value.alias("value")), search_step
    )
    return F.get(boundaries, final_state["at"])["part"]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[str],
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index`` and ``shard`` columns, overwriting any existing columns of those names.

    Shard row counts differ by at most one. Given a positive ``weight``, such as a size, each shard
    is instead within one row's weight of an equal share. Dimensions may have any sortable type.
    Nulls sort first, including in ``doc_id``. Rows with the same ID and curve index go to the same
    shard, which can unbalance the shards by that amount. Empty input gives an empty result.
    """
    unit_weight = F.lit(1)
    coordinates = [
        quantile_bucket(docs, F.col(name), 1 << bits, unit_weight)
        for name in dimensions
    ]
    index = hilbert_index(coordinates, bits)
    sort_key = F.struct(index.alias("curve_index"), "doc_id")
    shard = quantile_bucket(
        docs, sort_key, n_shards, unit_weight if weight is None else weight
    )
    return docs.withColumns({"curve_index": index, "shard": shard})


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    dimensions: Sequence[str],
    weight: Column | None = None,
) -> None:
    """Write the output of :func:`assign_shards` in curve order to a new directory, with a manifest.

    All columns are stored unchanged, including null and very long texts. The manifest is written
    last, so its presence marks the output as complete.
    """
    spark = docs.sparkSession
    sort_cols = ["shard", "curve_index", "doc_id"]
    sharded_docs = assign_shards(docs, n_shards, dimensions, weight)
    sharded_docs.limit(0).write.parquet(f"{path}/schema")
    sorted_docs = sharded_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_docs.write.partitionBy("shard").parquet(f"{path}/rows", compression="zstd")

    rows = _read_shard_files(spark, path, [f"{path}/rows"])
    file_stats = rows.groupBy(
        "shard", rows.metadataColumn("_metadata")["file_name"].alias("file")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min(F.struct("curve_index", "doc_id")).alias("first"),
        F.struct(*(F.min(name).alias(name) for name in dimensions)).alias("low"),
        F.struct(*(F.max(name).alias(name) for name in dimensions)).alias("high"),
    )
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("first", "file")
    )
    manifest = file_stats.withColumn(
        "first_slot", cumulative_rows - F.col("n_rows")
    ).drop("first")
    manifest.write.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, range_filters: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Read the stored rows and add ``slot``, each row's zero-based position in its shard.

    ``range_filters`` maps dimensions to inclusive bounds. Only matching rows are returned, and
    files are pruned using the manifest's min/max statistics.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    input_paths = [f"{path}/rows"]
    predicate = F.lit(True)
    if range_filters:
        for name, (low, high) in range_filters.items():
            manifest = manifest.filter(
                (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
            )
        files = manifest.select("shard", "file").collect()
        input_paths = [f"{path}/rows/shard={shard}/{file}" for shard, file in files]
        predicate = reduce(
            and_,
            (F.col(name).between(*bounds) for name, bounds in range_filters.items()),
        )

    rows = _read_shard_files(spark, path, input_paths)
    file_metadata = rows.metadataColumn("_metadata")
    filtered_rows = rows.filter(predicate).select(
        F.struct("*").alias("row"),
        "shard",
        file_metadata["file_name"].alias("file"),
        file_metadata["row_index"].alias("row_index"),
    )
    file_offsets = manifest.select("shard", "file", "first_slot")
    joined = lookup_join(
        filtered_rows, file_offsets, ["shard", "file"], "inner", stored=True
    )
    slot = F.col("first_slot") + F.col("row_index")
    return joined.select(F.col("row").withField("slot", slot).alias("row")).select(
        "row.*"
    )


def _read_shard_files(
    spark: SparkSession, path: str, input_paths: Sequence[str]
) -> DataFrame:
    empty_df = spark.read.parquet(f"{path}/schema")
    reader = spark.read.schema(empty_df.schema).option("basePath", f"{path}/rows")
    return reader.parquet(*input_paths) if input_paths else empty_df
