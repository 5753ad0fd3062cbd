"""Global ordering operators that avoid shuffling all rows into a single partition."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.storage.scratch import materialize


def with_ordered_id(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Materialize ``df`` with a non-consecutive ID ``id_col`` that increases with ``key``.

    ``key`` must be unique. The ID preserves its sort order, so it can replace a wide key in
    downstream shuffles.
    """
    return materialize(
        df.orderBy(key).withColumn(id_col, F.monotonically_increasing_id())
    )


def with_running_total(
    df: DataFrame, order_cols: Sequence[str], weight: str = "1"
) -> tuple[DataFrame, int]:
    """Return ``df`` with the exclusive prefix sum of ``weight`` as ``start``, and the grand total.

    ``order_cols`` must order the rows without ties. Each range partition is summed in its own task,
    and only one subtotal per partition is collected to the driver.
    """
    row_weight = F.expr(weight)
    partitioned_df = df.repartitionByRange(*order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df)
    partition_sums = dict(
        materialized_df.groupBy("range").agg(F.sum(row_weight)).collect()
    )
    ordered_sums = (
        partition_sums.get(i, 0) for i in range(max(partition_sums, default=0) + 1)
    )
    *offsets, total = accumulate(ordered_sums, initial=0)
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[F.col("range")]
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = partition_offset + F.sum(row_weight).over(running_window) - row_weight
    return materialized_df.withColumn("start", prefix_sum).drop("range"), total


def pair_sorted_neighbours(
    df: DataFrame, order_cols: Sequence[str], reach: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Pair each ``member`` with the next ``reach`` members of its ``block``, as ``a < b``.

    Implements the sorted-neighbourhood method: a small block yields all its pairs, while a large
    block is split across tasks and yields ``reach`` pairs per member. ``order_cols`` should sort
    similar members together. ``carry`` lists block-level columns to pass through to the output.

    The input is shuffled once into sorted range partitions. Only boundary rows are shuffled again.
    """
    sort_keys = ["block", *order_cols, "member"]
    block_cols = ["block", *carry]
    sorted_df = (
        df.filter("block IS NOT NULL")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*block_cols, "member")
        .withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partial_df = materialize(_get_pairs_and_boundary_rows(sorted_df, reach))
    lookahead_window = (
        Window.partitionBy("block").orderBy("place").rowsBetween(1, reach)
    )
    cross_partition_df = (
        partial_df.filter("place IS NOT NULL")
        .withColumn(
            "ahead", F.collect_list(F.struct("range", "member")).over(lookahead_window)
        )
        .selectExpr(
            *block_cols, "member", "range", "inline(ahead) AS (other_range, other)"
        )
        .filter("range != other_range")
    )
    pair_exprs = [
        *block_cols,
        "least(member, other) AS a",
        "greatest(member, other) AS b",
    ]
    return (
        partial_df.filter("place IS NULL")
        .selectExpr(*pair_exprs)
        .union(cross_partition_df.selectExpr(*pair_exprs))
    )


def _get_pairs_and_boundary_rows(sorted_df: DataFrame, reach: int) -> DataFrame:
    """Return the (``member``, ``other``) pairs within each sorted partition, plus its first and
    last ``reach`` rows. Only these boundary rows have a non-null ``range`` and ``place``.

    The executor-side functions are nested so that executors do not need this package installed.
    """

    def build_pair_batches(left: pa.Table, right: pa.Table) -> list[pa.RecordBatch]:
        null_columns = {
            name: pa.nulls(len(right), right[name].type) for name in ("range", "place")
        }
        columns = {
            name: null_columns.get(name, left[name]) for name in left.column_names
        }
        pairs = pa.table(columns | {"other": right["member"]})
        return pairs.filter(pc.equal(left["block"], right["block"])).to_batches()

    def build_boundary_batches(table: pa.Table) -> list[pa.RecordBatch]:
        return table.append_column(
            "other", pa.nulls(len(table), table["member"].type)
        ).to_batches()

    def tail(table: pa.Table, n: int) -> pa.Table:
        return table.slice(max(len(table) - n, 0))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_seen = None, 0
        for batch in batches:
            batch_table = pa.table(batch.columns, names=batch.schema.names)
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([tail(buffer, reach), batch_table])
            )
            if n_seen < reach:
                yield from build_boundary_batches(batch_table.slice(0, reach - n_seen))
            n_seen += len(batch_table)
            for offset in range(1, min(reach + 1, len(buffer))):
                n = min(len(batch_table), len(buffer) - offset)
                yield from build_pair_batches(
                    tail(buffer, n + offset).slice(0, n), tail(buffer, n)
                )
        if n_seen > reach:
            yield from build_boundary_batches(tail(buffer, min(reach, n_seen - reach)))

    fields = [*sorted_df.dtypes, ("other", dict(sorted_df.dtypes)["member"])]
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"`{name}` {dtype}" for name, dtype in fields)
    )
