"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adweave.queries.plain_sql import load_sql
from adweave.sources.ad_log import LOG_TYPES
from adweave.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_MISSING_VALUES = {"string": "", "int": 0, "double": 0.0}

WON = {"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 7}
SHOW = {"requestmode": 2, "iseffective": 1}
CLICK = {"requestmode": 3, "iseffective": 1}


def make_log_row(**values) -> dict:
    """Build a log row, filling unspecified columns with their missing-value defaults."""
    return {name: _MISSING_VALUES[dtype] for name, dtype in LOG_TYPES.items()} | values


def make_log_line(**values) -> str:
    return ",".join(str(value) for value in make_log_row(**values).values())


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_table(name: str, rows: Iterable[Mapping | tuple], path: Path) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)
    return str(path)


def write_dataset(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every dataset table to ``folder`` as Parquet, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_table(name, tables.get(name, ()), folder / f"{name}.parquet")
    return str(folder)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text(folder: Path) -> list[str]:
    """Return the sorted lines of all part files in an output directory."""
    texts = (part.read_text(encoding="utf-8") for part in folder.glob("part-*"))
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def make_log_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("ad_log", [make_log_row(**row) for row in rows])
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        repr(non_float_key),
        [round(value, 6) for value in row if isinstance(value, float)],
    ]


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_results_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    table = actual.toArrow()
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = collect_sorted_rows(table)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        set(actual_rows) - set(expected_rows),
        set(expected_rows) - set(actual_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_matches_sql(actual: DataFrame, folder: str | Path, query_name: str) -> None:
    assert_results_equal(actual, run_sql(folder, load_sql(query_name)))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
