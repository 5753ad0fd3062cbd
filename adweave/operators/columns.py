"""Helpers for evaluating expensive derived columns only once per row."""

from pyspark.sql import DataFrame


def with_computed_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from SQL expressions, each evaluated once regardless of downstream use.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would re-parse a line or JSON body for every predicate. It cannot push through a generator,
    so a single-row generator serves as a pushdown barrier. Filters on the other columns are
    still pushed down to the scan.
    """
    temp_exprs = [f"{expr} AS _{name}" for name, expr in expressions.items()]
    struct_fields = ", ".join(f"_{name} AS {name}" for name in expressions)
    return (
        df.selectExpr("*", *temp_exprs)
        .selectExpr("*", f"inline(array(struct({struct_fields})))")
        .drop(*(f"_{name}" for name in expressions))
    )


def with_required_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Apply :func:`with_computed_columns` and drop rows where any of the new columns is null."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in expressions)
    return with_computed_columns(df, **expressions).filter(all_not_null)
