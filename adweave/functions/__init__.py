"""Spark SQL expression builders for row-level logic.

Each builder takes a SQL string (usually a column name) and returns a SQL string for use in
``selectExpr``, ``where``, ``F.expr`` or ``spark.sql``. Wide projections built this way need a
single JVM call instead of one per operator.
"""
