"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings, usually column names, and returns another. Use the
result in ``selectExpr``, ``F.expr`` or ``spark.sql``. Feature tables have around a hundred derived
columns, and a SQL string costs one JVM call per column, whereas ``Column`` objects cost several
per operator.
"""
