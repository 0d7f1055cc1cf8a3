"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings (usually column names) and returns an expression string
for ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. All expressions run in the JVM,
and each is sent there in a single call regardless of nesting depth.
"""
