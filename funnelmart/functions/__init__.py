"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so it can be used in ``selectExpr``, ``filter``,
``functions.expr`` and ``spark.sql``. All generated expressions are evaluated in the JVM.
"""
