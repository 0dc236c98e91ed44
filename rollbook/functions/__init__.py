"""Scalar and aggregate expressions that use only Spark's built-in functions.

They take and return Spark SQL strings, so they work with ``selectExpr``, ``where``, ``F.expr`` and
``spark.sql``. A snapshot has well over a hundred expressions, and a SQL string needs only one JVM
call, whereas a ``Column`` tree needs a dozen calls per node.
"""
