"""Scalar SQL expression builders.

Each takes Spark SQL expression strings (usually column names) and returns an expression string for
``selectExpr``, ``where`` or ``F.expr``. The expressions use only built-in functions and run in the JVM.
"""
