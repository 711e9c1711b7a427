"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings, so expressions can be nested and used in
``selectExpr``, ``where`` or a caller's own statements, and a projection over dozens of columns
is sent to the JVM in a single call. Only built-in functions are used.
"""
