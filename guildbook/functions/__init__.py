"""Spark SQL expression builders. All generated expressions run inside the JVM.

Expressions are strings rather than Column objects, so the same rule works in both DataFrames and
SQL functions, and a long expression costs one JVM call instead of hundreds.
"""
