"""Scalar expression builders.

Unless noted otherwise, these functions take and return Spark SQL expression strings, so their
results can be used in ``selectExpr``, ``where``, ``spark.sql`` and the body of a SQL lambda.
"""
