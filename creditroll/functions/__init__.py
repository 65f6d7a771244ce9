"""Row-level transformations, written as Spark SQL expressions.

Every function takes SQL expression strings (usually just column names) and returns one for use in
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. Strings are used instead of ``Column``
objects because the markup rules nest hundreds of calls, and Spark parses one string far faster than
it builds the same expression tree call by call. User input is never interpolated into these strings:
it stays in table columns or is passed through ``lit``.
"""
