"""Native Spark SQL column expressions, independent of the session time zone and ANSI mode.

Arguments annotated as ``str`` are column names or SQL expressions.
"""
