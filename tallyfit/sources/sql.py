"""DuckDB SQL expressions for parsing numeric fields in the tests' reference queries."""

from __future__ import annotations

DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if not in decimal notation."""
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{DECIMAL_PATTERN}') AND isfinite({value}), {value}, NULL)"


def parse_integer_sql(expr: str, integer_type: str) -> str:
    """Return SQL that parses a string as an integer, truncating any fraction; null on overflow."""
    digits = rf"regexp_extract({expr}, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1)"
    return f"""if({digits} != '', TRY_CAST({digits} AS {integer_type}),
        TRY_CAST(trunc({parse_double_sql(expr)}) AS {integer_type}))"""
