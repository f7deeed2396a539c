"""Embed model parameters as literals in a query plan.

Lists and maps are serialised to a single JSON string that the optimiser constant-folds, so the
plan is as small for a model with thousands of categorical levels as for one with two.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at

from tallyfit.functions.names import named

_ENTRIES_PER_MAP = 4


def sql_double(value: float | None) -> str:
    """Return a SQL expression for a double, without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def sql_text(value: str) -> str:
    """Return a SQL expression for a string, hex-encoding it unless it is alphanumeric."""
    return f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant array column from the given strings."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def lookup_number(mapping: Mapping[str, float], key_col: str) -> Column:
    """Look up each value of ``key_col`` in ``mapping``, returning null for unknown keys.

    Spark map lookups are linear scans, so the keys are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(mapping) // _ENTRIES_PER_MAP + 1)]
    for key, number in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = number
    lookup_table = from_json(lit(json.dumps(buckets)), "array<map<string, double>>")
    bucket_index = (crc32(named(key_col).cast("binary")) % len(buckets)).cast("int")
    return try_element_at(get(lookup_table, bucket_index), named(key_col))
