"""Numeric encoding of categorical strings. Levels are sorted in byte order, never by frequency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyfit.functions.literals import lookup_number
from tallyfit.functions.names import named
from tallyfit.operators.joins import lookup
from tallyfit.operators.ordering import with_rank
from tallyfit.runtime import materialise


def collect_levels(df: DataFrame, column: str) -> list[str]:
    """Collect a column's sorted non-null levels, for models that hold one parameter per level."""
    levels_df = df.select(named(column).alias("level")).dropna().distinct()
    return sorted(level for (level,) in levels_df.collect())


def ordinal_code(column: str, levels: Sequence[str]) -> Column:
    """Encode each value as its 1-based index in ``levels``, or null if it is not listed."""
    return lookup_number(
        {level: code for code, level in enumerate(levels, 1)}, column
    ).cast("long")


def indicator_slots(df: DataFrame, key: str, variables: Sequence[str]) -> DataFrame:
    """Dummy-encode variables in sparse format, with one row per input row and variable.

    A variable's first level is its baseline, and the other ``width`` levels get indicators
    numbered from 1. ``slot`` and ``term`` give the index and name of the active indicator;
    both are null for the baseline.
    """
    unpivoted_df = df.unpivot(key, list(variables), "variable", "level")
    levels = materialise(unpivoted_df.select("variable", "level").dropna().distinct())
    encoding_df = with_rank(levels, ["level"], ["variable"]).selectExpr(
        "variable",
        "level",
        "int(places - 1) AS width",
        "int(nullif(place - 1, 0)) AS slot",
    )
    terms_df = encoding_df.withColumn(
        "term", expr("if(slot IS NULL, NULL, concat(variable, level))")
    )
    return lookup(unpivoted_df, materialise(terms_df), ["variable", "level"])
