"""Regularised group effects, fitted sequentially by factor.

A level's effect is the sum of its residuals, after subtracting the global mean and the effects of
earlier factors, divided by its row count plus a shrinkage term. Each factor needs one aggregation
with a map-side combine, and its table is joined back by :func:`lookup`, so the rows of a level
are never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallyfit.functions.literals import sql_double
from tallyfit.functions.names import named, quoted
from tallyfit.operators.joins import repartition_with_salt, lookup, reusable_lookup
from tallyfit.operators.reshape import union_by_name
from tallyfit.runtime import (
    SizedFrame,
    create_local_frame,
    materialise,
    size_aggregates,
)

MEAN_KIND = "mean"
# Non-key columns of an effects table; factor keys must not collide with these.
_RESERVED_COLUMNS = ("kind", "n", "effect")


@dataclass(frozen=True)
class Factor:
    """A categorical column with one effect per level, optionally treating null as a level."""

    name: str
    key: str
    null_is_level: bool = False

    def __post_init__(self) -> None:
        if self.key.lower() in _RESERVED_COLUMNS:
            raise ValueError(
                f"rename the column {self.key}: a table of effects has its own"
            )

    def effect(self, variant: int = 0) -> str:
        """Return the name of this factor's effect column for the ``variant``-th shrinkage."""
        return f"b_{self.name}_{variant}" if variant else f"b_{self.name}"


@dataclass(frozen=True)
class Effects:
    """The global mean of ``n`` labels and a table of levels, counts and effects per factor."""

    n: int
    mean: float | None
    tables: Mapping[Factor, SizedFrame]
    n_variants: int = 1

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join each factor's effects onto ``rows``. Levels unseen in training get null."""
        joined_df = rows
        for factor, table in self.tables.items():
            columns = [factor.key, *map(factor.effect, range(self.n_variants))]
            effects = table.select(*map(named, columns))
            joined_df = lookup(
                joined_df,
                effects,
                factor.key,
                match_nulls=factor.null_is_level,
                keys_as_in=rows,
            )
        return joined_df

    def prediction(
        self, factors: Sequence[Factor] | None = None, variant: int = 0
    ) -> Column:
        """Return the mean plus the joined effects of ``factors`` (default: all factors)."""
        selected_factors = self.tables if factors is None else factors
        effect_cols = [quoted(factor.effect(variant)) for factor in selected_factors]
        return expr(" + ".join([sql_double(self.mean), *effect_cols]))

    def by_level(
        self, level_type: str, factors: Sequence[Factor] | None = None
    ) -> DataFrame:
        """Return the effects in long format: ``kind``, ``level``, ``n`` and ``effect``."""
        return union_by_name(
            self._listed(factor, named(factor.key).cast(level_type).alias("level"))
            for factor in factors or self.tables
        )

    def overall(self) -> DataFrame:
        """Return the global mean as a single row to accompany :meth:`by_level`."""
        spark = next(iter(self.tables.values())).frame.sparkSession
        row = (MEAN_KIND, self.n, self.mean)
        return create_local_frame(spark, [row], "kind string, n bigint, effect double")

    def to_frame(self) -> DataFrame:
        """Serialise the mean and all effects to one DataFrame, with one column per factor key."""
        factor_dfs = [self._listed(factor, named(factor.key)) for factor in self.tables]
        return union_by_name([*factor_dfs, self.overall()])

    @staticmethod
    def from_frame(df: DataFrame, factors: Sequence[Factor]) -> Effects:
        """Load effects from :meth:`to_frame` output, recomputing each factor table's size."""
        stats_df = df.groupBy("kind").agg(
            F.max("n").alias("n"),
            F.max("effect").alias("effect"),
            *size_aggregates(df.drop("kind")),
        )
        stats_by_kind = {row.kind: row for row in stats_df.collect()}
        tables = {}
        for factor in factors:
            levels_df = df.where(col("kind") == factor.name).select(
                named(factor.key), "n", col("effect").alias(factor.effect())
            )
            size = stats_by_kind.get(factor.name, Row(rows=0, text_bytes=0))
            tables[factor] = SizedFrame(levels_df, size.rows, size.text_bytes)
        return Effects(
            stats_by_kind[MEAN_KIND].n, stats_by_kind[MEAN_KIND].effect, tables
        )

    def _listed(self, factor: Factor, level: Column) -> DataFrame:
        kind = lit(factor.name).alias("kind")
        effect = named(factor.effect()).alias("effect")
        return self.tables[factor].frame.select(kind, level, "n", effect)


def fit_effects(
    rows: DataFrame,
    label: str,
    factors: Sequence[Factor],
    shrinkage: float | Sequence[float],
    attributes: Mapping[Factor, DataFrame] | None = None,
    *,
    keep: Sequence[str] = (),
    reuse_rows: bool = False,
) -> tuple[Effects, DataFrame]:
    """Fit the effects of each factor in order.

    Returns the fitted effects and the input rows with their label, keys, effects and any ``keep``
    columns. Set ``reuse_rows`` if the returned rows will be read, to avoid repeating shuffle joins.

    Multiple shrinkage values are fitted in the same passes, as variants 0, 1, 2 and so on. Every
    variant of the first factor can be derived from a level's count and sum, so only those two
    columns are shuffled with the rows, instead of one column per variant.

    ``attributes`` maps a factor to a dimension table with one row per level, whose columns later
    factors use as keys. They are joined along with the factor's effect, which saves a join over
    all rows.
    """
    shrinkages = list(shrinkage) if isinstance(shrinkage, Sequence) else [shrinkage]
    required_cols = {label, *keep, *(factor.key for factor in factors)}
    rows = rows.select(
        *(named(column) for column in rows.columns if column in required_cols)
    )
    tables: dict[Factor, SizedFrame] = {}
    n, mean, base_df = 0, None, rows
    residuals, deferred_effects = [named(label)], {}
    for step, factor in enumerate(factors, 1):
        agg_input_df = rows
        if deferred_effects and step == 2:
            # Repartition first: with levels spread across partitions, partial aggregation would
            # emit as many rows as it reads, and much wider ones.
            keys_df = base_df if factor.key in base_df.columns else rows
            agg_input_df = repartition_with_salt(rows, factor.key, keys_as_in=keys_df)
        sums_df = _partial_residual_sums(agg_input_df, factor, residuals)
        attribute_cols = []
        if attributes and factor in attributes:
            sums_df = sums_df.join(attributes[factor], factor.key, "left")
            attribute_cols = [
                named(name) for name in attributes[factor].columns if name != factor.key
            ]
        level_sums = materialise(sums_df, n=F.sum("n"), total=F.sum("_sum_0"))
        if not tables and level_sums.rows:
            n, mean = (
                level_sums.figures["n"],
                level_sums.figures["total"] / level_sums.figures["n"],
            )

        effect_cols = [
            shrunken_effect(f"_sum_{i if tables else 0}", mean, penalty).alias(
                factor.effect(i)
            )
            for i, penalty in enumerate(shrinkages)
        ]
        tables[factor] = level_sums.select(
            named(factor.key), "n", *attribute_cols, *effect_cols
        )
        effect_names = [factor.effect(i) for i in range(len(shrinkages))]
        factor_effects = list(map(named, effect_names))
        if step == 1 and len(shrinkages) > 1:
            effect_cols = [
                col("n").alias("_first_n"),
                col("_sum_0").alias("_first_sum"),
            ]
            factor_effects = [
                shrunken_effect("_first_sum", mean, penalty, "_first_n")
                for penalty in shrinkages
            ]
            deferred_effects = dict(zip(effect_names, factor_effects))
        residuals = [
            residual - effect
            for residual, effect in zip(cycle(residuals), factor_effects)
        ]
        remaining_reads = len(factors) - step + reuse_rows
        lookup_fn = reusable_lookup if remaining_reads > 1 else lookup
        lookup_table = level_sums.select(
            named(factor.key), *attribute_cols, *effect_cols
        )
        rows = lookup_fn(
            rows, lookup_table, factor.key, match_nulls=factor.null_is_level
        )
    if deferred_effects:
        rows = rows.withColumns(deferred_effects).drop("_first_n", "_first_sum")
    return Effects(n, mean, tables, len(shrinkages)), rows


def shrunken_effect(
    sum_col: str, mean: float | None, shrinkage: float, count_col: str = "n"
) -> Column:
    """Compute a level's regularised effect from its sum, its row count and the global mean."""
    return expr(
        f"({sum_col} - {count_col} * {sql_double(mean)}) / ({count_col} + {sql_double(shrinkage)})"
    )


def _partial_residual_sums(
    rows: DataFrame, factor: Factor, residuals: Sequence[Column]
) -> DataFrame:
    """Aggregate per level: ``n`` and each variant's sum of the label minus earlier effects."""
    sum_exprs = [
        F.sum(residual).alias(f"_sum_{variant}")
        for variant, residual in enumerate(residuals)
    ]
    return rows.groupBy(named(factor.key)).agg(count("*").alias("n"), *sum_exprs)
