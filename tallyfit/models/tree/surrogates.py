"""Surrogate splits: thresholds on other predictors that approximate each primary split of a tree.

Surrogates route rows whose primary predictor is missing, and they assign importance to predictors
that are masked by a correlated predictor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyfit.functions.names import named
from tallyfit.functions.numbers import midpoint
from tallyfit.models.tree.model import ROOT, Rule, Tree
from tallyfit.operators.ordering import with_running_totals
from tallyfit.operators.profile import get_numeric_columns
from tallyfit.operators.reshape import explode_columns
from tallyfit.runtime import create_local_frame

# A surrogate must send at least this many rows to each child.
MIN_ROWS_PER_SIDE = 2
MAX_SURROGATES_PER_SPLIT = 5


@dataclass(frozen=True)
class Surrogate:
    """``agreement`` is the fraction of the node's rows that the rule routes like the primary split.

    ``adjusted`` is its improvement over the majority rule, from 0 (none) to 1 (perfect agreement).
    """

    rule: Rule
    agreement: float
    adjusted: float


@dataclass(frozen=True)
class Surrogates:
    """The surrogate splits for each internal node of a tree, ordered best first."""

    plain_tree: Tree
    by_node: Mapping[int, Sequence[Surrogate]]

    @property
    def tree(self) -> Tree:
        """A copy of the tree that falls back on these surrogates at prediction time."""
        surrogate_rules = {
            node: [s.rule for s in surrogates]
            for node, surrogates in self.by_node.items()
        }
        return replace(self.plain_tree, stand_ins=surrogate_rules)

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return one row per primary split (``choice`` 0) and surrogate (1+), with its gain."""
        rows = []
        for node, rule in sorted(self.plain_tree.rules.items()):
            for choice, surrogate in enumerate(
                [Surrogate(rule, 1.0, 1.0), *self.by_node.get(node, ())]
            ):
                split = (
                    surrogate.rule.predictor,
                    surrogate.rule.threshold,
                    not surrogate.rule.flipped,
                )
                adjusted_gain = self.plain_tree.gain(node) * surrogate.adjusted
                rows.append(
                    (
                        node,
                        choice,
                        *split,
                        surrogate.agreement,
                        surrogate.adjusted,
                        adjusted_gain,
                    )
                )
        return create_local_frame(
            spark,
            rows,
            "node int, choice int, predictor string, threshold double, below_goes_left boolean, "
            "agreement double, adjusted_agreement double, gain double",
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Rank all predictors by the sum of their primary split gain and surrogate gain."""
        tree = self.plain_tree
        split_gain, surrogate_gain = (
            dict.fromkeys(tree.predictors, 0.0) for _ in range(2)
        )
        for node, rule in tree.rules.items():
            split_gain[rule.predictor] += tree.gain(node)
            for surrogate in self.by_node.get(node, ()):
                surrogate_gain[surrogate.rule.predictor] += (
                    tree.gain(node) * surrogate.adjusted
                )
        total_gain = sum(split_gain.values()) + sum(surrogate_gain.values()) or 1.0
        ranked = sorted(
            tree.predictors,
            key=lambda name: (-split_gain[name] - surrogate_gain[name], name),
        )
        rows = [
            (
                name,
                split_gain[name],
                surrogate_gain[name],
                (split_gain[name] + surrogate_gain[name]) / total_gain,
                rank,
            )
            for rank, name in enumerate(ranked, 1)
        ]
        return create_local_frame(
            spark,
            rows,
            "predictor string, split_gain double, stand_in_gain double, share double, place int",
        )


def find_surrogates(
    df: DataFrame, tree: Tree, max_per_split: int = MAX_SURROGATES_PER_SPLIT
) -> Surrogates:
    """Find the best numeric surrogates for each split in one pass over the tree's training data."""
    numeric_cols = get_numeric_columns(df.select(*map(named, tree.predictors)))
    by_node: dict[int, list[Surrogate]] = defaultdict(list)
    candidates = (
        _find_best_thresholds(df, tree, numeric_cols).collect()
        if tree.rules and numeric_cols
        else []
    )
    for candidate in sorted(candidates, key=lambda row: (-row.agreeing, row.predictor)):
        node, name = candidate.node, numeric_cols[candidate.predictor]
        n = tree.nodes[node].n
        n_majority = max(tree.nodes[2 * node].n, tree.nodes[2 * node + 1].n)
        if name != tree.rules[node].predictor and candidate.agreeing > n_majority:
            adjusted_agreement = (candidate.agreeing - n_majority) / (n - n_majority)
            rule = Rule(name, candidate.threshold, flipped=candidate.flipped)
            by_node[node].append(
                Surrogate(rule, candidate.agreeing / n, adjusted_agreement)
            )
    return Surrogates(
        tree, {node: surrogates[:max_per_split] for node, surrogates in by_node.items()}
    )


def _find_best_thresholds(
    df: DataFrame, tree: Tree, predictors: Sequence[str]
) -> DataFrame:
    """Find the threshold that best matches the primary split, per internal node and predictor."""
    # A leaf's ID encodes its path from the root, so leaf counts can be rolled up to every ancestor.
    counts_df = (
        df.select(tree.leaf().alias("leaf"), explode_columns(predictors, "predictor"))
        .groupBy("leaf", "predictor", "value")
        .count()
        .selectExpr("*", f"explode(sequence(0, {tree.settings.max_depth - 1})) AS up")
        .selectExpr("*", "shiftright(leaf, up) AS child")
        .where(f"child > {ROOT}")
        .groupBy(expr("shiftright(child, 1) AS node"), "predictor", "value")
        .agg(
            F.sum("count").alias("n"), expr("sum(if(child % 2 = 0, count, 0)) AS lefts")
        )
    )
    keys = ["node", "predictor"]
    max_group_size = tree.nodes[ROOT].n
    split_expr = "struct(threshold, agreeing > same AS flipped, agreeing)"
    return (
        with_running_totals(
            counts_df,
            keys,
            ["value"],
            ["n", "lefts"],
            largest_group=max_group_size,
            lead="value",
        )
        .where(f"least(n_upto, n_total - n_upto) >= {MIN_ROWS_PER_SIDE}")
        .selectExpr(
            "*", "lefts_upto + (n_total - n_upto) - (lefts_total - lefts_upto) AS same"
        )
        .selectExpr("*", "greatest(same, n_total - same) AS agreeing")
        .withColumn("threshold", midpoint("value", "value_next"))
        .groupBy(*keys)
        .agg(expr(f"max_by({split_expr}, struct(agreeing, -n_upto)) AS best"))
        .select(*keys, "best.*")
    )
