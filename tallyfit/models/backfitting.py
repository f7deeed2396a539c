"""Joint estimation of group effects by backfitting, independent of factor order.

The effects minimise the sum of squared errors around a fixed mean plus an L2 penalty (shrinkage
times the sum of squared effects). The model has two crossed factors, such as users and items, and
a grouping of the items. Each sweep makes two passes over the data: one solves for the item and
group effects jointly in closed form, and the other solves for the user effects.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from tallyfit.functions.literals import sql_double
from tallyfit.functions.names import quoted
from tallyfit.models.effects import Effects, Factor
from tallyfit.operators.joins import lookup, repeated_lookups
from tallyfit.runtime import SizedFrame, materialise

log = logging.getLogger(__name__)

MAX_SWEEPS = 1_000


def fit_joint_effects(
    df: DataFrame,
    label: str,
    *,
    item: Factor,
    user: Factor,
    group: Factor,
    item_groups: DataFrame,
    shrinkage: float,
    tolerance: float,
) -> Effects:
    """Iterate until every effect is within ``tolerance`` of its optimum given the others.

    ``item_groups`` maps items to groups, one row per item. Unmapped items form the null group.
    """
    if shrinkage <= 0:
        raise ValueError("joint effects are unique only with a positive shrinkage")
    label_col, user_key, item_key, group_key = map(
        quoted, (label, user.key, item.key, group.key)
    )
    n, mean = df.agg(count("*"), avg(label_col)).first()
    centred = df.selectExpr(
        f"{user_key} AS person",
        f"{item_key} AS item",
        f"{label_col} - {sql_double(mean)} AS rest",
    )
    group_mapping = item_groups.selectExpr(
        f"{item_key} AS item", f"{group_key} AS family"
    )

    with repeated_lookups(centred, n, ["person", "item"]) as join_lookup:

        def subtract_effects(effects: SizedFrame, key: str) -> DataFrame:
            """Subtract one factor's effects from the residual column ``rest``."""
            joined = join_lookup(effects.select(key, "effect"), key)
            return joined.selectExpr("person", "item", "rest - effect AS rest")

        items, users, groups = _sweep_until_converged(
            centred, subtract_effects, group_mapping, shrinkage, tolerance
        )
    effects_by_factor = {
        item: (items, "item"),
        user: (users, "person"),
        group: (groups, "family"),
    }
    tables = {
        factor: table.select(
            col(key).alias(factor.key), "n", col("effect").alias(factor.effect())
        )
        for factor, (table, key) in effects_by_factor.items()
    }
    return Effects(n, mean, tables)


def _sweep_until_converged(
    df: DataFrame,
    subtract_effects: Callable[[SizedFrame, str], DataFrame],
    group_mapping: DataFrame,
    shrinkage: float,
    tolerance: float,
) -> tuple[SizedFrame, SizedFrame, SizedFrame]:
    """Run backfitting sweeps until the item, user and group effects converge."""
    users = None
    for sweep in range(1, MAX_SWEEPS + 1):
        residuals = df if users is None else subtract_effects(users, "person")
        items, groups = _solve_items(residuals, group_mapping, shrinkage)
        combined_effects = items.select("item", expr("effect + group_effect AS effect"))
        updated_users = _solve_users(
            subtract_effects(combined_effects, "item"), users, shrinkage
        )
        log.info("sweep %d: largest change %s", sweep, updated_users.figures["change"])
        # Item and group effects are exact given the previous user effects, so check only the users.
        if users is not None and (updated_users.figures["change"] or 0.0) <= tolerance:
            return items, users, groups
        users = _recentre_effects(updated_users, groups)
    raise ArithmeticError(f"the effects did not settle in {MAX_SWEEPS} sweeps")


def _solve_items(
    residuals: DataFrame, group_mapping: DataFrame, shrinkage: float
) -> tuple[SizedFrame, SizedFrame]:
    item_sums = materialise(
        residuals.groupBy("item")
        .agg(count("*").alias("n"), F.sum("rest").alias("rest"))
        .join(group_mapping, "item", "left")
    )
    denominator = f"(n + {sql_double(shrinkage)})"
    # Closed-form group effect, obtained by substituting the optimal effect of each of its items.
    groups = materialise(
        item_sums.frame.groupBy("family").agg(
            expr(f"sum(rest / {denominator}) / (1 + sum(n / {denominator})) AS effect"),
            F.sum("n").alias("n"),
        ),
        total=F.sum("effect"),
    )
    group_effects = groups.select("family", col("effect").alias("group_effect"))
    items = lookup(
        item_sums.frame, group_effects, "family", match_nulls=True
    ).selectExpr(
        "item",
        "n",
        "group_effect",
        f"(rest - n * group_effect) / {denominator} AS effect",
    )
    return SizedFrame(items, item_sums.rows, item_sums.text_bytes), groups


def _solve_users(
    residuals: DataFrame, previous: SizedFrame | None, shrinkage: float
) -> SizedFrame:
    """Solve for the user effects, recording their total and max ``change`` from ``previous``."""
    combined = residuals.selectExpr("person", "rest", "double(NULL) AS was")
    if previous is not None:
        combined = combined.unionByName(
            previous.frame.selectExpr("person", "double(NULL) AS rest", "effect AS was")
        )
    user_effects = combined.groupBy("person").agg(
        count("rest").alias("n"),
        expr(f"sum(rest) / (count(rest) + {sql_double(shrinkage)}) AS effect"),
        F.max("was").alias("was"),
    )
    return materialise(
        user_effects, total=F.sum("effect"), change=expr("max(abs(effect - was))")
    )


def _recentre_effects(users: SizedFrame, groups: SizedFrame) -> SizedFrame:
    """Shift the user effects by the user/group offset that minimises the L2 penalty.

    Moving a constant between user and group effects leaves predictions unchanged, so sweeps alone
    would converge to this offset very slowly.
    """
    total_diff = (groups.figures["total"] or 0.0) - (users.figures["total"] or 0.0)
    shift = total_diff / max(users.rows + groups.rows, 1)
    return users.select("person", "n", (col("effect") + shift).alias("effect"))
