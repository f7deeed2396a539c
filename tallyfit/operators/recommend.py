"""Top-k unseen items per user, based on one global item ranking.

To avoid a user-item cross join, the ranking is divided into blocks of 64 ranks. The items a user
has seen in a block form one 64-bit mask, which is partially aggregated before the shuffle. The
first unset bits are the recommendations. Nearly every user has enough of them in the first block;
the rest of the ranking is searched only for the heavy users who do not.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    posexplode,
    sort_array,
)

from tallyfit.operators.joins import flag_members, lookup
from tallyfit.operators.ordering import top_n_per_group, with_rank
from tallyfit.runtime import SizedFrame, materialise

BLOCK_SIZE = 64
_SEEN_BIT = f"shiftleft(1L, int(_rank % {BLOCK_SIZE}))"
_UNSEEN_BITS = f"filter(sequence(0, {BLOCK_SIZE - 1}), bit -> bit_get(_mask, bit) = 0)"


def recommend_top_unseen(
    interactions: DataFrame,
    items: DataFrame,
    user_col: str,
    item_col: str,
    order_by: Sequence[Column | str],
    k: int,
    user_details: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` unseen ``items`` for every user in ``interactions``.

    ``items`` must have one row per item, and ``order_by`` must not produce ties. The result has
    the user column, the columns of ``user_details``, the one-based rank ``place``, and the columns
    of ``items``.
    """
    ranked_items = with_rank(materialise(items), order_by)
    ranking = materialise(ranked_items.selectExpr(*items.columns, "place - 1 AS _rank"))
    first_block = ranking.where(f"_rank < {BLOCK_SIZE}", at_most=BLOCK_SIZE)
    user_items = interactions.select(user_col, item_col)
    users = (
        lookup(user_items, first_block.select(item_col, "_rank"), item_col)
        .groupBy(user_col)
        .agg(expr(f"coalesce(bit_or({_SEEN_BIT}), 0L) AS _mask"))
    )
    if user_details is not None:
        users = users.join(user_details, user_col, "left")
    is_heavy = f"bit_count(_mask) > {BLOCK_SIZE - k if ranking.rows > BLOCK_SIZE else BLOCK_SIZE}"
    masks = materialise(users, n_avid=expr(f"count_if({is_heavy})"))
    light_users = masks.where(f"NOT {is_heavy}")
    heavy_users = masks.where(is_heavy, masks.figures["n_avid"])

    recommendations = _lookup_ranked_items(
        light_users.frame.withColumn("_free", expr(_UNSEEN_BITS)), first_block, k
    )
    if heavy_users.rows:
        heavy_user_items = flag_members(
            user_items, {"_avid": heavy_users.select(user_col)}
        ).where("_avid")
        seen_ranks = lookup(
            heavy_user_items, ranking.select(item_col, "_rank"), item_col
        )
        unseen_ranks = heavy_users.frame.join(
            _find_unseen_ranks(seen_ranks, heavy_users.frame, user_col, k), user_col
        )
        recommendations = recommendations.unionByName(
            _lookup_ranked_items(unseen_ranks, ranking, k)
        )
    return recommendations.select(*users.drop("_mask").columns, "place", *items.columns)


def _find_unseen_ranks(
    seen_ranks: DataFrame, users: DataFrame, user_col: str, k: int
) -> DataFrame:
    """Return each user's unseen ranks from the first ``k`` candidate blocks that have any."""
    seen_blocks = (
        seen_ranks.where("_rank IS NOT NULL")
        .groupBy(user_col, expr(f"_rank DIV {BLOCK_SIZE} AS _block"))
        .agg(expr(f"bit_or({_SEEN_BIT}) AS _mask"))
    )
    # A run of fully unseen blocks follows a block with a seen item, and only its start is needed.
    # A fully seen sentinel block at index -1 lets such a run begin at the top of the ranking.
    sentinel_blocks = users.selectExpr(user_col, "-1L AS _block", "-1L AS _mask")
    candidate_blocks = (
        seen_blocks.unionByName(sentinel_blocks)
        .selectExpr("*", f"explode(sequence(0, {math.ceil(k / BLOCK_SIZE)})) AS _ahead")
        .groupBy(user_col, expr("_block + _ahead AS _block"))
        .agg(expr("bit_or(if(_ahead = 0, _mask, 0L)) AS _mask"))
        .where("_mask != -1")
    )
    unseen_ranks = expr(
        f"transform({_UNSEEN_BITS}, bit -> _block * {BLOCK_SIZE} + bit)"
    )
    return (
        top_n_per_group(candidate_blocks, [user_col], ["_block"], k)
        .groupBy(user_col)
        .agg(sort_array(flatten(collect_list(unseen_ranks))).alias("_free"))
    )


def _lookup_ranked_items(users: DataFrame, ranking: SizedFrame, k: int) -> DataFrame:
    """Explode the first ``k`` of each user's ascending ``_free`` ranks and join their items."""
    top_ranks = (
        users.select("*", posexplode(F.slice("_free", 1, k)).alias("place", "_rank"))
        .where(col("_rank") < ranking.rows)
        .withColumns({"place": col("place") + 1, "_rank": col("_rank").cast("bigint")})
        .drop("_free")
    )
    return lookup(top_ranks, ranking, "_rank")
