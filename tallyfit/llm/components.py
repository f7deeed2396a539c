"""Connected components using alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). Neither step increases the edge count. Each uses a partial aggregation and a salted
join, so the neighbours of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tallyfit.llm.corpus import checkpoint_with_cleanup
from tallyfit.llm.skew import attach
from tallyfit.runtime import SizedFrame


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, the smallest node it can reach.

    The smallest node of each component is omitted from the result.
    """
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("smaller")
    )
    edges = checkpoint_with_cleanup(oriented_df.where("node > smaller").distinct())
    while edges.rows:
        min_neighbours = checkpoint_with_cleanup(_min_neighbours(edges.frame))
        is_forest = min_neighbours.rows == edges.rows
        edges = _large_star(edges, min_neighbours.frame)
        if not is_forest:
            edges = _small_star(edges)
        elif not edges.figures["moved"]:
            break
    return edges.frame.select("node", col("smaller").alias("component"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("smaller").alias("lowest"))


def _large_star(edges: SizedFrame, min_neighbours_df: DataFrame) -> SizedFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = attach(
        edges, min_neighbours_df.withColumnRenamed("node", "smaller"), "smaller"
    )
    rewired_df = joined_df.selectExpr(
        "node", "coalesce(lowest, smaller) AS smaller", "lowest"
    )
    return checkpoint_with_cleanup(rewired_df, moved=count("lowest")).select(
        "node", "smaller"
    )


def _small_star(edges: SizedFrame) -> SizedFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = attach(edges, _min_neighbours(edges.frame), "node")
    rewired_df = joined_df.selectExpr(
        "if(smaller = lowest, node, smaller) AS node", "lowest AS smaller"
    )
    return checkpoint_with_cleanup(rewired_df.distinct())
