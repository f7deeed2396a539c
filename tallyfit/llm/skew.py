"""Grouping and joining on skewed keys, where one hot key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, when

from tallyfit.operators.joins import salted_lookup
from tallyfit.runtime import SizedFrame
from tallyfit.session import MAX_ROWS_PER_TASK, ConfigLimit

# Hot keys are detected from a sample. This affects partitioning, never which rows are returned.
SAMPLE_ONE_IN = ConfigLimit("spark.tallyfit.llm.sampleOneIn", 50)
_MAX_SAMPLED_ITEMS = 1_000_000
_HOT_KEY_MIN_SAMPLES = 16
_MAX_HOT_KEYS = 100_000


def find_rows_with_shared_keys(
    source: SizedFrame, extract_keys: Callable[[DataFrame], DataFrame], label: Column
) -> DataFrame:
    """Return the rows of ``extract_keys(source)`` with a duplicate ``key``, using one shuffle.

    Adds ``leader``, the ``label`` of one representative row per key, and ``key_rows``, the key's
    row count. Hot keys get their leader from a broadcast table of bounded size, so their rows are
    salted by ``doc_id`` instead of being shuffled to a single partition; ``key_rows`` is null for
    them.
    """
    sample_one_in = max(
        SAMPLE_ONE_IN.of(source.frame.sparkSession), source.rows / _MAX_SAMPLED_ITEMS
    )
    hot_keys_df = (
        extract_keys(source.frame.sample(1 / sample_one_in, seed=0))
        .groupBy("key")
        .agg(count("*").alias("sightings"), F.min(label).alias("listed_leader"))
        .where(col("sightings") >= _HOT_KEY_MIN_SAMPLES)
        .orderBy(desc("sightings"), "key")
        .limit(_MAX_HOT_KEYS)
        .drop("sightings")
    )
    is_hot_key = col("listed_leader").isNotNull()
    key_window = Window.partitionBy("key", "salt")
    return (
        extract_keys(source.frame)
        .join(broadcast(hot_keys_df), "key", "left")
        .withColumn("salt", when(is_hot_key, col("doc_id")))
        .repartition("key", "salt")
        .withColumns(
            {
                "leader": F.min(label).over(key_window),
                "key_rows": count("*").over(key_window),
            }
        )
        .where(is_hot_key | (col("key_rows") > 1))
        .withColumn("leader", coalesce("listed_leader", "leader"))
        .withColumn("key_rows", when(~is_hot_key, col("key_rows")))
        .drop("listed_leader", "salt")
    )


def attach(source: SizedFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table with one row per key, salting keys that would overload a task."""
    if source.rows <= MAX_ROWS_PER_TASK.of(lookup_df.sparkSession):
        return source.frame.join(lookup_df, join_key, "left")
    return salted_lookup(source.frame, lookup_df, [join_key])
