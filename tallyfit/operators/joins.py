"""Join operators that handle data skew."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallyfit.functions.names import quoted
from tallyfit.runtime import SizedFrame, cached, materialise, estimate_num_partitions
from tallyfit.session import MAX_ROWS_PER_TASK, overridden

log = logging.getLogger(__name__)

# Only the most frequent keys are salted. Any other key holds under 1/10,000 of the rows and is
# joined unsalted, so this caps the broadcast size without affecting the result.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
# Key frequencies only affect the query plan, so they are estimated from a sample of this many
# rows per MAX_ROWS_PER_TASK input rows.
_PROBES_PER_TASK = 100
# Salting by partition ID also spreads duplicate rows, and is stable across task retries.
_PARTITION_SALT_SQL = "pmod(spark_partition_id(), _salts)"


def lookup(
    rows: DataFrame,
    table: SizedFrame,
    keys: str | Sequence[str],
    *,
    match_nulls: bool = False,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Left-join the columns of ``table`` to ``rows``.

    A table within the broadcast limit is broadcast, so ``rows`` is not shuffled. A larger table
    uses a shuffle join, with the hot keys of ``rows`` salted across several tasks. Detecting hot
    keys takes an extra pass over the join keys.

    With ``match_nulls``, the join uses null-safe equality. When chaining lookups, pass the
    original input as ``keys_as_in`` so that hot key detection does not recompute earlier joins.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if table.fits_broadcast:
        return _left_join(rows, broadcast(table.frame), keys, match_nulls)
    return salted_lookup(
        rows, table.frame, keys, match_nulls=match_nulls, keys_as_in=keys_as_in
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup` against a table of any size, salting the hot keys of ``rows``."""
    hot_keys = _find_hot_keys(rows if keys_as_in is None else keys_as_in, keys)
    log.info("shuffling a lookup by %s, salting %d keys", keys, hot_keys.rows)
    if not hot_keys.rows:
        return _left_join(rows, table, keys, match_nulls)
    left = _add_salt(rows, hot_keys, keys, _PARTITION_SALT_SQL)
    right = _add_salt(table, hot_keys, keys, "explode(sequence(0, _salts - 1))")
    return _left_join(left, right, [*keys, "_salt"], match_nulls).drop("_salt")


def reusable_lookup(
    rows: DataFrame, table: SizedFrame, key: str, *, match_nulls: bool = False
) -> DataFrame:
    """Run a :func:`lookup` whose result will be read several times.

    A broadcast join is cheaper to recompute than to store, so only shuffle joins are materialised.
    """
    joined = lookup(rows, table, key, match_nulls=match_nulls)
    return joined if table.fits_broadcast else materialise(joined).frame


@contextmanager
def repeated_lookups(
    rows: DataFrame, n_rows: int, keys: Sequence[str]
) -> Iterator[Callable[[SizedFrame, str], DataFrame]]:
    """Yield a :func:`lookup` function that joins ``rows`` to a table on any one of ``keys``.

    If ``rows`` exceeds the per-task row limit, it is repartitioned into blocks once and cached.
    Each lookup sends a block only the entries that match its keys, so no table is broadcast and
    ``rows`` is not shuffled again. Evaluate the results inside the ``with`` statement.
    """
    spark = rows.sparkSession
    if n_rows <= MAX_ROWS_PER_TASK.of(spark):
        yield partial(lookup, rows)
        return
    # Each block is a subset of one input partition, so a hot key is not shuffled into one task.
    n_partitions = rows.rdd.getNumPartitions()
    n_splits = math.ceil(estimate_num_partitions(spark, n_rows) / n_partitions)
    block_id = spark_partition_id() * n_splits + pmod(
        F.hash(quoted(keys[0])), lit(n_splits)
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_partitions * n_splits, "_block")

    def lookup_by_block(table: SizedFrame, key: str) -> DataFrame:
        entries = partition_by_block(block_keys[key].join(table.frame, key)).hint(
            "shuffle_hash"
        )
        return blocks.join(entries, ["_block", key], "left").drop("_block")

    with ExitStack() as stack:
        # Allow a join on (block, key) to treat inputs partitioned by block alone as co-partitioned.
        copartition_conf = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        stack.enter_context(overridden(spark, copartition_conf))
        blocks = stack.enter_context(
            cached(partition_by_block(rows.withColumn("_block", block_id)))
        )
        blocks.count()
        block_keys = {
            key: stack.enter_context(
                cached(blocks.select("_block", quoted(key)).distinct())
            )
            for key in keys
        }
        yield lookup_by_block


def repartition_with_salt(
    rows: DataFrame, key: str, *, keys_as_in: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key``, salting hot keys to spread them over several partitions."""
    hot_keys = _find_hot_keys(rows if keys_as_in is None else keys_as_in, [key])
    return (
        _add_salt(rows, hot_keys, [key], _PARTITION_SALT_SQL)
        .repartition(quoted(key), "_salt")
        .drop("_salt")
    )


def flag_members(rows: DataFrame, key_tables: Mapping[str, SizedFrame]) -> DataFrame:
    """Add a boolean column per entry of ``key_tables``, true if the row's key is in that table.

    Each table must have one column of distinct keys, named after the join column in ``rows``.
    """
    flagged = rows
    for flag_col, key_table in key_tables.items():
        flag_table = key_table.select("*", lit(True).alias(flag_col))
        flagged = lookup(flagged, flag_table, key_table.frame.columns, keys_as_in=rows)
    return flagged.fillna(False, list(key_tables))


def upsert(target: DataFrame, updates: SizedFrame, key: str) -> DataFrame:
    """Replace rows with matching keys and insert the rest. Keys must be unique on both sides."""
    keys = updates.select(key)
    updated_keys = broadcast(keys.frame) if keys.fits_broadcast else keys.frame
    return target.join(updated_keys, key, "left_anti").unionByName(updates.frame)


def anti_join_stored(batch: SizedFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in the much larger ``stored`` table.

    Keys must be unique on both sides.
    """
    existing_keys = stored.select(key)
    batch_keys = batch.select(key)
    if batch_keys.fits_broadcast:
        # An anti-join cannot broadcast its left side, so filter the large table with a semi-join
        # first. The result is a subset of the batch keys, so it can be broadcast too.
        existing_keys = broadcast(
            existing_keys.join(broadcast(batch_keys.frame), key, "left_semi")
        )
    return batch.frame.join(existing_keys, key, "left_anti")


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, keys))


def _add_salt(
    df: DataFrame, hot_keys: SizedFrame, keys: Sequence[str], salt_sql: str
) -> DataFrame:
    joined = df.join(broadcast(hot_keys.frame), _key_hash(keys) == col("_hot"), "left")
    return (
        joined.fillna({"_salts": 1})
        .withColumn("_salt", expr(salt_sql))
        .drop("_hot", "_salts")
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> SizedFrame:
    """Return the hash and salt count of each key estimated to exceed the per-task row limit."""
    max_task_rows = MAX_ROWS_PER_TASK.of(rows.sparkSession)
    samples_per_task = min(_PROBES_PER_TASK, max_task_rows)
    n_salts = least(ceil(col("count") / samples_per_task), lit(MAX_SALTS))
    return materialise(
        rows.select(_key_hash(keys).alias("_hot"))
        .sample(samples_per_task / max_task_rows, seed=0)
        .groupBy("_hot")
        .count()
        .where(col("count") > samples_per_task)
        .orderBy(desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .select("_hot", n_salts.cast("int").alias("_salts"))
    )


def _left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], match_nulls: bool
) -> DataFrame:
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), "left")
    return joined.drop(*aliases.values())
