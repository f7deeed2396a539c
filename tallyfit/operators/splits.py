"""Exact-size random splits that do not shuffle the input rows.

The seeded hash of each row's key serves as its random number. Sampling k rows means finding the
k-th smallest hash, which takes a few counting passes over the leading bits. The split is then a
comparison with that cutoff: a plain column expression that is re-evaluated on every later scan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, expr, lit, shiftright, when

from tallyfit.functions.hashing import seeded_hash
from tallyfit.functions.names import named
from tallyfit.operators.joins import flag_members
from tallyfit.operators.quantiles import count_values, exact_quantiles
from tallyfit.runtime import SizedFrame, run_parallel_named, materialise

# Number of low bits ignored in each pass. A pass has at most 2**16 buckets per stratum, and the
# search stops once a bucket ends exactly at the sample size. Four passes handle a trillion rows.
_BUCKET_SHIFTS = (54, 38, 22, 6, 0)


@dataclass(frozen=True)
class Split:
    """A train/test split whose rows have a ``subset`` column of ``train`` or ``test``."""

    rows: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where("subset = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("subset = 'test'")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Split:
        """Return the split with ``func`` applied to its rows; ``func`` must preserve every row."""
        return Split(func(self.rows), self.n_train, self.n_test)


def exact_split(df: DataFrame, key: str, train_fraction: float, seed: int) -> Split:
    """Assign exactly ``train_fraction`` of the rows, rounded to the nearest row, to training."""
    exact_fraction = Fraction(str(train_fraction))
    row_hash = seeded_hash(key, seed, "split")
    is_train, n_train, n_rows = _build_sample_condition(
        df, row_hash, lit(1), lambda n: round(n * exact_fraction)
    )
    subset = when(is_train, "train").otherwise("test")
    return Split(df.withColumn("subset", subset), n_train, n_rows - n_train)


def quartile_strata(df: DataFrame, value_col: str) -> Column:
    """Return the one-based quartile bin of a column of finite values.

    Bin edges are the distinct values among the minimum, quartiles and maximum. Bins include their
    upper edge, and the first also includes its lower edge.
    """
    values = df.select(named(value_col).alias("value"))
    counts = count_values(
        values, [], "value", least=F.min("value"), greatest=F.max("value")
    )
    quartiles = exact_quantiles(counts, [], "value").drop("n").first()
    inner_edges = set(quartiles) - set(counts.figures.values())
    return sum(
        ((named(value_col) > edge).cast("int") for edge in sorted(inner_edges)), lit(1)
    )


def stratified_sample(
    df: DataFrame,
    key: str,
    value_col: str,
    fraction: float,
    seed: int,
    purpose: str = "sample",
) -> DataFrame:
    """Add a quartile ``stratum`` and flag ``fraction`` of each stratum, rounded up, as ``drawn``.

    Samples with a different ``purpose`` are independent, as required when splitting a split again.
    """
    exact_fraction = Fraction(str(fraction))
    stratified = df.withColumn("stratum", quartile_strata(df, value_col))
    row_hash = seeded_hash(key, seed, purpose)
    is_sampled, _, _ = _build_sample_condition(
        stratified, row_hash, col("stratum"), lambda n: math.ceil(n * exact_fraction)
    )
    return stratified.withColumn("drawn", is_sampled)


def closed_world_holdout(
    df: DataFrame,
    entity_cols: Sequence[str],
    train_label: str = "train",
    holdout_label: str = "test",
) -> DataFrame:
    """Add ``subset``, holding out the ``drawn`` rows whose entities all occur in unsampled rows.

    These rows get ``holdout_label`` and all others ``train_label``, so the holdout set has no
    cold-start entities. Rows are joined only to the few entities that have no unsampled row. If
    those are still too many to broadcast, only the sampled rows are shuffled.
    """

    def find_cold_start_entities(entity_col: str) -> SizedFrame:
        per_entity = df.groupBy(entity_col).agg(bool_and("drawn").alias("all_drawn"))
        return materialise(per_entity.where("all_drawn").select(entity_col))

    tasks = {
        f"_unseen_{entity_col}": partial(find_cold_start_entities, entity_col)
        for entity_col in entity_cols
    }
    cold_start_entities = run_parallel_named(df.sparkSession, tasks)
    known_conditions = [
        f"{entity_col} IS NOT NULL AND NOT _unseen_{entity_col}"
        for entity_col in entity_cols
    ]
    subset = when(
        expr(" AND ".join(["drawn", *known_conditions])), holdout_label
    ).otherwise(train_label)

    def with_subset(input_df: DataFrame) -> DataFrame:
        return flag_members(input_df, cold_start_entities).select(
            *df.columns, subset.alias("subset")
        )

    if all(table.fits_broadcast for table in cold_start_entities.values()):
        return with_subset(df)
    unsampled = df.where("NOT drawn").withColumn("subset", lit(train_label))
    return unsampled.unionByName(with_subset(df.where("drawn")))


def _build_sample_condition(
    df: DataFrame, row_hash: Column, stratum: Column, sample_size: Callable[[int], int]
) -> tuple[Column, int, int]:
    """Build a predicate that selects ``sample_size(n)`` of the n rows in each stratum.

    Return the predicate, the sampled row count and the total row count.
    """
    hashes = df.select(stratum.alias("stratum"), row_hash.alias("bits"))
    buckets = _count_buckets(hashes, _BUCKET_SHIFTS[0])
    stratum_sizes = {
        stratum_id: sum(count for _, count in counts)
        for stratum_id, counts in buckets.items()
    }
    remaining = {
        stratum_id: sample_size(size)
        for stratum_id, size in stratum_sizes.items()
        if sample_size(size)
    }
    n_sampled, cutoffs = sum(remaining.values()), {}

    for shift, next_shift in zip(_BUCKET_SHIFTS, (*_BUCKET_SHIFTS[1:], None)):
        unresolved = {}
        for stratum_id in remaining.keys() - cutoffs.keys():
            bucket, size, remaining[stratum_id] = _find_cutoff_bucket(
                buckets[stratum_id], remaining[stratum_id]
            )
            if remaining[stratum_id] == size:
                cutoffs[stratum_id] = ((bucket + 1) << shift) - 1
            else:
                unresolved[stratum_id] = bucket
        if not unresolved:
            break
        if next_shift is None:
            raise ValueError("an exact split needs a key that no two rows share")
        in_cutoff_bucket = shiftright("bits", shift) == _lookup_by_stratum(
            col("stratum"), unresolved
        )
        buckets = _count_buckets(hashes.where(in_cutoff_bucket), next_shift)

    is_sampled = coalesce(row_hash <= _lookup_by_stratum(stratum, cutoffs), lit(False))
    return is_sampled, n_sampled, sum(stratum_sizes.values())


def _count_buckets(hashes: DataFrame, shift: int) -> dict[int, list[tuple[int, int]]]:
    counts = hashes.groupBy("stratum", shiftright("bits", shift)).count()
    buckets = defaultdict(list)
    for stratum, bucket, count in sorted(counts.collect()):
        buckets[stratum].append((bucket, count))
    return buckets


def _find_cutoff_bucket(
    buckets: Sequence[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Return the bucket containing the ``rank``-th row, its size, and the row's rank within it."""
    for bucket, size in buckets:
        if rank <= size:
            return bucket, size, rank
        rank -= size
    raise ValueError("cannot draw more rows than there are")


def _lookup_by_stratum(stratum: Column, values: Mapping[int, int]) -> Column:
    cases = [
        when(stratum == stratum_id, lit(value))
        for stratum_id, value in sorted(values.items())
    ]
    return coalesce(*cases, expr("bigint(NULL)"))
