"""Sufficient statistics for linear models: counts, means and centred cross-products.

Moments are computed in a single pass over a table. After that, the cost of least squares,
variance inflation factors, feature elimination, regularisation paths and their cross-validation
is independent of the row count. Moments are mergeable, so folds can be combined into training
sets and a stream can merge each batch into its stored state.

String columns are treated as categorical and one-hot encoded, with one term per level. Levels are
discovered in the same pass, and no reference level is dropped until a model is fitted. Level
co-occurrence counts are stored sparsely, so the size of the moments grows with the number of
levels rather than with its square.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import permutations, product
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, covar_pop, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfit.functions.names import named
from tallyfit.functions.numbers import ZERO_VARIANCE_TOLERANCE, is_finite

# Up to this many numeric columns, native Spark aggregates are faster than an Arrow round trip.
MAX_NARROW_COLUMNS = 6
# Tree aggregation: task results are merged into at most this many buckets, which are then merged
# into the single result that is collected to the driver.
MERGE_BUCKETS = 256

_PAIR_DTYPE = np.dtype([("one", "<i4"), ("other", "<i4"), ("rows", "<f8")])
_RECORD_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "n": pa.float64(),
        "variables": pa.list_(pa.string()),
        "levels": pa.list_(pa.string()),
        "mean": pa.list_(pa.float64()),
        "cross": pa.list_(pa.float64()),
        "pairs": pa.binary(),
    }
)


class Term(NamedTuple):
    """A numeric column, or the indicator for one ``level`` of a categorical column."""

    variable: str
    level: str | None = None

    @property
    def name(self) -> str:
        return self.variable + (self.level or "")


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, means and centred cross-products of a set of terms.

    ``cross[i, j]`` is the centred cross-product of term i and the j-th numeric term.
    ``pairs`` holds co-occurrence counts for pairs of levels, identified by index in ``terms``.
    For weighted rows, ``n`` and all counts are sums of weights.
    """

    n: float = 0
    terms: tuple[Term, ...] = ()
    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    cross: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, _PAIR_DTYPE))

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
        if not self.n or not other.n:
            return other if other.n or not (self.terms or self.n) else self
        terms = tuple(dict.fromkeys(self.terms + other.terms))
        left = self.select(terms)
        right = other.select(terms)
        n = self.n + other.n
        delta = right.mean - left.mean
        correction = np.outer(delta, delta[left._numeric]) * (self.n * other.n / n)
        mean = left.mean + delta * (other.n / n)
        all_pairs = np.append(left.pairs, right.pairs)
        pairs = _count_pairs(all_pairs["one"], all_pairs["other"], all_pairs["rows"])
        return Moments(n, terms, mean, left.cross + right.cross + correction, pairs)

    def select(self, terms: Sequence[Term]) -> Moments:
        """Return the moments of the given terms, treating unseen levels as all-zero columns."""
        if tuple(terms) == self.terms:
            return self
        term_to_idx = {term: i for i, term in enumerate(self.terms)}
        indices = np.array([term_to_idx.get(term, -1) for term in terms], dtype=int)
        numeric_idx = self._places_in(self._numeric)[
            indices[[term.level is None for term in terms]]
        ]
        mean = np.pad(self.mean, (0, 1))
        cross = np.pad(self.cross, (0, 1))
        index_map = self._places_in(indices)
        pairs = self.pairs.copy()
        pairs["one"], pairs["other"] = (
            index_map[pairs["one"]],
            index_map[pairs["other"]],
        )
        pairs = pairs[(pairs["one"] >= 0) & (pairs["other"] >= 0)]
        return Moments(
            self.n,
            tuple(terms),
            mean[indices],
            cross[np.ix_(indices, numeric_idx)],
            pairs,
        )

    def scatter_with(self, indices: Sequence[int]) -> np.ndarray:
        """Return the columns of the scatter matrix for the terms at ``indices``."""
        indices = np.array(indices, dtype=int)
        index_map = self._places_in(indices)
        block = -self.n * np.outer(self.mean, self.mean[indices])
        block[indices, index_map[indices]] += self.n * self.mean[indices]
        pairs = self.pairs[index_map[self.pairs["other"]] >= 0]
        block[pairs["one"], index_map[pairs["other"]]] += pairs["rows"]
        block[self._numeric] = self.cross[indices].T
        is_selected = index_map[self._numeric] >= 0
        block[:, index_map[self._numeric][is_selected]] = self.cross[:, is_selected]
        return block

    @property
    def scatter(self) -> np.ndarray:
        """The full, dense scatter matrix. Call :meth:`select` first to limit its size."""
        return self.scatter_with(range(len(self.terms)))

    def emptied(self) -> Moments:
        """Return empty moments with the same numeric terms and no categorical levels."""
        return Moments().select([term for term in self.terms if term.level is None])

    def with_ordinal_codes(self, variable: str) -> Moments:
        """Ordinal-encode a categorical variable, numbering its observed levels from 1."""
        other_terms = [term for term in self.terms if term.variable != variable]
        indicators = [Term(variable, level) for level in self.levels(variable)]
        ordered = self.select([*other_terms, *indicators])
        codes = np.arange(1, len(indicators) + 1)
        base = self.select(other_terms)
        start = len(other_terms)
        code_scatter = ordered.scatter_with(range(start, len(ordered.terms))) @ codes
        code_row = np.append(
            codes @ ordered.cross[start:], codes @ code_scatter[start:]
        )
        cross = np.vstack(
            [np.column_stack([base.cross, code_scatter[:start]]), code_row]
        )
        mean = np.append(base.mean, codes @ ordered.mean[start:])
        return Moments(self.n, (*other_terms, Term(variable)), mean, cross, base.pairs)

    def is_numeric(self, variable: str) -> bool:
        return Term(variable) in self.terms

    def levels(self, variable: str) -> list[str]:
        """Return the levels of a categorical variable in byte order."""
        return sorted(
            level
            for name, level in self.terms
            if name == variable and level is not None
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for constant terms."""
        variance = np.maximum(self.mean * (1 - self.mean), 0)
        variance[self._numeric] = np.diag(self.cross[self._numeric]) / (self.n or 1)
        std = np.sqrt(variance)
        return np.where(std > ZERO_VARIANCE_TOLERANCE * np.abs(self.mean), std, 0.0)

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlations, with zeros in the rows and columns of constant terms."""
        has_variance = self.deviation > 0
        scale = np.where(has_variance, self.deviation, np.inf)
        correlation = np.clip(
            self.scatter / (self.n or 1) / np.outer(scale, scale), -1, 1
        )
        np.fill_diagonal(correlation, has_variance)
        return correlation

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the moments to a single-row DataFrame for storage."""
        return spark.createDataFrame(
            pa.Table.from_batches([_to_record_batch({0: self})])
        )

    @staticmethod
    def from_frame(df: DataFrame) -> Moments:
        return _sum_moment_records(df.toArrow().to_batches())[0]

    @cached_property
    def _numeric(self) -> np.ndarray:
        return np.flatnonzero([term.level is None for term in self.terms])

    def _places_in(self, indices: np.ndarray) -> np.ndarray:
        """Map each term to its position in ``indices`` (-1 if absent), appending a -1 sentinel."""
        index_map = np.full(len(self.terms) + 1, -1)
        index_map[indices] = np.arange(len(indices))
        index_map[-1] = -1
        return index_map


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight: Column | None = None
) -> Moments:
    """Compute the moments of ``columns``, skipping rows with a null or non-finite value.

    ``weight`` is an optional positive frequency weight for each row.
    """
    numeric_cols = [
        name
        for name, dtype in df.select(*map(named, columns)).dtypes
        if dtype != "string"
    ]
    if weight is None and len(numeric_cols) == len(columns) <= MAX_NARROW_COLUMNS:
        return _compute_narrow_moments(df, columns)
    groups = compute_moments_by_group(
        df.withColumn("_group", lit(0)), columns, "_group", weight
    )
    return groups.get(0) or Moments().select([Term(name) for name in numeric_cols])


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_col: str, weight: Column | None = None
) -> dict[int, Moments]:
    """Compute moments for each value of a low-cardinality integer column, such as a fold ID."""
    weight_cols = [] if weight is None else [weight.cast("double").alias("_weight")]
    input_df = df.select(
        *map(named, columns),
        named(group_col).cast("long").alias("_group"),
        *weight_cols,
    )
    n_columns = len(columns)

    def compute_partials(batch: pa.RecordBatch) -> Iterator[tuple[int, Moments]]:
        non_null = batch.drop_null()
        group_ids = non_null[n_columns].to_numpy()
        is_valid = np.ones(len(group_ids), dtype=bool)
        for column in non_null.columns:
            if pa.types.is_floating(column.type):
                is_valid &= np.isfinite(column.to_numpy())
        for group_id in np.unique(group_ids[is_valid]).tolist():
            group_batch = non_null.filter(is_valid & (group_ids == group_id))
            weight_args = [
                column.to_numpy() for column in group_batch.columns[n_columns + 1 :]
            ]
            yield group_id, compute_batch_moments(
                group_batch.select(range(n_columns)), *weight_args
            )

    return aggregate_moments(input_df, compute_partials)


def aggregate_moments(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Iterable[tuple[int, Moments]]]
) -> dict[int, Moments]:
    """Apply ``batch_fn`` to each Arrow batch and merge the resulting moments by group ID."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, Moments] = defaultdict(Moments)
        for batch in batches:
            for group_id, moments in batch_fn(batch):
                totals[group_id] += moments
        yield _to_record_batch(totals)

    schema = from_arrow_schema(_RECORD_SCHEMA)
    merged = (
        df.mapInArrow(aggregate_partition, schema)
        .withColumn(
            "lane", expr(f"spark_partition_id() div {MERGE_BUCKETS} % {MERGE_BUCKETS}")
        )
        .groupBy("lane")
        .applyInArrow(_merge_record_batches, schema)
        .repartition(1)
        .mapInArrow(_merge_record_batches, schema)
    )
    return dict(sorted(_sum_moment_records(merged.toArrow().to_batches()).items()))


def compute_batch_moments(
    batch: pa.RecordBatch, weights: np.ndarray | None = None
) -> Moments:
    """Compute the moments of an Arrow batch that has no missing values."""
    if not batch.num_rows:
        return Moments()
    numeric_cols = {}
    indicators = []
    level_indices = []
    for name, column in zip(batch.schema.names, batch.columns):
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            encoded = column.dictionary_encode()
            level_indices.append(
                encoded.indices.to_numpy().astype(np.int64) + len(indicators)
            )
            indicators += [
                Term(name, level) for level in encoded.dictionary.to_pylist()
            ]
        else:
            numeric_cols[name] = column.to_numpy(zero_copy_only=False)

    # Shift by the first row so that constant columns centre to exactly zero.
    values = np.array(list(numeric_cols.values()), dtype=float).reshape(
        -1, batch.num_rows
    )
    shifted = values - values[:, :1]
    shifted_mean = (
        np.average(shifted, axis=1, weights=weights) if numeric_cols else np.zeros(0)
    )
    centred = shifted - shifted_mean[:, None]
    weighted = centred if weights is None else centred * weights
    n = batch.num_rows if weights is None else float(weights.sum())

    counts = np.zeros(len(indicators))
    sums = np.zeros((len(numeric_cols), len(indicators)))
    for indices in level_indices:
        counts += np.bincount(indices, weights, len(indicators))
        for level_sums, deviations in zip(sums, weighted):
            level_sums += np.bincount(indices, deviations, len(indicators))
    term_indices = [len(numeric_cols) + indices for indices in level_indices]
    pairs = [
        _count_pairs(left, right, weights)
        for left, right in permutations(term_indices, 2)
    ]
    return Moments(
        n,
        (*map(Term, numeric_cols), *indicators),
        np.concatenate([values[:, 0] + shifted_mean, counts / n]),
        np.vstack([weighted @ centred.T, sums.T]),
        np.concatenate([np.zeros(0, _PAIR_DTYPE), *pairs]),
    )


def _compute_narrow_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    pairs = [sorted(pair) for pair in product(columns, repeat=2)]
    n, mean, covariance = (
        df.where(reduce(and_, map(is_finite, columns)))
        .agg(
            count("*"),
            array(*(avg(named(column)) for column in columns)),
            array(*(covar_pop(*map(named, pair)) for pair in pairs)),
        )
        .first()
    )
    terms = tuple(Term(column) for column in columns)
    if not n:
        return Moments().select(terms)
    return Moments(
        n, terms, np.array(mean), n * np.reshape(covariance, (len(terms), -1))
    )


def _count_pairs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    keys, inverse = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
    pairs = np.empty(len(keys), _PAIR_DTYPE)
    pairs["one"], pairs["other"] = keys >> 32, keys & 0xFFFFFFFF
    pairs["rows"] = np.bincount(inverse, weights, len(keys))
    return pairs


def _merge_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield _to_record_batch(_sum_moment_records(batches))


def _to_record_batch(moments_by_group: Mapping[int, Moments]) -> pa.RecordBatch:
    records = [
        {
            "group": group_id,
            "n": moments.n,
            "variables": [term.variable for term in moments.terms],
            "levels": [term.level for term in moments.terms],
            "mean": moments.mean,
            "cross": moments.cross.ravel(),
            "pairs": moments.pairs.tobytes(),
        }
        for group_id, moments in moments_by_group.items()
    ]
    return pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _sum_moment_records(batches: Iterable[pa.RecordBatch]) -> dict[int, Moments]:
    totals: dict[int, Moments] = defaultdict(Moments)
    for batch in batches:
        for record in batch.to_struct_array():
            terms = tuple(
                map(Term, record["variables"].as_py(), record["levels"].as_py())
            )
            mean, cross = (record[name].values.to_numpy() for name in ("mean", "cross"))
            n = record["n"].as_py()
            pairs = np.frombuffer(record["pairs"].as_py(), _PAIR_DTYPE)
            cross = cross.reshape(len(terms), record["levels"].values.null_count)
            moments = Moments(
                int(n) if n.is_integer() else n, terms, mean, cross, pairs
            )
            totals[record["group"].as_py()] += moments
    return totals
