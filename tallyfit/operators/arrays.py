"""Distributed element-wise sums of fixed-size arrays computed from Arrow record batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum number of partial sums collected to the driver; any more are tree-reduced first.
FETCHED_PARTS = 32
_PARTS_PER_TASK = 64


def sum_over_batches(
    frame: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the flat double arrays from ``batch_fn`` over a non-empty, materialised DataFrame."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_to_record_batch(map(batch_fn, batches))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_to_record_batch(_decode_arrays(batches))

    partial_sums_df = frame.mapInArrow(sum_partition, "total binary")
    n_partitions = frame.rdd.getNumPartitions()
    while n_partitions > FETCHED_PARTS:
        n_partitions = math.ceil(n_partitions / _PARTS_PER_TASK)
        partial_sums_df = partial_sums_df.repartition(n_partitions).mapInArrow(
            merge_partial_sums, "total binary"
        )
    return sum(_decode_arrays(partial_sums_df.toArrow().to_batches()))


def _sum_to_record_batch(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(arrays)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"total": [total.tobytes()]})


def _decode_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from map(np.frombuffer, batch["total"].to_pylist())
