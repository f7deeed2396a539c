"""Helpers for multi-step jobs: checkpointing, size estimation, caching and bounded collects."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from tallyfit.functions.names import named
from tallyfit.session import MAX_BROADCAST_BYTES, MAX_ROWS_PER_TASK

K = TypeVar("K")
V = TypeVar("V")

# Bytes per field in Spark's row format, excluding variable-length data.
FIELD_BYTES = 8
MAX_CONCURRENT_JOBS = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting. It gets a temporary folder,
    which goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyfit-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with measured upper bounds on its size, used to choose an execution strategy.

    Each use broadcasts it again, so its size times ``uses`` counts against the broadcast limit.
    """

    frame: DataFrame
    rows: int
    text_bytes: int = 0
    figures: Mapping[str, Any] = field(default_factory=dict)
    uses: int = 1

    @property
    def fits_broadcast(self) -> bool:
        fixed_bytes = self.rows * FIELD_BYTES * (len(self.frame.columns) + 1)
        broadcast_bytes = self.uses * (fixed_bytes + self.text_bytes)
        return broadcast_bytes <= MAX_BROADCAST_BYTES.of(self.frame.sparkSession)

    def select(self, *columns: Column | str) -> SizedFrame:
        """Project the DataFrame; the selected columns must not exceed ``text_bytes``."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: str, at_most: int | None = None) -> SizedFrame:
        """Filter the DataFrame; ``at_most`` is an optional known upper bound on matching rows."""
        max_rows = self.rows if at_most is None else min(self.rows, at_most)
        return SizedFrame(
            self.frame.where(condition), max_rows, self.text_bytes, uses=self.uses
        )


def size_aggregates(frame: DataFrame) -> list[Column]:
    """Return aggregates for ``rows`` and ``text_bytes``, the size of variable-length values."""
    lengths = []
    for column in frame.schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            lengths.append(octet_length(named(column.name)))
        elif not isinstance(column.dataType, AtomicType):
            lengths.append(octet_length(to_json(named(column.name))) * FIELD_BYTES)
    text_bytes = sum((coalesce(F.sum(length), lit(0)) for length in lengths), lit(0))
    return [count("*").alias("rows"), text_bytes.alias("text_bytes")]


def measure_size(frame: DataFrame) -> SizedFrame:
    """Measure the size of a DataFrame that is cheap to rescan, such as a stored table."""
    return SizedFrame(frame, *frame.agg(*size_aggregates(frame)).first())


def materialise(frame: DataFrame, **metrics: Column) -> SizedFrame:
    """Checkpoint a DataFrame to the shared directory, measuring its size in the same pass.

    The result has no lineage and survives executor loss. Extra aggregates passed as keyword
    arguments are also computed in that pass and returned in ``SizedFrame.figures``.
    """
    get_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = frame.observe(
        observation, *size_aggregates(frame), *metric_cols
    ).checkpoint()
    observed = dict(observation.get)
    return SizedFrame(
        checkpointed_df, observed.pop("rows"), observed.pop("text_bytes"), observed
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block; lost partitions are recomputed from lineage."""
    if frame.storageLevel.useMemory or frame.storageLevel.useDisk:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def broadcasting(spark: SparkSession, value: V) -> Iterator[Broadcast[V]]:
    """Broadcast a small value, such as a model, and destroy the broadcast variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )


def estimate_num_partitions(spark: SparkSession, num_rows: float) -> int:
    """Return a partition count that respects the per-task row limit and uses every core."""
    return max(
        math.ceil(num_rows / MAX_ROWS_PER_TASK.of(spark)),
        spark.sparkContext.defaultParallelism,
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of rows without triggering a Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that their short stages overlap."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def memoize(action: Callable[[], V]) -> Callable[[], V]:
    """Return a thread-safe wrapper that runs ``action`` on first call and caches the result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def wrapper() -> V:
        with lock:
            return cached_action()

    return wrapper


def run_parallel_named(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Like :func:`run_parallel`, but with actions and results keyed by name."""
    return dict(zip(actions, run_parallel(spark, *actions.values())))
