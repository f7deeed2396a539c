"""Output directories with atomic table writes.

Each table is written under ``_staging``, renamed into place and never overwritten. An interrupted
job can therefore be rerun: it reuses existing tables and writes the missing ones. This requires
a file system with atomic directory renames, and a single writer per output directory at a time.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfit.runtime import run_parallel_named, new_checkpoint_path
from tallyfit.sources.files import HadoopPath

log = logging.getLogger(__name__)

TableBuilder = Callable[[], DataFrame]


class TableStore:
    """A directory of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        job_name: str,
        output: str | None,
        input_paths: Sequence[str],
        settings: object = None,
    ) -> TableStore:
        """Open a job's output directory, or a new checkpoint subdirectory if ``output`` is None.

        Reject a directory initialised with a different job, inputs or settings, because
        resuming there would mix stale results with new ones.
        """
        if output is None:
            return cls(spark, new_checkpoint_path(spark, job_name))
        store = cls(spark, output)
        store.claim("_run", input_paths, (job_name, settings))
        return store

    def claim(
        self, name: str, input_paths: Sequence[str], settings: object = None
    ) -> None:
        """Record a fingerprint of the inputs and settings under ``name``; raise on a mismatch."""
        fingerprint = repr(
            (
                [HadoopPath(self.spark, path).fingerprint() for path in input_paths],
                settings,
            )
        )
        digest = hashlib.sha256(fingerprint.encode()).hexdigest()
        if set(self.names(name)) - {digest}:
            raise ValueError(
                f"{self.root} holds the results of other inputs or settings"
            )
        HadoopPath(self.spark, self.path(f"{name}/{digest}")).make_folder()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> TableStore:
        return TableStore(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return HadoopPath(self.spark, self.path(name)).exists()

    def names(self, subdir: str) -> list[str]:
        return HadoopPath(self.spark, self.path(subdir)).children()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str, builder: TableBuilder) -> DataFrame:
        """Return a stored table, first publishing the result of ``builder`` if it is missing."""
        if self.has(name):
            log.info("reusing %s", self.path(name))
            return self.read(name)
        df = builder()
        staging_path = self.path(f"_staging/{uuid.uuid4().hex}")
        df.write.parquet(staging_path)
        HadoopPath(self.spark, staging_path).move_to(
            HadoopPath(self.spark, self.path(name))
        )
        log.info("published %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def tables(self, builders: Mapping[str, TableBuilder]) -> dict[str, DataFrame]:
        """Run :meth:`table` in parallel for several independent tables."""
        return run_parallel_named(
            self.spark,
            {
                name: partial(self.table, name, builder)
                for name, builder in builders.items()
            },
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`table`, but take a DataFrame instead of a builder."""
        return self.table(name, lambda: df)


class SnapshotTable:
    """A versioned table stored as one snapshot per batch ID, starting at ``first``.

    Readers always see a complete snapshot. If ``keep`` is set, only the latest ``keep`` snapshots
    published by this instance are retained. Pre-existing snapshots, such as those from a previous
    run, are never deleted.
    """

    def __init__(
        self, store: TableStore, name: str, first: int = 0, keep: int | None = None
    ):
        if keep is not None and keep < 2:
            raise ValueError(
                "keep at least two snapshots, so that readers of the last can finish"
            )
        self._store = store
        self._name = name
        self._first = first
        self._keep = keep
        self._published: deque[HadoopPath] = deque()

    def numbers(self) -> list[int]:
        return sorted(
            int(name) for name in self._store.names(self._name) if name.isdigit()
        )

    def read(self, batch_id: int) -> DataFrame:
        return self._store.read(self._snapshot(batch_id))

    def latest(self) -> DataFrame | None:
        """Return the latest snapshot, or None if there are no snapshots."""
        batch_ids = self.numbers()
        return self.read(batch_ids[-1]) if batch_ids else None

    def publish(self, batch_id: int, builder: TableBuilder) -> DataFrame:
        """Publish the result of ``builder`` as snapshot ``batch_id``, unless it already exists."""
        name = self._snapshot(batch_id)
        apply_retention = self._keep is not None and not self._store.has(name)
        snapshot = self._store.table(name, builder)
        if apply_retention:
            self._published.append(
                HadoopPath(self._store.spark, self._store.path(name))
            )
            if len(self._published) > self._keep:
                self._published.popleft().remove()
        return snapshot

    def advance(
        self, batch_id: int, update: Callable[[DataFrame | None], DataFrame]
    ) -> DataFrame:
        """Call :meth:`publish` with ``update(previous snapshot)``. Batch IDs must be consecutive."""

        def build_snapshot() -> DataFrame:
            if self._store.has(self._snapshot(batch_id - 1)):
                return update(self.read(batch_id - 1))
            if batch_id == self._first and not self.numbers():
                return update(None)
            raise ValueError(
                f"batch {batch_id} is out of turn for {self._store.path(self._name)}"
            )

        return self.publish(batch_id, build_snapshot)

    def _snapshot(self, batch_id: int) -> str:
        return f"{self._name}/{batch_id:010d}"
