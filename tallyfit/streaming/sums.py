"""Running sums for high-cardinality keys, where a full rewrite per batch is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.operators.reshape import union_by_name
from tallyfit.sources.store import SnapshotTable, TableStore

# Compact the deltas into the totals after this many batches to bound the read cost.
FOLD_EVERY = 16


class RunningSums:
    """Sums per key, stored as periodically compacted ``totals`` and per-batch deltas (``additions``).

    Data a run wrote before its last two compactions is no longer read and is deleted.
    """

    def __init__(self, store: TableStore, key: str):
        self._root = store.root
        self._key = key
        self._additions = SnapshotTable(store, "additions", keep=2 * FOLD_EVERY)
        self._totals = SnapshotTable(store, "totals", keep=2)

    def add(self, batch_id: int, batch_sums: DataFrame) -> None:
        """Add one batch's sums. Idempotent for a given batch ID."""
        self._additions.publish(batch_id, lambda: batch_sums)
        if (batch_id + 1) % FOLD_EVERY == 0:
            self._totals.publish(batch_id, self.current)

    def current(self) -> DataFrame:
        """Return the sums over all batches so far."""
        compacted_id = max(self._totals.numbers(), default=-1)
        partials = [self._totals.read(compacted_id)] if compacted_id >= 0 else []
        partials += [
            self._additions.read(batch_id)
            for batch_id in self._additions.numbers()
            if batch_id > compacted_id
        ]
        if not partials:
            raise FileNotFoundError(f"no batch has finished in {self._root}")
        sum_exprs = [
            F.sum(name).alias(name) for name in partials[0].columns if name != self._key
        ]
        return union_by_name(partials).groupBy(self._key).agg(*sum_exprs)
