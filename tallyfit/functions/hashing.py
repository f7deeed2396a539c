"""Deterministic pseudo-random values from seeded hashes of row keys.

Hashing the key gives each row the same value regardless of ordering, partitioning or task
retries. ``rand()`` does not guarantee this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyfit.functions.names import named


def seeded_hash(key: str, seed: int, salt: str) -> Column:
    """Hash a key to 64 bits, independently for each salt. Distinct bigint keys never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), named(key))


def assign_fold(key: str, n_folds: int, seed: int) -> Column:
    """Assign a cross-validation fold uniformly from 1 to ``n_folds``."""
    return (pmod(seeded_hash(key, seed, f"{n_folds} folds"), lit(n_folds)) + 1).cast(
        "int"
    )
