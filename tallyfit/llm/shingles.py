"""Word shingling, MinHash signatures, and pairwise comparison within a block of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyfit.llm.batches import (
    to_python_bytes,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    mix_uint64,
    split_words,
)

_SHINGLES_PER_STEP = 256
# Signature filter tolerance in standard deviations; a pair at the threshold fails once in a million.
_SIGNATURE_SLACK = 5.0


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent``. A pair with similarity ``s`` shares no band with probability
    ``(1 - s ** band_rows) ** bands``: by default 2e-6 at the threshold and 5e-9 at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be positive")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")

    @cached_property
    def _coefficients(self) -> np.ndarray:
        shape = (2, self.bands * self.band_rows)
        return np.random.default_rng(self.seed).integers(0, 1 << 64, shape, np.uint64)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        words = split_words(pc.ascii_lower(texts))
        pad = self.shingle_words - 1
        distinct_words = to_python_bytes(words.distinct)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
        )
        # Zero-pad each text so that one with too few words still yields a single shingle.
        padded = np.zeros(len(words.codes) + pad * (len(texts) + 1), np.uint64)
        positions = np.arange(len(words.codes)) + pad * parent_indices(words.offsets)
        padded[positions] = word_hashes[words.codes]
        hashes = padded[: len(padded) - pad]
        for step in range(1, pad + 1):
            hashes = mix_uint64(hashes) + padded[step : step + len(hashes)]

        shingle_sets = []
        for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            n_shingles = max(end - start - pad, min(end - start, 1))
            sorted_hashes = np.sort(hashes[start + row * pad :][:n_shingles])
            shingle_sets.append(sorted_hashes[run_starts(sorted_hashes)])
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's signature under the universal hash ``(a * x + b mod 2**64) div 2**32``."""
        multipliers, addends = self._coefficients
        min_hashes = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            keys = shingles >> np.uint64(32)
            for start in range(0, len(keys), _SHINGLES_PER_STEP):
                hashes = keys[start : start + _SHINGLES_PER_STEP, None] * multipliers
                hashes += addends
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return min_hashes >> np.uint64(32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH key per band of each signature; different bands never share a key."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix_uint64(keys) + signatures[:, row :: self.band_rows]
        return keys.view(np.int64)

    def spanning_links(
        self,
        shingle_sets: list[np.ndarray],
        sketches: np.ndarray,
        labels: np.ndarray,
        n_probes: int,
    ) -> list[tuple[int, int]]:
        """Return label pairs forming a spanning forest over the near duplicates in a block.

        Each of the first ``n_probes`` documents is compared with all later ones that it is not
        already connected to. ``sketches`` holds the low byte of each MinHash value; pairs whose
        sketches agree closely enough are verified against their full shingle sets.
        """
        threshold = self.min_percent / 100
        n_hashes = sketches.shape[1]
        min_agreement = n_hashes * threshold - _SIGNATURE_SLACK * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        components = labels.copy()
        for row in range(min(n_probes, len(shingle_sets) - 1)):
            candidates = (
                row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
            )
            candidates = candidates[
                (sketches[candidates] == sketches[row]).sum(axis=1) >= min_agreement
            ]
            if len(candidates):
                candidate_shingles = np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates]
                )
                is_shared = (
                    shingle_sets[row].take(
                        np.searchsorted(shingle_sets[row], candidate_shingles),
                        mode="clip",
                    )
                    == candidate_shingles
                )
                intersection = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                union = sizes[row] + sizes[candidates] - intersection
                linked_labels = components[
                    [row, *candidates[100 * intersection >= self.min_percent * union]]
                ]
                if len(linked_labels) > 1:
                    components[np.isin(components, linked_labels)] = linked_labels.min()
        changed = components != labels
        return sorted(set(zip(labels[changed].tolist(), components[changed].tolist())))
