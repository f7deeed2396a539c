"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the character n-grams, of all lengths up to a limit, that two texts share,
normalised to 1 for identical texts (the blended-spectrum presence kernel). Texts are compared
only with a fixed number of landmark texts (the Nystroem method), and a one-vs-rest regression is
fitted for each language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from tallyfit.functions.literals import lookup_number
from tallyfit.llm import batches
from tallyfit.llm.corpus import checkpoint_with_cleanup, select_texts
from tallyfit.runtime import broadcasting, collect_bounded

UNDETERMINED = "und"
# Each language needs its own regression and sample quota; more labels are treated as bad input.
MAX_LANGUAGES = 2_000
# Texts are counted in log-scale bands of their hash, each about 2% wider than the previous one.
_BANDS_PER_DOUBLING = 32
_CELLS_PER_CHUNK = 1 << 22
_EXAMPLES_PER_TASK = 2_000


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` lower-cased characters into ``2 ** bits`` features."""

    longest: int = 4
    bits: int = 15

    def portions(
        self, batch_iter: Iterator[pa.RecordBatch], column: str
    ) -> Iterator[pa.RecordBatch]:
        """Rechunk the batches to bound the size of each presence matrix."""
        max_bytes = batches.CHUNK_BYTES // 4
        return batches.portions(
            batch_iter, column, max_bytes, (max_bytes << self.bits) // _CELLS_PER_CHUNK
        )

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix with one row per text, marking the n-grams it contains."""
        code_points, offsets = batches.code_points(pc.utf8_lower(texts))
        # A trailing sentinel cell absorbs the n-grams that would cross into the next text.
        flat_matrix = np.zeros((len(texts) << self.bits) + 1, bool)
        row_starts = batches.parent_indices(offsets) << self.bits
        hashes = np.zeros(len(code_points), np.uint32)
        for shift in range(min(self.longest, len(code_points))):
            hashes = (
                hashes[: len(code_points) - shift] + code_points[shift:]
            ) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> np.uint32(15)
            indices = row_starts[: len(hashes)] + (hashes >> np.uint32(32 - self.bits))
            crossing = (offsets[1:-1, None] - np.arange(1, shift + 1)).ravel()
            indices[crossing[(crossing >= 0) & (crossing < len(indices))]] = -1
            flat_matrix[indices] = True
        return flat_matrix[:-1].reshape(len(texts), -1)


@dataclass(frozen=True)
class LanguageModel:
    """One regression per language. The kernel is an inner product of presence vectors, so the
    product of the landmarks and their coefficients is precomputed as ``weights``."""

    spectrum: NgramHasher
    languages: list[str]
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    examples_per_language: int = 1_000,
    num_landmarks: int = 384,
    ridge: float = 0.1,
    hasher: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a bounded, deterministic sample.

    Each language contributes up to ``examples_per_language`` texts and an equal share of
    ``num_landmarks``. Rows with a null language or no letters are ignored.
    """
    training_df = _select_training_rows(labelled_df)
    band_counts = _count_texts_per_band(training_df)
    languages = list(band_counts)
    if not languages:
        return LanguageModel(hasher, [], np.zeros((1 << hasher.bits, 0), np.float32))
    examples = checkpoint_with_cleanup(
        _with_ngram_features(
            training_df.where(_is_sampled(band_counts, examples_per_language)), hasher
        )
    )
    landmarks = examples.frame.where(
        _is_sampled(band_counts, num_landmarks // len(languages))
    ).toArrow()
    basis = _normalise_rows(
        _unpack_ngrams(landmarks.sort_by("draw")["grams"].combine_chunks())
    )

    num_partitions = examples.rows // _EXAMPLES_PER_TASK + 1
    products = _kernel_products(
        examples.frame.coalesce(num_partitions), basis, languages, hasher
    )
    gram, targets = np.split(products, [len(basis)], axis=1)
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis @ basis.T), targets, rcond=1e-10
    )[0]
    return LanguageModel(hasher, languages, basis.T @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, the top regression output clipped to 0..1.

    Predictions use only the text, without truncation. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if the model is empty. Ties go to the first language
    by name. Rows are scored independently, so null ids and duplicate rows pass through.
    """
    hasher = model.spectrum
    labels = [*model.languages, UNDETERMINED]
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def predict(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hasher.portions(batch_iter, "text"):
            outputs = (
                _normalise_rows(hasher.presence(batch["text"]))
                @ broadcast_weights.value
            )
            has_letter = pc.match_substring_regex(batch["text"], r"\pL")
            undetermined_scores = np.where(
                has_letter.to_numpy(zero_copy_only=False), -np.inf, np.inf
            )
            label_indices = np.column_stack([outputs, undetermined_scores]).argmax(
                axis=1
            )
            scores = outputs.max(axis=1, initial=0).clip(0, 1) * (
                label_indices < len(labels) - 1
            )
            yield batches.append_columns(
                batch.select(["doc_id"]),
                lang_pred=pa.array(labels).take(label_indices),
                score=scores.astype(np.float64),
            )

    return select_texts(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def _select_training_rows(labelled_df: DataFrame) -> DataFrame:
    """Select valid training rows, adding a text hash for sampling (``draw``) and its ``band``."""
    return (
        select_texts(labelled_df, lang=col("lang").cast("string"))
        .where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("lang", shiftrightunsigned(xxhash64("text"), 1).alias("draw"), "text")
        .withColumn("band", floor(log2(col("draw") + 1.0) * _BANDS_PER_DOUBLING))
    )


def _count_texts_per_band(training_df: DataFrame) -> dict[str, dict[int, int]]:
    counts_df = training_df.groupBy("lang", "band").agg(count_distinct("draw"))
    max_rows = MAX_LANGUAGES * 64 * _BANDS_PER_DOUBLING
    band_counts = defaultdict(dict)
    for lang, band, num_texts in sorted(
        collect_bounded(counts_df, max_rows, "bands of languages")
    ):
        band_counts[lang][band] = num_texts
    if len(band_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    return band_counts


def _is_sampled(band_counts: Mapping[str, Mapping[int, int]], max_texts: int) -> Column:
    """Match each language's first band, plus later ones while the total is within ``max_texts``."""
    cutoff_bands = {}
    for lang, counts in band_counts.items():
        eligible_bands = (
            band
            for band, total in zip(counts, accumulate(counts.values()))
            if total <= max_texts
        )
        cutoff_bands[lang] = max(eligible_bands, default=min(counts))
    return col("band") <= lookup_number(cutoff_bands, "lang")


def _with_ngram_features(sample_df: DataFrame, hasher: NgramHasher) -> DataFrame:
    """Deduplicate texts per language and replace each with bit-packed features, ``grams``."""

    def featurise(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hasher.portions(batch_iter, "text"):
            packed = np.packbits(hasher.presence(batch["text"]), axis=1)
            ngrams = batches.binary_array(
                packed.ravel(), np.arange(len(packed) + 1) * len(packed.T)
            )
            yield batches.append_columns(batch.drop_columns("text"), grams=ngrams)

    deduplicated_df = sample_df.dropDuplicates(["lang", "draw"])
    return deduplicated_df.mapInArrow(
        featurise, "lang string, draw long, band long, grams binary"
    )


def _kernel_products(
    examples_df: DataFrame, basis: np.ndarray, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    """Compute ``[K'K | K'Y]`` for the kernel matrix ``K`` and the one-hot language labels ``Y``."""
    shape = len(basis), len(basis) + len(languages)
    with broadcasting(
        examples_df.sparkSession, np.packbits(basis > 0, axis=1)
    ) as broadcast_basis:

        def sum_products(
            batch_iter: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            landmarks = _normalise_rows(np.unpackbits(broadcast_basis.value, axis=1))
            for batch in hasher.portions(batch_iter, "grams"):
                kernel = (
                    _normalise_rows(_unpack_ngrams(batch["grams"])) @ landmarks.T
                ).astype(np.float64)
                label_indices = pc.index_in(
                    batch["lang"], pa.array(languages)
                ).to_numpy()
                total += kernel.T @ np.hstack(
                    [kernel, label_indices[:, None] == np.arange(len(languages))]
                )
            yield pa.record_batch({"total": [total.tobytes()]})

        partial_sums = examples_df.mapInArrow(
            sum_products, "total binary"
        ).toLocalIterator(True)
        return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def _unpack_ngrams(packed_ngrams: pa.Array) -> np.ndarray:
    return np.unpackbits(batches.flat_bytes(packed_ngrams)[0]).reshape(
        len(packed_ngrams), -1
    )


def _normalise_rows(presence: np.ndarray) -> np.ndarray:
    rows = presence.view(np.uint8).astype(np.float32)
    rows *= 1 / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows
