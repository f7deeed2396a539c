"""Process Arrow text batches as flat NumPy arrays, in chunks that bound task memory.

A list of lists is stored as flattened values plus ``offsets``, which has ``n_lists + 1`` entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
_ROW_OVERHEAD_BYTES = 64


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, where ``codes`` index into ``distinct``."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array


def portions(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    row_overhead_bytes: int = _ROW_OVERHEAD_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` in ``column``."""
    for batch in batches:
        if batch.num_rows:
            byte_offsets = lengths_to_offsets(
                byte_lengths(batch[column]) + row_overhead_bytes
            )[:-1]
            for start, end in pairwise(
                [*run_starts(byte_offsets // chunk_bytes), batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch],
    key: str,
    column: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Chunk rows sorted by ``key`` like :func:`portions`, keeping equal keys in the same chunk."""
    pending = []
    for input_batch in batches:
        if input_batch.num_rows:
            batch = (
                pa.concat_batches([*pending, input_batch]) if pending else input_batch
            )
            group_starts = run_starts(batch[key].to_numpy())
            byte_offsets = lengths_to_offsets(
                byte_lengths(batch[column]) + _ROW_OVERHEAD_BYTES
            )[group_starts]
            chunk_starts = group_starts[run_starts(byte_offsets // chunk_bytes)]
            for start, end in pairwise(chunk_starts):
                yield batch.slice(start, end - start)
            pending = [batch.slice(chunk_starts[-1])]
    yield from pending


def append_columns(
    batch: pa.RecordBatch, **new_columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return the batch with the given columns appended."""
    return pa.record_batch(
        {**dict(zip(batch.schema.names, batch.columns)), **new_columns}
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and offsets of a string or binary array that has no nulls."""
    binary_values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_values) + 1, binary_values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points and offsets of a string array."""
    decoded = str(flat_bytes(texts)[0].data, "utf-8")
    lengths = pc.utf8_length(texts).to_numpy()
    return np.frombuffer(decoded.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        lengths
    )


def to_python_bytes(values: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy array of Python ``bytes``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with the raw bytes of each numeric list as one value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    is_word = byte_lengths(tokens) > 0
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return EncodedWords(
        encoded.indices.to_numpy()[is_word], offsets, encoded.dictionary
    )


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, for use in sequence hashing."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
