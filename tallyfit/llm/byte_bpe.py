"""Byte-level BPE encoding and decoding of a corpus, using a rank file and a split pattern.

Rows are processed independently with no shuffle, so null ids and duplicate rows pass through.
Null text produces no token ids, and long texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyfit.llm import batches
from tallyfit.llm.corpus import cache_per_worker, select_texts
from tallyfit.llm.prefix_bpe import PrefixEncoder, parse_ranks
from tallyfit.llm.tokens import CachingWordEncoder

# Pre-tokenisation pattern used to train byte-level vocabularies. Matches contractions, letters,
# digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Codec:
    """Encodes Arrow string arrays as lists of token ids, and decodes those back to bytes."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = parse_ranks(rank_file)
        self._encoder = PrefixEncoder(ranks)
        self._pieces = regex.compile(pattern)
        if self._pieces.groups:
            raise ValueError("the split pattern may not have capturing groups")
        self._words = CachingWordEncoder(
            self._encode_words, by_word=pattern == SPLIT_PATTERN
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return batches.list_array(*self._words.encode(texts))

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_in_range, flat_ids, None))
        offsets = batches.lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        )
        return pc.binary_join(batches.list_array(tokens, offsets), b"")

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        split = self._pieces.findall
        encode = self._encoder.encode
        ids = [
            [rank for piece in split(word) for rank in encode(piece.encode())]
            for word in words
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )


def encode(
    docs: DataFrame, rank_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, encoding each match of ``pattern`` independently."""
    get_codec = cache_per_worker(
        docs.sparkSession, Codec, Path(rank_file).read_bytes(), pattern
    )

    def encode_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.portions(input_batches):
            yield batches.append_columns(
                batch.select(["doc_id"]), ids=get_codec().encode(batch["text"])
            )

    return select_texts(docs).mapInArrow(
        encode_partition, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, rank_file: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` bytes: empty for null ``ids``, null for an unknown id."""
    get_codec = cache_per_worker(
        encoded_df.sparkSession, Codec, Path(rank_file).read_bytes()
    )

    def decode_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            decoded = get_codec().decode(batch["ids"])
            yield batches.append_columns(batch.select(["doc_id"]), decoded=decoded)

    input_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return input_df.mapInArrow(decode_partition, "doc_id long, decoded binary")


def round_trip(
    docs: DataFrame, rank_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``ids`` and ``decoded`` bytes."""
    get_codec = cache_per_worker(
        docs.sparkSession, Codec, Path(rank_file).read_bytes(), pattern
    )

    def round_trip_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.portions(input_batches):
            ids = get_codec().encode(batch["text"])
            decoded = get_codec().decode(ids)
            yield batches.append_columns(
                batch.select(["doc_id"]), ids=ids, decoded=decoded
            )

    return select_texts(docs).mapInArrow(
        round_trip_partition, "doc_id long, ids array<int>, decoded binary"
    )
