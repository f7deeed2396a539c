"""Packing of documents into training sequences, using best-fit decreasing with lower bounds.

Pieces are hashed into partitions of bounded size, and each is packed by one task. A partition
that reaches its lower bound is optimal and final. In the others, full sequences are kept, and the
remaining pieces of adjacent partitions are merged and repacked. Only lengths are shuffled at this
stage; token ids are joined to their sequences in :func:`assemble_sequences`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyfit.functions.names import named
from tallyfit.llm import batches
from tallyfit.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from tallyfit.llm.corpus import (
    select_texts_with_id,
    checkpoint_with_cleanup,
    unpack_carried_columns,
)
from tallyfit.llm.tokens import broadcast_encoder

log = logging.getLogger(__name__)

_PIECE_COLUMNS = ["doc_id", "piece", "length"]
# A sequence id encodes its partition, round and bin as bit fields.
_ROUND_BITS, _BIN_BITS = 4, 28


def split_documents(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` as little-endian 32-bit
    integers. All pieces except a document's first are full. Null text yields only ``end_id``.
    Rows with a null id are dropped, and duplicate rows are split independently.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.portions(batch_iter):
            token_ids, offsets = get_encoder().encode(batch["text"], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
            piece_indices = batches.concat_ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            bounds = np.append(
                0,
                offsets[row_indices + 1]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity,
            )
            yield batches.append_columns(
                batch.select(["doc_id"]).take(row_indices),
                piece=piece_indices.astype(np.int32),
                start=bounds[:-1] - offsets[row_indices],
                length=np.diff(bounds),
                ids=batches.binary_array(token_ids.astype("<u4"), bounds),
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts_with_id(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    pieces_per_partition: int = 100_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Also adds ``gap``, the number of sequences by which the piece's final partition exceeded its
    lower bound; 0 means that partition is optimal. Partitions start with about
    ``pieces_per_partition`` pieces and at most double in each of up to ``max_repack_rounds``
    rounds. Ties in length are broken by id, so the result is deterministic. Any other columns are
    shuffled with the rows, so drop large ones first.
    """
    if not 0 <= max_repack_rounds < 1 << _ROUND_BITS:
        raise ValueError(f"exchanges must lie between 0 and {(1 << _ROUND_BITS) - 1}")
    extra_columns = [
        named(name) for name in pieces.columns if name not in _PIECE_COLUMNS
    ]
    carried_columns = [struct(*extra_columns).alias("carried")] if extra_columns else []
    invalid_count = count_if(~coalesce(col("length").between(1, capacity), lit(False)))
    checkpointed = checkpoint_with_cleanup(
        pieces.select(*_PIECE_COLUMNS, *carried_columns), misfits=invalid_count
    )
    if checkpointed.figures["misfits"]:
        raise ValueError(
            f"{checkpointed.figures['misfits']} pieces have no length from 1 to {capacity}"
        )

    num_partitions = checkpointed.rows // pieces_per_partition + 1
    placeholder_columns = {
        name: lit(-1).cast("long") for name in ("sequence_id", "offset", "gap")
    }
    pool_id = pmod(xxhash64("doc_id", "piece"), lit(num_partitions))
    pending_df = checkpointed.frame.withColumns(
        {"pool": pool_id, **placeholder_columns, "is_open": lit(True)}
    )
    finalised_dfs = []
    for round_no in range(max_repack_rounds + 1):
        packed = checkpoint_with_cleanup(
            _repack_pools(pending_df, capacity, round_no),
            still_open=count_if("is_open"),
        )
        num_open = packed.figures["still_open"]
        log.info("packed %d pieces, of which %d may still move", packed.rows, num_open)
        if (
            round_no == max_repack_rounds
            or num_partitions <= 1 << round_no
            or not num_open
        ):
            finalised_dfs.append(packed.frame)
            break
        finalised_dfs.append(packed.frame.where("NOT is_open"))
        pending_df = packed.frame.where("is_open").withColumn(
            "pool", expr("pool div 2")
        )
    return unpack_carried_columns(
        reduce(DataFrame.union, finalised_dfs).drop("pool", "is_open")
    )


def assemble_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join placements to their pieces and concatenate the token ``ids`` of each ``sequence_id``."""
    tokens_df = pieces.select(*_PIECE_COLUMNS, "ids").dropDuplicates(_PIECE_COLUMNS)
    ordered_parts = sort_array(collect_list(struct("offset", "ids")))["ids"]
    token_ids = aggregate(ordered_parts, lit(b""), lambda acc, part: concat(acc, part))
    joined_df = placements.select(*_PIECE_COLUMNS, "sequence_id", "offset").join(
        tokens_df, _PIECE_COLUMNS
    )
    return joined_df.groupBy("sequence_id").agg(token_ids.alias("ids"))


def _repack_pools(pending_df: DataFrame, capacity: int, round_no: int) -> DataFrame:
    """Repack each pool, keeping the previous packing unless the new one uses fewer sequences."""

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in _PIECE_COLUMNS])
        lengths = pool["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        sequence_ids = bins + (
            (pool["pool"][0].as_py() << _ROUND_BITS | round_no) << _BIN_BITS
        )
        previous_ids, previous_bins = np.unique(
            pool["sequence_id"].to_numpy(), return_inverse=True
        )
        if round_no and len(previous_ids) <= bins.max() + 1:
            sequence_ids = previous_ids[previous_bins]
            bins = previous_bins
            offsets = pool["offset"]
        gap = bins.max() + 1 - bin_count_lower_bound(lengths, capacity)
        placement = {
            "sequence_id": sequence_ids,
            "offset": offsets,
            "gap": np.full(len(bins), gap),
            "is_open": (np.bincount(bins, lengths)[bins] < capacity) & (gap > 0),
        }
        return pa.table({**dict(zip(pool.column_names, pool.columns)), **placement})

    return pending_df.groupBy("pool").applyInArrow(
        pack_pool, pending_df.schema.toNullable()
    )
