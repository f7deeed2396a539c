"""Read and write a tokenised corpus as seekable Zstandard files on the executors.

The output directory contains ``shards``, in the :mod:`tallyfit.llm.seekable` format, and a Parquet
``manifest`` that lists them. Each task attempt writes to unique file names. The manifest is written
last and lists only files from attempts that Spark accepted, so a lost executor or a cancelled job
may leave orphaned files but never affects what readers see.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyfit.llm import batches
from tallyfit.llm.corpus import select_texts_with_id, checkpoint_with_cleanup
from tallyfit.llm.seekable import TOKEN_ID_BYTES, FrameReader, FrameWriter
from tallyfit.llm.tokens import broadcast_encoder
from tallyfit.operators.ordering import with_running_totals
from tallyfit.sources.files import HadoopPath

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_WRITE_BUFFER_BYTES = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    shard_tokens: int = 1 << 26,
    compression_level: int = 3,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and write them in ``doc_id`` order.

    Returns the manifest, with each shard's ``file``, id range, ``n_docs``, ``n_tokens`` and global
    token offset ``start``. A shard is closed once it reaches ``shard_tokens`` tokens, but documents
    are never split across shards. A null text is encoded as just ``end_id``. Rows with a null id
    are dropped, and rows with duplicate ids are all written, ordered by text. Raises
    ``FileExistsError`` if ``output_dir`` already has a manifest.
    """
    spark = docs.sparkSession
    if HadoopPath(spark, f"{output_dir}/manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    shard_dir = HadoopPath(spark, f"{output_dir}/shards")
    shard_dir.make_folder()
    uri = shard_dir.uri()
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_documents(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        for batch in batches.portions(record_batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            frames = batches.to_python_bytes(
                batches.binary_array(ids.astype("<u4"), offsets)
            )
            yield from zip(batch["doc_id"].to_numpy().tolist(), frames)

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        documents = encode_documents(record_batches)
        partition_id = TaskContext.get().partitionId()
        for shard_index, first_doc in enumerate(documents):
            file_name = f"{partition_id:08d}-{shard_index:06d}-{uuid.uuid4().hex}.zst"
            with fs.open_output_stream(
                f"{path}/{file_name}", None, _WRITE_BUFFER_BYTES
            ) as stream:
                writer = FrameWriter(stream, compression_level)
                for doc_id, ids in chain([first_doc], documents):
                    writer.add(doc_id, ids)
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            manifest_entry = {
                "file": file_name,
                "first_doc_id": writer.doc_ids[0],
                "last_doc_id": writer.doc_ids[-1],
                "n_docs": len(writer.doc_ids),
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([manifest_entry])

    partitioned = select_texts_with_id(docs).repartitionByRange("doc_id")
    shards = checkpoint_with_cleanup(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )
    totals = with_running_totals(
        shards.frame, [], ["file"], ["n_tokens"], largest_group=shards.rows
    )
    manifest = totals.selectExpr(
        *shards.frame.columns, "n_tokens_upto - n_tokens AS start"
    )
    staging_path = HadoopPath(spark, f"{output_dir}/_manifest-{uuid.uuid4().hex}")
    manifest.write.parquet(staging_path.url)
    staging_path.move_to(HadoopPath(spark, f"{output_dir}/manifest"))
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest of a token file directory, with one row per shard."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{input_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read all documents, or only the shards and frames that contain ``doc_ids``.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` as
    little-endian 32-bit integers. Unknown ids are ignored; a corrupt frame fails the job.
    """
    manifest = read_manifest(spark, input_dir)
    uri = HadoopPath(spark, f"{input_dir}/shards").uri()
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def overlaps_requested_ids(shard: dict) -> bool:
        first_index = np.searchsorted(requested_ids, shard["first_doc_id"])
        return first_index < np.searchsorted(
            requested_ids, shard["last_doc_id"], "right"
        )

    def read_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in record_batches):
            if requested_ids is None or overlaps_requested_ids(shard):
                with fs.open_input_file(f"{path}/{shard['file']}") as file:
                    yield from _read_shard_documents(
                        FrameReader(file), shard["start"], requested_ids
                    )

    n_shards, n_tokens = manifest.agg(count("*"), F.sum("n_tokens")).first()
    n_partitions = min(
        n_shards, (n_tokens or 0) * TOKEN_ID_BYTES // batches.CHUNK_BYTES
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return manifest.repartition(max(n_partitions, 1)).mapInArrow(read_partition, schema)


def _read_shard_documents(
    reader: FrameReader, shard_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    frame_indices = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        frame_indices = frame_indices[np.isin(reader.doc_ids, requested_ids)]
    token_counts = np.diff(reader.token_offsets)
    chunk_ids = (
        batches.lengths_to_offsets(token_counts[frame_indices])[:-1]
        * TOKEN_ID_BYTES
        // batches.CHUNK_BYTES
    )
    for start, end in pairwise([*batches.run_starts(chunk_ids), len(frame_indices)]):
        chunk_frames = frame_indices[start:end]
        columns = {
            "doc_id": reader.doc_ids[chunk_frames],
            "start": shard_offset + reader.token_offsets[chunk_frames],
            "n_tokens": token_counts[chunk_frames],
            "ids": pa.array(map(reader.ids, chunk_frames), pa.binary()),
        }
        yield pa.record_batch(columns)
