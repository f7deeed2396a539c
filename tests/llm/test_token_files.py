import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tallyfit.llm import queries
from tallyfit.llm.seekable import CorruptTokenFile, FrameReader, FrameWriter
from tallyfit.llm.token_files import read_token_files, write_token_files
from tallyfit.llm.tokens import resolve_tokenizer_file
from tallyfit.session import overridden
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, assign_ids, generate_text
from tests.support import Stopped, assert_same_rows, stop_before_publishing

TOKENIZER_FILE = "word_bpe_49k.json"


def iter_expected_documents(rows):
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = np.array([*brute_force.token_ids(TOKENIZER_FILE, text), 2], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def write(spark, rows, output_dir, **options):
    docs = documents(spark, rows)
    return write_token_files(
        docs, str(output_dir), resolve_tokenizer_file(TOKENIZER_FILE), 2, **options
    )


def test_token_files_round_trip_in_doc_id_order(spark, draw, tmp_path):
    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(draw, 50_000),
            *(generate_text(draw, 99) for _ in range(60)),
        ]
    )
    rows = [*rows, rows[-1]]
    output_dir = tmp_path / "token files"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write(spark, [*rows, (None, "no id")], output_dir, shard_tokens=900)
    expected = list(iter_expected_documents(rows))
    assert manifest.count() > 15
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)

    concatenated = b"".join(
        path.read_bytes() for path in sorted((output_dir / "shards").iterdir())
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(row[-1] for row in expected)

    requested_ids = [expected[3][0], expected[50][0], 123_456_789]
    selected_docs = read_token_files(spark, str(output_dir), requested_ids)
    assert_same_rows(
        selected_docs, [row for row in expected if row[0] in requested_ids]
    )


def test_corruption_is_detected_and_does_not_affect_other_documents(draw):
    stream = io.BytesIO()
    payloads = [draw.randbytes(400) for _ in range(3)]
    writer = FrameWriter(stream)
    for doc_id, payload in enumerate(payloads):
        writer.add(doc_id, payload)
    writer.finish()
    # Simulate corruption by flipping one bit in the second document.
    corrupted = bytearray(stream.getvalue())
    corrupted[corrupted.index(payloads[1]) + 9] ^= 1
    reader = FrameReader(pa.BufferReader(corrupted))
    assert [reader.ids(0), reader.ids(2)] == [payloads[0], payloads[2]]
    with pytest.raises(CorruptTokenFile, match="checksum"):
        reader.ids(1)
    for truncated in (corrupted[:-1], corrupted[1:], b""):
        with pytest.raises(CorruptTokenFile):
            FrameReader(pa.BufferReader(truncated))


def test_rerun_succeeds_after_failure_and_raises_after_completion(spark, tmp_path):
    rows = assign_ids(EDGE_CASE_TEXTS)
    with stop_before_publishing("manifest"), pytest.raises(Stopped):
        write(spark, rows, tmp_path)
    write(spark, rows, tmp_path)
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), iter_expected_documents(rows)
    )
    with pytest.raises(FileExistsError):
        write(spark, rows, tmp_path)


def test_sample_checksums(spark, sample, sample_texts):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in iter_expected_documents(sample_texts)
    ]
    assert_same_rows(queries.token_output(spark, sample.path), expected)


def test_empty_table(spark, tmp_path):
    assert write(spark, [], tmp_path).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
