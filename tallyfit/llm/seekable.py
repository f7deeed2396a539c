"""Reader and writer for token id files in the Zstandard seekable format.

A file holds one independent frame per document, with its token ids as little-endian 32-bit
integers. Two skippable frames follow: the document ids, and the seek table with each frame's sizes
and checksum. Any Zstandard decoder can therefore read a file as one plain stream of token ids.
"""

from __future__ import annotations

import struct
from array import array
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tallyfit.llm.batches import lengths_to_offsets

TOKEN_ID_BYTES = 4
# Magic numbers and checksum flag defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptTokenFile(ValueError):
    """Raised when a file's seek table is missing or does not match its contents."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


class FrameWriter:
    """Appends documents to a stream. The file is only valid after :meth:`finish` is called."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self.doc_ids, self.n_tokens = array("q"), 0

    def add(self, doc_id: int, token_ids: bytes) -> None:
        self._write(self._compressor.compress(token_ids), token_ids)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids) // TOKEN_ID_BYTES

    def finish(self) -> None:
        self._write(
            _build_skippable_frame(
                _SKIPPABLE_MAGIC, np.array(self.doc_ids, "<i8").tobytes()
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self.doc_ids) + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Loads the seek table and document ids eagerly, and reads document frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, file.size())
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise CorruptTokenFile("the file does not end in a seek table")
        table_offset = footer_offset - n_frames * struct.calcsize(_ENTRY)
        entries = np.frombuffer(self._read(table_offset, footer_offset), "<u4").reshape(
            n_frames, -1
        )
        self._bounds = lengths_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        header_size = struct.calcsize(_HEADER)
        if self._bounds[-1] + header_size != table_offset:
            raise CorruptTokenFile("the frames do not add up to the file")
        self.doc_ids = np.frombuffer(
            self._read(self._bounds[-2] + header_size, self._bounds[-1]), "<i8"
        )
        self.token_offsets = lengths_to_offsets(entries[:-1, 1] // TOKEN_ID_BYTES)

    def ids(self, frame_index: int) -> bytes:
        """Decompress one frame, verify its checksum and return its token ids as bytes."""
        try:
            content = self._decompressor.decompress(
                self._read(*self._bounds[frame_index : frame_index + 2])
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"document {self.doc_ids[frame_index]} is unreadable"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptTokenFile(
                f"document {self.doc_ids[frame_index]} fails its checksum"
            )
        return content

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFile("the file is too short")
        return self._file.read_at(end - start, start)
