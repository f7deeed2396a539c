"""Text tokenisation with a per-worker cache that avoids re-encoding repeated words."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Sequence
from itertools import batched, chain, compress, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyfit.llm import batches
from tallyfit.llm.corpus import cache_per_worker

# Maps text segments to their concatenated token ids and the token count of each segment.
EncodeWords = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]

_CACHE_BYTES = 72 << 20
_ENTRY_BYTES = 120
# Reset the cache after this much input so that a full cache can adapt to vocabulary drift.
_CACHE_LIFETIME_BYTES = 1 << 29
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# A space followed by Latin letters whose byte length is unchanged by normalisation or lowercasing.
_PLAIN_WORD_PATTERN = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")
_WORDS_PER_RUN = 512
# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "Ġ"
_PROBE_TEXT = (
    "It's 12 o'clock,  isn't it?\n\n Yes; über-early... \tof the New York Times. "
)


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_BREAKS = _byte_mask(b" \n")
_STOPS = _byte_mask(b".,;:!?")
_IS_LETTER = _byte_mask(string.ascii_letters.encode())
_IS_WORD_START = ~_byte_mask(bytes(range(0x21)) + _UNICODE_SPACE_LEAD_BYTES)
# Lookup tables indexed by byte pair: whether to split before the pair or between its two bytes.
_SPLIT_BEFORE_PAIR = np.outer(_IS_WORD_START, _BREAKS).ravel()
_SPLIT_WITHIN_PAIR = np.outer(_STOPS, _IS_LETTER).ravel()
_SPLIT_FLAGS = _SPLIT_BEFORE_PAIR + np.uint8(2) * _SPLIT_WITHIN_PAIR


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "give the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return Path(directory, name)


class CachingWordEncoder:
    """Encodes texts word by word, using a size-bounded cache of encoded words.

    Texts are split before the last whitespace character preceding a word, and between a letter and
    following punctuation. Byte-level and word-level BPE pre-tokenizers split at both positions too.
    """

    def __init__(self, encode_words: EncodeWords, by_word: bool = True):
        self._encode_words = encode_words
        self._by_word = by_word
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self._held_bytes = self._served_bytes = 0

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = batches.flat_bytes(texts)
        if self._served_bytes > _CACHE_LIFETIME_BYTES:
            self._forget()
        self._served_bytes += len(data)

        word_offsets = self._cuts(data, text_offsets)
        words = batches.binary_array(data, word_offsets).dictionary_encode()
        id_buffer, starts, counts = self._look_up(
            batches.to_python_bytes(words.dictionary)
        )
        codes = words.indices.to_numpy()
        lengths = counts[codes]
        ids = id_buffer[batches.concat_ranges(starts[codes], lengths)]
        offsets = batches.lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, np.uint8)
        if self._by_word and len(data) > 1:
            flags = _SPLIT_FLAGS.take(np.ndarray(len(data) - 1, "<u2", data, strides=1))
            is_boundary[:-2] = flags & 1
            is_boundary[1:-1] |= flags >> 1
            # Trailing whitespace must not be treated as the start of the next text's first word.
            is_boundary[np.maximum(text_offsets - 1, 0)] = 0
        is_boundary[text_offsets] = 1
        return np.flatnonzero(is_boundary.view(bool))

    def _look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer, and each distinct word's offset and token count within it."""
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(slots < 0)
        new_words = words[cache_misses].tolist()
        ids, counts = self._encode_words(list(map(bytes.decode, new_words)))
        slots[cache_misses] = len(self._slots) + np.arange(len(cache_misses))
        id_buffer = np.concatenate([self._ids, ids])
        offsets = np.concatenate(
            [self._offsets, len(self._ids) + batches.lengths_to_offsets(counts)[1:]]
        )
        if self._held_bytes < _CACHE_BYTES:
            self._slots.update(zip(new_words, slots[cache_misses].tolist()))
            self._ids, self._offsets = id_buffer, offsets
            self._held_bytes += (
                sum(map(len, new_words)) + _ENTRY_BYTES * len(cache_misses) + ids.nbytes
            )
        return id_buffer, offsets[slots], offsets[slots + 1] - offsets[slots]


class HuggingFaceTokenizer:
    """Wraps a Hugging Face ``tokenizers`` tokenizer to encode words in batches."""

    def __init__(self, definition: str):
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab = tokenizer.get_vocab()
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._letter_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, token_id in vocab.items():
            self._letter_bytes[token_id] = len(
                token.removesuffix(word_suffix or "").lstrip(_BYTE_LEVEL_SPACE)
            )

    def encode_each(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_ids = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, np.int32), np.bincount(
            word_ids, minlength=len(words)
        )

    def encode_in_runs(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode like :meth:`encode_each`, but faster, by concatenating plain words first.

        Tokens are mapped back to words by byte length. Falls back to :meth:`encode_each` if the
        token and word boundaries do not align.
        """
        is_plain = np.fromiter(
            map(bool, map(_PLAIN_WORD_PATTERN.fullmatch, words)), bool, len(words)
        )
        plain_words = list(compress(words, is_plain))
        runs = list(map("".join, batched(plain_words, _WORDS_PER_RUN)))
        encodings = self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        plain_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_byte_offsets = batches.lengths_to_offsets(self._letter_bytes[plain_ids])
        word_byte_offsets = batches.lengths_to_offsets(
            np.fromiter(map(len, map(str.encode, plain_words)), np.int64) - 1
        )
        offsets = np.searchsorted(token_byte_offsets, word_byte_offsets)
        if offsets[-1] != len(plain_ids) or not np.array_equal(
            token_byte_offsets[offsets], word_byte_offsets
        ):
            return self.encode_each(words)

        counts = np.empty(len(words), np.int64)
        counts[is_plain] = np.diff(offsets)
        other_ids, counts[~is_plain] = self.encode_each(
            list(compress(words, ~is_plain))
        )
        ids = np.empty(counts.sum(), np.int32)
        is_plain_token = np.repeat(is_plain, counts)
        ids[is_plain_token], ids[~is_plain_token] = plain_ids, other_ids
        return ids, counts


def text_encoder(definition: str) -> CachingWordEncoder:
    """Build an encoder that matches the ``tokenizers`` library for a JSON tokenizer definition.

    No special tokens are added, and special token strings in the input are encoded as ordinary
    text. Falls back to encoding whole texts if word splitting changes the ids of a probe text.
    """
    tokenizer = HuggingFaceTokenizer(definition)
    word_encoder = CachingWordEncoder(tokenizer.encode_in_runs)
    if np.array_equal(
        word_encoder.encode(pa.array([_PROBE_TEXT]))[0],
        tokenizer.encode_each([_PROBE_TEXT])[0],
    ):
        return word_encoder
    return CachingWordEncoder(tokenizer.encode_each, by_word=False)


def broadcast_encoder(
    spark: SparkSession, path: str | Path
) -> Callable[[], CachingWordEncoder]:
    """Broadcast a tokenizer and return an encoder getter. Only the driver reads ``path``."""
    return cache_per_worker(spark, text_encoder, Path(path).read_text(encoding="utf-8"))
