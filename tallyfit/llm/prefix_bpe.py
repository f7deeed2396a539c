"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of
that pair's bytes. So among the tokens that end a prefix, exactly one is compatible with the last
token of the preceding prefix. A table of these last tokens gives the encoding of every prefix, can
be extended as bytes are appended, and remains valid up to the position of an edit.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

_PAIR_CACHE_SIZE = 1 << 18


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a Base64 token and its rank, which is also its id."""
    entries = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class PrefixEncoder:
    """Incremental BPE encoder whose tables map each prefix length to that prefix's last token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._longest = max(map(len, ranks))
        self._history = lru_cache(None)(self._merge_history)
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._tokens_ending = lru_cache(None)(self._token_suffixes)

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for one piece of text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self.read(piece, self.extend(piece, [b""]))

    def extend(self, piece: bytes, table: list[bytes]) -> list[bytes]:
        """Extend a prefix's table in place to cover all of ``piece``. An empty table is ``[b""]``."""
        token_prefixes = self._beginnings
        get_suffix_tokens = self._tokens_ending
        is_compatible = self._fits
        start = max(0, len(table) - self._longest)
        for end in range(len(table), len(piece) + 1):
            while (suffix := piece[start:end]) not in token_prefixes:
                start += 1
            for token in get_suffix_tokens(suffix):
                if is_compatible(table[end - len(token)], token):
                    table.append(token)
                    break
        return table

    def after_edit(
        self, piece: bytes, table: list[bytes], first_change: int
    ) -> list[bytes]:
        """Return the table for an edited piece, reusing entries up to the first changed byte."""
        return self.extend(piece, table[: first_change + 1])

    def read(self, prefix: bytes, table: list[bytes]) -> list[int]:
        """Return the token ids for a prefix in the table. A prefix that is a token is not split."""
        if prefix in self.ranks:
            return [self.ranks[prefix]]
        ids, end = [], len(prefix)
        while end:
            ids.append(self.ranks[table[end]])
            end -= len(table[end])
        return ids[::-1]

    def _token_suffixes(self, data: bytes) -> tuple[bytes, ...]:
        """Return the suffixes of ``data`` that are tokens reachable by merging, longest first."""
        suffixes = (data[start:] for start in range(len(data)))
        return tuple(
            token for token in suffixes if token in self.ranks and self._history(token)
        )

    def _merge_history(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return ``(rank, first part, last part)`` as of just before each merge that builds a token.

        The final entry holds the complete token. The list is empty if the token is unreachable.
        """
        parts = [bytes([byte]) for byte in token]
        history = []
        while len(parts) > 1:
            pair_ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (rank := min(pair_ranks)) == math.inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            index = pair_ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (math.inf, token, token)]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether two adjacent tokens are built without a merge across their boundary."""
        if not left:
            return True
        left_merges = iter(self._history(left))
        right_merges = iter(self._history(right))
        (left_rank, _, last), (right_rank, first, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_rank = self.ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, last = next(left_merges)
            else:
                right_rank, first, _ = next(right_merges)
