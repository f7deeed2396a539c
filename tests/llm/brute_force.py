"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from itertools import combinations, groupby

from tokenizers import Tokenizer

from tallyfit.llm.tokens import resolve_tokenizer_file
from tests.llm.made_up import Rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if mismatch is None:
        return True
    offsets = [(1, 0), (0, 1), (1, 1)] if max_edits else []
    return any(
        within_edit_distance(left[mismatch + a :], right[mismatch + b :], max_edits - 1)
        for a, b in offsets
    )


def deduplicate_lines(
    rows: Rows, max_edits: int = 2, min_length: int = 20
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, counts = [], Counter()
        for line in (text or "").split("\n"):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_length
            )
            if not split_words(line):
                status = "blank"
            elif line in seen:
                status = "exact"
            elif any(
                within_edit_distance(line, other, max_edits) for other in candidates
            ):
                status = "near"
            else:
                status = "new"
            counts[status] += 1
            retained_lines += [line] * (status in ("blank", "new"))
            seen |= set() if status == "blank" else {line}
        n_lines = counts.total() - counts["blank"]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                n_lines,
                counts["exact"],
                counts["near"],
            )
        )
    return result


def smallest_reachable(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def near_duplicate_groups(rows: Rows) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tuple(word.encode().lower() for word in split_words(text))
        shingles[doc_id] = {words[i : i + 5] for i in range(max(len(words) - 4, 1))} - {
            ()
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    labels = smallest_reachable(list(shingles), edges)
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def deduplicate_passages(rows: Rows, window_size: int = 100) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = [True] * window_size
            seen.add(data[start : start + window_size])
        spans = (
            list(span)
            for is_duplicate, span in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                [(span[0], span[-1] + 1) for span in spans],
                retained_bytes,
            )
        )
    return result


def compute_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
