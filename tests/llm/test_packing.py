import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import queries
from tallyfit.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from tallyfit.llm.packing import assemble_sequences, split_documents, pack_pieces
from tallyfit.llm.tokens import resolve_tokenizer_file
from tallyfit.runtime import create_local_frame
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, assign_ids, generate_text
from tests.support import assert_same_rows

TOKENIZER = "byte_bpe_50k.json"


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {(*loads, first)} | {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


def expected_chunks(rows):
    for doc_id, text in rows:
        ids = np.array([*brute_force.token_ids(TOKENIZER, text), 2], "<u4")
        ends = sorted(range(len(ids), 0, -1024))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])


def count_contiguous_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 30), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    lower_bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= optimal_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_exceeds_volume_bound_and_best_fit_picks_fullest_bin():
    assert bin_count_lower_bound(np.full(30, 34), 100) == 15
    assert bin_count_lower_bound(np.array([70] * 10 + [35] * 4), 100) == 12
    bins, offsets = best_fit_decreasing(np.array([1, 12, 10, 9]), 20)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [19, 0, 0, 10])


def test_repacking_across_partitions_reduces_sequence_count(spark, draw):
    rows = [(n, 0, draw.randint(15, 60)) for n in range(3_000)]
    chunks = create_local_frame(spark, rows, "doc_id long, piece int, length long")
    baseline, repacked = (
        pack_pieces(chunks, 100, 100, rounds).collect() for rounds in (0, 3)
    )
    assert sorted(row[:3] for row in repacked) == rows
    assert count_contiguous_sequences(repacked, 100) < count_contiguous_sequences(
        baseline, 100
    )
    assert_same_rows(pack_pieces(chunks.repartition(5), 100, 100), repacked)


def test_splits_and_packs_edge_case_documents(spark, draw):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(draw, 40_000),
        *(" a" * n for n in (1022, 1023, 1024, 2047)),
    ]
    rows = assign_ids(texts) * 2
    placements = queries.packing_plan(
        documents(spark, [*rows, (None, "no id")])
    ).collect()
    assert_same_rows([row[:5] for row in placements], expected_chunks(rows))
    count_contiguous_sequences(placements, 1024)


def test_assembled_sequences_contain_chunk_token_ids(spark, draw):
    docs = documents(
        spark, assign_ids(generate_text(draw, draw.randint(1, 60)) for _ in range(40))
    )
    chunks = split_documents(
        docs, resolve_tokenizer_file(TOKENIZER), end_id=2, capacity=64
    )
    placements = pack_pieces(chunks, 64)
    sequences = dict(assemble_sequences(placements, chunks).collect())
    for row in placements.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_sample_packing_is_near_optimal(spark, sample, sample_texts):
    placements = queries.best_fit_packing(spark, sample.path).collect()
    assert_same_rows([row[:5] for row in placements], expected_chunks(sample_texts))
    lower_bound = bin_count_lower_bound(
        np.array([row.length for row in placements]), 1024
    )
    assert (
        count_contiguous_sequences(placements, 1024)
        == lower_bound + placements[0].gap
        <= lower_bound + 2
    )


def test_rejects_oversized_chunks(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_local_frame(
                spark, [(1, 0, 9)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_empty_table(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []
