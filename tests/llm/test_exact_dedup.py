import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tallyfit.llm import queries, sql
from tallyfit.llm.exact_dedup import (
    RECORD_DTYPE,
    MergeTree,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, assign_ids, generate_text
from tests.support import assert_same_rows


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_exact_duplicates_match_brute_force(spark, draw, either_limits, keep, choose):
    long_text = generate_text(draw, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "école école",
        long_text + "a",
        long_text + "b",
        long_text + "B",
    ]
    rows = assign_ids(
        [*texts, *["Hot text"] * 90, *(generate_text(draw, 1) for _ in range(160))]
    )
    ids_by_digest = defaultdict(list)
    for doc_id, text in [*rows, (2**63 - 1, "one"), (-(2**63), "one")]:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    expected = [
        (doc_id, choose(ids), len(ids), doc_id == choose(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]
    docs = documents(spark, [*rows, (2**63 - 1, "one"), (-(2**63), "one")])
    assert_same_rows(find_exact_duplicates(docs, keep, max_fan_in=3), expected)


def test_digest_routing_is_balanced_and_independent_of_start_node(draw):
    tree = MergeTree.spanning(60, 4)
    records = np.ones(3_200, RECORD_DTYPE)
    records["fingerprint"] = sorted(draw.randbytes(48) for _ in records)

    def route_records(start_node):
        runs = {start_node: records}
        for round_no in range(tree.rounds):
            sent = [
                tree.send(run, node, round_no).to_pylist() for node, run in runs.items()
            ]
            assert all(len(parts) <= tree.fan_in for parts in sent)
            runs = {
                p["node"]: np.frombuffer(p["run"], RECORD_DTYPE)
                for parts in sent
                for p in parts
            }
        return {node: run.tolist() for node, run in runs.items()}

    assert route_records(0) == route_records(37)
    assert max(map(len, route_records(0).values())) < 2 * len(records) / 64


def test_hash_collisions_are_not_merged():
    # Simulate a hash collision: the same digest with two different checksums.
    fingerprint_a = b"d" * 47 + b"1"
    fingerprint_b = b"d" * 47 + b"2"
    merged = merge_runs(
        np.array(
            [(fingerprint_a, 5, 1), (fingerprint_b, 6, 1), (fingerprint_a, 3, 2)],
            RECORD_DTYPE,
        )
    )
    assert merged.tolist() == [(fingerprint_a, 3, 3), (fingerprint_b, 6, 1)]


def test_sample_matches_sql(spark, sample, corpus):
    assert_same_rows(
        queries.exact_dedup(spark, sample.path), corpus(sql.EXACT_DUPLICATES_SQL)
    )


def test_null_and_duplicate_doc_ids(spark):
    docs = documents(spark, [(None, "a"), (4, "a"), (4, "a"), (9, "A")])
    actual = find_exact_duplicates(docs, fold_case=False).drop("text_sha256")
    assert_same_rows(actual, [(4, 4, 2, True)] * 2 + [(9, 9, 1, True)])


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
