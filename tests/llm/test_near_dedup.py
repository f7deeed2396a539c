import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import queries, sql
from tallyfit.llm.components import connected_components
from tallyfit.llm.near_dedup import find_near_duplicates
from tallyfit.llm.shingles import MinHash
from tallyfit.runtime import create_local_frame
from tallyfit.session import overridden
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    add_typos,
    assign_ids,
    generate_text,
)
from tests.support import assert_same_rows


def test_connected_components_of_chain_star_and_random_graphs(spark, draw):
    chain = draw.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(200, 400)),
        (5, 5),
        (7, 8),
        (8, 7),
    ]
    edges += [(draw.randrange(-90, 0), draw.randrange(-90, 0)) for _ in range(50)]
    labels = brute_force.smallest_reachable(list(range(-90, 1000)), edges)
    actual = connected_components(create_local_frame(spark, edges, "a long, b long"))
    assert_same_rows(
        actual, [(node, label) for node, label in labels.items() if node != label]
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(bands=400)
    words = [f"w{n}" for n in range(604)]
    shingle_sets = minhash.shingle_sets(
        pa.array([" ".join(words[:404]), " ".join(words[200:])])
    )
    first, second = minhash.signatures(shingle_sets)
    assert np.mean(first == second) == pytest.approx(1 / 3, abs=0.04)


def test_near_duplicate_groups_match_brute_force(spark, draw, either_limits):
    template = generate_text(draw, 100)
    passage = generate_text(draw, 70)
    long_text = generate_text(draw, 30_000)
    words = [f"w{n}" for n in range(45)]
    texts = [add_typos(draw, template, draw.randint(0, 5)) for _ in range(130)]
    texts += [
        f"{passage} {generate_text(draw, draw.randint(8, 40))}" for _ in range(60)
    ]
    texts += [generate_text(draw, 60) for _ in range(20)]
    # Pairs exactly at and just below the similarity threshold.
    texts += [" ".join(words[:44]), " ".join(words[:34]), " ".join(words[10:])]
    texts += [long_text, long_text[:-20_000].upper(), long_text[:90_000]]
    rows = assign_ids([*texts, *EDGE_CASE_TEXTS])
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)),
        brute_force.near_duplicate_groups(rows),
    )


def test_finds_duplicates_across_blocks_in_same_bucket(spark, draw):
    class SingleBucketMinHash(MinHash):
        def band_keys(self, signatures):
            return np.zeros((len(signatures), self.bands), np.int64)

    originals = [generate_text(draw, 80) for _ in range(40)]
    rows = assign_ids(
        [*originals, *(add_typos(draw, text, 1) for text in originals[:30] * 2)]
    )
    with overridden(spark, {"spark.tallyfit.llm.blockShingles": 4_000}):
        actual = find_near_duplicates(documents(spark, rows), SingleBucketMinHash())
    assert_same_rows(actual, brute_force.near_duplicate_groups(rows))


def test_sample_matches_sql(spark, sample, corpus):
    assert_same_rows(
        queries.minhash_dedup(spark, sample.path), corpus(sql.NEAR_DUPLICATES_SQL)
    )


def test_null_and_duplicate_doc_ids(spark):
    docs = documents(spark, [(None, "a b"), (4, "a b"), (4, "a b"), (9, "A  B")])
    assert_same_rows(
        find_near_duplicates(docs), [(4, 1, 4, True)] * 2 + [(9, 1, 4, False)]
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
