import hashlib
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import queries
from tallyfit.llm.passage_dedup import dedup_passages
from tallyfit.llm.suffix_array import common_prefix_lengths, suffix_array
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    add_typos,
    assign_ids,
    generate_text,
)
from tests.support import assert_same_rows


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00\x00ab\xff"), max_size=70).map(bytes),
    st.integers(1, 80),
)
def test_suffix_array_is_sorted_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert common_prefix_lengths(data, order, depth).tolist() == expected


@pytest.mark.parametrize("window", [100, 21])
def test_passage_dedup_matches_brute_force(spark, draw, either_limits, window):
    passage = generate_text(draw, 22, "south")
    template = generate_text(draw, 90)
    long_text = generate_text(draw, 25_000)
    texts = [
        f"{generate_text(draw, 20, 'east')} {passage} {generate_text(draw, 9)}"
        for _ in range(70)
    ]
    texts += [add_typos(draw, template, draw.randint(0, 4)) for _ in range(25)]
    texts += [template[: window + delta] for delta in (-1, 0, 1)]
    texts += [long_text + long_text[65_400:65_700], long_text[131_000:131_150]]
    rows = assign_ids([*texts, *EDGE_CASE_TEXTS])
    actual = dedup_passages(documents(spark, rows), window)
    assert_same_rows(actual, brute_force.deduplicate_passages(rows, window))


def test_matches_do_not_cross_document_boundaries(spark, draw):
    text = generate_text(draw, 60)[:150]
    rows = [(1, text[:75]), (2, text[75:]), (3, text)]
    assert not any(
        row.spans for row in dedup_passages(documents(spark, rows)).collect()
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    shared_passage = "".join(map(str, range(60)))
    docs = documents(spark, [(1, f"é{shared_passage}é"), (2, f"ĩ{shared_passage}è")])
    second_doc = dedup_passages(docs, whole_characters=True).where("doc_id = 2").first()
    assert second_doc.kept_bytes.decode() == "ĩè"


def test_sample_matches_brute_force(spark, sample, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force.deduplicate_passages(
            sample_texts
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, sample.path), expected)


def test_null_and_duplicate_doc_ids(spark, draw):
    text = generate_text(draw, 40)
    docs = documents(
        spark, [(None, text), (4, text), (4, text), (9, text), (9, "short")]
    )
    actual = dedup_passages(docs, carry=["key", "spans"]).select(
        "doc_id", "kept_bytes", "key"
    )
    assert_same_rows(actual, [(4, text.encode(), "extra"), (9, b"", "extra")] * 2)


def test_empty_table(spark):
    assert dedup_passages(documents(spark, [])).collect() == []
