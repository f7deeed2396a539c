import hashlib
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import byte_bpe, queries
from tallyfit.llm.batches import list_array
from tallyfit.llm.prefix_bpe import PrefixEncoder, parse_ranks
from tallyfit.llm.tokens import text_encoder, resolve_tokenizer_file
from tallyfit.runtime import create_local_frame
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, assign_ids, generate_text
from tests.support import assert_same_rows

EDGE_CASE_TEXT = st.text("  \n\n\t\r  　\u0085\x1c'.,!?sdtllAΣé́日😀1", max_size=30)
TEXT_LISTS = st.lists(
    EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x5FF), max_size=30),
    max_size=6,
)


@pytest.fixture(scope="module")
def rank_file():
    return resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_file):
    return parse_ranks(rank_file.read_bytes())


@pytest.fixture(scope="module")
def codec(rank_file):
    return byte_bpe.Codec(rank_file.read_bytes())


def make_reference_encoder(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_reference_encoder(ranks)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def cached_tokenizer(request):
    return request.param, text_encoder(
        resolve_tokenizer_file(request.param).read_text(encoding="utf-8")
    )


@settings(max_examples=500, deadline=None)
@given(texts=TEXT_LISTS)
def test_codec_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=500, deadline=None)
@given(texts=TEXT_LISTS)
def test_per_word_encoding_matches_full_text_encoding(cached_tokenizer, texts):
    name, encoder = cached_tokenizer
    actual = list_array(*encoder.encode(pa.array(texts, pa.string()), end_id=2))
    assert actual.to_pylist() == [
        [*brute_force.token_ids(name, text), 2] for text in texts
    ]


def test_prefix_encoder_matches_tiktoken_for_any_rank_order(draw):
    multibyte_tokens = [
        bytes(letters) for size in (2, 3, 4) for letters in product(b"ab", repeat=size)
    ]
    for _ in range(60):
        tokens = [bytes([byte]) for byte in range(256)] + draw.sample(
            multibyte_tokens, 14
        )
        ranks = {token: rank for rank, token in enumerate(tokens)}
        encoder = PrefixEncoder(ranks)
        reference_encoder = make_reference_encoder(ranks, ".+")
        for _ in range(40):
            text = "".join(draw.choices("ab", k=draw.randint(1, 25)))
            assert encoder.encode(text.encode()) == reference_encoder(text)


def test_prefix_table_supports_prefixes_appends_and_edits(ranks, expected_ids):
    encoder = PrefixEncoder(ranks)
    piece = b"incomprehensibilitiesandmisunderstandings" * 4
    table = encoder.extend(piece, encoder.extend(piece[:100], [b""]))
    for end in range(len(piece) + 1):
        assert encoder.read(piece[:end], table) == expected_ids(piece[:end].decode())
    edited = piece[:120] + b"q" + piece[123:]
    updated_table = encoder.after_edit(edited, table, 120)
    assert encoder.read(edited, updated_table) == expected_ids(edited.decode())


def test_encodes_and_decodes_dataframes(spark, draw, rank_file, expected_ids):
    rows = assign_ids([*EDGE_CASE_TEXTS, generate_text(draw, 60_000, "east")]) * 2 + [
        (None, "no id")
    ]
    encoded = byte_bpe.encode(documents(spark, rows), rank_file)
    assert_same_rows(encoded, [(doc_id, expected_ids(text)) for doc_id, text in rows])
    decoded = byte_bpe.decode(encoded, rank_file)
    assert_same_rows(
        decoded, [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )


def test_decode_handles_null_and_unknown_token_ids(spark, rank_file):
    rows = [(1, None), (2, [0, 999_999]), (3, [-1]), (4, [None])]
    decoded = byte_bpe.decode(
        create_local_frame(spark, rows, "doc_id long, ids array<int>"), rank_file
    )
    assert_same_rows(decoded, [(1, b""), (2, None), (3, None), (4, None)])


def test_sample_digests(spark, sample, sample_texts, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text in sample_texts
        for ids in [expected_ids(text)]
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample.path), expected)


def test_empty_table(spark, rank_file):
    assert byte_bpe.round_trip(documents(spark, []), rank_file).collect() == []
