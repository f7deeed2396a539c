import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, when

from tallyfit.llm import queries
from tallyfit.llm.corpus import read_documents
from tallyfit.llm.language_id import NgramHasher, fit_language_model, identify_languages
from tallyfit.runtime import create_local_frame
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    assign_ids,
    generate_text,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, lang string"


def test_presence_vector_dot_products_match_blended_spectrum_kernel():
    texts = ["banana", "", "a", "Ananas", "日本語", "ab", "nab"]
    lowercased = [text.lower() for text in texts]
    ngram_sets = [
        {t[n : n + k] for k in range(1, 5) for n in range(len(t) - k + 1)}
        for t in lowercased
    ]
    features = NgramHasher(bits=20).presence(pa.array(texts)).astype(np.float32)
    assert (features @ features.T).tolist() == [
        [len(left & right) for right in ngram_sets] for left in ngram_sets
    ]


def test_identifies_language_of_unseen_documents_using_full_text(spark, draw):
    training_rows = [
        (n, generate_text(draw, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    invalid_rows = [
        (None, None, "void"),
        (900, "12 34", "digits"),
        (901, generate_text(draw, 9), None),
    ]
    model = fit_language_model(
        create_local_frame(
            spark, [*training_rows, *training_rows, *invalid_rows], SCHEMA
        ),
        30,
        24,
    )
    assert model.languages == sorted(SYLLABLES)

    expected_langs = [*SYLLABLES] * 20
    texts = [generate_text(draw, draw.randint(8, 200), lang) for lang in expected_langs]
    rows = list(enumerate([*texts, "0 " * 300_000 + generate_text(draw, 99, "east")]))
    predictions = identify_languages(documents(spark, rows), model).drop("score")
    assert_same_rows(predictions, enumerate([*expected_langs, "east"]))

    edge_case_rows = assign_ids([*EDGE_CASE_TEXTS, "12 ½ 😀"]) * 2 + [(None, "ka lo")]
    edge_case_predictions = identify_languages(
        documents(spark, edge_case_rows), model
    ).collect()
    assert len(edge_case_predictions) == len(edge_case_rows)
    for row in edge_case_predictions:
        has_letter = any(map(str.isalpha, dict(edge_case_rows)[row.doc_id] or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_classifies_held_out_sample_without_label_leakage(
    spark, sample, corpus, tmp_path
):
    predictions = queries.language_id(spark, sample.path).collect()
    expected_langs = dict(corpus("SELECT doc_id, lang FROM documents"))
    held_out = [row for row in predictions if row.held_out]
    assert (
        np.mean([row.lang_pred == expected_langs[row.doc_id] for row in held_out])
        >= 0.95
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    masked_lang = when(is_held_out, "hidden").otherwise(col("lang"))
    relabelled = read_documents(spark, sample.path).withColumn("lang", masked_lang)
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    masked_predictions = queries.language_id(spark, str(tmp_path))
    assert_same_rows(masked_predictions.drop("score"), [row[:3] for row in predictions])


def test_empty_training_set_and_empty_input(spark):
    model = fit_language_model(create_local_frame(spark, [], SCHEMA))
    assert_same_rows(
        identify_languages(documents(spark, [(1, "text")]), model), [(1, "und", 0.0)]
    )
    assert identify_languages(documents(spark, []), model).collect() == []
