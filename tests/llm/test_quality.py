import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyfit.llm import queries
from tallyfit.llm.quality import fit_references, score_quality
from tallyfit.llm.text_profile import jensen_shannon_distance
from tallyfit.runtime import create_local_frame
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, assign_ids, generate_text
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, lang string"
QUALITY_RESULT_COLUMNS = ["kept", "character_distance", "word_distance"]


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    counts = np.array([[3, 3, 0], [0, 0, 5], [0, 4, 4]])
    assert jensen_shannon_distance(counts, np.array([0.5, 0.5, 0])) == pytest.approx(
        [0, 1, 0.5**0.5]
    )


def test_counts_match_brute_force(spark, draw):
    noisy_texts = [
        "".join(draw.choices("ab #é\n\t", k=draw.randint(0, 400))) for _ in range(150)
    ]
    boundary_texts = [
        generate_text(draw, 49),
        generate_text(draw, 50),
        "a b c " * 10 + generate_text(draw, 30),
    ]
    rows = assign_ids(
        [*EDGE_CASE_TEXTS, *noisy_texts, *boundary_texts, generate_text(draw, 400_000)]
    )
    rows += [rows[-2], (None, "no id")]
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows
    ]
    scored = score_quality(documents(spark, rows))
    assert_same_rows(scored.drop(*QUALITY_RESULT_COLUMNS), expected)
    assert scored.where("kept AND base_failed").isEmpty()


def test_drops_low_quality_text_and_keeps_prose_regardless_of_language_label(
    spark, draw
):
    clean = [
        (generate_text(draw, draw.randint(50, 400), lang), lang)
        for lang in ["north", "south"] * 30
    ]
    clean += [
        (generate_text(draw, 200, "south"), "north"),
        (generate_text(draw, 90), None),
    ]
    clean += [(generate_text(draw, 200, "east"), "east")]
    words = generate_text(draw, 300).split()
    low_quality = [
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(str(draw.randrange(10**6)) for _ in words),
        " ".join("".join(draw.choices("aeioukmnrstl", k=7)) for _ in words),
    ]
    rows = [
        (n, *row)
        for n, row in enumerate([*clean, *((text, "north") for text in low_quality)])
    ]
    kept_docs = score_quality(create_local_frame(spark, rows, SCHEMA)).where("kept")
    assert sorted(row.doc_id for row in kept_docs.collect()) == list(range(len(clean)))


def get_kept_doc_ids(spark, labelled_texts):
    rows = [(n, *row) for n, row in enumerate(labelled_texts)]
    kept_docs = score_quality(create_local_frame(spark, rows, SCHEMA)).where("kept")
    return sorted(row.doc_id for row in kept_docs.collect())


def test_low_quality_language_group_is_not_used_as_reference(spark, draw):
    def generate_numeric_text():
        return " ".join(str(draw.randrange(10**6)) for _ in range(300))

    clean = [(generate_text(draw, 200), "north") for _ in range(20)]
    low_quality = [(generate_numeric_text(), lang) for lang in [None] * 8 + ["north"]]
    assert get_kept_doc_ids(spark, clean + low_quality) == list(range(len(clean)))


def test_reference_without_common_words_applies_only_to_its_own_language(spark, draw):
    def generate_long_word_text():
        return " ".join(
            word for word in generate_text(draw, 900).split() if len(word) > 7
        )

    clean = [(generate_text(draw, 200), "north") for _ in range(20)]
    clean += [(generate_long_word_text(), "compounding") for _ in range(8)]
    assert get_kept_doc_ids(
        spark, [*clean, (generate_long_word_text(), "north")]
    ) == list(range(len(clean)))


def test_quality_filter_covers_rarest_of_many_languages(spark, draw):
    clean = [
        (generate_text(draw, 60), f"dialect {n}") for n in range(300) for _ in range(7)
    ]
    clean += [(generate_text(draw, 60, "east"), "east") for _ in range(5)]
    low_quality = " ".join(
        f"{word}###" for word in generate_text(draw, 60, "east").split()
    )
    assert get_kept_doc_ids(spark, [*clean, (low_quality, "east")]) == list(
        range(len(clean))
    )


def test_references_count_all_documents_regardless_of_partitioning(spark, draw):
    rows = [(n, generate_text(draw, 100), "north") for n in range(40)]
    docs = create_local_frame(spark, rows, SCHEMA)
    baseline, repartitioned = (
        fit_references(docs.repartition(num_partitions))["north"]
        for num_partitions in (1, 7)
    )
    words = [word.strip(".").lower() for _, text, _ in rows for word in text.split()]
    assert baseline.words == repartitioned.words
    assert baseline.kind_shares.tolist() == repartitioned.kind_shares.tolist()
    assert baseline.word_shares[:-1] == pytest.approx(
        [words.count(w) / len(words) for w in baseline.words]
    )


def test_sample_predictions_agree_with_quality_labels(spark, sample, corpus):
    scored = queries.quality_rules(spark, sample.path)
    predictions = dict(
        scored.where(~col("base_failed")).select("doc_id", "kept").collect()
    )
    labels = corpus("SELECT doc_id, quality FROM labels")
    is_correct = [
        predictions[doc_id] == bool(quality)
        for doc_id, quality in labels
        if doc_id in predictions
    ]
    assert np.mean(is_correct) > 0.9


def test_empty_table(spark):
    assert score_quality(documents(spark, [])).collect() == []
