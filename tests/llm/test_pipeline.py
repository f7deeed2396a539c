import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    add_typos,
    assign_ids,
    generate_text,
)
from tests.support import Stopped, assert_same_rows, stop_before_publishing

CLEANING_STAGES = dict(corpus_pipeline.STAGES[:-1])


def create_documents_df(spark, rows):
    null_string = lit(None).cast("string")
    columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(columns)


def test_pipeline_applies_every_stage_and_resumes_after_failure(spark, draw, tmp_path):
    clean = [generate_text(draw, 150) for _ in range(24)]
    line = generate_text(draw, 12)
    passage = generate_text(draw, 60)
    texts = dict(enumerate(clean[:20]))
    texts[20] = " ".join(f"{word}$$$" for word in generate_text(draw, 150).split())
    texts[21], texts[22] = (
        f"{line}\n{clean[20]}",
        f"{clean[21]}\n{add_typos(draw, line, 2)}",
    )
    texts[23], texts[24] = clean[0], f"{clean[1]} {generate_text(draw, 8)}"
    texts[25], texts[26] = f"{clean[22]} 1{passage}", f"{clean[23]} 2{passage}"
    create_documents_df(spark, list(texts.items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    output_dir = tmp_path / "out"
    with stop_before_publishing("minhash_dedup"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    files_before_resume = sorted((output_dir / "line_dedup").iterdir())
    placements = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert sorted((output_dir / "line_dedup").iterdir()) == files_before_resume

    expected_changes = [
        {20: None},
        {22: clean[21], 23: None},
        {24: None},
        {26: f"{clean[23]} 2"},
    ]
    for name, change in zip(CLEANING_STAGES, expected_changes, strict=True):
        texts = {doc_id: text for doc_id, text in (texts | change).items() if text}
        stage_output = spark.read.parquet(str(output_dir / name)).select(
            "doc_id", "text", "n_chars", "kept"
        )
        assert_same_rows(
            stage_output, [(n, text, len(text), "extra") for n, text in texts.items()]
        )
    token_counts = {
        n: len(brute_force.token_ids("byte_bpe_50k.json", t)) + 1
        for n, t in texts.items()
    }
    assert_same_rows(placements.groupBy("doc_id").sum("length"), token_counts.items())


@pytest.mark.parametrize("name", CLEANING_STAGES)
def test_cleaning_stages_preserve_schema_on_edge_case_input(spark, draw, name):
    duplicate_row = (1_001, generate_text(draw, 80))
    long_row = (1_002, generate_text(draw, 20_000, "south"))
    rows = [
        *assign_ids(EDGE_CASE_TEXTS),
        (None, "no id"),
        duplicate_row,
        duplicate_row,
        long_row,
    ]
    docs = create_documents_df(spark, rows)
    stage_output = CLEANING_STAGES[name](spark, docs, "")
    assert stage_output.dtypes == docs.dtypes
    actual = [(row.doc_id, row.text) for row in stage_output.collect()]
    assert actual.count(duplicate_row) == (1 if name == "minhash_dedup" else 2)
    assert actual.count(long_row) == 1
    assert None not in dict(actual)


def test_empty_table(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_output_of_every_stage(spark, draw, tmp_path):
    create_documents_df(spark, [(1, generate_text(draw, 80))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.main(["--data-dir", str(tmp_path), "--output", f"{tmp_path}/out"])
    for name, _ in corpus_pipeline.STAGES:
        assert spark.read.parquet(f"{tmp_path}/out/{name}").select(
            "doc_id"
        ).collect() == [(1,)]
