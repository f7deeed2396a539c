import pytest

from tallyfit.llm import sql
from tallyfit.llm.__main__ import main
from tallyfit.llm.token_files import read_token_files
from tests.support import assert_same_rows


def test_help_describes_each_operator_output(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "html-extraction The main text of every page." in help_text
    assert "75% alike" in help_text
    assert "read-documents" not in help_text


def test_writes_result_as_parquet(spark, sample, corpus, tmp_path):
    main(["exact-dedup", "--data-dir", sample.path, "--output", f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), corpus(sql.EXACT_DUPLICATES_SQL)
    )


def test_writes_token_files_to_output_directory(spark, sample, sample_texts, tmp_path):
    main(["token-output", "--data-dir", sample.path, "--output", f"{tmp_path}/out"])
    assert read_token_files(spark, f"{tmp_path}/out").count() == len(sample_texts)
