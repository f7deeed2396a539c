import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyfit import cli
from tallyfit.plans.ratings import sql
from tallyfit.runtime import cached, collect_bounded, materialise, get_checkpoint_dir
from tallyfit.streaming.ratings import read_ingested_ratings
from tests.support import write_text


def test_query_command_runs_named_query_and_writes_output(spark, sample, tmp_path):
    name = "genre_counts"
    cli.main(
        [
            "query",
            "--name",
            name,
            "--data-dir",
            sample.path,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    sample.check(spark.read.parquet(f"{tmp_path}/out"), sql.GENRE_COUNTS)
    with pytest.raises(SystemExit, match="no such query"):
        cli.main(["query", "--name", "absent", "--data-dir", sample.path])


def test_queries_are_listed_with_descriptions(capsys):
    cli.main(["queries"])
    assert "price_histogram: Sales in 30 price bins" in capsys.readouterr().out


def test_jobs_and_streams_accept_path_options(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_text(tmp_path / "in/ratings.dat", ["1::2::3.5::0", ""])
    for command in ("load-ratings", "stream-rating-ingest"):
        cli.main(
            [
                command,
                "--rating-files",
                f"{tmp_path}/in",
                "--output",
                f"{tmp_path}/{command}",
            ]
        )
    assert spark.read.parquet(f"{tmp_path}/load-ratings/ratings").count() == 2
    ingested_df = read_ingested_ratings(spark, f"{tmp_path}/stream-rating-ingest")
    assert ingested_df.collect() == [(1, 2, 3.5, 0, "1969")]


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def create_mock_session(master, checkpoint_dir):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir})


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(create_mock_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_mock_session("yarn", None))


def test_materialised_table_depends_only_on_checkpoint(spark, tmp_path):
    input_path = Path(write_text(tmp_path / "in.txt", ["one", "three"]))
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    materialised = materialise(spark.read.text(str(input_path)), last=F.max("value"))
    input_path.unlink()
    spark.catalog.clearCache()
    assert set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints
    assert (materialised.rows, materialised.text_bytes, materialised.figures) == (
        2,
        8,
        {"last": "three"},
    )
    assert materialised.frame.collect() == [("one",), ("three",)]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_bounded(spark.range(6), 5, "rows")


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(12_345)
    with cached(df):
        with cached(df):
            assert df.storageLevel.useMemory
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
