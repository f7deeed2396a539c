"""Convert raw documents into packed training sequences in five resumable stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
cleaning stages preserve their input columns, regardless of name, and update ``text`` and
``n_chars``. Null text is treated as empty. Nulls in other columns pass through, except that every
stage after the first drops rows with a null id. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from tallyfit import cli
from tallyfit.functions.names import named
from tallyfit.llm.corpus import has_word
from tallyfit.llm.line_dedup import dedup_lines
from tallyfit.llm.near_dedup import find_near_duplicates
from tallyfit.llm.passage_dedup import dedup_passages
from tallyfit.llm.quality import score_quality
from tallyfit.llm.queries import packing_plan
from tallyfit.runtime import ensure_parallelism
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, evaluating duplicate rows independently."""
    input_df = docs.select(
        *sorted({"doc_id", "text", "lang"} & {*docs.columns}), _pack_other_columns(docs)
    )
    scored_df = score_quality(
        ensure_parallelism(input_df, "doc_id"), carry=["text", "rest"]
    )
    return _restore_input_columns(docs, scored_df.where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, dropping documents that lose all their lines."""
    deduped_df = dedup_lines(_with_packed_columns(docs), carry=["rest"])
    return _restore_input_columns(
        docs, deduped_df.where("n_lines = 0 OR n_exact + n_near < n_lines")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, then deduplicate by ``doc_id``."""
    retained_ids_df = (
        find_near_duplicates(ensure_parallelism(docs, "doc_id"))
        .where("kept")
        .select("doc_id")
    )
    retained_df = docs.select("doc_id", struct("*").alias("row")).join(
        retained_ids_df, "doc_id", "left_semi"
    )
    return retained_df.dropDuplicates(["doc_id"]).select("row.*")


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 100 bytes, dropping documents that lose all words."""
    deduped_df = dedup_passages(
        _with_packed_columns(docs), whole_characters=True, carry=["rest"]
    )
    deduped_df = deduped_df.withColumn("text", col("kept_bytes").cast("string"))
    return _restore_input_columns(
        docs, deduped_df.where((size("spans") == 0) | has_word(col("text")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing_plan(ensure_parallelism(docs, "doc_id"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage writes Parquet under its own name in ``output``, which defaults to a new directory
    in shared storage. Rerunning with the same ``output`` resumes after the last completed stage.
    """
    source_path = table_path(sf_dir, "documents")
    store = TableStore.for_job(spark, "corpus_pipeline", output, [source_path])
    docs = spark.read.parquet(source_path)
    for name, stage in STAGES:
        docs = store.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", help="where the stages are stored; a rerun goes on from there"
    )
    args = parser.parse_args(argv)
    cli.run_command(run, sf_dir=args.data_dir, output=args.output)


def _pack_other_columns(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into a struct to avoid collisions with operator output."""
    return struct(*(named(name) for name in docs.columns if name != "text")).alias(
        "rest"
    )


def _with_packed_columns(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(
        docs.select("doc_id", "text", _pack_other_columns(docs)), "doc_id"
    )


def _restore_input_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Project ``result_df`` onto the columns of ``docs``, updating ``text`` and ``n_chars``."""
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return result_df.select(
        *(updated_columns.get(c, col("rest")[c]).alias(c) for c in docs.columns)
    )


if __name__ == "__main__":
    main()
