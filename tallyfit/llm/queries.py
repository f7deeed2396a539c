"""Queries that run each corpus operator with production settings on a data directory's tables.

Large outputs are reported as sizes and digests; call the operators directly for the full outputs.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from tallyfit.llm import byte_bpe
from tallyfit.llm.corpus import read_documents, read_pages
from tallyfit.llm.exact_dedup import find_exact_duplicates
from tallyfit.llm.html_extraction import extract_main_text
from tallyfit.llm.language_id import fit_language_model, identify_languages
from tallyfit.llm.line_dedup import dedup_lines
from tallyfit.llm.near_dedup import find_near_duplicates
from tallyfit.llm.packing import split_documents, pack_pieces
from tallyfit.llm.passage_dedup import dedup_passages
from tallyfit.llm.quality import score_quality
from tallyfit.llm.token_files import read_token_files, write_token_files
from tallyfit.llm.tokens import resolve_tokenizer_file
from tallyfit.runtime import new_checkpoint_path

END_ID = 2
SEQUENCE_TOKENS = 1024


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return dedup_lines(read_documents(spark, data_dir))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, marking the document with the largest id as the one to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    ranks_file = resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return byte_bpe.round_trip(read_documents(spark, data_dir), ranks_file).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning removal counts and a digest per document."""
    return dedup_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the language references and ``kept`` flag."""
    return score_quality(read_documents(spark, data_dir))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return their positions and checksums."""
    tokenizer = resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = split_documents(docs, tokenizer, END_ID, SEQUENCE_TOKENS)
    checksummed_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    packed_df = pack_pieces(checksummed_df, SEQUENCE_TOKENS)
    return packed_df.select(*checksummed_df.columns, "sequence_id", "offset", "gap")


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def token_output(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    output_dir = output or new_checkpoint_path(spark, "tokens")
    tokenizer = resolve_tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), output_dir, tokenizer, END_ID)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with 25% of documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    predictions_df = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_pages(spark, data_dir))
