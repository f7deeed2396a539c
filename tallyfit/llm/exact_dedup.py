"""Exact deduplication by merging sorted runs of digests over binomial trees.

Runs are distributed across ``fan_in ** rounds`` nodes. In each round, a node partitions its run
into ``fan_in`` digest ranges and exchanges them with the nodes whose id differs in that round's
digit. Each range is therefore reduced over its own binomial tree, which keeps the load balanced.
Every merge keeps one record per text, so even a text with millions of duplicates reaches a node at
most once per sender.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, lower, substring

from tallyfit.llm import batches
from tallyfit.llm.corpus import select_texts_with_id, checkpoint_with_cleanup
from tallyfit.llm.skew import attach
from tallyfit.runtime import SizedFrame
from tallyfit.session import ConfigLimit

MAX_RUN_RECORDS = ConfigLimit("spark.tallyfit.llm.runRecords", 50_000)
_DIGEST_BYTES = 32
# A fingerprint is the SHA-256 digest, then the text length and an independent checksum as
# collision guards.
RECORD_DTYPE = np.dtype([("fingerprint", "S48"), ("rank", "<i8"), ("copies", "<i8")])
_RUN_SCHEMA = "node long, run binary"


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_case: bool = True,
    max_fan_in: int = 16,
) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. With
    ``fold_case``, A-Z is lowercased first. Texts with equal digests are grouped only if their
    lengths and a second checksum also match. Null text is treated as empty, and texts are hashed
    without truncation. Rows with a null id are dropped; repeated rows are each counted and returned.
    """
    if keep not in ("smallest", "largest") or max_fan_in < 2:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and max_fan_in at least 2"
        )
    # Merges retain the smallest rank. Bitwise NOT reverses the id order and is its own inverse.
    to_rank = col if keep == "smallest" else bitwise_not
    fingerprints = checkpoint_with_cleanup(
        _compute_fingerprints(select_texts_with_id(docs), fold_case)
    )
    ranked = fingerprints.select("fingerprint", to_rank("doc_id").alias("rank"))
    duplicate_groups = checkpoint_with_cleanup(
        _find_duplicate_groups(ranked, max_fan_in)
    )
    keep_id = coalesce(to_rank("rank"), "doc_id")
    return attach(fingerprints, duplicate_groups.frame, "fingerprint").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex(substring("fingerprint", 1, _DIGEST_BYTES))).alias("text_sha256"),
    )


@dataclass(frozen=True)
class MergeTree:
    """Topology that routes digest ranges between nodes in each merge round."""

    fan_in: int
    rounds: int

    @classmethod
    def spanning(cls, min_nodes: int, max_fan_in: int) -> MergeTree:
        """Return the shallowest tree with at least ``min_nodes`` nodes."""
        rounds = max(1, math.ceil(math.log(min_nodes, max_fan_in)))
        return cls(max(2, math.ceil(min_nodes ** (1 / rounds))), rounds)

    def send(self, run: np.ndarray, node: int, round_idx: int) -> pa.RecordBatch:
        """Range-partition a node's sorted run among its target nodes for this round."""
        stride = self.fan_in ** (self.rounds - 1 - round_idx)
        prefixes = run["fingerprint"].astype("S4").view(">u4").astype(np.int64)
        digits = (prefixes * self.fan_in**self.rounds >> 32) // stride % self.fan_in
        starts = batches.run_starts(digits)
        target_nodes = node + (digits[starts] - node // stride % self.fan_in) * stride
        offsets = np.append(starts, len(run)) * RECORD_DTYPE.itemsize
        segments = batches.binary_array(run.view(np.uint8), offsets)
        return pa.record_batch({"node": target_nodes, "run": segments})


def merge_runs(records: np.ndarray) -> np.ndarray:
    """Merge concatenated runs, keeping the minimum rank and total copies per fingerprint."""
    # NumPy's stable sort on byte strings detects presorted runs and merges them.
    sorted_records = records[np.argsort(records["fingerprint"], kind="stable")]
    starts = batches.run_starts(sorted_records["fingerprint"])
    merged = sorted_records[starts]
    merged["rank"] = np.minimum.reduceat(sorted_records["rank"], starts)
    merged["copies"] = np.add.reduceat(sorted_records["copies"], starts)
    return merged


def _compute_fingerprints(texts: DataFrame, fold_case: bool) -> DataFrame:
    def hash_text(text: bytes) -> bytes:
        text = text.lower() if fold_case else text
        return (
            hashlib.sha256(text).digest()
            + len(text).to_bytes(8)
            + xxhash.xxh3_64_digest(text)
        )

    def hash_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.portions(input_batches):
            fingerprints = pa.array(
                map(hash_text, batches.to_python_bytes(batch["text"])), pa.binary()
            )
            yield batches.append_columns(
                batch.select(["doc_id"]), fingerprint=fingerprints
            )

    return texts.mapInArrow(hash_batches, "doc_id long, fingerprint binary")


def _find_duplicate_groups(ranked: SizedFrame, max_fan_in: int) -> DataFrame:
    """Return the ``fingerprint``, minimum ``rank`` and ``copies`` of each duplicated text."""
    spark = ranked.frame.sparkSession
    min_nodes = max(
        ranked.frame.rdd.getNumPartitions(),
        ranked.rows // MAX_RUN_RECORDS.of(spark) + 1,
    )
    tree = MergeTree.spanning(min_nodes, max_fan_in)

    def build_initial_runs(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.portions(input_batches, "fingerprint"):
            records = np.ones(batch.num_rows, RECORD_DTYPE)
            records["fingerprint"] = batches.flat_bytes(batch["fingerprint"])[0].view(
                "S48"
            )
            records["rank"] = batch["rank"].to_numpy()
            node = (
                xxhash.xxh3_64_intdigest(records.tobytes()) % tree.fan_in**tree.rounds
            )
            yield tree.send(merge_runs(records), node, 0)

    def merge_node_runs(node_runs: pa.Table) -> np.ndarray:
        return merge_runs(
            batches.flat_bytes(node_runs["run"].combine_chunks())[0].view(RECORD_DTYPE)
        )

    def exchange_runs(runs_df: DataFrame, round_idx: int) -> DataFrame:
        def merge_and_forward(node_runs: pa.Table) -> pa.Table:
            return pa.table(
                tree.send(
                    merge_node_runs(node_runs), node_runs["node"][0].as_py(), round_idx
                )
            )

        return runs_df.groupBy("node").applyInArrow(merge_and_forward, _RUN_SCHEMA)

    def emit_duplicates(node_runs: pa.Table) -> pa.Table:
        run = merge_node_runs(node_runs)
        groups = run[run["copies"] > 1]
        fingerprints = batches.binary_array(
            groups["fingerprint"].copy(), np.arange(len(groups) + 1)
        )
        return pa.table(
            {
                "fingerprint": fingerprints,
                "rank": groups["rank"],
                "copies": groups["copies"],
            }
        )

    runs_df = ranked.frame.mapInArrow(build_initial_runs, _RUN_SCHEMA)
    for round_idx in range(1, tree.rounds):
        runs_df = exchange_runs(runs_df, round_idx)
    return runs_df.groupBy("node").applyInArrow(
        emit_duplicates, "fingerprint binary, rank long, copies long"
    )
