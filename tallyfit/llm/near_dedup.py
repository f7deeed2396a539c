"""Near-duplicate document clustering using MinHash LSH with banding.

Documents with identical shingle sets are deduplicated first. Each band bucket then picks a leader,
and documents with the same leader form a candidate group, which covers all pairs in those buckets.
Pairs are never materialised: a group is hashed into blocks of bounded size, each block is compared
within one task, and only a spanning forest of its edges is emitted.

This resolves small groups and connects a large cluster of near duplicates in linear time. If a
multi-block group still has several components, the members outside its largest component are
compared with all other members in tiles, so that no edge between blocks is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyfit.llm import batches
from tallyfit.llm.components import connected_components
from tallyfit.llm.corpus import select_texts_with_id, checkpoint_with_cleanup
from tallyfit.llm.shingles import MinHash
from tallyfit.llm.skew import attach, find_rows_with_shared_keys
from tallyfit.runtime import SizedFrame
from tallyfit.session import ConfigLimit

# Shingles per block. Tile sides and shingle-counting slices are each a few blocks in size.
BLOCK_SHINGLES = ConfigLimit("spark.tallyfit.llm.blockShingles", 1 << 17)
_BLOCKS_PER_SIDE = 4
# Fixed overhead added to each document's shingle count, which also bounds documents per block.
_DOCUMENT_WEIGHT = 768


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which flags the document with
    that id. Words are split on ASCII whitespace, with A-Z lower-cased. A text with too few words
    for a shingle counts as one shingle; a null or blank text has none and matches nothing.
    Texts are never truncated. Rows with a null id are dropped, and rows that share an id are all
    returned.
    """
    texts = select_texts_with_id(docs)
    sketches = checkpoint_with_cleanup(_compute_sketches(texts, minhash))
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "bands", "marks")]
    distinct_docs = checkpoint_with_cleanup(
        sketches.frame.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )
    components = _find_components(distinct_docs, texts, minhash)
    labels_by_digest = checkpoint_with_cleanup(
        _with_component_label(distinct_docs.frame, components).select("digest", "label")
    ).frame
    labelled_df = attach(
        sketches.select("doc_id", "n_shingles", "digest"), labels_by_digest, "digest"
    )
    return labelled_df.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(label, doc_id) AS component_id",
        "coalesce(label, doc_id) = doc_id AS kept",
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.portions(batch_iter):
            shingle_sets = minhash.shingle_sets(batch["text"])
            signatures = minhash.signatures(shingle_sets)
            row_bounds = np.arange(len(shingle_sets) + 1)
            yield batches.append_columns(
                batch.select(["doc_id"]),
                n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
                digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                bands=batches.list_array(
                    minhash.band_keys(signatures).ravel(), row_bounds * minhash.bands
                ),
                marks=batches.binary_array(
                    signatures.astype(np.uint8).ravel(),
                    row_bounds * signatures.shape[1],
                ),
            )

    schema = (
        "doc_id long, n_shingles long, digest binary, bands array<long>, marks binary"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _find_components(
    distinct_docs: SizedFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find the connected components among documents with distinct shingle sets."""

    def explode_bands(df: DataFrame) -> DataFrame:
        weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
        return df.select("doc_id", weight, explode("bands").alias("key"))

    bucket_members = find_rows_with_shared_keys(
        distinct_docs, explode_bands, label=col("doc_id")
    )
    members = checkpoint_with_cleanup(
        bucket_members.select("leader", "doc_id", "weight").distinct()
    )
    candidates = checkpoint_with_cleanup(
        distinct_docs.frame.select("doc_id", "n_shingles", "marks")
        .join(members.frame.select("doc_id"), "doc_id", "left_semi")
        .join(texts, "doc_id")
    ).frame
    num_blocks = ceil(F.sum("weight") / BLOCK_SHINGLES.of(texts.sparkSession)).alias(
        "blocks"
    )
    group_sizes = members.frame.groupBy("leader").agg(
        num_blocks, count("*").alias("documents")
    )
    large_groups = checkpoint_with_cleanup(
        group_sizes.where("blocks > 1 AND documents > 2").drop("documents")
    )
    group_members = attach(members, large_groups.frame, "leader").fillna({"blocks": 1})

    # Replicate the leader to every block of its group.
    own_block = array(_shard_id(col("blocks")))
    all_blocks = expr("sequence(0, blocks - 1)")
    block_ids = when(expr("doc_id = leader"), all_blocks).otherwise(own_block)
    assigned_df = group_members.join(candidates, "doc_id").withColumn(
        "block", explode(block_ids)
    )
    comparison_df = assigned_df.selectExpr(
        "xxhash64(leader, block) AS meeting",
        "doc_id AS label",
        "true AS asks",
        "marks",
        "text",
    )
    components = connected_components(_find_merge_edges(comparison_df, minhash))
    if not large_groups.rows:
        return components

    large_group_members = checkpoint_with_cleanup(
        _with_component_label(
            group_members.where("blocks > 1").drop("blocks"), components
        )
    )
    unresolved = _find_unresolved_members(large_group_members)
    if unresolved.rows:
        isolated_df = _find_isolated_members(unresolved, candidates, minhash)
        remaining_df = unresolved.frame.join(isolated_df, "doc_id", "left_anti")
        unresolved = _find_unresolved_members(
            checkpoint_with_cleanup(
                remaining_df.select(*large_group_members.frame.columns)
            )
        )
    if not unresolved.rows:
        return components
    merges = connected_components(
        _find_merge_edges(_assign_tiles(unresolved.frame, candidates), minhash)
    )
    relabelled_df = attach(
        checkpoint_with_cleanup(components),
        merges.toDF("component", "merged"),
        "component",
    )
    return relabelled_df.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).union(merges)


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``, the component id of each row's document."""
    joined_df = df.join(components.toDF("doc_id", "label"), "doc_id", "left")
    return joined_df.withColumn("label", coalesce("label", "doc_id"))


def _shard_id(num_shards: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), num_shards)


def _find_unresolved_members(members: SizedFrame) -> SizedFrame:
    """Return the members of groups with several components, with each group's tile side counts.

    ``main`` labels the group's largest component by weight. It is split into ``main_sides``
    shards, and the remaining members into ``stray_sides`` shards.
    """
    shingles_per_side = _BLOCKS_PER_SIDE * BLOCK_SHINGLES.of(members.frame.sparkSession)
    unresolved_groups = checkpoint_with_cleanup(
        members.frame.groupBy("leader", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            max_by("label", struct("weight", "label")).alias("main"),
            ceil(F.max("weight") / shingles_per_side).alias("main_sides"),
            ceil((F.sum("weight") - F.max("weight")) / shingles_per_side).alias(
                "stray_sides"
            ),
        )
        .where("stray_sides > 0")
    )
    joined_df = attach(members, unresolved_groups.frame, "leader").where(
        "main IS NOT NULL"
    )
    return checkpoint_with_cleanup(joined_df, weight=F.sum("weight"))


def _find_isolated_members(
    members: SizedFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find members with too many unique shingles to be a near duplicate of any other member.

    This prunes large groups of documents that only share a passage.
    """
    shingles_per_slice = _BLOCKS_PER_SIDE * BLOCK_SHINGLES.of(candidates.sparkSession)
    num_slices = np.uint64(members.figures["weight"] // shingles_per_slice + 1)

    def partition_shingles(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.portions(batch_iter):
            shingle_sets = minhash.shingle_sets(batch["text"])
            owner_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
            )
            shingles, first_indices, _, counts = np.unique_all(
                np.concatenate(shingle_sets)
            )
            # Emit at most two occurrences, which is enough to show that a shingle is not unique.
            output_indices = np.argsort(shingles % num_slices)
            output_indices = np.repeat(
                output_indices, np.minimum(counts[output_indices], 2)
            )
            slice_ids = (shingles[output_indices] % num_slices).astype(np.int64)
            offsets = np.append(batches.run_starts(slice_ids), len(output_indices))
            columns = {
                "slice": slice_ids[offsets[:-1]],
                "shingles": batches.list_array(
                    shingles[output_indices].view(np.int64), offsets
                ),
                "owners": batches.list_array(
                    owner_ids[first_indices[output_indices]], offsets
                ),
            }
            yield pa.record_batch(columns)

    def count_unique_shingles(table: pa.Table) -> pa.Table:
        shingles, owner_ids = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in ("shingles", "owners")
        )
        _, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        doc_ids, unique_counts = np.unique(
            owner_ids[first_indices[counts == 1]], return_counts=True
        )
        return pa.table({"doc_id": doc_ids, "own": unique_counts})

    return (
        candidates.join(members.frame.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "text")
        .mapInArrow(
            partition_shingles, "slice long, shingles array<long>, owners array<long>"
        )
        .groupBy("slice")
        .applyInArrow(count_unique_shingles, "doc_id long, own long")
        .groupBy("doc_id")
        .agg(F.sum("own").alias("own"))
        .join(candidates.select("doc_id", "n_shingles"), "doc_id")
        .where(f"100 * (n_shingles - own) < {minhash.min_percent} * n_shingles")
        .select("doc_id")
    )


def _assign_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign members to a tile per pair of shards in their group, skipping pairs within ``main``."""
    is_outside_main = expr("label != main")
    num_other_sides = col("stray_sides")
    num_main_sides = col("main_sides")
    side = when(is_outside_main, _shard_id(num_other_sides)).otherwise(
        num_other_sides + _shard_id(num_main_sides)
    )
    paired_sides = sequence(
        lit(0),
        when(is_outside_main, num_other_sides + num_main_sides).otherwise(
            num_other_sides
        )
        - 1,
    )
    assigned_df = members.join(candidates, "doc_id").withColumn("side", side)
    return assigned_df.withColumn("met", explode(paired_sides)).selectExpr(
        "xxhash64(leader, least(side, met), greatest(side, met)) AS meeting",
        "label",
        "side <= met AS asks",
        "marks",
        "text",
    )


def _find_merge_edges(comparison_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare documents that share a ``meeting`` key and return the pairs of labels to merge."""

    def compare_groups(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_group_chunks(batch_iter, "meeting", "text"):
            shingle_sets = minhash.shingle_sets(batch["text"])
            labels = batch["label"].to_numpy()
            signature_bytes = batches.flat_bytes(batch["marks"])[0].reshape(
                len(shingle_sets), -1
            )
            is_probe = batch["asks"].to_numpy(zero_copy_only=False)
            edges = []
            for bounds in pairwise(
                [*batches.run_starts(batch["meeting"].to_numpy()), len(shingle_sets)]
            ):
                group = slice(*bounds)
                edges += minhash.spanning_links(
                    shingle_sets[group],
                    signature_bytes[group],
                    labels[group],
                    is_probe[group].sum(),
                )
            pairs = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.record_batch({"label": pairs[:, 0], "linked": pairs[:, 1]})

    partitioned_df = comparison_df.repartition("meeting").sortWithinPartitions(
        "meeting", desc("asks")
    )
    return partitioned_df.mapInArrow(compare_groups, "label long, linked long")
