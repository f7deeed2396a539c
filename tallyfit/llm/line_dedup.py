"""Exact and near-duplicate line removal using a partition-based edit distance join.

Li, Deng, Wang and Feng, "Pass-Join" (2011). Each line is split into ``max_edits + 1`` segments.
Any line within that many edits contains one of them unchanged at a nearby position, so each line
probes the segment index with a few substrings. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    explode,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyfit.llm.corpus import (
    WHITE_SPACE,
    select_texts_with_id,
    checkpoint_with_cleanup,
    unpack_carried_columns,
)
from tallyfit.llm.edit_distance import banded_distance
from tallyfit.llm.skew import attach, find_rows_with_shared_keys
from tallyfit.runtime import SizedFrame
from tallyfit.session import ConfigLimit

# Segment buckets with more lines than this are subdivided by a secondary key.
LARGE_BUCKET_LINES = ConfigLimit("spark.tallyfit.llm.crowdedLines", 32)
# Maximum number of indexed lines that one probe is compared with in one task.
TILE_LINES = ConfigLimit("spark.tallyfit.llm.tileLines", 256)
# Number of consecutive line lengths that share an index, so most lines only need to probe one.
_LENGTHS_PER_INDEX = 16
_TILE_GROWTH = 8
_POSITION_COLUMNS = ["doc_id", "line_no"]


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove lines that duplicate an earlier line exactly or within ``max_edits`` edits.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and position. Matching runs against the
    input, so a removed line still counts as an earlier line. Lines shorter than ``min_length``
    code points only match exactly, and blank lines are always kept.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` (non-blank), ``n_exact`` and
    ``n_near`` (removed), and the ``carry`` columns. Null text becomes an empty string, and rows
    with a null id are dropped. Rows that share an id are treated as one document: each is
    returned, with the same line numbers kept. Lines are compared in full, without truncation.
    """
    texts = select_texts_with_id(docs, carry)
    lines = checkpoint_with_cleanup(_first_occurrences(texts))
    flagged_positions = lines.frame.select(
        *_POSITION_COLUMNS, lit(False).alias("is_near")
    )
    if max_edits:
        long_lines = lines.where(f"length >= {min_length}")
        near_duplicates = _find_near_duplicate_lines(long_lines, max_edits)
        flagged_positions = flagged_positions.unionByName(
            near_duplicates.withColumn("is_near", lit(True))
        )
    line_numbers_by_doc = flagged_positions.groupBy("doc_id").agg(
        expr("collect_list(line_no) FILTER (WHERE NOT is_near) AS firsts"),
        expr("collect_list(line_no) FILTER (WHERE is_near) AS near"),
    )
    return unpack_carried_columns(
        _rebuild_texts(texts.join(line_numbers_by_doc, "doc_id", "left"))
    )


def _is_blank(line: Column) -> Column:
    return (F.ascii(line) <= ord(" ")) & (btrim(line, lit(WHITE_SPACE)) == "")


def _first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct line with its first position, combining duplicates map-side."""
    return (
        texts.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "line"))
        .where(~_is_blank(col("line")))
        .groupBy("line")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("place"))
        .select("place.*", "line", length("line").alias("length"))
    )


def _find_near_duplicate_lines(lines: SizedFrame, max_edits: int) -> DataFrame:
    """Return the positions of distinct lines that have an earlier line within ``max_edits``.

    Pairs are never materialised: the semi join stops at a probe's first match. Large buckets are
    split into tiles, and each round probes a growing range of tiles with the unmatched lines.
    """
    entries = checkpoint_with_cleanup(_bucket_entries(lines, max_edits))
    lines_per_tile = TILE_LINES.of(lines.frame.sparkSession)
    num_tiles = ceil(count("*") / lines_per_tile).alias("tiles")
    bucket_sizes = entries.frame.where("NOT only_probes").groupBy("key").agg(num_tiles)
    large_buckets = checkpoint_with_cleanup(
        bucket_sizes.where("tiles > 1"), most=F.max("tiles")
    )
    tiled_df = entries.frame.withColumn("tiles", lit(1))
    if large_buckets.rows:
        tiled_df = checkpoint_with_cleanup(
            attach(entries, large_buckets.frame, "key").fillna({"tiles": 1})
        ).frame

    index_df = tiled_df.where("NOT only_probes").select(
        col("key").alias("index_key"),
        pmod(xxhash64(*_POSITION_COLUMNS), col("tiles")).alias("index_tile"),
        struct(*_POSITION_COLUMNS).alias("index_place"),
        col("length").alias("index_length"),
        col("line").alias("index_line"),
    )
    is_candidate = (col("index_place") < struct(*_POSITION_COLUMNS)) & (
        F.abs(col("length") - col("index_length")) <= max_edits
    )
    distance = banded_distance(col("line"), col("index_line"), max_edits)
    is_match = expr("key = index_key AND tile = index_tile") & is_candidate
    is_match &= distance <= max_edits

    def find_matches(probes: DataFrame, first_tile: int, end_tile: int) -> DataFrame:
        tile_id = expr(
            f"explode(sequence({first_tile}L, least(tiles, {end_tile}) - 1))"
        )
        tile_probes = probes.where(col("tiles") > first_tile).withColumn(
            "tile", tile_id
        )
        return tile_probes.join(index_df.hint("merge"), is_match, "left_semi").select(
            *_POSITION_COLUMNS
        )

    matched_df = checkpoint_with_cleanup(find_matches(tiled_df, 0, 1)).frame
    probed_tiles = 1
    while probed_tiles < (large_buckets.figures["most"] or 1):
        unmatched_df = tiled_df.join(matched_df, _POSITION_COLUMNS, "left_anti")
        new_matches = find_matches(
            unmatched_df, probed_tiles, probed_tiles * _TILE_GROWTH
        )
        matched_df = matched_df.union(checkpoint_with_cleanup(new_matches).frame)
        probed_tiles = probed_tiles * _TILE_GROWTH
    return matched_df


def _bucket_entries(lines: SizedFrame, max_edits: int) -> DataFrame:
    """Return a row, including the line text, for each key a line shares with an indexed line."""
    shared_keys = find_rows_with_shared_keys(
        lines, lambda df: _segment_keys(df, max_edits), label=col("only_probes")
    ).where("key_rows IS NULL OR NOT leader")
    is_large_bucket = col("key_rows") > LARGE_BUCKET_LINES.of(lines.frame.sparkSession)
    entry = struct(
        "key", "only_probes", coalesce(is_large_bucket, lit(True)).alias("is_crowded")
    )
    candidates = lines.frame.join(
        shared_keys.groupBy(*_POSITION_COLUMNS).agg(
            collect_list(entry).alias("entries")
        ),
        _POSITION_COLUMNS,
    )
    needs_secondary_keys = array_contains("entries.is_crowded", True)
    secondary_keys = when(col("is_crowded"), col("traces"))
    return (
        candidates.withColumn(
            "traces",
            when(
                needs_secondary_keys, _alphabet_partition_hashes(col("line"), max_edits)
            ),
        )
        .select(*_POSITION_COLUMNS, "line", "length", "traces", inline("entries"))
        .withColumn("trace", explode_outer(secondary_keys))
        .select(
            *_POSITION_COLUMNS,
            "line",
            "length",
            "only_probes",
            xxhash64("key", "trace").alias("key"),
        )
    )


def _segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the hashed substrings that each line probes with, including its own segments.

    Some unchanged segment ``i`` has at most ``i`` edits before it and ``max_edits - i`` after it.
    It is therefore shifted by at most ``i`` positions, and the last segment still ends the line.
    """
    width = _LENGTHS_PER_INDEX
    index_range_sql = f"sequence(greatest(length - {max_edits}, 0) div {width}, "
    index_range_sql += f"(length + {max_edits}) div {width})"
    segment_length = expr(f"int(index_no * {width} div {max_edits + 1})")
    is_other_index = expr(f"index_no != length div {width}")

    def build_probe(segment: int, start: Column, shift: int = 0) -> list[Column]:
        substring = substr(col("line"), start + shift + 1, segment_length)
        return [
            xxhash64("index_no", lit(segment), substring),
            is_other_index | lit(shift != 0),
        ]

    probes = [build_probe(max_edits, col("length") - segment_length)] + [
        build_probe(segment, segment_length * segment, shift)
        for segment in range(max_edits)
        for shift in range(-segment, segment + 1)
    ]
    probe_structs = [
        struct(key.alias("key"), is_probe_only.alias("only_probes"))
        for key, is_probe_only in probes
    ]
    lines_by_index = lines.withColumn("index_no", explode(expr(index_range_sql)))
    return lines_by_index.select(*_POSITION_COLUMNS, inline(array(*probe_structs)))


def _alphabet_partition_hashes(line: Column, max_edits: int) -> Column:
    """Hash the line once per alphabet partition, keeping only that partition's characters.

    An edit affects at most two partitions, so near duplicates agree on at least one of the
    ``2 * max_edits + 1`` hashes. Lines that only share boilerplate do not. Characters are
    partitioned by their last UTF-8 byte, which distributes the letters of every script evenly.
    """
    num_partitions = 2 * max_edits + 1
    octets = decode(line.cast("binary"), "ISO-8859-1")
    last_bytes = regexp_replace(octets, r"[\x80-\xff](?=[\x80-\xbf])", "")

    def hash_partition(partition: int) -> Column:
        alphabet = "".join(
            rf"\x{byte:02x}" for byte in range(partition, 0xC0, num_partitions)
        )
        return xxhash64(
            lit(partition), regexp_replace(last_bytes, f"[^{alphabet}]+", "")
        )

    return array(*map(hash_partition, range(num_partitions)))


def _rebuild_texts(annotated_df: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and first occurrences, excluding near duplicates."""
    lines = col("lines")
    line_numbers = sequence(lit(0), size(lines) - 1)
    empty_array = array().cast("array<int>")
    classified_df = (
        annotated_df.withColumn("lines", split("text", "\n"))
        .withColumn(
            "worded", F.filter(line_numbers, lambda line_no: ~_is_blank(lines[line_no]))
        )
        .withColumn("exact", array_except("worded", coalesce("firsts", empty_array)))
        .withColumn("near", array_intersect("worded", coalesce("near", empty_array)))
    )
    retained_line_numbers = array_except(line_numbers, concat("exact", "near"))
    result = struct(
        array_join(
            transform(retained_line_numbers, lambda line_no: lines[line_no]), "\n"
        ).alias("text"),
        size("worded").cast("long").alias("n_lines"),
        size("exact").cast("long").alias("n_exact"),
        size("near").cast("long").alias("n_near"),
    )
    # The generator blocks pushdown of a caller's filter, which would split the text once per line.
    carried_columns = [name for name in annotated_df.columns if name == "carried"]
    return classified_df.select("doc_id", inline(array(result)), *carried_columns)
