"""Passage-level deduplication using suffix arrays over partitions of the corpus.

A window is a substring of ``window`` bytes. Its anchor (minimizer) is the smallest hash among its
shorter substrings, so equal windows have equal anchors, and text with a unique anchor cannot be a
duplicate. Every other anchor is assigned to a bucket, identified by the text region around one of
its occurrences. Adjacent windows usually share a bucket and are shuffled as a single excerpt. A
suffix array over each bucket's excerpts then finds exact duplicates: hashes only determine how the
text is partitioned.

An oversized bucket is split into parts. The first occurrences within each part are reprocessed in
further rounds with longer anchors, up to the whole window, until no bucket needs splitting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    lag,
    sort_array,
)

from tallyfit.llm import batches
from tallyfit.llm.corpus import (
    extend_schema,
    select_texts_with_id,
    checkpoint_with_cleanup,
    unpack_carried_columns,
)
from tallyfit.llm.skew import attach, find_rows_with_shared_keys
from tallyfit.llm.suffix_array import common_prefix_lengths, suffix_array
from tallyfit.runtime import SizedFrame
from tallyfit.session import ConfigLimit

# Target bytes per bucket part. Raised for long windows so that every round shrinks its input.
SUFFIX_ARRAY_BYTES = ConfigLimit("spark.tallyfit.llm.suffixArrayBytes", 1 << 16)
# A bucket's text region is sized so that this many copies of it fit in one part.
_COPIES_PER_PART = 64
_MIN_WINDOW = 8
_PIECE_WINDOWS = 1 << 16
# A run is packed into one integer as (start within its piece) * _RUN_BASE + length.
_RUN_BASE = 2 * _PIECE_WINDOWS
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def dedup_passages(
    docs: DataFrame,
    window: int = 100,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Substrings may overlap, never
    cross document boundaries, and are matched against the original input. With
    ``whole_characters``, partially covered characters are kept so the output is valid UTF-8.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``),
    ``kept_bytes`` and the ``carry`` columns. Null text is treated as empty, and long texts are
    never truncated. Rows with a null id are dropped. Rows that share an id are treated as one
    document: each is returned with the same spans removed.
    """
    if window < _MIN_WINDOW:
        raise ValueError(f"the window must have {_MIN_WINDOW} bytes or more")
    texts = select_texts_with_id(docs, carry)
    array_bytes = max(
        SUFFIX_ARRAY_BYTES.of(docs.sparkSession), _COPIES_PER_PART * window
    )
    pieces = SizedFrame(_pieces(texts, window), texts.count())
    duplicate_dfs = []
    # Longer anchors are more selective, but produce more keys.
    for anchor_bytes in chain([window // 24 * 8, window - window // 8], repeat(window)):
        excerpts = _extract_candidate_excerpts(
            pieces, window, max(anchor_bytes, _MIN_WINDOW), array_bytes
        )
        ranges = checkpoint_with_cleanup(
            _find_repeated_ranges(excerpts, window, array_bytes),
            undecided=count("data"),
        )
        duplicate_dfs.append(ranges.frame.where("data IS NULL"))
        undecided_df = ranges.frame.where("data IS NOT NULL")
        pieces = SizedFrame(
            undecided_df.selectExpr("doc_id", "start AS origin", "data"),
            ranges.figures["undecided"],
        )
        if not pieces.rows:
            break
    covered_df = (
        reduce(DataFrame.union, duplicate_dfs)
        .groupBy("doc_id")
        .agg(flatten(sort_array(collect_list(array("start", "end")))).alias("covered"))
    )
    return unpack_carried_columns(
        _remove_spans(texts.join(covered_df, "doc_id", "left"), whole_characters)
    )


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor and half-open range of window starts for each run sharing an anchor.

    A run in which the anchor occurs again may contain its own duplicate, so it is split in two.
    """
    hashes = batches.mix_uint64(
        np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    )
    span = 8
    while span < anchor_bytes:
        step = min(span, anchor_bytes - span)
        hashes = batches.mix_uint64(hashes[:-step]) + hashes[step:]
        span = span + step
    hashes = min_hashes = hashes.view(np.int64)
    while span < window:
        step = min(span - anchor_bytes + 1, window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    ends = offsets[1:] - window + 1
    is_run_start = np.ones(len(min_hashes) + 1, bool)
    is_run_start[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_run_start[offsets[:-1]] = is_run_start[ends] = True
    is_boundary = is_run_start.copy()
    is_boundary[1:] |= hashes[: len(min_hashes)] == min_hashes
    boundaries = np.flatnonzero(is_boundary)
    boundaries = boundaries[
        is_run_start[boundaries] | is_run_start[np.roll(boundaries, 1)]
    ]
    starts = boundaries[:-1]
    in_bounds = starts < ends[np.searchsorted(offsets, starts, "right") - 1]
    return min_hashes[starts[in_bounds]], starts[in_bounds], boundaries[1:][in_bounds]


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded size, with each window in exactly one."""
    return (
        texts.selectExpr("doc_id", "binary(text) AS data")
        .selectExpr(
            "*",
            f"explode(if(length(data) < {window}, NULL,"
            f" sequence(0L, length(data) - {window}, {_PIECE_WINDOWS}))) AS origin",
        )
        .withColumn(
            "data", expr(f"substring(data, origin + 1, {_PIECE_WINDOWS + window - 1})")
        )
    )


def _extract_anchors(pieces: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    def extract_runs(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.portions(input_batches, "data"):
            run_batches = []
            for batch in batches.portions([chunk], "data", _PIECE_WINDOWS):
                data, offsets = batches.flat_bytes(batch["data"])
                keys, starts, ends = find_anchor_runs(
                    data, offsets, window, anchor_bytes
                )
                rows = np.searchsorted(offsets, starts, "right") - 1
                packed_runs = (starts - offsets[rows]) * _RUN_BASE + (ends - starts)
                piece_keys = batch.select(["doc_id", "origin"]).take(rows)
                run_batches.append(
                    batches.append_columns(piece_keys, key=keys, run=packed_runs)
                )
            yield pa.concat_batches(run_batches)

    return pieces.mapInArrow(
        extract_runs, "doc_id long, origin long, key long, run long"
    )


def _extract_candidate_excerpts(
    pieces: SizedFrame, window: int, anchor_bytes: int, array_bytes: int
) -> DataFrame:
    """Return the excerpts whose anchors recur, each with its partition key in ``meeting``."""
    run_start = f"run div {_RUN_BASE}"
    run_length = f"run % {_RUN_BASE}"
    bucket_windows = array_bytes // _COPIES_PER_PART
    if anchor_bytes == window:
        # Limit a bucket's distinct windows to a third of a part, even as separate excerpts.
        bucket_windows = array_bytes // (3 * window)
    bucket_id = expr(
        f"shiftleft(doc_id, 20) ^ ((origin + {run_start}) div {bucket_windows})"
    )
    runs = find_rows_with_shared_keys(
        pieces, lambda df: _extract_anchors(df, window, anchor_bytes), bucket_id
    )

    group_cols = ["doc_id", "origin", "leader"]
    window_spec = Window.partitionBy(*group_cols).orderBy("first")
    has_gap = col("first") > lag("stop").over(window_spec)
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged_runs = checkpoint_with_cleanup(
        runs.selectExpr(
            *group_cols, f"{run_start} AS first", f"first + {run_length} AS stop"
        )
        .withColumn("gaps", count_if(has_gap).over(cumulative_spec))
        .groupBy(*group_cols, "gaps")
        .agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
        .selectExpr(*group_cols, "first", f"stop - first + {window - 1} AS size")
    )
    n_parts = ceil(F.sum("size") / array_bytes).alias("parts")
    split_buckets = checkpoint_with_cleanup(
        merged_runs.frame.groupBy("leader").agg(n_parts).where("parts > 1")
    )
    runs_with_parts = attach(merged_runs, split_buckets.frame, "leader")
    excerpts = pieces.frame.join(runs_with_parts, ["doc_id", "origin"]).selectExpr(
        "xxhash64(leader, pmod(xxhash64(doc_id, origin, first, parts), parts)) AS meeting",
        "parts IS NOT NULL AS is_split",
        "doc_id",
        "origin + first AS start",
        "substring(data, first + 1, size) AS data",
    )
    return excerpts.where(f"length(data) >= {window}")


def _find_repeated_ranges(
    excerpts: DataFrame, window: int, array_bytes: int
) -> DataFrame:
    """Return duplicate byte ranges (null ``data``) and undecided ranges (with their ``data``)."""

    def classify_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_group_chunks(
            input_batches, "meeting", "data", array_bytes
        ):
            yield _classify_ranges(batch, window)

    partitioned_df = excerpts.repartition("meeting").sortWithinPartitions("meeting")
    return partitioned_df.mapInArrow(
        classify_batches, "doc_id long, start long, end long, data binary"
    )


def _classify_ranges(excerpts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = batches.flat_bytes(excerpts["data"])
    doc_ids = excerpts["doc_id"].to_numpy()
    sizes = np.diff(offsets)
    shifts = excerpts["start"].to_numpy() - offsets[:-1]
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    positions = np.repeat((doc_ranks << 32) + shifts, sizes) + np.arange(len(data))
    is_window_start = np.ones(len(data), bool)
    is_window_start[(offsets[1:, None] - np.arange(1, window)).ravel()] = False

    suffixes = suffix_array(data, window)
    suffixes = suffixes[is_window_start[suffixes]]
    group_starts = np.flatnonzero(
        common_prefix_lengths(data, suffixes, window) < window
    )
    positions = positions[suffixes]
    earliest = np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )

    undecided, repeated = 1, 2
    is_split = excerpts["is_split"].to_numpy(zero_copy_only=False)
    states = (is_window_start & np.repeat(is_split, sizes)) * np.uint8(undecided)
    states[suffixes[positions > earliest]] = repeated
    bounds = batches.run_starts(states)
    flagged_runs = np.flatnonzero(states[bounds])
    starts = bounds[flagged_runs]
    ends = bounds[flagged_runs + 1] + window - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    undecided_data = [
        data[start:end].tobytes() if states[start] == undecided else None
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    columns = {
        "doc_id": doc_ids[rows],
        "start": starts + shifts[rows],
        "end": ends + shifts[rows],
    }
    return pa.record_batch({**columns, "data": pa.array(undecided_data, pa.binary())})


def _remove_spans(texts: DataFrame, whole_characters: bool) -> DataFrame:
    def remove_from_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.portions(input_batches):
            kept_bytes, spans = (
                batches.to_python_bytes(batch["text"]),
                [[]] * batch.num_rows,
            )
            for row, covered in enumerate(
                batch["covered"].to_numpy(zero_copy_only=False)
            ):
                if covered is not None:
                    text = kept_bytes[row]
                    spans[row] = _merge_spans(text, covered.tolist(), whole_characters)
                    bounds = [
                        0,
                        *(bound for span in spans[row] for bound in span),
                        len(text),
                    ]
                    kept_bytes[row] = b"".join(
                        map(text.__getitem__, map(slice, bounds[::2], bounds[1::2]))
                    )
            yield batches.append_columns(
                batch.drop_columns(["text", "covered"]),
                n_bytes=batches.byte_lengths(batch["text"]),
                spans=pa.array(spans, _SPAN_LIST_TYPE),
                kept_bytes=pa.array(kept_bytes, pa.binary()),
            )

    added_schema = (
        "n_bytes long, spans array<struct<start: long, end: long>>, kept_bytes binary"
    )
    return texts.mapInArrow(
        remove_from_batches, extend_schema(texts.drop("text", "covered"), added_schema)
    )


def _merge_spans(
    text: bytes, covered: list[int], whole_characters: bool
) -> list[tuple]:
    """Merge overlapping or adjacent ranges, given as flat start/end pairs sorted by start."""
    merged = []
    for start, end in zip(covered[::2], covered[1::2]):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    def align_offset(offset: int, step: int) -> int:
        while whole_characters and offset < len(text) and text[offset] & 0xC0 == 0x80:
            offset += step
        return min(offset, len(text))

    spans = ((align_offset(start, 1), align_offset(end, -1)) for start, end in merged)
    return [(start, end) for start, end in spans if start < end]
