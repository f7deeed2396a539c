"""Extract the main text of web pages by classifying text blocks with a decision tree.

Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection Using Shallow Text Features" (2010).
Each block is classified using its own and its neighbours' word count and link density, plus a few
markup features. Pages are segmented into blocks in Python; neighbour lookup, tree inference and
text concatenation are column expressions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, get, length, lit, when
from pyspark.sql.pandas.types import from_arrow_type

from tallyfit.llm import batches
from tallyfit.llm.corpus import clean_text, extend_schema
from tallyfit.llm.html_blocks import Block, text_blocks
from tallyfit.llm.html_examples import load_labelled_pages

# An (offset, field) pair. The offset selects the current (0), previous (-1) or next (1) block.
Feature = tuple[int, str]
_NEIGHBOUR_DEFAULTS = {"words": 0, "link_density": 1.0}
FEATURES: list[Feature] = [
    *((0, field) for field in reversed(Block._fields[1:])),
    *((offset, field) for offset in (-1, 1) for field in _NEIGHBOUR_DEFAULTS),
]
_FIELD_TYPES = {"text": pa.string(), "link_density": pa.float64()}
_BLOCK_LIST_TYPE = pa.list_(
    pa.struct((name, _FIELD_TYPES.get(name, pa.int32())) for name in Block._fields)
)


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are booleans that are true for main text."""

    feature: Feature
    threshold: float
    below: SplitNode | bool
    above: SplitNode | bool


def train_block_tree(
    pages: Iterable[Sequence[tuple[Block, bool]]], max_depth: int = 8
) -> SplitNode | bool:
    """Train a decision tree by Gini impurity on a small set of labelled blocks, grouped by page."""
    samples, labels = [], []
    for page in pages:
        blocks = {idx: block._asdict() for idx, (block, _) in enumerate(page)}
        for idx, (_, label) in enumerate(page):
            samples.append(
                [
                    blocks.get(idx + offset, _NEIGHBOUR_DEFAULTS)[field]
                    for offset, field in FEATURES
                ]
            )
            labels.append(label)
    if not samples:
        raise ValueError("there are no labelled blocks to learn from")
    return _grow_tree(np.array(samples, float), np.array(labels, bool), max_depth)


def extract_main_text(
    pages: DataFrame, tree: SplitNode | bool | None = None
) -> DataFrame:
    """Extract the main text from the ``html`` column of each page.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Character references are decoded,
    whitespace is collapsed, and blocks are concatenated in document order. If ``tree`` is omitted,
    one is trained on the built-in labelled examples. A page with null HTML or no main text yields
    an empty string. Pages are processed independently and without truncation, so null ids and
    duplicate rows pass through.
    """
    tree = train_block_tree(load_labelled_pages()) if tree is None else tree
    html_df = pages.select("page_id", "url", clean_text("html").alias("html"))

    def segment_pages(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.portions(input_batches, "html"):
            page_blocks = pa.array(
                map(text_blocks, batch["html"].to_pylist()), _BLOCK_LIST_TYPE
            )
            yield batches.append_columns(batch.drop_columns("html"), blocks=page_blocks)

    def is_main_text(block: Column, idx: Column) -> Column:
        def get_feature(offset: int, field: str) -> Column:
            if not offset:
                return block[field]
            return coalesce(
                get("blocks", idx + offset)[field], lit(_NEIGHBOUR_DEFAULTS[field])
            )

        return _predict_main_text(
            tree, {feature: get_feature(*feature) for feature in FEATURES}
        )

    schema = extend_schema(
        html_df.drop("html"),
        f"blocks {from_arrow_type(_BLOCK_LIST_TYPE).simpleString()}",
    )
    text = array_join(F.filter("blocks", is_main_text)["text"], " ")
    extracted_df = html_df.mapInArrow(segment_pages, schema).select(
        "page_id", "url", text.alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _grow_tree(
    samples: np.ndarray, labels: np.ndarray, max_depth: int
) -> SplitNode | bool:
    def weighted_gini(node_labels: np.ndarray) -> float:
        return node_labels.sum() * (1 - node_labels.mean())

    candidates = []
    if max_depth and weighted_gini(labels):
        for feature_idx, values in enumerate(samples.T):
            distinct_values = np.unique(values)
            for threshold in (distinct_values[1:] + distinct_values[:-1]) / 2:
                is_below = values <= threshold
                split_impurity = weighted_gini(labels[is_below]) + weighted_gini(
                    labels[~is_below]
                )
                candidates.append((split_impurity, feature_idx, threshold))
    if not candidates:
        return bool(labels.mean() >= 0.5)
    _, feature_idx, threshold = min(candidates)
    is_below = samples[:, feature_idx] <= threshold
    below, above = (
        _grow_tree(samples[mask], labels[mask], max_depth - 1)
        for mask in (is_below, ~is_below)
    )
    return SplitNode(FEATURES[feature_idx], float(threshold), below, above)


def _predict_main_text(
    node: SplitNode | bool, feature_cols: Mapping[Feature, Column]
) -> Column:
    if isinstance(node, bool):
        return lit(node)
    is_below = feature_cols[node.feature] <= node.threshold
    return when(is_below, _predict_main_text(node.below, feature_cols)).otherwise(
        _predict_main_text(node.above, feature_cols)
    )
