import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tallyfit.operators import arrays
from tallyfit.operators.loess import loess
from tallyfit.operators.moments import (
    Moments,
    Term,
    compute_moments_by_group,
    compute_moments,
)
from tests.support import assert_close, collect_as_pandas

COLUMNS = ["far", "x", "flat", "colour", "shape"]


@pytest.fixture
def rows(spark):
    return spark.range(900, numPartitions=40).selectExpr(
        "id % 3 AS fold",
        "1e9 + id % 11 AS far",
        "CASE id WHEN 5 THEN NULL WHEN 6 THEN double('nan') WHEN 7 THEN double('inf') "
        "ELSE sin(id) END AS x",
        "0.1D AS flat",
        "string(id DIV 200) AS colour",
        "if(id % 4 = 0, '', 'é') AS shape",
    )


def usable(df):
    pdf = collect_as_pandas(df)
    return pdf[np.isfinite(pdf.x)]


def test_moments_match_dense_design_matrix(rows):
    moments = compute_moments(rows, COLUMNS)
    design_matrix = pd.get_dummies(usable(rows), prefix_sep="", dtype=float)[
        [term.name for term in moments.terms]
    ]
    assert moments.n == len(design_matrix) and len(moments.terms) == 10
    assert_close(moments.mean, design_matrix.mean())
    assert_close(
        moments.scatter, design_matrix.cov(ddof=0) * len(design_matrix), atol=1e-4
    )
    assert moments.select([Term("flat")]).deviation == 0


def test_numeric_only_moments_use_same_rows_as_full_moments(rows):
    narrow = compute_moments(rows, ["far", "x", "flat"])
    wide = compute_moments(rows, COLUMNS).select(narrow.terms)
    assert narrow.n == wide.n
    assert_close(narrow.correlation, wide.correlation, atol=1e-7)


def test_fold_moments_sum_to_total_after_serialization_round_trip(spark, rows):
    expected = compute_moments(rows, COLUMNS)
    deserialized = [
        Moments.from_frame(fold_moments.to_frame(spark))
        for fold_moments in compute_moments_by_group(rows, COLUMNS, "fold").values()
    ]
    merged = sum(deserialized, Moments()).select(expected.terms)
    assert merged.n == expected.n
    assert_close(merged.scatter, expected.scatter, atol=1e-4)


def test_moments_size_scales_linearly_with_cardinality(spark):
    df = spark.range(30_000).selectExpr(
        "id", "string(id) AS name", "string(id % 2) AS side"
    )
    moments = compute_moments(df, df.columns)
    assert len(moments.levels("name")) == 30_000
    assert moments.cross.size + len(moments.pairs) < 100_000


def test_weighted_moments_match_replicated_rows(rows):
    replicated = compute_moments(
        rows.withColumn("copy", expr("explode(sequence(0, fold))")), COLUMNS
    )
    weighted = compute_moments(rows, COLUMNS, col("fold") + 1).select(replicated.terms)
    assert weighted.n == replicated.n
    assert_close(weighted.scatter, replicated.scatter, atol=1e-4)


def test_aggregation_preserves_input_parallelism_and_collects_one_row(
    spark, monkeypatch
):
    collected_row_counts = []
    original_to_arrow = type(spark.range(1)).toArrow

    def to_arrow_spy(self):
        table = original_to_arrow(self)
        collected_row_counts.append(table.num_rows)
        return table

    monkeypatch.setattr(type(spark.range(1)), "toArrow", to_arrow_spy)
    for n_partitions in (40, 60):
        df = spark.range(600, numPartitions=n_partitions).selectExpr(
            "string(id % 3) AS kind"
        )
        assert arrays.sum_over_batches(df, lambda batch: np.ones(1)) == n_partitions
        assert compute_moments(df, ["kind"]).n == 600
    assert collected_row_counts == [1] * 4


def test_array_sums_over_many_partitions(spark, monkeypatch):
    def count_and_sum(batch):
        return np.array([batch.num_rows, batch[0].to_numpy().sum()], dtype=float)

    monkeypatch.setattr(arrays, "FETCHED_PARTS", 2)
    df = spark.range(30, numPartitions=40)
    assert list(arrays.sum_over_batches(df, count_and_sum)) == [30, 435]


@pytest.mark.parametrize(
    "n_points, has_smooth, has_error",
    [(4, False, False), (7, True, False), (8, True, True)],
)
def test_loess_reproduces_a_parabola_given_enough_points(
    spark, n_points, has_smooth, has_error
):
    result = collect_as_pandas(
        loess(
            spark.range(n_points).selectExpr("id AS x", "double(id * id) AS y"),
            "x",
            "y",
        )
    )
    assert_close(result.smooth, result.y if has_smooth else np.nan)
    assert_close(result.se, 0 if has_error else np.nan)
