import pytest

from tallyfit.operators.splits import (
    closed_world_holdout,
    exact_split,
    stratified_sample,
)
from tallyfit.runtime import create_local_frame
from tests.brute_force import assert_stratified_tenth, quartile_strata
from tests.support import assert_same_rows, collect_as_pandas


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 1_001, 300_000])
def test_split_sizes_are_exact(spark, n):
    split = exact_split(spark.range(n), "id", 0.8, seed=1)
    assert (split.n_train, split.n_test) == (round(0.8 * n), n - round(0.8 * n))
    assert (split.train.count(), split.test.count()) == (split.n_train, split.n_test)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(20_000)
    test_df = exact_split(df, "id", 0.8, seed=1).test
    assert_same_rows(test_df, exact_split(df.repartition(13), "id", 0.8, seed=1).test)
    assert (
        650 < test_df.intersect(exact_split(df, "id", 0.8, seed=2).test).count() < 950
    )
    assert (
        (collect_as_pandas(test_df).id // 2_000).value_counts().between(320, 480).all()
    )


def test_split_does_not_shuffle(spark, capsys):
    exact_split(spark.range(1_000), "id", 0.8, seed=1).rows.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_exact_split_raises_on_duplicate_keys(spark):
    with pytest.raises(ValueError, match="no two rows share"):
        exact_split(spark.range(10).selectExpr("1L AS id"), "id", 0.8, seed=1)


@pytest.mark.parametrize(
    "value", ["3D", "id % 2", "if(id = 0, 1, 5)", "if(id = 0, 5, 1)", "id / 7"]
)
def test_strata_merge_equal_quartiles(spark, value):
    df = spark.range(30).selectExpr("id", f"double({value}) AS rating")
    sample_pdf = collect_as_pandas(stratified_sample(df, "id", "rating", 0.1, seed=1))
    assert (sample_pdf.stratum == quartile_strata(sample_pdf.rating)).all()
    assert_stratified_tenth(sample_pdf)


def test_closed_world_holdout_reassigns_cold_start_rows_in_one_pass(spark, either_plan):
    cases = [
        (1, 1, False, "train"),
        (1, 1, True, "test"),
        (2, 2, False, "train"),
        (1, 2, True, "test"),
        (3, 1, True, "train"),
        (3, 2, True, "train"),
        (1, 3, True, "train"),
        (None, 1, True, "train"),
    ]
    df = create_local_frame(
        spark, [case[:3] for case in cases], "person int, item int, drawn boolean"
    )
    assert_same_rows(closed_world_holdout(df, ["person", "item"]), cases)
