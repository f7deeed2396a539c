import math

from tallyfit.plans.houses import features
from tests.support import collect_as_pandas


def test_split_has_exact_sizes(spark, any_tables):
    result = features.house_exact_split(spark, any_tables.path)
    any_tables.check(result.select("sale_id"), "SELECT sale_id FROM houses")
    subsets = [row.subset for row in result.collect()]
    assert subsets.count("train") == round(0.8 * len(subsets))
    assert set(subsets) <= {"train", "test"}


def test_folds_are_balanced(spark, larger_sample):
    result = collect_as_pandas(
        features.house_fold_assignment(spark, larger_sample.path)
    )
    sale_ids = larger_sample.frame("SELECT sale_id FROM houses").sale_id
    for n_folds in (5, 10):
        assignments = result[result.n_folds == n_folds]
        expected_size = len(sale_ids) / n_folds
        assert sorted(assignments.sale_id) == sorted(sale_ids)
        assert set(assignments.fold) == set(range(1, n_folds + 1))
        assert (
            assignments.fold.value_counts() - expected_size
        ).abs().max() <= 5 * math.sqrt(expected_size)
