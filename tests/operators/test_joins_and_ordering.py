import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lead, row_number, spark_partition_id

from tallyfit.operators.joins import lookup, upsert, anti_join_stored
from tallyfit.operators.means import compute_partial_means, pool, standard_error
from tallyfit.operators.ordering import with_running_totals, with_rank
from tallyfit.operators.quantiles import count_values, exact_quantiles
from tallyfit.operators.recommend import recommend_top_unseen
from tallyfit.operators.reshape import with_row_key
from tallyfit.runtime import create_local_frame, measure_size
from tests.support import assert_close, assert_same_rows, collect_as_pandas


def create_skewed_df(spark, hot_key="7", n_rows=6_000):
    """Create a DataFrame in which half of the rows share one hot key."""
    return spark.range(n_rows, numPartitions=16).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 300) AS key"
    )


def get_max_partition_fraction(df):
    sizes = collect_as_pandas(
        df.select(spark_partition_id().alias("part"))
    ).part.value_counts()
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize(
    "hot, match_nulls", [("7", False), ("NULL", False), ("NULL", True)]
)
def test_lookup_matches_left_join(spark, either_plan, hot, match_nulls):
    df = create_skewed_df(spark, hot)
    lookup_df = spark.range(220).selectExpr("nullif(id % 200, 9) AS key", "id AS value")
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    expected = df.join(lookup_df, join_condition, "left").select(df.id, df.key, "value")
    assert_same_rows(
        lookup(df, measure_size(lookup_df), "key", match_nulls=match_nulls), expected
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_large_lookup_distributes_duplicate_rows_across_partitions(
    spark, large_plans, hot
):
    lookup_table = measure_size(spark.range(300).selectExpr("id AS key", "id AS value"))
    assert (
        get_max_partition_fraction(
            lookup(create_skewed_df(spark, hot).drop("id"), lookup_table, "key")
        )
        < 0.3
    )


def test_string_length_counts_toward_broadcast_threshold(spark):
    assert measure_size(
        spark.range(100).selectExpr("id", "repeat('x', 10) AS text")
    ).fits_broadcast
    long_strings_df = spark.range(100).selectExpr("id", "repeat('x', 1000000) AS text")
    assert not measure_size(long_strings_df).fits_broadcast


def test_upsert_and_anti_join(spark, either_plan):
    stored_df = spark.range(4).selectExpr("id", "'old' AS text")
    batch = measure_size(
        create_local_frame(spark, [(3, None), (4, "new")], "id bigint, text string")
    )
    assert_same_rows(
        upsert(stored_df, batch, "id"),
        [(0, "old"), (1, "old"), (2, "old"), (3, None), (4, "new")],
    )
    assert_same_rows(anti_join_stored(batch, stored_df, "id"), [(4, "new")])


def test_running_totals_match_window_functions(spark, either_plan):
    df = create_skewed_df(spark, "NULL").selectExpr(
        "key", "xxhash64(id) AS value", "id % 5 AS n"
    )
    ordered_window = Window.partitionBy("key").orderBy("value")
    expected = df.select(
        "*",
        F.sum("n").over(ordered_window),
        F.sum("n").over(Window.partitionBy("key")),
        lead("value").over(ordered_window),
    )
    assert_same_rows(
        with_running_totals(df, ["key"], ["value"], ["n"], lead="value"), expected
    )


def test_ranks_are_computed_within_groups(spark, either_plan):
    df = create_skewed_df(spark, "NULL")
    window = Window.partitionBy("key")
    expected = df.select(
        "*", row_number().over(window.orderBy("id")), F.count("*").over(window)
    )
    assert_same_rows(with_rank(measure_size(df), ["id"], ["key"]), expected)


def test_large_global_ranking_avoids_single_partition(spark, large_plans):
    ranked_df = with_rank(measure_size(create_skewed_df(spark)), [desc("key"), "id"])
    sorted_pdf = collect_as_pandas(ranked_df).sort_values(
        ["key", "id"], ascending=[False, True]
    )
    assert list(sorted_pdf.place) == list(range(1, 6_001))
    assert get_max_partition_fraction(ranked_df.where("place > 0")) < 0.5


@pytest.mark.parametrize(
    "values", [[4.0], [2.0, 2.0, 2.0], [1.0, 10.0], [0.0] * 400 + list(range(-90, 700))]
)
def test_exact_quantiles_interpolate_like_numpy(spark, either_plan, values):
    counts = count_values(
        create_local_frame(spark, zip([*values, None]), "x double"), [], "x"
    )
    probabilities = {"low": 0.0, "tenth": 0.1, "half": 0.5, "most": 0.75, "high": 1.0}
    stats = exact_quantiles(counts, [], "x", probabilities).first()
    assert stats.n == len(values)
    assert_close(stats[-5:], np.quantile(values, list(probabilities.values())))


def test_exact_quantiles_handle_narrow_and_wide_value_ranges(spark, large_plans):
    groups = {
        "narrow": [1e9 + step for step in range(500)],
        "wide": [
            sign * 10.0**power for sign in (-1, 1) for power in range(-320, 300, 3)
        ],
        None: [-0.0, 0.0, 5e-324, 7.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    counts = count_values(
        create_local_frame(spark, rows, "kind string, x double"), ["kind"], "x"
    )
    result = {
        kind: stats for kind, *stats in exact_quantiles(counts, ["kind"], "x").collect()
    }
    for name, values in groups.items():
        expected = [len(values), *np.quantile(values, [0.25, 0.5, 0.75])]
        assert_close(result[name], expected, rtol=1e-14, atol=1e-320)


def test_pooled_standard_error_is_numerically_stable_with_large_offset(spark):
    df = spark.range(1_000).selectExpr(
        "1 AS all", "int(sqrt(id)) AS part", "1e9 + id % 7 AS x"
    )
    pooled = (
        pool(compute_partial_means(df, ["all", "part"], "x"), ["all"])
        .select(standard_error())
        .first()
    )
    assert_close(pooled[0], (np.arange(1_000) % 7).std(ddof=1) / 1_000**0.5)


def test_row_keys_are_unique_for_duplicates_and_independent_of_partitioning(
    spark, either_plan
):
    df = create_local_frame(
        spark, [(1, None), (None, 1), (None, None)] + [(2, 2)] * 1_000, "a int, b int"
    )
    keyed_df = with_row_key(df.repartition(3), "key")
    assert keyed_df.select("key").distinct().count() == 1_003
    assert_same_rows(keyed_df.drop("key"), df)
    assert_same_rows(keyed_df, with_row_key(df.repartition(7), "key"))


@pytest.mark.parametrize("count", [10, 70])
def test_top_unseen_recommends_lower_ranked_items_to_heavy_users(spark, count):
    items = range(300)
    seen_by_user = {
        1: {299},
        2: set(range(64)),
        3: set(range(54)),
        4: set(range(55)) | {64, 66},
        5: set(items) - {3, 128, 299},
        6: set(items),
        7: set(range(128)) | set(range(192, 256)),
    }
    pairs = [
        (user, item) for user, seen_items in seen_by_user.items() for item in seen_items
    ] * 2
    result = recommend_top_unseen(
        create_local_frame(spark, pairs, "user int, id bigint"),
        spark.range(300),
        "user",
        "id",
        ["id"],
        count,
    )
    expected = [
        (user, rank, item)
        for user, seen_items in seen_by_user.items()
        for rank, item in enumerate(sorted(set(items) - seen_items)[:count], 1)
    ]
    assert_same_rows(result, expected)
