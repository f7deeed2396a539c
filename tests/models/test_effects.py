import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyfit.models.backfitting import fit_joint_effects
from tallyfit.models.effects import Factor, fit_effects
from tallyfit.session import overridden
from tests.support import assert_close, collect_as_pandas

ITEM = Factor("item", "item_id")
USER = Factor("user", "user_id")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which one user accounts for a third of the rows."""
    return spark.range(900, numPartitions=3).selectExpr(
        "id",
        "if(id % 3 = 0, 0, pmod(hash(id), 40)) AS user_id",
        "pmod(hash(id, 1), 25) AS item_id",
        "sin(user_id) + cos(item_id) + sin(id * id) AS y",
    )


def test_multi_shrinkage_fit_does_not_shuffle_item_effects(
    spark, rows, large_plans, capsys
):
    multi_fit_df = fit_effects(rows, "y", [ITEM, USER], range(11), keep=["id"])[1]
    with overridden(spark, {"spark.sql.debug.maxToStringFields": 1_000}):
        multi_fit_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("b_item" in columns for columns in shuffle_inputs)
    single_fit_pdf = collect_as_pandas(
        fit_effects(rows, "y", [ITEM, USER], 7, keep=["id"])[1], "id"
    )
    assert_close(
        collect_as_pandas(multi_fit_df, "id")[["b_item_7", "b_user_7"]],
        single_fit_pdf[["b_item", "b_user"]],
    )


def test_backfitting_large_input_does_not_broadcast_users_or_items(
    spark, rows, monkeypatch
):
    def fit():
        effects = fit_joint_effects(
            rows,
            "y",
            item=ITEM,
            user=USER,
            group=Factor("shelf", "shelf"),
            item_groups=spark.range(25).selectExpr("id AS item_id", "id % 4 AS shelf"),
            shrinkage=5,
            tolerance=0.02,
        )
        return collect_as_pandas(effects.by_level("bigint"), "kind", "level")

    def broadcast_with_size_check(df):
        assert df.count() <= 4
        return original_broadcast(df)

    expected, original_broadcast = fit(), broadcast
    monkeypatch.setattr(F, "broadcast", broadcast_with_size_check)
    with overridden(spark, {"spark.tallyfit.taskRows": 200}):
        assert_close(fit(), expected)
