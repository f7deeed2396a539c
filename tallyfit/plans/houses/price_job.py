"""End-to-end house price job: ingest CSV files, train seven models and build a leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.reshape import with_row_key
from tallyfit.plans.houses.cleaning import (
    KEY,
    clean_complete_sales,
    clean_sales,
    audit_conversions,
    is_complete,
)
from tallyfit.plans.houses.contest import Contest, leaderboard
from tallyfit.plans.houses.features import SEED
from tallyfit.plans.houses.loading import parse_sale_lines
from tallyfit.plans.houses.study import StudyContext
from tallyfit.runtime import ensure_parallelism, run_parallel
from tallyfit.sources.store import TableStore
from tallyfit.sources.text import read_lines


def run_house_price_job(
    spark: SparkSession, sale_files: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Clean the input files, split the complete sales once, then fit and rank seven models.

    Writes ``parsed``, ``missing_values``, ``incomplete``, ``sales``, ``split``, the tree's
    ``depth_sweep``, each model's ``predictions``, and ``leaderboard``, which is also returned.
    A rerun fits only the models whose predictions have not been written yet.
    """
    store = TableStore.for_job(spark, "house-price-job", output, [sale_files], seed)
    study = StudyContext(store, _ingest_sales(store, sale_files), seed)
    model_comparison = Contest(study)
    split = study.split.rows.select(KEY, "subset")
    predictions, _ = run_parallel(
        spark, model_comparison.predictions, lambda: store.write("split", split)
    )
    return store.write("leaderboard", leaderboard(predictions))


def _ingest_sales(store: TableStore, sale_files: str) -> DataFrame:
    """Parse the files once, write the missing-value reports, and return the complete sales."""
    sales = parse_sale_lines(read_lines(store.spark, sale_files))
    parsed = store.write("parsed", with_row_key(sales, KEY))
    table_builders = {
        "sales": lambda: clean_complete_sales(ensure_parallelism(parsed, KEY)),
        "incomplete": lambda: clean_sales(parsed).where(~is_complete()),
        "missing_values": lambda: audit_conversions(parsed),
    }
    return store.tables(table_builders)["sales"]
