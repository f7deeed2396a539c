"""Test helpers for accessing input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tallyfit.plans.houses.cleaning import PREDICTORS
from tallyfit.plans.houses.sql import HOUSE_CLEAN
from tallyfit.sources.files import HadoopPath
from tallyfit.sources.tables import TABLE_SCHEMAS, table_path

# Low thresholds force small tables onto the large-table query plans. The session also uses
# atypical ANSI and time zone settings.
LARGE_TABLE_SETTINGS = {
    "spark.tallyfit.broadcastBytes": 0,
    "spark.tallyfit.taskRows": 120,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": 16_384,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 200,
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


class InputTables:
    """A directory of input tables, each exposed as a DuckDB view."""

    def __init__(self, data_dir: Path | str):
        self.path = str(data_dir)
        self._database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(self.path, name)}'"
            )

    def rows(self, query: str) -> list[tuple]:
        return self._database.sql(query).fetchall()

    def frame(self, query: str) -> pd.DataFrame:
        result = self._database.sql(query)
        return pd.DataFrame(result.fetchall(), columns=result.columns)

    def check(self, actual_df: DataFrame, query: str) -> None:
        """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
        assert actual_df.columns == self._database.sql(query).columns
        assert_same_rows(actual_df, self.rows(query))

    def write_lines(self, table: str, output_dir: Path, n_files: int = 3) -> str:
        """Write a table's raw lines round-robin to text files and return their directory."""
        lines = [
            line
            for (line,) in self.rows(f"SELECT raw_line FROM {table} ORDER BY line_id")
        ]
        output_dir.mkdir(exist_ok=True)
        for file_index in range(n_files):
            write_text(
                output_dir / f"part-{file_index}.txt", lines[file_index::n_files]
            )
        return str(output_dir)

    @cached_property
    def complete_sales(self) -> pd.DataFrame:
        query = f"FROM ({HOUSE_CLEAN}) WHERE COLUMNS(*) IS NOT NULL ORDER BY sale_id"
        return self.frame(query).set_index("sale_id")

    @cached_property
    def numeric_sales(self) -> pd.DataFrame:
        sales = self.complete_sales[["price", *PREDICTORS]].astype(float)
        return sales.assign(sale_month=sales.sale_month.rank(method="dense"))


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure after the named table is staged but before it is moved to its final path."""
    original_move_to = HadoopPath.move_to

    def move_or_fail(source: HadoopPath, target: HadoopPath) -> None:
        if target.url.endswith(f"/{table}"):
            raise Stopped(table)
        original_move_to(source, target)

    with patch.object(HadoopPath, "move_to", move_or_fail):
        yield


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def collect_as_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_close(
    actual: object, expected: object, rtol: float = 1e-6, atol: float = 1e-9
) -> None:
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol, atol
    )


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    rounded_floats = [
        round(value * 1.00000123, 5) for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-7, abs_tol=1e-9)
    return one == other
