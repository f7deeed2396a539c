"""Clean raw house sales for analysis and audit conversion failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, day, desc, inline, lit, month, struct, year

from tallyfit.functions.dates import parse_compact_date, zero_pad
from tallyfit.functions.numbers import finite_or_null, is_missing
from tallyfit.functions.parsing import parse_money
from tallyfit.operators.ordering import top_n_per_group
from tallyfit.runtime import materialise
from tallyfit.sources.tables import SALE_FIELDS, read_table

# Reference year for computing house ages.
AS_OF_YEAR = 2024

KEY = "sale_id"
LABEL = "price"
CLEAN_COLUMNS = (
    *(name for name in SALE_FIELDS if name not in ("house_id", "sale_date")),
    *("renovated", "sale_year", "sale_month", "sale_day", "age"),
)
CATEGORICAL_COLUMNS = ("zipcode", "sale_month")
NUMERIC_COLUMNS = tuple(
    name for name in CLEAN_COLUMNS if name not in CATEGORICAL_COLUMNS
)
PREDICTORS = tuple(name for name in CLEAN_COLUMNS if name != LABEL)
_TEXT_FIELDS = ("price", "sale_date")
_AUDITED_FIELDS = {
    name: data_type for name, data_type in SALE_FIELDS.items() if name != "house_id"
}


def clean_sales(sales: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Parse the price, cast zipcode to string, and derive date parts, a renovation flag and age.

    Age is measured from the renovation year, if any. Unparseable values, NaN and infinities
    become null. Columns outside the sale schema are passed through as the leading columns.
    """
    return _with_derived_columns(sales.withColumns(_conversion_exprs()), as_of_year)


def clean_complete_sales(sales: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Return the rows of :func:`clean_sales` that have no nulls in the cleaned columns."""
    conversions = _conversion_exprs()
    converted_struct = struct(*(expr.alias(name) for name, expr in conversions.items()))
    passthrough_cols = [name for name in sales.columns if name not in conversions]
    # The generator blocks predicate pushdown, so the filter does not parse the strings again.
    converted = sales.select(*passthrough_cols, inline(array(converted_struct)))
    return _with_derived_columns(converted, as_of_year).where(is_complete())


def is_complete() -> Column:
    """Check that a cleaned sale has no nulls. A non-null year implies a non-null month and day."""
    required_cols = [
        name for name in CLEAN_COLUMNS if name not in ("sale_month", "sale_day")
    ]
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))


def audit_conversions(sales: DataFrame) -> DataFrame:
    """Report per-column missing counts before and after cleaning, and the top invalid string."""
    failure_counts = materialise(_count_conversion_failures(sales)).frame
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.sum(f"missing_{name}").alias("missing_before"),
            F.sum(f"lost_{name}").alias("n_lost"),
        )
        for name in _AUDITED_FIELDS
    ]
    totals = (
        failure_counts.agg(array(*column_stats).alias("totals"))
        .select(inline("totals"))
        .fillna(0)
    )
    return totals.join(
        _most_common_invalid_values(failure_counts), "column_name", "left"
    ).selectExpr(
        "column_name",
        "missing_before",
        "missing_before + n_lost AS missing_after",
        "n_lost",
        "commonest_lost",
    )


def house_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all sales."""
    return clean_sales(read_table(spark, data_dir, "houses"))


def complete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales without nulls, which are used to train the models."""
    return clean_complete_sales(read_table(spark, data_dir, "houses"))


def house_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion failures for each column of the sales table."""
    return audit_conversions(read_table(spark, data_dir, "houses"))


def _conversion_exprs() -> dict[str, Column]:
    """Return the conversion expression for each field that cleaning may set to null."""
    double_exprs = {
        name: finite_or_null(name)
        for name, data_type in SALE_FIELDS.items()
        if data_type == "double"
    }
    return {
        "price": parse_money("price"),
        "sale_date": parse_compact_date("sale_date"),
        **double_exprs,
    }


def _with_derived_columns(converted: DataFrame, as_of_year: int) -> DataFrame:
    passthrough_cols = [name for name in converted.columns if name not in SALE_FIELDS]
    derived_cols = {
        "zipcode": F.expr("string(zipcode)"),
        "renovated": F.expr("int(yr_renovated != 0)"),
        "sale_year": year("sale_date"),
        "sale_month": zero_pad(month("sale_date"), 2),
        "sale_day": day("sale_date"),
        "age": F.expr(
            f"try_subtract({as_of_year}, if(yr_renovated = 0, yr_built, yr_renovated))"
        ),
    }
    return converted.withColumns(derived_cols).selectExpr(
        *passthrough_cols, *CLEAN_COLUMNS
    )


def _count_conversion_failures(sales: DataFrame) -> DataFrame:
    """Count each field's missing values and failed conversions, grouped by invalid price and date.

    Nearly all sales have no invalid price or date, so this single pass yields only a few rows.
    """
    conversions, flags = _conversion_exprs(), {}
    for name, data_type in _AUDITED_FIELDS.items():
        missing = is_missing(name, data_type)
        failed = (
            ~missing & conversions[name].isNull() if name in conversions else lit(False)
        )
        flags |= {f"missing_{name}": missing, f"lost_{name}": failed}
    invalid_values = [
        F.expr(f"if(lost_{name}, {name}, NULL) AS {name}") for name in _TEXT_FIELDS
    ]
    counts = [F.expr(f"count_if({flag}) AS {flag}") for flag in flags]
    return sales.withColumns(flags).groupBy(*invalid_values).agg(*counts)


def _most_common_invalid_values(failure_counts: DataFrame) -> DataFrame:
    """Return the most frequent invalid value of each text field, breaking ties by byte order."""
    stack_args = ", ".join(f"'{name}', {name}, lost_{name}" for name in _TEXT_FIELDS)
    value_counts = (
        failure_counts.selectExpr(
            f"stack({len(_TEXT_FIELDS)}, {stack_args}) AS (column_name, text, n)"
        )
        .where("n > 0")
        .groupBy("column_name", "text")
        .agg(F.sum("n").alias("n"))
    )
    most_common = top_n_per_group(value_counts, ["column_name"], [desc("n"), "text"], 1)
    return most_common.selectExpr("column_name", "text AS commonest_lost")
