"""Tests for column functions. The malformed inputs are synthetic."""

import math
from datetime import date
from statistics import NormalDist

import pytest
from pyspark.sql.functions import expr

from tallyfit.functions import dates, numbers, parsing
from tallyfit.functions.literals import lookup_number, sql_double, sql_text
from tallyfit.functions.normal import normal_quantile
from tallyfit.runtime import create_local_frame
from tests.support import assert_close

pytestmark = pytest.mark.usefixtures("either_plan")


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, inputs, data_type="string"):
        # Repartition so the optimiser cannot evaluate the expression itself and bypass codegen.
        df = create_local_frame(
            spark, enumerate(inputs), f"at int, x {data_type}"
        ).repartition(1)
        return [value for _, value in sorted(df.select("at", column).collect())]

    return evaluate_column


def test_parse_double(evaluate):
    cases = {" 2 ": 2.0, "+.5": 0.5, "5.": 5.0, "-1.5E3": -1500.0, "1e-400": 0.0}
    cases |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "NaN",
            "inf",
            "3,5",
            "1d",
            "0x1p3",
            "\t4",
            "4\u0085",
            "٤",
            "1e400",
        ]
    )
    assert evaluate(parsing.parse_as("x", "double"), cases) == list(cases.values())


def test_parse_bigint_truncates_fraction_without_precision_loss(evaluate):
    cases = {
        "5.5": 5,
        "-2.9": -2,
        "1.6e3": 1600,
        " +007 ": 7,
        ".9": 0,
        "0." + "9" * 30: 0,
        "1e-999999999": 0,
    }
    cases |= {
        "9007199254740993.5": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        [None, "", "-", "NA", str(2**63), "9.3e18", "1e999999999", "1 2", "9" * 5_000]
    )
    assert evaluate(parsing.parse_as("x", "bigint"), cases) == list(cases.values())


def test_parse_int_returns_null_on_overflow(evaluate):
    cases = {
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "2.147483648e9": None,
        "-2147483648": -(2**31),
    }
    assert evaluate(parsing.parse_as("x", "int"), cases) == list(cases.values())


def test_infer_narrowest_type(evaluate):
    cases = dict.fromkeys(
        ["7", " -7 ", "2147483647", "-2147483648", "000000000000001"], "integer"
    )
    cases |= dict.fromkeys(["2147483648", "7.0", "1e3", "1e999"], "double")
    cases |= {"studio": "string", "": "string", " ": "string", None: None}
    assert evaluate(parsing.infer_narrowest_type("x"), cases) == list(cases.values())


def test_parse_money(evaluate):
    cases = {
        "$221,900": 221_900.0,
        " $1,000.50 ": 1_000.5,
        "-$5": -5.0,
        "$506k": None,
        "$": None,
    }
    assert evaluate(parsing.parse_money("x"), cases) == list(cases.values())


def test_extract_title_year(evaluate):
    cases = {"Up (1995)": 1995, "1984)": 1984, "🎬 0975🎬": 975}
    cases |= dict.fromkeys(
        ["Up (1995) ", "1984", "Up", "", None, "Up (19-5)", "Up (１９９５)"]
    )
    assert evaluate(parsing.extract_title_year("x"), cases) == list(cases.values())


def test_parse_compact_date(evaluate):
    cases = {"20141013T000000": date(2014, 10, 13), "20240229": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        [
            "20230229",
            "20141301",
            "20141000",
            "2014-10-13",
            "2014101",
            " 20141013",
            "",
            None,
        ]
    )
    assert evaluate(dates.parse_compact_date("x"), cases) == list(cases.values())


def test_epoch_to_date_rolls_over_at_midnight_in_fixed_offset(evaluate):
    cases = {
        0: date(1969, 12, 31),
        1_577_854_799: date(2019, 12, 31),
        1_577_854_800: date(2020, 1, 1),
    }
    cases |= {-(2**31): date(1901, 12, 13), None: None}
    assert evaluate(dates.epoch_to_date("x", -5), cases, "int") == list(cases.values())


def test_centred_bin_assigns_ties_to_lower_bin(evaluate):
    cases = {
        0.5: 0,
        1.5: 1,
        math.nextafter(1.5, 2): 2,
        -0.5: -1,
        math.nextafter(-0.5, 0): 0,
    }
    assert evaluate(numbers.centred_bin("x", 1), cases, "double") == list(
        cases.values()
    )


def test_format_plain_decimal(evaluate):
    cases = {
        7.0: "7",
        2.25: "2.25",
        -1.2e7: "-12000000",
        1e-5: "0.00001",
        0.1: "0.1",
        None: None,
    }
    assert evaluate(numbers.format_plain_decimal("x"), cases, "double") == list(
        cases.values()
    )


def test_normal_quantiles(evaluate):
    probabilities = [1e-300, 1e-13, 1e-6, 0.01, 0.075, 0.3, 0.5, 0.9, 0.99, 1 - 1e-12]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert_close(
        evaluate(normal_quantile("x"), probabilities, "double"),
        expected,
        rtol=1e-14,
        atol=0,
    )


def test_sql_literals_round_trip_special_characters(evaluate):
    texts = ["plain", "it's", "back\\slash", '"', "${x}", "", "🎬"]
    is_listed = expr(f"x IN ({', '.join(map(sql_text, texts))})")
    assert evaluate(is_listed, texts) == [True] * len(texts)
    weights = {text: i / 3 for i, text in enumerate(texts)}
    assert evaluate(lookup_number(weights, "x"), [*texts, "other"]) == [
        *weights.values(),
        None,
    ]
    assert evaluate(expr(sql_double(0.1 + 0.2)), [""]) == [0.1 + 0.2]
