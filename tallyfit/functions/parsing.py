"""Parse numbers from strings. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring, when

from tallyfit.functions.names import named

INTEGER_TYPES = ("int", "bigint")
# Spark casts also accept 'NaN', '1d' and hexadecimal, so validate the format first.
# Possessive quantifiers keep matching linear-time on very long fields.
_DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_FIXED_POINT_PATTERN = r"^ *+[+-]?+[0-9]++(?:\.[0-9]*+)?+ *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"


def parse_as(text: str, data_type: str) -> Column:
    """Parse a string as ``string``, ``double``, ``int`` or ``bigint``.

    Numbers must use ASCII decimal notation, with optional sign, fraction, exponent and surrounding
    spaces. Integer types truncate the fraction, and out-of-range values become null.
    """
    return expr(parser_sql(text, data_type))


def parser_sql(text: str, data_type: str) -> str:
    """Return the SQL for :func:`parse_as`, for use inside a larger expression."""
    if data_type == "string":
        return text
    as_double = f"try_cast({text} AS double)"
    if data_type == "double":
        return f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({as_double}) < double('inf'), {as_double}, NULL)"
    if data_type not in INTEGER_TYPES:
        raise ValueError(f"cannot parse text as {data_type}")
    # Results are never cast through double, so ids above 2**53 keep full precision.
    return f"""CASE
        WHEN {text} RLIKE r'{_FIXED_POINT_PATTERN}'
            THEN try_cast(substring_index({text}, '.', 1) AS {data_type})
        WHEN NOT {text} RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
        WHEN abs({as_double}) < 1 THEN CAST(0 AS {data_type})
        WHEN abs({as_double}) < 1e19 THEN try_cast(try_cast({text} AS decimal(38, 19)) AS {data_type})
    END"""


def parse_money(text: str) -> Column:
    """Parse a currency amount such as ``$431,250``."""
    return parse_as(f"replace(replace({text}, '$', ''), ',', '')", "double")


def infer_narrowest_type(text: str) -> Column:
    """Infer ``integer`` for signed 32-bit integers, ``double`` for other numbers, or ``string``."""
    return expr(f"""CASE
            WHEN {text} RLIKE r'{_INTEGER_PATTERN}'
                AND try_cast({text} AS double) BETWEEN -2147483648D AND 2147483647D THEN 'integer'
            WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN 'double'
            WHEN {text} IS NOT NULL THEN 'string'
        END""")


def extract_title_year(title: str) -> Column:
    """Extract the four digits before a title's last character, as in ``Harbour Lights (1987)``."""
    digits = substring(named(title), -5, 4)
    return when(digits.rlike("[0-9]{4}"), digits.try_cast("int"))
