"""Helpers that treat arbitrary column names as literal identifiers, never as expressions."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

Operator = Callable[..., DataFrame]

_PLACEHOLDER_PATTERN = re.compile(r"_given(\d+)_")


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so spaces, dots and special characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name."""
    return col(quoted(name))


def make_unique_names(
    candidates: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Append underscores until each name is unique and not in ``taken``, ignoring case."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in candidates:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def with_safe_column_names(*column_params: str) -> Callable[[Operator], Operator]:
    """Decorate an operator to accept any column names, including those it uses internally.

    The columns of its first argument, a DataFrame, are renamed to placeholders, as are the column
    names passed in the parameters listed in ``column_params``. The original names are restored in
    the result, and any generated column that would collide with one gets a trailing underscore.
    """

    def decorator(operator: Operator) -> Operator:
        signature = inspect.signature(operator)

        @wraps(operator)
        def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
            original_names = df.columns
            placeholders = {
                name: f"_given{i}_" for i, name in enumerate(original_names)
            }
            bound = signature.bind(df.toDF(*placeholders.values()), *args, **kwargs)
            bound.apply_defaults()
            for parameter in column_params:
                names = bound.arguments[parameter]
                if isinstance(names, str):
                    bound.arguments[parameter] = placeholders[names]
                elif names is not None:
                    bound.arguments[parameter] = [placeholders[name] for name in names]
            return _restore_column_names(
                operator(*bound.args, **bound.kwargs), original_names
            )

        return wrapper

    return decorator


def _restore_column_names(df: DataFrame, original_names: list[str]) -> DataFrame:
    renames = {
        name: _PLACEHOLDER_PATTERN.sub(lambda m: original_names[int(m[1])], name)
        for name in df.columns
    }
    generated_names = [
        name for name in renames if not _PLACEHOLDER_PATTERN.fullmatch(name)
    ]
    input_names = [renames[name] for name in renames if name not in generated_names]
    renames.update(
        zip(
            generated_names,
            make_unique_names([renames[name] for name in generated_names], input_names),
        )
    )
    return df.toDF(*renames.values())
