"""Helpers for combining a variable number of conditions and values."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_label(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the label of the first case whose condition is true, or `default` if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in cases.items()),
        F.lit(default)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def build_struct(**fields: Any) -> Column:
    """Build a struct from the given columns, converting plain Python values to literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def exact_column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
