"""Division and rounding helpers for metric calculations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, nullifzero, rint, try_divide, when

from creatorgauge.functions import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning signed infinity for x/0 and null for 0/0.

    Infinity is kept distinct from null so that an account with zero followers shows up in the
    infinity audit instead of being treated as missing data.
    """
    zero_division_result = nullifzero(numerator) * math.inf
    return when(as_column(denominator) == 0, zero_division_result).otherwise(
        try_divide(numerator, denominator)
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, using `safe_divide`."""
    return safe_divide(part, total) * 100


def round_to_hundredths(value: ColumnOrName) -> Column:
    """Round to two decimal places, applying half-to-even rounding to the scaled double.

    This matches NumPy. Spark's `round` differs at 90.625 and `bround` at 1.015.
    """
    return rint(as_column(value) * 100) / 100


def all_finite(columns: Sequence[str]) -> Column:
    """Return true where none of the columns is null, NaN or infinite."""
    predicates = [f"(abs(`{name}`) < double('inf')) IS TRUE" for name in columns]
    return expr(" AND ".join(predicates) or "true")


def any_infinite(columns: Sequence[str]) -> Column:
    """Return true where any of the columns is positive or negative infinity."""
    return expr(
        " OR ".join(f"abs(`{name}`) <=> double('inf')" for name in columns) or "false"
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return true where any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def sum_ignoring_nulls(columns: Sequence[str]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return expr(" + ".join(f"coalesce(`{name}`, 0)" for name in columns))
