"""Exact decimal arithmetic for money, and NaN and infinity guards for floating-point measures."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tallyhouse.schemas import MONEY


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def money_mean(total_col: str, count_col: str) -> Column:
    """Divide a sum by its count, rounding half away from zero to cents.

    Returns null if there are no amounts. The quotient has 22 decimal places, whereas `avg` has only
    six and would cause double rounding.
    """
    return F.round(try_divide(col(total_col).cast(MONEY), count_col), 2).cast(MONEY)


def is_finite(measure_col: str) -> Column:
    """Check that a double is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return F.abs(measure_col) < math.inf


def finite_or_null(measure_col: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return when(is_finite(measure_col), col(measure_col))
