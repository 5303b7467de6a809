"""Column expressions for parsing numbers and computing report metrics from counts and sums."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when

from tallyhouse.domain import MONEY_TYPE, MONEY_TOTAL_TYPE

_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_SIMPLE_AMOUNT_PATTERN = r"^-?\d{1,15}+\.\d\d\z"


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal of any size, with optional sign, point, exponent and surrounding spaces."""
    # Spaces, signs, the point and digits all sort before the colon, so one comparison skips the regex for words.
    return (text < ":") & text.rlike(_DECIMAL_PATTERN)


def has_point_or_exponent(text: Column) -> Column:
    """Check whether a numeric string contains a decimal point or an exponent."""
    return text.contains(".") | text.contains("e") | text.contains("E")


def parse_amount(text: Column) -> Column:
    """Parse ``text`` as money, rounded half away from zero to cents. Return null if non-numeric or out of range.

    Non-standard formats are first cast to double to check their magnitude, because an exact decimal cast of a value
    such as ``1e-999999999`` would take hours.
    """
    magnitude = F.abs(text.try_cast("double"))
    exact_amount = text.try_cast(MONEY_TYPE)
    guarded_amount = when(magnitude < 1e-3, lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, exact_amount
    )
    return when(text.rlike(_SIMPLE_AMOUNT_PATTERN), exact_amount).when(
        is_number(text), guarded_amount
    )


def is_large_amount(amount_col: str, threshold: Decimal) -> Column:
    """Check whether the absolute amount is at least ``threshold``. Avoids ``abs`` to allow Parquet filter pushdown."""
    return (col(amount_col) >= threshold) | (col(amount_col) <= -threshold)


def money_total(total: Column) -> Column:
    """Cast a sum of amounts to ``MONEY_TOTAL_TYPE``, replacing null with zero."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL_TYPE)


def mean_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double. A single division of whole numbers ensures equal means compare equal."""
    return (total * 100).cast("double") / (count * 100)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return try_divide((part * 100).cast("double"), total.cast("double"))


def exceeds_share(part: Column, total: Column, threshold_pct: int | Column) -> Column:
    """Check whether ``part`` is strictly more than ``threshold_pct`` percent of ``total``, using integer arithmetic."""
    return part * 100 > total * threshold_pct


def rounded_mean(column: Column | str, scale: int) -> Column:
    """Return the mean of a double column, rounded half up to ``scale`` decimal places.

    Floating-point summation error is rounded off first, so that rounding ties do not depend on row order.
    """
    return F.round(F.round(avg(column), 9), scale)
