"""Aggregate expressions for delivery measures and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmatch.schemas import MONEY_SUM


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts as ``MONEY_SUM``, defaulting to 0."""
    return total(amount).cast(MONEY_SUM)


def nullable_money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, returning null if no row is priced, since unpriced does not mean zero cost."""
    return F.sum(amount).cast(MONEY_SUM)


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Divide two sums over the rows where both measures are non-null; null unless the denominator sum is positive."""
    has_both = F.col(numerator).isNotNull() & F.col(denominator).isNotNull()
    numerator_sum, denominator_sum = (
        F.sum(F.when(has_both, F.col(name))) for name in (numerator, denominator)
    )
    return F.when(denominator_sum > 0, numerator_sum.cast("double") / denominator_sum)


def day_bit(date_col: Column | str) -> Column:
    """Return a single-bit mask for the day of the month. Combine masks with ``bit_or`` to represent a set of days."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(date_col))


def count_distinct_days_of_month(date_col: Column | str) -> Column:
    """Count distinct days in a single-month group, using a bitmask to avoid the shuffle of a distinct count."""
    return F.coalesce(F.bit_count(F.bit_or(day_bit(date_col))), F.lit(0)).cast("long")
