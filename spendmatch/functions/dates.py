"""Date expressions for media billing: month labels, business dates and a July-to-June fiscal year."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Grain = Literal["month", "day"]

MONTH_LABEL_FORMAT = "MMM-yyyy"
FISCAL_LEAD_MONTHS = 6

_PERIOD_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date_col, "month")


def day_key(date_col: Column | str) -> Column:
    """Build a key that is unique per date but hashes all days of a month to the same shuffle partition.

    The day of the month is encoded as the length of an array of nulls, which affects equality but not the hash.
    A placement's long names repeat every day, so co-locating its rows greatly improves compression.
    """
    encoded_day = F.array_repeat(F.lit(None).cast("boolean"), F.dayofmonth(date_col))
    return F.struct(month_start(date_col).alias("month"), encoded_day.alias("day"))


def month_label(date_col: Column | str) -> Column:
    """Format a date as a media plan month label, such as ``Feb-2020``."""
    return F.date_format(date_col, MONTH_LABEL_FORMAT)


def parse_month_label(label: Column | str) -> Column:
    """Parse a month label into the first day of that month, or null if the label is invalid."""
    return F.try_to_date(label, MONTH_LABEL_FORMAT)


def period_partition(date_col: Column | str, grain: Grain = "month") -> Column:
    """Return the month or day partition value. Values sort chronologically, and null dates map to ``undated``."""
    return F.coalesce(F.date_format(date_col, _PERIOD_FORMATS[grain]), F.lit("undated"))


def days_in_month(date_col: Column | str) -> Column:
    """Return the number of days in the date's month (28 to 31)."""
    return F.dayofmonth(F.last_day(date_col))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def business_date(run_date: Column | str) -> Column:
    """Return the last date a report covers, which is the day before its run date."""
    return F.date_sub(run_date, 1)


def fiscal_year(date_col: Column | str) -> Column:
    """Return the fiscal year, identified by the calendar year in which it ends."""
    return F.year(F.add_months(date_col, FISCAL_LEAD_MONTHS))


def fiscal_quarter(date_col: Column | str) -> Column:
    """Return the fiscal quarter, where Q1 is July to September."""
    return F.quarter(F.add_months(date_col, FISCAL_LEAD_MONTHS))


def fiscal_year_start(date_col: Column | str) -> Column:
    """Return the first day (1 July) of the date's fiscal year."""
    return F.add_months(
        F.trunc(F.add_months(date_col, FISCAL_LEAD_MONTHS), "year"), -FISCAL_LEAD_MONTHS
    )
