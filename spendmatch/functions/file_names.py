"""Expressions for building and parsing report and export file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmatch.functions.csv_text import parse_value
from spendmatch.functions.dates import business_date
from spendmatch.schemas import DATE

RAW_SUFFIX = "_raw"
MONTHLY_EXPORT_NAME = "monthly_plan_%s_%s"
_DATED_SUFFIX = "_yyyy-MM-dd_raw.csv"
# Escaping can triple a value's length, and file systems limit names to 255 bytes. Hashed values exceed this
# threshold, so they cannot collide with unhashed ones.
_MAX_PARTITION_VALUE_BYTES = 80


def parse_report_name(file_name: str) -> Column:
    """Extract the report name from a file name like ``<report>_<run date>_raw.csv``."""
    return F.left(file_name, F.length(file_name) - len(_DATED_SUFFIX))


def parse_landed_run_date(file_name: str) -> Column:
    """Extract the run date by position from a landed CSV or XML file name; null if no valid date is there."""
    return parse_value(
        F.substring(file_name, 1 - len(_DATED_SUFFIX), len("yyyy-MM-dd")), DATE
    )


def parse_run_date(file_name: str) -> Column:
    """Extract the run date from a raw report's file name; null for other file names or an invalid date."""
    has_raw_suffix = F.col(file_name).endswith("_raw.csv") & (
        F.substring(file_name, -len(_DATED_SUFFIX), 1) == "_"
    )
    return F.when(
        has_raw_suffix & (F.length(file_name) > len(_DATED_SUFFIX)),
        parse_landed_run_date(file_name),
    )


def parse_business_date(file_name: str) -> Column:
    """Derive a raw report's business date (the last date it covers) from its file name."""
    return business_date(parse_run_date(file_name))


def to_clean_name(file_name: str) -> Column:
    """Convert a raw report's file name to that of the trimmed report: ``<report>_<business date>.csv``."""
    return F.concat(
        parse_report_name(file_name),
        F.lit("_"),
        parse_business_date(file_name).cast("string"),
        F.lit(".csv"),
    )


def to_raw_name(clean_name: str, business_date_col: str) -> Column:
    """Reconstruct the raw file name of a trimmed report."""
    report_name = F.left(clean_name, F.length(clean_name) - len("_yyyy-MM-dd.csv"))
    return F.concat(
        report_name,
        F.lit("_"),
        F.date_add(business_date_col, 1).cast("string"),
        F.lit("_raw.csv"),
    )


def local_name(run_date: Column | None = None, suffix: str = "") -> Column:
    """Build a catalog row's local file name from ``file_name``, ``file_id`` and ``file_format``.

    The stem falls back to the file id. Any format other than ``CSV`` is delivered as XML.
    """
    stem = F.when(F.col("file_name") != "", F.col("file_name")).otherwise(
        F.col("file_id").cast("string")
    )
    dated_stem = (
        stem
        if run_date is None
        else F.concat(stem, F.lit("_"), run_date.cast("string"))
    )
    return F.concat(
        dated_stem,
        F.lit(suffix),
        F.when(F.col("file_format") == "CSV", ".csv").otherwise(".xml"),
    )


def landed_name() -> Column:
    """Build a catalog row's file name in the landing directory; null if the row has no end date."""
    return local_name(F.date_add("date_range.end_date", 1), RAW_SUFFIX)


def monthly_export_name(month: Column, run_date: Column) -> Column:
    """Build the plan export name for a month and run date."""
    return F.format_string(
        MONTHLY_EXPORT_NAME, F.date_format(month, "yyyy-MM"), run_date.cast("string")
    )


def safe_partition_value(col_name: str) -> Column:
    """Return a path-safe partition value, replacing long, empty or unprintable values with a prefix and a hash."""
    is_safe = (F.octet_length(col_name) <= _MAX_PARTITION_VALUE_BYTES) & F.col(
        col_name
    ).rlike(r"\A\P{C}+\z")
    prefix = F.rpad(F.regexp_replace(col_name, r"\W", "_"), 20, "_")
    return F.when(is_safe, F.col(col_name)).otherwise(
        F.concat_ws("-", prefix, F.sha2(col_name, 256))
    )
