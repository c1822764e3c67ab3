"""Strip report headers and footers, and parse CSV text into typed rows or rejected rows with a reason."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructType

from spendmatch import schemas
from spendmatch.functions.csv_text import (
    count_fields,
    ends_inside_quotes,
    normalize_quoting,
    parse_value,
    split_fields,
)
from spendmatch.functions.evaluation import with_pushdown_barrier
from spendmatch.functions.file_names import parse_business_date, to_clean_name

# A delivery report has a preamble and a column header before the data rows, and a totals footer after them.
PREAMBLE_LINES = 11
LEADING_LINES = PREAMBLE_LINES + 1
TRAILING_LINES = 1


def trim_lines(
    lines: DataFrame, leading: int = LEADING_LINES, trailing: int = TRAILING_LINES
) -> DataFrame:
    """Drop each file's leading and trailing lines, regardless of their content."""
    return lines.filter(
        F.col("line_no").between(leading + 1, F.col("line_count") - trailing)
    )


def trim_records(
    records: DataFrame, leading: int = PREAMBLE_LINES, trailing: int = TRAILING_LINES
) -> DataFrame:
    """Drop each file's leading and trailing records, then renumber the rest and apply minimal quoting."""
    trimmed = records.filter(
        F.col("record_no").between(leading + 1, F.col("record_count") - trailing)
    )
    record = F.col("record")
    return trimmed.select(
        "file_name",
        (F.col("record_no") - leading).alias("record_no"),
        count_fields(record).alias("field_count"),
        normalize_quoting(record).alias("record"),
    )


def parse_csv(df: DataFrame, text_column: str, schema: StructType) -> DataFrame:
    """Parse CSV text into the schema's columns by position, and add a ``reason`` that is null for valid rows.

    The reason is the first failed check among ``field_count`` (which includes unclosed quotes), ``bad_date``
    and ``bad_number``. Empty fields are parsed as null for every type.
    """
    raw_values = {
        field.name: F.get("fields", position) for position, field in enumerate(schema)
    }

    def has_parse_error(data_type: type) -> Column:
        names = [
            field.name for field in schema if isinstance(field.dataType, data_type)
        ]
        return reduce(
            or_,
            (F.col(name).isNull() & (raw_values[name] != "") for name in names),
            F.lit(False),
        )

    reason = (
        F.when(
            (F.size("fields") != len(schema)) | ends_inside_quotes(F.col(text_column)),
            "field_count",
        )
        .when(has_parse_error(DateType), "bad_date")
        .when(has_parse_error(NumericType), "bad_number")
    )
    parsed = df.withColumn("fields", split_fields(F.col(text_column))).withColumns(
        {
            field.name: parse_value(raw_values[field.name], field.dataType)
            for field in schema
        }
    )
    return parsed.withColumn("reason", with_pushdown_barrier(reason)).drop("fields")


def select_valid_rows(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Return the valid rows, with only the schema's columns."""
    return parsed.filter(F.col("reason").isNull()).select(*schema.names)


def select_rejected_rows(parsed: DataFrame, text_column: str) -> DataFrame:
    """Return the rejected lines or records with their file name, position and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", f"{text_column}_no", "reason", text_column
    )


def raw_reports(df: DataFrame) -> DataFrame:
    """Keep rows from files named ``<report>_<run date>_raw.csv``, and add their ``business_date``."""
    return df.withColumn("business_date", parse_business_date("file_name")).filter(
        F.col("business_date").isNotNull()
    )


def extract_data_lines(
    lines: DataFrame, leading: int = LEADING_LINES, trailing: int = TRAILING_LINES
) -> DataFrame:
    """Return the unparsed data lines of raw reports, renumbered and labeled with the trimmed report's name."""
    return raw_reports(trim_lines(lines, leading, trailing)).select(
        to_clean_name("file_name").alias("clean_name"),
        "business_date",
        (F.col("line_no") - leading).alias("line_no"),
        "line",
    )


def parse_reports(
    lines: DataFrame, leading: int = LEADING_LINES, trailing: int = TRAILING_LINES
) -> DataFrame:
    """Parse raw reports into delivery rows. Split the result with ``select_valid_rows`` and ``select_rejected_rows``."""
    return parse_csv(
        raw_reports(trim_lines(lines, leading, trailing)), "line", schemas.REPORT_ROW
    )


def parse_plan_records(records: DataFrame) -> DataFrame:
    """Parse plan extract records into plan rows. Blank lines are skipped, not rejected."""
    return parse_csv(records.filter(F.col("record") != ""), "record", schemas.PLAN)
