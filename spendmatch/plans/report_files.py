"""Jobs that clean and validate downloaded reports without loading them. ``landing`` is a folder or an archive table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch.operators import parsing
from spendmatch.operators.report_review import footer_verdicts
from spendmatch.sources.folders import (
    Location,
    coalesce_scan,
    limit_listing_parallelism,
)
from spendmatch.sources.scratch import cached, materialize
from spendmatch.sources.text_files import open_files, input_partition_value
from spendmatch.sources.writers import (
    write_ordered_text,
    write_small_table,
    write_table,
)

_CLEAN_REPORTS = "clean_reports"


def _write_text(
    df: DataFrame, folder: str, name: str, partition_by: list[str], text_column: str
) -> DataFrame:
    """Write numbered lines or records as text, and return them materialized to avoid rereading the reports."""
    with cached(df):
        write_ordered_text(
            df,
            folder,
            name,
            partition_by=partition_by,
            order_by=f"{text_column}_no",
            text=text_column,
        )
        return materialize(df, name)


def stage_reports(
    spark: SparkSession,
    landing: str,
    staging: str,
    leading: int = parsing.LEADING_LINES,
    trailing: int = parsing.TRAILING_LINES,
) -> DataFrame:
    """Strip the preamble, header and footer from raw reports and stage the data lines by business date and report.

    The output is headerless CSV under ``<staging>/clean_reports``, the format bulk importers expect. Restaging
    a report overwrites only its own partition.
    """
    lines = parsing.extract_data_lines(
        open_files(spark, landing).lines(in_order=True), leading, trailing
    )
    return _write_text(
        lines, staging, _CLEAN_REPORTS, ["business_date", "clean_name"], "line"
    )


def read_staged_reports(spark: SparkSession, staging: str) -> DataFrame:
    """Read each staged ``line`` with its ``business_date`` and ``clean_name``. Raise if the folder is missing."""
    folder = f"{staging}/{_CLEAN_REPORTS}"
    Location(spark, folder).require()
    limit_listing_parallelism(spark)
    # Skip partition discovery: with one partition per report, planning would take far longer than the read.
    files = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    business_date = input_partition_value("business_date").cast("date")
    clean_name = input_partition_value("clean_name")
    lines = files.select(
        F.col("value").alias("line"),
        business_date.alias("business_date"),
        clean_name.alias("clean_name"),
    )
    return coalesce_scan(lines)


def trim_reports(
    spark: SparkSession,
    landing: str,
    out: str,
    leading: int = parsing.PREAMBLE_LINES,
    trailing: int = parsing.TRAILING_LINES,
) -> DataFrame:
    """Rewrite reports without the preamble and footer, counting CSV records instead of lines.

    The column header and multiline names are preserved.
    """
    records = parsing.trim_records(
        open_files(spark, landing, ".csv").records(in_order=True), leading, trailing
    )
    return _write_text(records, out, "trimmed_reports", ["file_name"], "record")


def write_rejects(
    spark: SparkSession,
    landing: str,
    out: str,
    leading: int = parsing.LEADING_LINES,
    trailing: int = parsing.TRAILING_LINES,
) -> DataFrame:
    """Write every rejected raw report line with its source location and rejection reason."""
    parsed = parsing.parse_reports(
        open_files(spark, landing).lines(), leading, trailing
    )
    return write_small_table(
        parsing.select_rejected_rows(parsed, "line"), out, "rejected_lines"
    )


def check_footers(
    spark: SparkSession, landing: str, out: str, leading: int = parsing.LEADING_LINES
) -> DataFrame:
    """Validate each raw report against its footer totals, and write the list of files to download again."""
    files = open_files(spark, landing)
    results = write_table(
        footer_verdicts(files.listing, files.lines(), leading), out, "footer_verdicts"
    )
    write_small_table(
        results.filter(F.col("verdict") != "ok").select("file_name", "verdict"),
        out,
        "fetch_again",
    )
    return results
