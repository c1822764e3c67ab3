"""Completeness checks that detect missing, truncated or corrupt daily reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.csv_text import parse_value, split_fields
from spendmatch.functions.file_names import parse_report_name
from spendmatch.operators.parsing import LEADING_LINES, parse_reports, raw_reports

_FOOTER_LABEL = "Total"


def _parse_footers(lines: DataFrame, leading: int) -> DataFrame:
    """Return one row per file longer than ``leading`` lines, with the totals parsed from its last line."""
    field_index = schemas.REPORT_ROW.names.index
    impressions = parse_value(F.get("fields", field_index("impressions")), schemas.LONG)
    media_cost = parse_value(
        F.get("fields", field_index("media_cost")), schemas.MONEY_SUM
    )
    is_footer = (
        (F.size("fields") == len(schemas.REPORT_ROW))
        & (F.get("fields", 0) == _FOOTER_LABEL)
        & impressions.isNotNull()
        & media_cost.isNotNull()
    )
    last_lines = lines.filter(
        (F.col("line_no") == F.col("line_count")) & (F.col("line_no") > leading)
    )
    return last_lines.withColumn("fields", split_fields(F.col("line"))).select(
        "file_name",
        F.lit(True).alias("long_enough"),
        F.when(is_footer, impressions).alias("footer_impressions"),
        F.when(is_footer, media_cost).alias("footer_media_cost"),
    )


def footer_verdicts(
    files: DataFrame, lines: DataFrame, leading: int = LEADING_LINES
) -> DataFrame:
    """Reconcile each raw report's valid rows with its footer totals to detect truncated or corrupt downloads.

    ``files`` has one ``file_name`` per file, so that empty files, which have no lines, are also validated.
    """
    file_totals = (
        parse_reports(lines, leading)
        .filter(F.col("reason").isNull())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("good_rows"),
            F.sum("impressions").alias("impressions"),
            F.sum("media_cost").alias("media_cost"),
        )
    )
    totals_match = (F.col("impressions") == F.col("footer_impressions")) & (
        F.col("media_cost") == F.col("footer_media_cost")
    )
    verdict = (
        F.when(F.col("long_enough").isNull(), "too_short")
        .when(F.col("footer_impressions").isNull(), "no_footer")
        .when(totals_match, "ok")
        .otherwise("mismatch")
    )
    return (
        raw_reports(files.select("file_name"))
        .join(file_totals, "file_name", "left")
        .fillna(0, ["good_rows", "impressions", "media_cost"])
        .join(_parse_footers(lines, leading), "file_name", "left")
        .withColumn("verdict", verdict)
        .drop("business_date", "long_enough")
    )


def missing_days(landed: DataFrame) -> DataFrame:
    """Find each report's ranges of business dates with no usable file, using ``file_name`` and ``file_bytes``.

    Every report is expected daily across the overall date range of all reports. An empty file counts as missing.
    """
    reports = raw_reports(landed)
    lower_bound = reports.select(F.date_sub(F.min("business_date"), 1)).scalar()
    upper_bound = reports.select(F.date_add(F.max("business_date"), 1)).scalar()
    landed_days = F.sort_array(
        F.collect_set(F.when(F.col("file_bytes") > 0, F.col("business_date")))
    )
    previous_days = F.concat(F.array(lower_bound), "days")
    next_days = F.concat("days", F.array(upper_bound))
    return (
        reports.groupBy(parse_report_name("file_name").alias("report"))
        .agg(landed_days.alias("days"))
        .withColumn(
            "gaps",
            F.arrays_zip(previous_days.alias("before"), next_days.alias("after")),
        )
        .select("report", F.inline("gaps"))
        .select(
            "report",
            F.date_add("before", 1).alias("first_missing"),
            F.date_sub("after", 1).alias("last_missing"),
            (F.datediff("after", "before") - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )
