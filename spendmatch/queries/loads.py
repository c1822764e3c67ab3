"""Named queries that load reports and plan extracts into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch.functions.measures import money_total, total
from spendmatch.operators.report_review import missing_days
from spendmatch.plans import loads, report_files
from spendmatch.queries.standard import (
    CLIENT,
    FIRST_MONTH,
    RUN_DATE,
    archived,
    get_table_path,
    unpack_to_scratch_dir,
)
from spendmatch.sources import stores
from spendmatch.sources.append_table import AppendTable
from spendmatch.sources.scratch import create_scratch_dir


def load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw reports into an empty delivery table and return its contents."""
    return loads.load_reports(
        spark,
        unpack_to_scratch_dir(spark, data_dir, "raw_reports"),
        create_scratch_dir(spark, "delivery"),
    ).read()


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the run date's extract as a new snapshot and return the plan table."""
    plan_path = create_scratch_dir(spark, "plan")
    loads.import_plan(spark, get_table_path(data_dir, "plan_snapshots"), plan_path)
    return loads.load_plan(
        spark,
        get_table_path(data_dir, "plan_source"),
        plan_path,
        CLIENT,
        FIRST_MONTH,
        RUN_DATE,
    ).read()


def import_plan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the planning teams' CSV extracts into an empty plan table and return its contents."""
    return loads.load_plan_files(
        spark,
        unpack_to_scratch_dir(spark, data_dir, "raw_plans"),
        create_scratch_dir(spark, "plan"),
    ).read()


def _compute_control_totals(
    table: AppendTable, table_name: str, impressions_col: str, amount_col: str
) -> DataFrame:
    by_load_date = table.read().groupBy(
        F.lit(table_name).alias("table_name"),
        F.col(table.partition_by).alias("load_date"),
    )
    return by_load_date.agg(
        F.count("*").alias("row_count"),
        total(impressions_col).alias("impressions"),
        money_total(amount_col).alias("amount"),
    )


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the delivery and plan tables after a simulated restart of the daily load.

    Runs only the report load first, then the full load twice to exercise recovery and idempotency.
    """
    work_dir = create_scratch_dir(spark, "daily-load")
    landing_dir = unpack_to_scratch_dir(spark, data_dir, "raw_reports")
    delivery_path = f"{work_dir}/delivery"
    plan_path = f"{work_dir}/plan"
    staging_dir = f"{work_dir}/staging"
    loads.import_delivery(spark, get_table_path(data_dir, "delivery"), delivery_path)
    loads.import_plan(spark, get_table_path(data_dir, "plan_snapshots"), plan_path)

    loads.load_reports(
        spark, landing_dir, delivery_path, staging=staging_dir, run_date=RUN_DATE
    )
    plan_source_path = get_table_path(data_dir, "plan_source")
    for _ in range(2):
        loads.daily_load(
            spark,
            landing_dir,
            plan_source_path,
            delivery_path,
            plan_path,
            staging_dir,
            CLIENT,
            FIRST_MONTH,
            RUN_DATE,
        )
    return _compute_control_totals(
        stores.delivery_table(spark, delivery_path),
        "delivery",
        "impressions",
        "media_cost",
    ).union(
        _compute_control_totals(
            stores.plan_table(spark, plan_path),
            "plan_snapshots",
            "planned_impressions",
            "planned_cost",
        )
    )


def stage_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw reports' data lines by business date and return them."""
    return report_files.stage_reports(
        spark,
        unpack_to_scratch_dir(spark, data_dir, "raw_reports"),
        create_scratch_dir(spark, "staging"),
    )


def trim_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the CSV reports without preamble and footer, and return their header and data records."""
    return report_files.trim_reports(
        spark,
        unpack_to_scratch_dir(spark, data_dir, "raw_reports"),
        create_scratch_dir(spark, "trimmed"),
    )


def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected report lines with their file name, line number and rejection reason."""
    return report_files.write_rejects(
        spark,
        get_table_path(data_dir, "raw_reports"),
        create_scratch_dir(spark, "rejects"),
    )


def report_footer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's valid rows with its footer totals."""
    return report_files.check_footers(
        spark,
        get_table_path(data_dir, "raw_reports"),
        create_scratch_dir(spark, "footers"),
    )


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges for which a daily report needs a backfill."""
    return missing_days(archived(spark, data_dir, "raw_reports").listing)
