"""Named queries over the report catalog and the report run log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spendmatch.operators import catalog, listings, report_runs
from spendmatch.plans import catalog as jobs
from spendmatch.queries.standard import (
    RUN_DATE,
    archived,
    get_table_path,
    get_table_paths,
    table,
    unpack_to_scratch_dir,
)
from spendmatch.sources.scratch import create_scratch_dir

LANDING_CHECK_DAYS = 8


def resolve_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to the previous day's report file and its download filename."""
    input_paths = get_table_paths(
        data_dir, "report_requests", "user_profiles", "reports", "report_files"
    )
    return jobs.resolve_requests(
        spark, *input_paths, create_scratch_dir(spark, "downloads")
    )


def reports_to_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested reports to run, deduplicated to one run per report per day."""
    input_paths = get_table_paths(
        data_dir, "report_requests", "user_profiles", "reports"
    )
    return jobs.plan_report_runs(
        spark, *input_paths, create_scratch_dir(spark, "run-list")
    )


def load_requested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requested reports that have run and landed into the delivery table, and return each report's status."""
    input_paths = get_table_paths(
        data_dir,
        "report_requests",
        "user_profiles",
        "reports",
        "report_files",
        "file_polls",
    )
    work_dir = create_scratch_dir(spark, "requested-loads")
    landing_dir = unpack_to_scratch_dir(spark, data_dir, "raw_reports")
    return jobs.load_requested_reports(
        spark, *input_paths, landing_dir, f"{work_dir}/delivery", work_dir
    )


def report_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report run as ready, failed, overdue or pending."""
    return jobs.review_report_runs(
        spark,
        get_table_path(data_dir, "file_polls"),
        create_scratch_dir(spark, "outcomes"),
    )


def report_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wait times and counts of failed and overdue runs by report type and week."""
    return report_runs.wait_times(
        table(spark, data_dir, "file_polls"), table(spark, data_dir, "reports")
    )


def polling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of total and redundant polls, and an upper bound on the delay in detecting ready reports."""
    return report_runs.polling_efficiency(table(spark, data_dir, "file_polls"))


def stale_catalog_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose catalog status conflicts with their latest polled status."""
    return report_runs.stale_statuses(
        table(spark, data_dir, "file_polls"), table(spark, data_dir, "report_files")
    )


def download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that are ready to download with their local filenames, flagging name collisions."""
    return jobs.write_manifest(
        spark,
        get_table_path(data_dir, "report_files"),
        create_scratch_dir(spark, "manifest"),
    )


def list_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the crawled profile listings into a table, in listing order."""
    return jobs.store_listings(
        spark,
        get_table_path(data_dir, "catalog_pages"),
        create_scratch_dir(spark, "listings"),
        "profiles",
    )


def list_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the crawled report listings into a table, in listing order."""
    return jobs.store_listings(
        spark,
        get_table_path(data_dir, "catalog_pages"),
        create_scratch_dir(spark, "listings"),
        "reports",
    )


def list_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the crawled file listings into a table, in listing order."""
    return jobs.store_listings(
        spark,
        get_table_path(data_dir, "catalog_pages"),
        create_scratch_dir(spark, "listings"),
        "files",
    )


def merge_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawled files into the file catalog and return it with each row's merge action."""
    work_dir = create_scratch_dir(spark, "file-catalog")
    jobs.import_file_catalog(
        spark, get_table_path(data_dir, "report_files"), f"{work_dir}/files"
    )
    merged_df = jobs.merge_file_catalog(
        spark,
        get_table_path(data_dir, "catalog_pages"),
        f"{work_dir}/files",
        f"{work_dir}/quarantine",
    )
    return merged_df.select(
        "file_id",
        "report_id",
        "file_name",
        "status",
        "file_format",
        "date_range.end_date",
        "action",
        "list_pos",
    )


def report_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report definitions that were added, changed or removed according to the crawl."""
    pages_df = listings.parse_pages(table(spark, data_dir, "catalog_pages"))
    return catalog.report_changes(pages_df, table(spark, data_dir, "reports"))


def catalog_paging_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each crawled listing for completeness, flagging missing or malformed pages."""
    return listings.paging_check(
        listings.parse_pages(table(spark, data_dir, "catalog_pages"))
    )


def catalog_landing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog's available files for the last eight business dates with the landed files."""
    date_range = RUN_DATE - timedelta(days=LANDING_CHECK_DAYS), RUN_DATE - timedelta(
        days=1
    )
    landed_df = archived(spark, data_dir, "raw_reports").listing
    return catalog.landing_check(
        table(spark, data_dir, "report_files"), landed_df, *date_range
    )
