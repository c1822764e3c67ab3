"""Named queries that expose each pipeline step, from raw files to priced daily delivery.

Use them to inspect the output of each step when tracing a value on the bill.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendmatch import schemas
from spendmatch.functions import dates, file_names
from spendmatch.functions.pricing import pricing_rule
from spendmatch.functions.run_status import is_available, poll_outcome
from spendmatch.operators import billing, catalog, flattening, listings, parsing, rollup
from spendmatch.operators.skew import skew_join
from spendmatch.plans import loads, planning, report_files
from spendmatch.queries.standard import (
    CLIENT,
    CLOSING_MONTH,
    FIRST_MONTH,
    RUN_DATE,
    archived,
    read_delivery_and_plan,
    get_table_path,
    table,
    unpack_to_scratch_dir,
)
from spendmatch.sources.scratch import create_scratch_dir
from spendmatch.sources.writers import Compression, export_csv, read_export

LINES_PER_HEADER = """
SELECT h.placement_key, h.month_start, h.planned_cost, coalesce(l.lines, 0) AS lines
FROM plan_headers h
LEFT JOIN (SELECT package_id, month_start, count(*) AS lines FROM plan_lines GROUP BY package_id, month_start) l
  ON l.package_id = h.placement_key AND l.month_start = h.month_start
"""

COST_BY_PUBLISHER = """
SELECT lower(rtrim(publisher)) AS publisher, month_start, count(*) AS row_count, sum(planned_cost) AS planned_cost
FROM plan_selection
WHERE lower(rtrim(cost_method)) = lower(:cost_method)
GROUP BY 1, 2
"""

_PRICING_INPUTS = (
    "delivery_date",
    "delivery_placement_id",
    "delivery_impressions",
    "plan_planned_cost",
    "plan_placement_rate",
    "child_num",
)


def _read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived(spark, data_dir, "raw_reports").lines()


def trim_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each downloaded file without its header and footer."""
    return parsing.trim_lines(_read_report_lines(spark, data_dir)).select(
        "file_name", "line_no", "line"
    )


def read_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid raw report lines into typed columns, with their source file and line number."""
    valid_df = parsing.parse_reports(_read_report_lines(spark, data_dir)).filter(
        F.col("reason").isNull()
    )
    return valid_df.select("file_name", "line_no", *schemas.REPORT_ROW.names)


def business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw report's run date, parsed from its file name, and its business date (the previous day)."""
    reports_df = parsing.raw_reports(table(spark, data_dir, "raw_reports"))
    return reports_df.select(
        "file_name",
        file_names.parse_run_date("file_name").alias("run_date"),
        "business_date",
    )


def _prepare_staging_dir(spark: SparkSession, data_dir: str) -> str:
    staging_dir = create_scratch_dir(spark, "staging")
    report_files.stage_reports(
        spark, unpack_to_scratch_dir(spark, data_dir, "raw_reports"), staging_dir
    )
    return staging_dir


def stage_clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw reports and read their data lines back from the staging directory."""
    return report_files.read_staged_reports(
        spark, _prepare_staging_dir(spark, data_dir)
    )


def load_csv_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw reports, load the headerless files and return the resulting delivery table."""
    staging_dir = _prepare_staging_dir(spark, data_dir)
    delivery_path = create_scratch_dir(spark, "delivery")
    return loads.load_staged_reports(spark, staging_dir, delivery_path).read()


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored delivery with newly reported rows. There is no deduplication, so restated days appear twice."""
    new_df = parsing.select_valid_rows(
        parsing.parse_reports(_read_report_lines(spark, data_dir)), schemas.DELIVERY
    )
    return table(spark, data_dir, "delivery").unionByName(new_df)


def drop_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plan extract records, skipping each file's header line."""
    return (
        archived(spark, data_dir, "raw_plans")
        .records(skip_lines=1)
        .drop("record_count")
    )


def plan_for_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the planning view to the client's interactive media rows for the closing month."""
    return flattening.select_plan(
        table(spark, data_dir, "plan_source"), CLIENT, month=CLOSING_MONTH
    )


def plan_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the planning view to the client's interactive media rows from ``FIRST_MONTH`` onward."""
    return flattening.select_plan(
        table(spark, data_dir, "plan_source"), CLIENT, since=FIRST_MONTH
    )


def package_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's package header rows."""
    return flattening.filter_package_headers(plan_since(spark, data_dir)).drop(
        "client", "media"
    )


def non_package_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's plan rows, excluding package headers and rows with a null package type."""
    return flattening.filter_plan_lines(plan_since(spark, data_dir)).drop(
        "client", "media"
    )


def inherit_package_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply package terms to the client's plan lines, keeping the planning system's keys."""
    return flattening.inherit_package_terms(plan_since(spark, data_dir)).drop(
        "client", "media"
    )


def named_intermediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plan lines per package header, using SQL over the named intermediate results."""
    return planning.query_plan(
        spark,
        get_table_path(data_dir, "plan_source"),
        LINES_PER_HEADER,
        CLIENT,
        FIRST_MONTH,
    )


def parameterized_query(
    spark: SparkSession, data_dir: str, cost_method: str = "Flat"
) -> DataFrame:
    """Sum planned cost by publisher and month for one cost method, bound as a SQL parameter."""
    source_path = get_table_path(data_dir, "plan_source")
    params = {"cost_method": cost_method}
    return planning.query_plan(
        spark, source_path, COST_BY_PUBLISHER, CLIENT, FIRST_MONTH, parameters=params
    )


def plan_snapshot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the client's lines to the snapshot schema, keeping their own terms for comparison with the extract."""
    return flattening.to_snapshot(non_package_rows(spark, data_dir), RUN_DATE)


def snapshot_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plan lines by snapshot date and month, across the stored snapshots and a new one for the run date."""
    snapshots_df = table(spark, data_dir, "plan_snapshots").unionByName(
        plan_snapshot_columns(spark, data_dir)
    )
    return snapshots_df.groupBy("snapshot_date", "month_label").agg(
        F.count("*").alias("lines")
    )


def monthly_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client's plan extract for the closing month."""
    return flattening.flatten_plan(
        table(spark, data_dir, "plan_source"), CLIENT, RUN_DATE, month=CLOSING_MONTH
    )


def fiscal_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client's plan extract from ``FIRST_MONTH`` onward, as a plan snapshot for the run date."""
    return flattening.flatten_plan(
        table(spark, data_dir, "plan_source"), CLIENT, RUN_DATE, since=FIRST_MONTH
    )


def preview_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-row preview shown when the plan extract is exported."""
    return planning.preview(fiscal_plan(spark, data_dir))


def _round_trip_csv(
    df: DataFrame, schema: StructType, compression: Compression = "none"
) -> DataFrame:
    export_dir = create_scratch_dir(df.sparkSession, "export")
    export_csv(df, export_dir, "rows", compression=compression)
    return read_export(df.sparkSession, f"{export_dir}/rows", schema)


def export_plan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the plan extract to CSV and read it back."""
    return _round_trip_csv(fiscal_plan(spark, data_dir), schemas.PLAN)


def export_cost_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bill to gzipped CSV and read it back."""
    return _round_trip_csv(
        billing.cost_match(*read_delivery_and_plan(spark, data_dir)),
        schemas.BILL,
        "gzip",
    )


def plan_export_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan month's export name for the run date, with its line count."""
    export_name = file_names.monthly_export_name(
        F.col("month_start"), F.lit(RUN_DATE)
    ).alias("export_name")
    return (
        non_package_rows(spark, data_dir)
        .groupBy("month_start", export_name)
        .agg(F.count("*").alias("lines"))
    )


def scan_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery table with its declared schema, as billing does."""
    return table(spark, data_dir, "delivery")


def exclude_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out delivery rows that belong to a search campaign or have no campaign."""
    return billing.filter_billable(table(spark, data_dir, "delivery"))


def rollup_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery to the daily grain used for billing."""
    return rollup.rollup_delivery(table(spark, data_dir, "delivery"))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum impressions by placement and month, using the plan's month label format."""
    return rollup.sum_monthly_impressions(table(spark, data_dir, "delivery"))


def billing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each placement day with its month label (a plan join key) and days in month (to prorate fees)."""
    placement_days_df = (
        table(spark, data_dir, "delivery").select(*rollup.PLACEMENT_DAY_KEYS).distinct()
    )
    return placement_days_df.withColumns(
        {
            "month_label": dates.month_label("delivery_date"),
            "days_in_month": dates.days_in_month("delivery_date"),
        }
    )


def package_child_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per package across all plan snapshots."""
    return billing.count_package_children(table(spark, data_dir, "plan_snapshots"))


def attach_child_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the package child count to each plan snapshot row."""
    return billing.with_child_count(table(spark, data_dir, "plan_snapshots"))


def trafficked_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan rows that can join to delivery. Child counts still include rows without an ad server ID."""
    return billing.filter_trafficked(attach_child_count(spark, data_dir))


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trafficked plan rows with their columns renamed to match the bill schema."""
    return trafficked_plan(spark, data_dir).select(
        *billing.alias_bill_columns(billing.PLAN_COLUMN_MAP), "child_num"
    )


def match_delivery_to_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily delivery to the plan, prefixing each side's columns. No pricing is applied."""
    return billing.join_plan(
        rollup_delivery(spark, data_dir), attach_child_count(spark, data_dir)
    )


def delivered_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered cost on the bill with its pricing rule and inputs."""
    bill_df = billing.cost_match(*read_delivery_and_plan(spark, data_dir))
    return bill_df.select(
        *_PRICING_INPUTS, pricing_rule().alias("pricing_rule"), "delivered_cost"
    )


def _under(*rules: str) -> Column:
    return F.col("pricing_rule").isin(*rules)


def zero_cost_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows priced at zero because the planned cost is zero or they are cost per action (CPA)."""
    return delivered_cost(spark, data_dir).filter(_under("zero_plan", "cpa"))


def cpm_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows priced per thousand impressions (CPM)."""
    return delivered_cost(spark, data_dir).filter(_under("cpm"))


def flat_child_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows priced by prorating a package's flat fee."""
    return delivered_cost(spark, data_dir).filter(_under("flat_child"))


def flat_standalone_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows priced by prorating a standalone placement's flat fee."""
    return delivered_cost(spark, data_dir).filter(_under("flat_standalone"))


def flatten_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parseable catalog pages into one row per profile, report or file, with its ID and position."""
    pages_df = listings.parse_pages(table(spark, data_dir, "catalog_pages"))
    items_df = pages_df.select(
        "page_id",
        "listing_id",
        "kind",
        "page_no",
        F.posexplode("items").alias("position", "item"),
    )
    item_id = F.coalesce(
        F.get_json_object("item", "$.id"), F.get_json_object("item", "$.profileId")
    )
    return items_df.withColumn("item_id", item_id).drop("item")


def _filter_requested(
    spark: SparkSession, data_dir: str, df: DataFrame, join_key: str, key_expr: Column
) -> DataFrame:
    requested_keys_df = (
        table(spark, data_dir, "report_requests")
        .select(key_expr.alias(join_key))
        .distinct()
    )
    return skew_join(df, requested_keys_df, [join_key], "left_semi").select(*df.columns)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    df = table(spark, data_dir, "report_files")
    return df.select(
        "file_id",
        "report_id",
        "file_name",
        "status",
        "file_format",
        "date_range.end_date",
        "list_pos",
    )


def profiles_for_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of accounts that have a report request."""
    return _filter_requested(
        spark,
        data_dir,
        table(spark, data_dir, "user_profiles"),
        "account_id",
        F.col("account_id"),
    )


def reports_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose name exactly matches a requested name."""
    return _filter_requested(
        spark,
        data_dir,
        table(spark, data_dir, "reports"),
        "report_name",
        F.col("report_name"),
    )


def files_ending_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose date range ends the day before a requested run date."""
    return _filter_requested(
        spark,
        data_dir,
        _files(spark, data_dir),
        "end_date",
        dates.business_date("run_date"),
    )


def available_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that are ready to download."""
    return _files(spark, data_dir).filter(is_available())


def first_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first profile, which is used to access the account."""
    return catalog.get_first_profiles(table(spark, data_dir, "user_profiles"))


def pick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by profile and name, keeping the last one, as downloads do."""
    return catalog.deduplicate_reports(table(spark, data_dir, "reports"), "last")


def latest_report_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file for each report and end date."""
    return catalog.get_latest_files(table(spark, data_dir, "report_files"))


def report_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's local name, download name for the run date, and name in the landing directory."""
    return table(spark, data_dir, "report_files").select(
        "file_id",
        file_names.local_name().alias("local_name"),
        file_names.local_name(F.lit(RUN_DATE)).alias("download_name"),
        file_names.landed_name().alias("landed_name"),
    )


def report_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a run outcome from each status poll, independently of the other polls."""
    return table(spark, data_dir, "file_polls").withColumn("outcome", poll_outcome())
