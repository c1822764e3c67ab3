"""Named queries over the planning view and the stored plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch.operators import plan_review, snapshots
from spendmatch.operators.linking import linked_groups
from spendmatch.plans import planning
from spendmatch.queries.standard import (
    CLIENT,
    CLOSING_MONTH,
    FIRST_MONTH,
    RUN_DATE,
    get_table_path,
    table,
)
from spendmatch.sources import stores
from spendmatch.sources.scratch import create_scratch_dir

MONTHLY_OVERVIEW = """
SELECT month_start,
       count_if(kind = 'header') AS header_rows,
       count_if(kind = 'line') AS line_rows,
       count_if(kind = 'untyped') AS untyped_rows,
       coalesce(sum(planned_cost) FILTER (WHERE kind = 'header'), 0) AS header_cost,
       coalesce(sum(planned_cost) FILTER (WHERE kind = 'line'), 0) AS line_cost
FROM (
    SELECT 'header' AS kind, month_start, planned_cost FROM plan_headers
    UNION ALL SELECT 'line', month_start, planned_cost FROM plan_lines
    UNION ALL SELECT 'untyped', month_start, planned_cost FROM plan_selection WHERE package_type IS NULL
)
WHERE month_start >= :since
GROUP BY month_start
"""


def monthly_plan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the client's flattened plan for the closing month."""
    source_path = get_table_path(data_dir, "plan_source")
    output_path = create_scratch_dir(spark, "plan-export")
    return planning.export_monthly_plan(
        spark, source_path, output_path, CLIENT, CLOSING_MONTH, RUN_DATE
    )


def fiscal_plan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the client's flattened plan from ``FIRST_MONTH`` onward."""
    source_path = get_table_path(data_dir, "plan_source")
    output_path = create_scratch_dir(spark, "plan-export")
    return planning.export_fiscal_plan(
        spark, source_path, output_path, CLIENT, FIRST_MONTH, RUN_DATE
    )


def flatten_all_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all clients' plans, store them by client and return them."""
    source_path = get_table_path(data_dir, "plan_source")
    output_path = create_scratch_dir(spark, "client-plans")
    return planning.store_client_plans(
        spark, source_path, output_path, FIRST_MONTH, RUN_DATE
    )


def plan_query_with_parameters(
    spark: SparkSession, data_dir: str, client: str = "L'Orvanne & Co"
) -> DataFrame:
    """Summarize a client's headers and lines by month through the SQL entry point for analysts."""
    return planning.query_plan(
        spark,
        get_table_path(data_dir, "plan_source"),
        MONTHLY_OVERVIEW,
        client,
        FIRST_MONTH,
    )


def latest_plan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the latest complete snapshot, publish it as the current plan and return it."""
    current_plan_path = create_scratch_dir(spark, "current-plan")
    return planning.publish_current_plan(
        spark, get_table_path(data_dir, "plan_snapshots"), current_plan_path
    )


def replace_plan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot after refreshing the closing month from the planning view twice, to exercise idempotency."""
    current_plan_path = create_scratch_dir(spark, "current-plan")
    snapshots_df = table(spark, data_dir, "plan_snapshots")
    current_plan_table = stores.current_plan_table(spark, current_plan_path)
    current_plan_table.replace(
        snapshots_df.filter(
            F.col("snapshot_date") == snapshots.get_latest_snapshot_date(snapshots_df)
        )
    )
    for _ in range(2):
        planning.refresh_plan_month(
            spark,
            get_table_path(data_dir, "plan_source"),
            current_plan_path,
            CLIENT,
            CLOSING_MONTH,
            RUN_DATE,
        )
    return current_plan_table.read()


def plan_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan lines added, removed or changed between consecutive snapshots."""
    return snapshots.snapshot_diff(table(spark, data_dir, "plan_snapshots"))


def pending_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes since the latest snapshot that will affect the bill after the next plan load."""
    source_df = table(spark, data_dir, "plan_source")
    snapshots_df = table(spark, data_dir, "plan_snapshots")
    return plan_review.pending_changes(
        source_df, snapshots_df, CLIENT, FIRST_MONTH, RUN_DATE
    )


def plan_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each plan line's terms, with validity dates."""
    return planning.write_terms_history(
        spark,
        get_table_path(data_dir, "plan_snapshots"),
        create_scratch_dir(spark, "history"),
    )


def plan_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality issues in the planning view that would silently change the bill."""
    return planning.check_plan(
        spark,
        get_table_path(data_dir, "plan_source"),
        create_scratch_dir(spark, "findings"),
    )


def package_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each package's actual monthly child count with its child count across the whole table."""
    return plan_review.child_count_dilution(table(spark, data_dir, "plan_snapshots"))


def plan_budget_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned budgets by client, media type and product, pivoted by fiscal quarter."""
    return plan_review.budget_by_quarter(table(spark, data_dir, "plan_source"))


def linked_placement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of plan lines linked by packages or shared ad-server IDs."""
    return linked_groups(table(spark, data_dir, "plan_source"))
