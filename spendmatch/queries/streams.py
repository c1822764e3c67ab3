"""Named queries that backfill a streaming job from the stored tables and return its output table.

Historical data is replayed in several batches, and the job is stopped and restarted between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendmatch.queries.standard import get_table_path, table
from spendmatch.sources import stores
from spendmatch.sources.archive import unpack_archive
from spendmatch.sources.scratch import create_scratch_dir
from spendmatch.streaming import billing, delivery, ingest, planning, report_runs
from spendmatch.streaming.backfill import Feed, backfill


def _create_stream_paths(spark: SparkSession) -> tuple[str, str, str]:
    """Return a stream's input, output table and checkpoint paths under a new scratch directory."""
    scratch_dir = create_scratch_dir(spark, "stream")
    return (
        f"{scratch_dir}/arrivals",
        f"{scratch_dir}/table",
        f"{scratch_dir}/checkpoint",
    )


def _build_delivery_feeds(
    spark: SparkSession, data_dir: str, input_dir: str
) -> list[Feed]:
    return [Feed(table(spark, data_dir, "delivery"), "business_date", input_dir)]


def stream_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw reports as they land and return the resulting delivery table."""
    landing_dir, table_path, checkpoint = _create_stream_paths(spark)
    feed = Feed(
        table(spark, data_dir, "raw_reports"), "landed_at", landing_dir, unpack_archive
    )
    backfill(
        partial(ingest.stream_reports, spark, landing_dir, table_path, checkpoint),
        [feed],
    )
    return stores.delivery_table(spark, table_path).read()


def stream_rolling_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling seven-day totals for each campaign."""
    input_dir, table_path, checkpoint = _create_stream_paths(spark)
    start_query = partial(
        delivery.stream_campaign_totals, spark, input_dir, table_path, checkpoint
    )
    backfill(start_query, _build_delivery_feeds(spark, data_dir, input_dir))
    return delivery.campaign_totals_table(spark, table_path).read()


def stream_restated_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each placement and day, ignoring duplicate imports."""
    input_dir, table_path, checkpoint = _create_stream_paths(spark)
    start_query = partial(
        delivery.stream_newest_figures, spark, input_dir, table_path, checkpoint
    )
    backfill(start_query, _build_delivery_feeds(spark, data_dir, input_dir))
    return (
        delivery.latest_metrics_table(spark, table_path).read().drop("business_dates")
    )


def stream_cost_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payable bill, built incrementally from micro-batches."""
    input_dir, table_path, checkpoint = _create_stream_paths(spark)
    start_query = partial(
        billing.stream_bill,
        spark,
        input_dir,
        get_table_path(data_dir, "plan_snapshots"),
        table_path,
        checkpoint,
    )
    backfill(start_query, _build_delivery_feeds(spark, data_dir, input_dir))
    return stores.bill_table(spark, table_path).read()


def stream_impression_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for CPM buys that reached their monthly impression goal."""
    input_dir, table_path, checkpoint = _create_stream_paths(spark)
    plan_path = get_table_path(data_dir, "plan_snapshots")
    start_query = partial(
        billing.stream_goal_alerts, spark, input_dir, plan_path, table_path, checkpoint
    )
    backfill(start_query, _build_delivery_feeds(spark, data_dir, input_dir))
    return billing.goal_alerts_table(spark, table_path).read()


def stream_current_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan register, with each line's latest terms and cancellation status."""
    input_dir, table_path, checkpoint = _create_stream_paths(spark)
    feed = Feed(table(spark, data_dir, "plan_snapshots"), "snapshot_date", input_dir)
    backfill(
        partial(
            planning.stream_plan_register, spark, input_dir, table_path, checkpoint
        ),
        [feed],
    )
    return planning.read_plan_register(spark, table_path)


def stream_report_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report run's outcome, resolved from the stream of status polls."""
    polls_dir, table_path, checkpoint = _create_stream_paths(spark)
    feed = Feed(table(spark, data_dir, "file_polls"), "polled_at", polls_dir)
    backfill(
        partial(
            report_runs.stream_run_outcomes, spark, polls_dir, table_path, checkpoint
        ),
        [feed],
    )
    return (
        report_runs.outcomes_table(spark, table_path)
        .read()
        .select("file_id", "report_id", "outcome", "elapsed_seconds")
    )


def stream_ready_to_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay between each report becoming available and its file landing."""
    input_dir, table_path, checkpoint = _create_stream_paths(spark)
    polls = Feed(
        table(spark, data_dir, "file_polls"), "polled_at", f"{input_dir}/polls"
    )
    landings = Feed(
        table(spark, data_dir, "raw_reports").drop("content"),
        "landed_at",
        f"{input_dir}/landings",
    )
    inputs = polls.folder, landings.folder, get_table_path(data_dir, "report_files")
    backfill(
        partial(
            report_runs.stream_download_delays, spark, *inputs, table_path, checkpoint
        ),
        [polls, landings],
    )
    return report_runs.delays_table(spark, table_path).read()
