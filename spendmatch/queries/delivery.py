"""Named queries that use only delivery data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch.operators import activity, delivery_review, timelines
from spendmatch.operators.restatement import overcount
from spendmatch.plans import delivery
from spendmatch.queries.standard import CLOSING_MONTH, RUN_DATE, get_table_path, table
from spendmatch.sources.scratch import create_scratch_dir


def daily_delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery to the daily billing grain and return the stored rollup, partitioned by month."""
    return delivery.write_rollup(
        spark, get_table_path(data_dir, "delivery"), create_scratch_dir(spark, "rollup")
    )


def merge_rollup_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rollup as of the end of the closing month, then merge all later rows twice to exercise idempotency."""
    delivery_df = table(spark, data_dir, "delivery")
    rollup_path = create_scratch_dir(spark, "rollup")
    is_after_month_end = F.col("business_date") > F.last_day(F.lit(CLOSING_MONTH))
    delivery.merge_into_rollup(
        spark, delivery_df.filter(~is_after_month_end), rollup_path, "history"
    )
    delivery.merge_into_rollup(
        spark, delivery_df.filter(is_after_month_end), rollup_path, f"up-to-{RUN_DATE}"
    )
    return delivery.merge_into_rollup(
        spark, delivery_df.filter(is_after_month_end), rollup_path, f"up-to-{RUN_DATE}"
    )


def upsert_restated_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw reports into delivery by placement and date, replaying the batch to exercise idempotency."""
    work_dir = create_scratch_dir(spark, "restated")
    restated_path = f"{work_dir}/delivery"
    quarantine_path = f"{work_dir}/quarantine"
    reports_path = get_table_path(data_dir, "raw_reports")
    delivery.import_restated_delivery(
        spark, get_table_path(data_dir, "delivery"), restated_path, quarantine_path
    )
    delivery.upsert_reports(
        spark, reports_path, restated_path, quarantine_path, f"reports-{RUN_DATE}"
    )
    return delivery.upsert_reports(
        spark, reports_path, restated_path, quarantine_path, f"reports-{RUN_DATE}"
    )


def delivery_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and rows with missing keys or invalid metrics per business date."""
    return delivery.check_delivery(
        spark,
        get_table_path(data_dir, "delivery"),
        create_scratch_dir(spark, "quality"),
    )


def delivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impression overcount from duplicate imports and restatements per campaign and month."""
    return overcount(table(spark, data_dir, "delivery"))


def delivery_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival lag distribution per delivery month, which indicates when a month is safe to bill."""
    return delivery_review.arrival_lag(table(spark, data_dir, "delivery"))


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placement-days whose impressions spike or drop relative to their rolling baseline."""
    return delivery_review.anomalies(table(spark, data_dir, "delivery"))


def placement_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each placement's name history with effective date ranges."""
    return delivery.write_name_history(
        spark, get_table_path(data_dir, "delivery"), create_scratch_dir(spark, "names")
    )


def placement_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each placement's consecutive active days into flights."""
    return timelines.flights(table(spark, data_dir, "delivery"))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's weekly click-through rate, viewability rate, completion rate and CPM."""
    return timelines.weekly_performance(table(spark, data_dir, "delivery"))


def approx_active_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active placements and campaigns per day, month and fiscal year from stored daily sketches."""
    return delivery.summarise_activity(
        spark,
        get_table_path(data_dir, "delivery"),
        create_scratch_dir(spark, "activity"),
    )


def heavy_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placements that account for at least 0.5% of a month's impressions."""
    return activity.heavy_placements(table(spark, data_dir, "delivery"))
