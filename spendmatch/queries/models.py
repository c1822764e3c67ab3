"""Named queries that train a model on the earlier part of the data and apply it to the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmatch.models.accruals import write_accruals
from spendmatch.models.click_rate import evaluate_click_model
from spendmatch.models.forecast import write_forecast
from spendmatch.models.projection import write_projection
from spendmatch.models.segments import segment_placements
from spendmatch.models.timeout_risk import evaluate_timeout_model
from spendmatch.queries.standard import (
    CLOSING_MONTH,
    RUN_DATE,
    get_table_path,
    get_table_paths,
)
from spendmatch.sources.scratch import create_scratch_dir

FORECAST_CUTOFF = date(2020, 2, 27)


def forecast_placement_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of daily impressions for each active placement, alongside actuals."""
    return write_forecast(
        spark,
        get_table_path(data_dir, "delivery"),
        create_scratch_dir(spark, "forecast"),
        FORECAST_CUTOFF,
    )


def click_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the click-through rate per placement and day from the closing month onward."""
    return evaluate_click_model(
        spark,
        get_table_path(data_dir, "delivery"),
        create_scratch_dir(spark, "clicks"),
        CLOSING_MONTH,
    )


def estimate_unpriced_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of placement months that are unpriced or not yet closed."""
    input_paths = get_table_paths(data_dir, "delivery", "plan_snapshots")
    return write_accruals(
        spark, *input_paths, create_scratch_dir(spark, "accruals"), CLOSING_MONTH
    )


def placement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster placements into six segments by click, viewability and video metrics."""
    return segment_placements(
        spark,
        get_table_path(data_dir, "delivery"),
        create_scratch_dir(spark, "segments"),
    )


def report_timeout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the timeout risk of each report run in the run date's month."""
    input_paths = get_table_paths(data_dir, "file_polls", "reports", "report_files")
    return evaluate_timeout_model(
        spark,
        *input_paths,
        create_scratch_dir(spark, "timeouts"),
        RUN_DATE.replace(day=1)
    )


def month_end_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each CPM buy's month-end delivery as of the middle of the closing month."""
    input_paths = get_table_paths(data_dir, "delivery", "plan_snapshots")
    return write_projection(
        spark,
        *input_paths,
        create_scratch_dir(spark, "projection"),
        CLOSING_MONTH.replace(day=15)
    )
