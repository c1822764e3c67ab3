"""Data quality checks on loaded delivery, to be reviewed before a month is billed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.dates import month_start
from spendmatch.functions.evaluation import with_pushdown_barrier
from spendmatch.functions.measures import total
from spendmatch.operators.rollup import sum_daily_impressions


def _quality_checks() -> dict[str, Column]:
    return {
        "missing_key": F.col("delivery_date").isNull() | F.col("placement_id").isNull(),
        "missing_campaign": F.col("campaign").isNull(),
        "negative_measure": F.greatest(*(F.col(name) < 0 for name in schemas.MEASURES)),
        "excess_viewable": F.col("viewable_impressions") > F.col("impressions"),
        "excess_clicks": F.col("clicks") > F.col("impressions"),
        "excess_completions": F.col("video_completions") > F.col("video_plays"),
    }


def find_invalid_rows(delivery: DataFrame) -> DataFrame:
    """Return rows with missing keys or invalid measures, with the failed checks listed in ``faults``."""
    checks = _quality_checks()
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return delivery.filter(F.greatest(*checks.values())).withColumn(
        "faults", failed_checks
    )


def summarise_quality(delivery: DataFrame) -> DataFrame:
    """Count the rows that fail each check, and the exact duplicates, per business date."""
    occurrences = F.col("copies")
    return (
        delivery.groupBy(*schemas.DELIVERY.names)
        .agg(F.count("*").alias("copies"))
        .groupBy("business_date")
        .agg(
            total(occurrences).alias("row_count"),
            *(
                total(F.when(condition, occurrences)).alias(name)
                for name, condition in _quality_checks().items()
            ),
            total(occurrences - 1).alias("repeated_rows"),
        )
    )


def arrival_lag(delivery: DataFrame) -> DataFrame:
    """Return each month's distribution of arrival lag in days, with the cumulative share of rows at each lag."""
    month_window = Window.partitionBy("month_start")
    cumulative_rows = F.sum("row_count").over(month_window.orderBy("lag_days"))
    return (
        delivery.filter(F.col("delivery_date").isNotNull())
        .groupBy(
            month_start("delivery_date").alias("month_start"),
            F.datediff("business_date", "delivery_date").alias("lag_days"),
        )
        .agg(F.count("*").alias("row_count"), total("impressions").alias("impressions"))
        .withColumn(
            "arrived_share", cumulative_rows / F.sum("row_count").over(month_window)
        )
    )


def anomalies(
    delivery: DataFrame, days_back: int = 14, min_days: int = 7, factor: float = 4
) -> DataFrame:
    """Return placement days whose impressions are more than ``factor`` times above or below the trailing median.

    Days without rows are excluded from the median, and days with fewer than ``min_days`` of history in the window
    are skipped. Delivery is aggregated first, so a placement's window holds only one row per day.
    """
    trailing_window = (
        Window.partitionBy("placement_id")
        .orderBy(F.unix_date("delivery_date"))
        .rangeBetween(-days_back, -1)
    )
    day_count = F.size("recent")
    lower = F.get("recent", F.shiftright(day_count - 1, 1))
    upper = F.get("recent", F.shiftright(day_count, 1))
    impressions = F.col("impressions")
    baseline = F.col("baseline")
    anomaly = F.when(impressions > baseline * factor, "spike").when(
        impressions < baseline / factor, "drop"
    )
    return (
        sum_daily_impressions(delivery)
        .withColumn(
            "recent", F.sort_array(F.collect_list("impressions").over(trailing_window))
        )
        .withColumn(
            "baseline",
            F.when(day_count >= min_days, (lower.cast("double") + upper) / 2),
        )
        .withColumn("anomaly", with_pushdown_barrier(F.when(baseline > 0, anomaly)))
        .filter(F.col("anomaly").isNotNull())
        .drop("recent")
    )
