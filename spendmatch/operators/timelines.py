"""Placement and campaign time series. Rows are pre-aggregated, so each window has one row per day or week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.functions.dates import week_start
from spendmatch.functions.measures import ratio_of_sums, total
from spendmatch.functions.text import normalize_text
from spendmatch.operators.rollup import (
    PLACEMENT_DAY_KEYS,
    sum_daily_impressions,
    drop_null_keys,
)


def name_history(delivery: DataFrame) -> DataFrame:
    """Build each placement's name history (SCD Type 2), using the name with the most impressions on each day."""
    daily_names = (
        drop_null_keys(delivery)
        .filter(F.col("placement").isNotNull())
        .groupBy(*PLACEMENT_DAY_KEYS, normalize_text("placement").alias("placement"))
        .agg(total("impressions").alias("impressions"))
        .groupBy(*PLACEMENT_DAY_KEYS)
        .agg(
            F.min(F.struct(-F.col("impressions"), "placement"))["placement"].alias(
                "placement"
            )
        )
    )
    placement_window = Window.partitionBy("placement_id")
    date_window = placement_window.orderBy("delivery_date")
    return (
        daily_names.withColumn(
            "renamed",
            ~F.lag("placement").over(date_window).eqNullSafe(F.col("placement")),
        )
        .withColumn("version", F.count_if("renamed").over(date_window).cast("int"))
        .groupBy("placement_id", "version", "placement")
        .agg(
            F.min("delivery_date").alias("first_date"),
            F.max("delivery_date").alias("last_date"),
        )
        .withColumn(
            "is_current", F.col("version") == F.max("version").over(placement_window)
        )
    )


def flights(delivery: DataFrame) -> DataFrame:
    """Group each placement's consecutive live days into flights and count the gap days, when no flat fee accrues."""
    date_window = Window.partitionBy("placement_id").orderBy("delivery_date")
    gap_days = F.datediff("delivery_date", F.lag("delivery_date").over(date_window)) - 1
    return (
        sum_daily_impressions(delivery)
        .withColumn("dark_days", F.when(gap_days > 0, gap_days))
        .withColumn(
            "flight_no", (F.count("dark_days").over(date_window) + 1).cast("int")
        )
        .groupBy("placement_id", "flight_no")
        .agg(
            F.min("delivery_date").alias("start_date"),
            F.max("delivery_date").alias("end_date"),
            F.count("*").cast("int").alias("live_days"),
            total("impressions").alias("impressions"),
            F.max("dark_days").alias("dark_days_before"),
        )
    )


def weekly_performance(delivery: DataFrame) -> DataFrame:
    """Compute each campaign's weekly placement count, performance rates and week-over-week change in impressions."""
    week_window = Window.partitionBy("campaign_id").orderBy("week_start")
    is_consecutive = F.lag("week_start").over(week_window) == F.date_sub(
        "week_start", 7
    )
    impressions_change = F.when(
        is_consecutive, F.col("impressions") - F.lag("impressions").over(week_window)
    )
    return (
        delivery.filter(
            F.col("campaign_id").isNotNull() & F.col("delivery_date").isNotNull()
        )
        .groupBy("campaign_id", week_start("delivery_date").alias("week_start"))
        .agg(
            F.count_distinct("placement_id").alias("placements"),
            total("impressions").alias("impressions"),
            ratio_of_sums("clicks", "impressions").alias("click_rate"),
            ratio_of_sums("viewable_impressions", "impressions").alias("viewable_rate"),
            ratio_of_sums("video_completions", "video_plays").alias("completion_rate"),
            (ratio_of_sums("media_cost", "impressions") * 1000).alias("server_cpm"),
        )
        .withColumn("impressions_change", impressions_change)
    )
