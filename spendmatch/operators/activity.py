"""Delivery activity metrics: approximate distinct counts and heavy-hitter placements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch.functions.dates import fiscal_year_start, month_start
from spendmatch.operators.rollup import drop_null_keys

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def build_daily_activity(delivery: DataFrame) -> DataFrame:
    """Aggregate rows with impressions into a daily row count and HyperLogLog sketches of placements and campaigns."""
    return (
        delivery.filter(F.col("delivery_date").isNotNull() & (F.col("impressions") > 0))
        .groupBy("delivery_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("placement_id", SKETCH_PRECISION).alias("placements"),
            F.hll_sketch_agg("campaign_id", SKETCH_PRECISION).alias("campaigns"),
        )
    )


def roll_up_activity(daily: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct placements and campaigns per day, month and fiscal year."""
    day = F.col("delivery_date")
    period_starts: dict[str, Column] = {
        "day": day,
        "month": month_start(day),
        "fiscal_year": fiscal_year_start(day),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("placements", "campaigns")
            ),
        )
    )


def heavy_placements(delivery: DataFrame, one_in: int = 200) -> DataFrame:
    """Return placements that account for at least ``1 / one_in`` of a month's impressions.

    The sums are exact. After map-side combining only one narrow row per placement and month is
    shuffled, so a sketch would save little. The broadcast totals have one row per month.
    """
    monthly = (
        drop_null_keys(delivery)
        .filter(F.col("impressions") > 0)
        .groupBy(month_start("delivery_date").alias("month_start"), "placement_id")
        .agg(F.sum("impressions").alias("impressions"))
        .filter(F.col("month_start").isNotNull())
    )
    totals = monthly.groupBy("month_start").agg(
        F.sum("impressions").alias("month_impressions")
    )
    is_heavy_hitter = F.col("impressions").cast("decimal(19,0)") * one_in >= F.col(
        "month_impressions"
    )
    return monthly.join(F.broadcast(totals), "month_start").filter(is_heavy_hitter)
