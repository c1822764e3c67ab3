"""Forecast daily impressions for each active placement.

Delivery consists of a slowly drifting level, a per-placement weekend effect, and occasional spikes and
outages. The model fits the first two on a log scale and clips the outliers. It uses only recency-weighted
aggregates over each placement's full history, so it needs no Python UDFs or iteration.
"""

from calendar import SATURDAY
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.measures import total
from spendmatch.models.regression import report_metrics
from spendmatch.operators.rollup import sum_daily_impressions
from spendmatch.sources.stores import read_table
from spendmatch.sources.writers import write_table

HORIZON_DAYS = 14

# A placement is active if it delivered on at least MIN_RECENT_DAYS of the last RECENT_DAYS days.
RECENT_DAYS = 14
MIN_RECENT_DAYS = 7

# The level drifts faster than the weekend effect, so it has a shorter half-life.
HALF_LIFE_DAYS = 7
WEEKEND_EFFECT_HALF_LIFE_DAYS = 28
MAX_LOG_DEVIATION = 0.5

# Prior weight of the weekend effect pooled over all placements, in days of a placement's own data.
WEEKEND_EFFECT_PRIOR_DAYS = 1


def _is_weekend(date_col: str) -> Column:
    return F.weekday(date_col) >= int(SATURDAY)


def fit_placements(delivery: DataFrame, cutoff: date) -> DataFrame:
    """Estimate each active placement's log ``level``, weekend effect (``dip``) and recent mean as of ``cutoff``."""
    days = sum_daily_impressions(
        delivery.filter(
            (F.col("delivery_date") <= cutoff) & (F.col("business_date") <= cutoff)
        )
    )
    age_days = F.datediff(F.lit(cutoff), "delivery_date")
    is_weekend = _is_weekend("delivery_date")
    log_volume = F.log1p(F.greatest("impressions", F.lit(0)))
    is_recent = age_days < RECENT_DAYS
    effect_weight = F.pow(F.lit(0.5), age_days / WEEKEND_EFFECT_HALF_LIFE_DAYS)
    # The weighted median requires integer frequencies as weights.
    freq = F.floor(effect_weight * 10**6) + 1
    weekend_p50, weekday_p50 = (
        F.percentile(F.when(mask, log_volume), 0.5, freq)
        for mask in (is_weekend, ~is_weekend)
    )

    placement_stats = days.groupBy("placement_id").agg(
        F.avg(F.when(is_recent, F.col("impressions"))).alias("baseline"),
        F.count_if(is_recent).alias("recent_days"),
        (weekend_p50 - weekday_p50).alias("own_dip"),
        F.least(
            *(total(F.when(mask, effect_weight)) for mask in (is_weekend, ~is_weekend))
        ).alias("evidence"),
    )
    pooled_effect = placement_stats.select(
        F.coalesce(F.avg("own_dip"), F.lit(0.0))
    ).scalar()
    weighted_effect = F.coalesce("own_dip", F.lit(0.0)) * F.col("evidence")
    effect = (weighted_effect + pooled_effect * WEEKEND_EFFECT_PRIOR_DAYS) / (
        F.col("evidence") + WEEKEND_EFFECT_PRIOR_DAYS
    )
    active_placements = placement_stats.filter(
        F.col("recent_days") >= MIN_RECENT_DAYS
    ).withColumn("dip", effect)

    recent_median = F.col("typical")
    clipped = F.least(
        F.greatest("weekday_size", recent_median - MAX_LOG_DEVIATION),
        recent_median + MAX_LOG_DEVIATION,
    )
    level_weight = F.pow(F.lit(0.5), age_days / HALF_LIFE_DAYS)
    return (
        days.join(active_placements, "placement_id")
        .withColumn("weekday_size", log_volume - F.col("dip") * is_weekend.cast("int"))
        .withColumn(
            "typical",
            F.median(F.when(is_recent, F.col("weekday_size"))).over(
                Window.partitionBy("placement_id")
            ),
        )
        .groupBy("placement_id", "baseline", "dip")
        .agg((F.sum(clipped * level_weight) / F.sum(level_weight)).alias("level"))
    )


def forecast_impressions(delivery: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted`` impressions for the days after ``cutoff``, with ``actual`` impressions where available."""
    horizon = F.sequence(
        F.lit(cutoff + timedelta(days=1)), F.lit(cutoff + timedelta(days=HORIZON_DAYS))
    )
    weekend_effect = F.col("dip") * _is_weekend("forecast_date").cast("int")
    predicted = F.expm1(F.greatest(F.col("level") + weekend_effect, F.lit(0.0)))
    actuals = sum_daily_impressions(delivery.filter(F.col("delivery_date") > cutoff))
    return (
        fit_placements(delivery, cutoff)
        .withColumn("forecast_date", F.explode(horizon))
        .join(
            actuals.toDF("placement_id", "forecast_date", "actual"),
            ["placement_id", "forecast_date"],
            "left",
        )
        .select(
            "placement_id",
            "forecast_date",
            "baseline",
            "actual",
            predicted.alias("predicted"),
        )
    )


def write_forecast(
    spark: SparkSession, delivery: str, out: str, cutoff: date
) -> DataFrame:
    """Write the forecast as of ``cutoff`` and report the absolute error of the model and the recent-mean baseline."""
    forecast = forecast_impressions(
        read_table(spark, delivery, schemas.DELIVERY), cutoff
    )
    saved_forecast = write_table(forecast, out, "impression_forecast")
    metrics = saved_forecast.agg(
        F.count("actual").alias("days_checked"),
        F.sum(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
        F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )
    report_metrics(metrics, out, "impression_forecast_quality")
    return saved_forecast
