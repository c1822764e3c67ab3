"""Project month-end impressions for each CPM buy, early enough to correct its pacing.

Recent pace alone is unreliable because flights start and end mid-month. The remaining goal is also
unreliable because publishers miss their goals. Remaining delivery is therefore a weighted blend of these two
signals and the month-to-date pace, with weights fitted on earlier months at the same number of days remaining.
"""

from calendar import monthrange
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.dates import (
    days_in_month,
    parse_month_label,
    month_label,
    month_start,
)
from spendmatch.functions.measures import total
from spendmatch.models.regression import report_metrics
from spendmatch.operators.buys import (
    BUY_MONTH_KEY,
    PLACEMENT_MONTH_KEY,
    get_cpm_members,
)
from spendmatch.operators.rollup import drop_null_keys
from spendmatch.operators.skew import skew_join
from spendmatch.sources.scratch import materialize
from spendmatch.sources.stores import read_plan, read_table
from spendmatch.sources.writers import write_table

PACE_DAYS = 7

# A buy is on track if its projection is within this fraction of its goal.
TOLERANCE = 0.1

_SIGNALS = ("at_pace", "open_goal", "in_line")


def _compute_pacing_snapshots(
    delivery: DataFrame, plan: DataFrame, cutoff: date
) -> DataFrame:
    """Return pacing per CPM buy and month at the cutoff's number of days remaining, plus the ``final`` total."""
    days_left = monthrange(cutoff.year, cutoff.month)[1] - cutoff.day
    as_of_date = F.date_sub(F.last_day("delivery_date"), days_left)
    impressions = F.col("impressions")
    is_known = F.greatest("business_date", "delivery_date") <= as_of_date
    measures = {
        "final": impressions,
        "delivered": F.when(is_known, impressions),
        "recent": F.when(
            is_known & (F.datediff(as_of_date, "delivery_date") < PACE_DAYS),
            impressions,
        ),
    }
    placement_months = (
        drop_null_keys(delivery)
        .filter(F.col("business_date") <= cutoff)
        .groupBy(
            F.col("placement_id").alias("adserver_placement_id"),
            month_start("delivery_date").alias("month"),
        )
        .agg(*(total(value).alias(name) for name, value in measures.items()))
        .withColumn("month_label", month_label("month"))
    )
    days_elapsed = F.greatest(days_in_month("month") - days_left, F.lit(1))
    return (
        skew_join(
            get_cpm_members(plan.filter(F.col("snapshot_date") <= cutoff)),
            placement_months,
            PLACEMENT_MONTH_KEY,
            "left",
        )
        .groupBy(*BUY_MONTH_KEY)
        .agg(
            F.max("goal").alias("goal"), *(total(name).alias(name) for name in measures)
        )
        .withColumn("at_pace", F.col("recent") / min(PACE_DAYS, cutoff.day) * days_left)
        .withColumn(
            "open_goal",
            F.greatest(F.col("goal") - F.col("delivered"), F.lit(0)).cast("double"),
        )
        .withColumn("month", parse_month_label("month_label"))
        .withColumn("in_line", F.col("delivered") / days_elapsed * days_left)
    )


def _fit_blend_weights(snapshots: DataFrame, current_month: date) -> Column:
    """Return the signal weights for each row's month, fitted by least squares on the preceding months.

    Without training data, only the recent pace is used. Errors scale with buy size, so each buy is weighted by
    the inverse of its size. Only 12 sums per month are collected to the driver.
    """
    buy_size = F.col("goal") + F.abs("delivered")
    residual = F.col("final") - F.col("delivered") - F.col("at_pace")
    products = (
        total(F.col(signal) * other / buy_size)
        for signal in _SIGNALS
        for other in (*map(F.col, _SIGNALS), residual)
    )
    monthly_sums = dict(
        snapshots.filter(F.col("month") < current_month)
        .groupBy("month")
        .agg(F.array(*products))
        .collect()
    )
    normal_equations = np.zeros((len(_SIGNALS), len(_SIGNALS) + 1))
    weights = []
    for month in [*sorted(monthly_sums), current_month]:
        corrections = np.linalg.lstsq(
            normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-9
        )[0]
        weights += [F.lit(month), F.lit((corrections + (1, 0, 0)).tolist())]
        normal_equations += np.resize(
            monthly_sums.get(month, 0.0), normal_equations.shape
        )
    return F.create_map(*weights)[F.col("month")]


def _compute_projections(
    delivery: DataFrame, plan: DataFrame, cutoff: date
) -> DataFrame:
    """Return pacing snapshots through the cutoff month, each ``projected`` with weights fitted on earlier months."""
    current_month = cutoff.replace(day=1)
    snapshots = materialize(
        _compute_pacing_snapshots(delivery, plan, cutoff).filter(
            F.col("month") <= current_month
        ),
        "standings",
    )
    weights = _fit_blend_weights(snapshots, current_month)
    remaining = F.greatest(
        sum(F.col(signal) * weights[i] for i, signal in enumerate(_SIGNALS)), F.lit(0)
    )
    return snapshots.withColumn(
        "projected", F.col("delivered") + F.round(remaining).cast("long")
    )


def _classify_outlooks(projections: DataFrame, cutoff: date) -> DataFrame:
    attainment = F.col("projected") / F.col("goal")
    outlook = (
        F.when(attainment < 1 - TOLERANCE, "short")
        .when(attainment > 1 + TOLERANCE, "over")
        .otherwise("on_track")
    )
    current_projections = projections.filter(F.col("month") == cutoff.replace(day=1))
    return current_projections.select(
        *BUY_MONTH_KEY, "goal", "delivered", "projected", outlook.alias("outlook")
    )


def project_month_end(delivery: DataFrame, plan: DataFrame, cutoff: date) -> DataFrame:
    """Return each CPM buy's month-to-date impressions, ``projected`` total and ``outlook`` for the cutoff month.

    Uses only data available as of the cutoff date.
    """
    return _classify_outlooks(_compute_projections(delivery, plan, cutoff), cutoff)


def write_projection(
    spark: SparkSession, delivery: str, plan: str, out: str, cutoff: date
) -> DataFrame:
    """Write the month-end projection, and report its absolute backtest error against a linear baseline.

    Each completed month is projected with weights fitted only on earlier months, to avoid data leakage.
    """
    projections = _compute_projections(
        read_table(spark, delivery, schemas.DELIVERY), read_plan(spark, plan), cutoff
    )
    errors = projections.filter(F.col("month") < cutoff.replace(day=1)).agg(
        F.count("*").alias("buy_months_checked"),
        F.sum(F.abs(F.col("projected") - F.col("final"))).alias("model_error"),
        F.sum(F.abs(F.col("delivered") + F.col("in_line") - F.col("final"))).alias(
            "baseline_error"
        ),
    )
    report_metrics(errors, out, "month_end_projection_quality")
    return write_table(
        _classify_outlooks(projections, cutoff), out, "month_end_projection"
    )
