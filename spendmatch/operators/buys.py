"""Delivery and spend calculations for buys, the units a publisher is contracted for each month.

A buy is a package or a standalone placement. Every child row repeats its package's full terms,
so a buy's fee or goal is the maximum over its rows, never their sum.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.functions.dates import parse_month_label
from spendmatch.functions.measures import (
    count_distinct_days_of_month,
    money_total,
    total,
)
from spendmatch.functions.pricing import cpm_cost
from spendmatch.functions.text import equals_normalized
from spendmatch.operators.billing import filter_trafficked
from spendmatch.operators.rollup import sum_monthly_impressions
from spendmatch.operators.skew import skew_join, with_running_totals
from spendmatch.operators.snapshots import get_current_plan
from spendmatch.schemas import CENTS, MONEY_SUM

BUY_KEY = ["buy_type", "buy_id"]
BUY_MONTH_KEY = [*BUY_KEY, "month_label"]
PLACEMENT_MONTH_KEY = ["adserver_placement_id", "month_label"]


def _with_buy_key(
    df: DataFrame, package_id_col: str, placement_id_col: str
) -> DataFrame:
    key_cols: dict[str, Column] = {
        "buy_type": F.when(F.col(package_id_col).isNotNull(), "package").otherwise(
            "placement"
        ),
        "buy_id": F.coalesce(package_id_col, placement_id_col),
    }
    return df.withColumns(key_cols).filter(F.col("buy_id").isNotNull())


def _select_buys_by_cost_method(plan: DataFrame, cost_method: str) -> DataFrame:
    plan_rows = get_current_plan(plan).filter(
        equals_normalized("cost_method", cost_method)
    )
    return _with_buy_key(plan_rows, "package_id", "adserver_placement_id")


def get_cpm_members(plan: DataFrame) -> DataFrame:
    """Return the maximum ``goal`` and ``rate`` per CPM buy, month and ad-server id (including null ids)."""
    return (
        _select_buys_by_cost_method(plan, "CPM")
        .filter(F.col("planned_impressions") > 0)
        .groupBy(*BUY_MONTH_KEY, "adserver_placement_id")
        .agg(
            F.max("planned_impressions").alias("goal"),
            F.max("placement_rate").alias("rate"),
        )
    )


def compute_cpm_progress(delivery: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each CPM buy's monthly ``goal``, ``rate`` and impressions ``delivered`` across its placements."""
    return (
        skew_join(
            get_cpm_members(plan),
            sum_monthly_impressions(delivery),
            PLACEMENT_MONTH_KEY,
            "left",
        )
        .groupBy(*BUY_MONTH_KEY)
        .agg(
            F.max("goal").alias("goal"),
            F.max("rate").alias("rate"),
            total("impressions").alias("delivered"),
        )
    )


def overdelivery(delivery: DataFrame, plan: DataFrame) -> DataFrame:
    """Return CPM buys that exceeded their goal, with the cost of the excess, which billing does not cap."""
    return (
        compute_cpm_progress(delivery, plan)
        .withColumn("excess", F.col("delivered") - F.col("goal"))
        .filter(F.col("excess") > 0)
        .withColumn(
            "excess_cost", cpm_cost(F.col("excess"), F.col("rate")).cast(MONEY_SUM)
        )
    )


def shortfall_carryover(
    delivery: DataFrame, plan: DataFrame, run_date: date
) -> DataFrame:
    """Compute the impressions a publisher owes at the start and end of each completed month of a CPM buy.

    Overdelivery offsets an existing shortfall but is never carried forward as credit. This recurrence has a
    closed form, the cumulative shortfall minus its running minimum, so two window functions replace a loop.
    """
    buy_window = Window.partitionBy(*BUY_KEY).orderBy("month_start")
    running_min = F.least(F.min("shortfall").over(buy_window), F.lit(0))
    return (
        compute_cpm_progress(delivery, plan)
        .withColumn("month_start", parse_month_label("month_label"))
        .filter(F.col("month_start") < run_date.replace(day=1))
        .withColumn(
            "shortfall", F.sum(F.col("goal") - F.col("delivered")).over(buy_window)
        )
        .withColumn("owed_out", F.col("shortfall") - running_min)
        .withColumn("owed_in", F.lag("owed_out", default=0).over(buy_window))
        .select(*BUY_KEY, "month_start", "goal", "delivered", "owed_in", "owed_out")
    )


def capped_spend(bill: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute each CPM buy's daily charges and the amount payable with monthly spend capped at the planned cost.

    The payable amount is the daily change in the capped running total, so a later correction refunds only what was paid.
    Buys without a positive planned cost are uncapped.
    """
    caps = (
        _select_buys_by_cost_method(plan, "CPM")
        .groupBy(*BUY_MONTH_KEY)
        .agg(F.max("planned_cost").alias("cap"))
    )
    cpm_rows = bill.filter(
        equals_normalized("plan_cost_method", "CPM")
        & F.col("delivered_cost").isNotNull()
    )
    charged, cap = F.col("charged"), F.col("cap")
    running_total = F.sum(charged).over(
        Window.partitionBy(*BUY_MONTH_KEY).orderBy("delivery_date")
    )
    return (
        _with_buy_key(cpm_rows, "plan_package_id", "plan_adserver_placement_id")
        .groupBy(*BUY_KEY, F.col("plan_month").alias("month_label"), "delivery_date")
        .agg(money_total("delivered_cost").alias("charged"))
        .join(caps.filter(cap > 0), BUY_MONTH_KEY, "left")
        .withColumn(
            "payable",
            (F.least(running_total, cap) - F.least(running_total - charged, cap)).cast(
                MONEY_SUM
            ),
        )
    )


def flat_fee_recovery(bill: DataFrame, plan: DataFrame) -> DataFrame:
    """Compare each flat monthly fee with its total daily charges. Days without delivery leave part of it unbilled."""
    fees = (
        _select_buys_by_cost_method(plan, "Flat")
        .groupBy(*BUY_MONTH_KEY)
        .agg(F.max("planned_cost").alias("fee"))
    )
    flat_rows = bill.filter(equals_normalized("plan_cost_method", "Flat"))
    billed_date = F.when(F.col("delivered_cost").isNotNull(), F.col("delivery_date"))
    charges = (
        _with_buy_key(flat_rows, "plan_package_id", "plan_adserver_placement_id")
        .groupBy(*BUY_KEY, F.col("plan_month").alias("month_label"))
        .agg(
            money_total("delivered_cost").alias("billed"),
            count_distinct_days_of_month(billed_date).alias("billed_days"),
        )
    )
    return (
        fees.join(charges, BUY_MONTH_KEY, "left")
        .fillna(0, ["billed", "billed_days"])
        .withColumn("unbilled", (F.col("fee") - F.col("billed")).cast(MONEY_SUM))
    )


def allocate_package_fees(delivery: DataFrame, plan: DataFrame) -> DataFrame:
    """Allocate each flat package fee to its placements in proportion to impressions, summing exactly to the fee.

    Uses the largest remainder method: shares are rounded down, and leftover cents go to the largest
    remainders. The fee is split evenly if the package has no impressions.
    """
    package_keys = ["package_id", "month_label"]
    members = (
        get_current_plan(plan)
        .filter(
            F.col("package_id").isNotNull() & equals_normalized("cost_method", "Flat")
        )
        .groupBy(*package_keys, "adserver_placement_id")
        .agg(F.max("planned_cost").alias("fee"))
    )
    members = skew_join(
        members, sum_monthly_impressions(delivery), PLACEMENT_MONTH_KEY, "left"
    )
    members = members.withColumn("impressions", F.greatest("impressions", F.lit(0)))
    packages = members.groupBy(*package_keys).agg(
        (F.max("fee").cast(CENTS) * 100).cast("decimal(16,0)").alias("fee_cents"),
        F.sum("impressions").alias("package_impressions"),
        F.count("adserver_placement_id").alias("placements"),
    )
    has_impressions = F.col("package_impressions") > 0
    weighted_fee = F.col("fee_cents") * F.when(
        has_impressions, F.col("impressions")
    ).otherwise(1)
    total_weight = F.when(has_impressions, F.col("package_impressions")).otherwise(
        F.col("placements")
    )
    shares = skew_join(
        filter_trafficked(members),
        packages.filter(F.col("fee_cents") > 0),
        package_keys,
    ).select(
        *package_keys,
        F.col("adserver_placement_id").alias("placement_id"),
        "impressions",
        "fee_cents",
        F.call_function("div", weighted_fee, total_weight).alias("cents"),
        (weighted_fee % total_weight).cast("long").alias("remainder"),
    )
    remainder_order = [F.desc("remainder"), "placement_id"]
    ranked = with_running_totals(
        shares,
        group_by=package_keys,
        order_by=remainder_order,
        shares=F.lit(1),
        cents=F.col("cents"),
    )
    gets_leftover_cent = F.col("shares_so_far") <= F.col("fee_cents") - F.col(
        "cents_in_all"
    )
    cents = F.col("cents") + gets_leftover_cent.cast("long")
    allocated = (cents.cast("decimal(19,0)") / 100).cast(CENTS)
    return ranked.select(
        *package_keys, "placement_id", "impressions", allocated.alias("allocated")
    )
