"""Audit checks for discrepancies between delivery, plan and bill that are not visible in the bill itself."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch.functions.dates import parse_month_label, month_label, month_start
from spendmatch.functions.measures import (
    count_distinct_days_of_month,
    nullable_money_sum,
    money_total,
    total,
)
from spendmatch.functions.pricing import FLAT_RULES, pricing_rule
from spendmatch.functions.text import normalize_text
from spendmatch.operators.billing import (
    filter_billable,
    filter_planned,
    filter_trafficked,
)
from spendmatch.operators.rollup import drop_null_keys, sum_monthly_impressions
from spendmatch.operators.skew import skew_join, with_running_totals
from spendmatch.operators.snapshots import get_current_plan, get_latest_snapshot_date
from spendmatch.schemas import MONEY_SUM


def unplanned_delivery(delivery: DataFrame, plan: DataFrame) -> DataFrame:
    """Return billable placement months that are missing from the current plan, with the likely reason."""
    join_keys = ["placement_id", "month_label"]
    monthly_delivery = (
        drop_null_keys(filter_billable(delivery))
        .groupBy("placement_id", month_start("delivery_date").alias("month_start"))
        .agg(
            count_distinct_days_of_month("delivery_date").alias("delivery_days"),
            total("impressions").alias("impressions"),
            money_total("media_cost").alias("media_cost"),
        )
        .withColumn("month_label", month_label("month_start"))
    )
    plan_history = (
        filter_trafficked(plan)
        .groupBy(F.col("adserver_placement_id").alias("placement_id"), "month_label")
        .agg(F.max("snapshot_date").alias("last_seen"))
        .withColumn("is_current", F.col("last_seen") == get_latest_snapshot_date(plan))
    )
    current_ids = (
        plan_history.filter("is_current")
        .select("placement_id", F.lit(True).alias("has_months"))
        .distinct()
    )
    unplanned = monthly_delivery.join(plan_history, join_keys, "left").filter(
        ~F.col("is_current").eqNullSafe(True)
    )
    reason = (
        F.when(F.col("last_seen").isNotNull(), "dropped_from_plan")
        .when(F.col("has_months"), "outside_planned_months")
        .otherwise("not_in_plan")
    )
    return unplanned.join(current_ids, "placement_id", "left").select(
        *join_keys, reason.alias("reason"), "delivery_days", "impressions", "media_cost"
    )


def undelivered_plan(delivery: DataFrame, plan: DataFrame, run_date: date) -> DataFrame:
    """Return current plan rows for completed months that served no impressions, which the bill does not reveal."""
    past_plan_rows = get_current_plan(plan).filter(
        parse_month_label("month_label") < run_date.replace(day=1)
    )
    reason = (
        F.when(F.col("adserver_placement_id").isNull(), "not_trafficked")
        .when(F.col("impressions").isNull(), "no_delivery")
        .when(F.col("impressions") <= 0, "no_impressions")
    )
    descriptive_cols = ["publisher", "campaign", "placement", "placement_number"]
    return (
        skew_join(
            past_plan_rows,
            sum_monthly_impressions(delivery),
            ["adserver_placement_id", "month_label"],
            "left",
        )
        .select(
            "month_label",
            *descriptive_cols,
            "package_id",
            "adserver_placement_id",
            "planned_cost",
            reason.alias("reason")
        )
        .filter(F.col("reason").isNotNull())
    )


def terms_mismatches(bill: DataFrame) -> DataFrame:
    """Return placement months where the ad server's pricing method or CPM rate differs from the plan."""
    cost_structure = normalize_text("delivery_placement_cost_structure")
    plan_method = normalize_text("plan_cost_method")
    adserver_method = F.when(cost_structure == "flat rate", "flat").otherwise(
        cost_structure
    )
    rates_match = F.col("delivery_placement_rate").eqNullSafe(
        F.col("plan_placement_rate")
    )
    issue = F.when(~adserver_method.eqNullSafe(plan_method), "method").when(
        (plan_method == "cpm") & ~rates_match, "rate"
    )
    return (
        filter_planned(bill)
        .withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .groupBy(
            F.col("delivery_placement_id").alias("placement_id"),
            F.col("delivery_month").alias("month_label"),
            "issue",
        )
        .agg(
            F.min("delivery_date").alias("first_date"),
            F.max("delivery_date").alias("last_date"),
            F.count("*").alias("row_count"),
            total("delivery_impressions").alias("impressions"),
        )
    )


def double_charges(bill: DataFrame) -> DataFrame:
    """Return placement days with multiple flat fee charges, or a delivery group charged under multiple plan rows.

    A CPM day that is only split across two names is still charged once per impression, so it is not reported.
    """
    group_key = F.struct(
        "delivery_campaign_id",
        "delivery_campaign",
        "delivery_placement",
        "delivery_placement_cost_structure",
        "delivery_placement_rate",
    )
    return (
        bill.filter(F.col("delivered_cost") != 0)
        .groupBy(F.col("delivery_placement_id").alias("placement_id"), "delivery_date")
        .agg(
            F.count("*").alias("charged_rows"),
            F.count_if(pricing_rule().isin(*FLAT_RULES)).alias("flat_rows"),
            F.count_distinct(group_key).alias("delivery_groups"),
            nullable_money_sum("delivered_cost").alias("charged"),
        )
        .filter(
            (F.col("flat_rows") > 1)
            | (F.col("charged_rows") > F.col("delivery_groups"))
        )
    )


def audit_sample(bill: DataFrame, points: int = 200) -> DataFrame:
    """Draw a monetary-unit sample of placement days, using evenly spaced points on the running total of charges.

    Selection probability is proportional to a day's charge, and the sample is deterministic. Sampling
    points are counted with exact arithmetic instead of being generated and joined.
    """
    charges = (
        bill.groupBy(
            "delivery_date", F.col("delivery_placement_id").alias("placement_id")
        )
        .agg(nullable_money_sum("delivered_cost").alias("charged"))
        .filter(F.col("charged") > 0)
    )
    charged = F.col("charged")
    cumulative = with_running_totals(
        charges,
        group_by=[],
        order_by=["delivery_date", "placement_id"],
        charged=charged,
    )
    running_total, grand_total = (
        F.col(name).cast(MONEY_SUM) for name in ("charged_so_far", "charged_in_all")
    )

    def count_points_up_to(amount: Column) -> Column:
        return F.call_function(
            "div", amount * (2 * points) + grand_total, grand_total * 2
        )

    hits = (
        count_points_up_to(running_total) - count_points_up_to(running_total - charged)
    ).cast("int")
    return cumulative.select(
        *charges.columns, running_total.alias("running_total"), hits.alias("hits")
    ).filter(F.col("hits") > 0)
