"""Compute adjustments between bills, and update a stored bill incrementally by repricing only what changed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.measures import day_bit, nullable_money_sum
from spendmatch.functions.pricing import delivered_cost
from spendmatch.functions.text import digest
from spendmatch.operators.billing import (
    PLAN_COLUMN_MAP,
    filter_billable,
    extract_daily_groups,
    is_billable,
    join_plan,
    build_payable_plan,
    price_days,
    filter_trafficked,
    with_child_count,
)
from spendmatch.operators.rollup import (
    PLACEMENT_DAY_KEYS,
    drop_null_keys,
    rollup_delivery,
    hash_name_columns,
)
from spendmatch.operators.skew import skew_join

BILLED_MONTH_KEYS = ["delivery_placement_id", "delivery_month"]


def find_stale_months(bill: DataFrame, plan_with_counts: DataFrame) -> DataFrame:
    """Find billed placement months in which any day is missing a row of the given plan or has a row not in it.

    The bill stores the plan rows and child counts it was priced with, so the old plan is not needed.
    """
    term_columns = [*PLAN_COLUMN_MAP.values(), "child_num"]
    day_mask = F.col("days")
    is_expected = F.col("is_due")
    billed = bill.select(
        *BILLED_MONTH_KEYS,
        *term_columns,
        day_bit("delivery_date").alias("days"),
        F.lit(False).alias("is_due"),
    )
    expected = filter_trafficked(plan_with_counts).select(
        "adserver_placement_id",
        "month_label",
        *PLAN_COLUMN_MAP,
        "child_num",
        F.lit(0),
        F.lit(True),
    )
    has_missing_row = F.bit_and(F.when(is_expected, day_mask)) != F.bit_or(day_mask)
    has_unexpected_row = F.bool_or(~is_expected & F.col("plan_month").isNotNull())
    return (
        billed.union(expected)
        .groupBy(*BILLED_MONTH_KEYS, *term_columns)
        .agg(F.bit_or(day_mask).alias("days"), F.bool_or(is_expected).alias("is_due"))
        .groupBy(*BILLED_MONTH_KEYS)
        .agg((has_missing_row | has_unexpected_row).alias("outdated"))
        .filter("outdated")
        .select(*BILLED_MONTH_KEYS)
    )


def _find_changed_months(costs: DataFrame) -> DataFrame:
    """Return the placement months whose ``old_cost`` and ``new_cost`` totals differ."""
    old_cost = F.col("old_cost")
    new_cost = F.col("new_cost")
    difference = F.coalesce(new_cost, F.lit(0)) - F.coalesce(old_cost, F.lit(0))
    month_keys = F.col("delivery_placement_id").alias("placement_id"), F.col(
        "delivery_month"
    ).alias("month_label")
    return (
        costs.groupBy(*month_keys)
        .agg(
            nullable_money_sum(old_cost).alias("old_cost"),
            nullable_money_sum(new_cost).alias("new_cost"),
        )
        .filter(~old_cost.eqNullSafe(new_cost))
        .withColumn("adjustment", difference.cast(schemas.MONEY_SUM))
    )


def compute_adjustments(old_bill: DataFrame, new_bill: DataFrame) -> DataFrame:
    """Return the placement months whose cost differs between two bills. Unpriced (null) is distinct from 0."""
    old_costs = old_bill.select(
        *BILLED_MONTH_KEYS, F.col("delivered_cost").alias("old_cost")
    )
    new_costs = new_bill.select(
        *BILLED_MONTH_KEYS, F.col("delivered_cost").alias("new_cost")
    )
    return _find_changed_months(
        old_costs.unionByName(new_costs, allowMissingColumns=True)
    )


def _compute_reweighted_adjustments(
    delivery: DataFrame, plan: DataFrame, old_weight: Column, new_weight: Column
) -> DataFrame:
    """Compute the adjustments from weighting each billable row by ``new_weight`` instead of ``old_weight``.

    Expects rows processed by ``hash_name_columns``. Both versions of a day are aggregated in the same pass,
    so only one rollup and one join with the plan are needed.
    """
    aggregates, costs = {}, {}
    for side, weight in {"old": old_weight, "new": new_weight}.items():
        aggregates[f"in_{side}"] = F.bool_or(weight > 0)
        aggregates[f"{side}_impressions"] = F.sum(
            F.when(weight > 0, F.col("impressions") * weight)
        )
        costs[f"{side}_cost"] = F.when(
            F.col(f"in_{side}"), delivered_cost(f"{side}_impressions")
        )
    daily = rollup_delivery(delivery, spelled=False, also_by=["names"], **aggregates)
    return _find_changed_months(
        join_plan(daily, build_payable_plan(plan), carry=list(aggregates)).withColumns(
            costs
        )
    )


def restatement_credits(delivery: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the adjustments for duplicate imports and superseded versions included in the bill.

    Delivery is scanned once. Versions are aggregated before the latest is selected, so hot keys have few rows by then.
    """
    derived_columns = {
        "whole_row": digest(*schemas.DELIVERY.names),
        "is_billable": is_billable(),
    }
    df = hash_name_columns(drop_null_keys(delivery).withColumns(derived_columns))
    # Duplicates have identical measures. Making them aggregates, not keys, keeps non-pricing ones out of the shuffle.
    measures = (F.first(name).alias(name) for name in schemas.MEASURES)
    df = df.groupBy(*df.drop(*schemas.MEASURES).columns).agg(
        F.count("*").alias("copies"), *measures
    )
    versions = rollup_delivery(
        df, spelled=False, also_by=["names", "is_billable", "business_date", "copies"]
    )
    is_latest = F.col("business_date") == F.max("business_date").over(
        Window.partitionBy(*PLACEMENT_DAY_KEYS)
    )
    versions = versions.withColumn("due", is_latest.cast("int")).filter("is_billable")
    return _compute_reweighted_adjustments(
        versions, plan, F.col("copies"), F.col("due")
    )


def late_true_ups(
    delivery: DataFrame, plan: DataFrame, grace_days: int = 3
) -> DataFrame:
    """Compute the adjustments for late-arriving rows to invoices issued ``grace_days`` after month end."""
    is_on_time = F.col("business_date") <= F.date_add(
        F.last_day("delivery_date"), grace_days
    )
    billable = filter_billable(delivery).filter(F.col("delivery_date").isNotNull())
    return _compute_reweighted_adjustments(
        hash_name_columns(billable), plan, is_on_time.cast("int"), F.lit(1)
    )


def overbilling(delivery: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the adjustments from the bill priced against all stored plan snapshots to the payable bill."""
    daily = rollup_delivery(filter_billable(delivery), spelled=False)
    return compute_adjustments(
        price_days(daily, with_child_count(plan)),
        price_days(daily, build_payable_plan(plan)),
    )


def add_delivery(
    bill: DataFrame, new_delivery: DataFrame, plan_with_counts: DataFrame
) -> DataFrame:
    """Merge new delivery, raw or rolled up, into the bill.

    Placement days with new rows are re-aggregated and priced once, so a day that arrives in several
    batches is not charged its flat fee per batch. All other rows pass through unchanged.
    """
    # Wrapping the join key in a struct makes the join null-safe for ids and dates.
    affected_keys = new_delivery.select(
        F.struct("placement_id", "delivery_date").alias("day_key")
    ).distinct()
    bill = bill.withColumn(
        "day_key",
        F.struct(F.col("delivery_placement_id").alias("placement_id"), "delivery_date"),
    )
    affected_groups = extract_daily_groups(
        skew_join(bill, affected_keys, ["day_key"], "left_semi")
    )
    repriced = price_days(
        rollup_delivery(
            affected_groups.unionByName(new_delivery, allowMissingColumns=True)
        ),
        plan_with_counts,
    )
    return (
        skew_join(bill, affected_keys, ["day_key"], "left_anti")
        .drop("day_key")
        .unionByName(repriced)
    )
