"""Named queries that reconcile delivery, plan and billing data."""

from pyspark.sql import DataFrame, SparkSession

from spendmatch.operators import audit, buys, repricing
from spendmatch.operators.name_matching import suggest_matches
from spendmatch.queries.standard import (
    RUN_DATE,
    build_normalized_bill,
    read_delivery_and_plan,
    table,
)


def unplanned_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placement-months with delivery but no matching line in the current plan, with the reason."""
    return audit.unplanned_delivery(*read_delivery_and_plan(spark, data_dir))


def undelivered_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan lines for completed months that have no delivery."""
    return audit.undelivered_plan(*read_delivery_and_plan(spark, data_dir), RUN_DATE)


def suggest_plan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest name match for each unplanned placement among plan lines with no ad server ID."""
    return suggest_matches(*read_delivery_and_plan(spark, data_dir))


def terms_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placement-months where the ad server's pricing terms differ from the plan's."""
    return audit.terms_mismatches(build_normalized_bill(spark, data_dir))


def double_charged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placement-days that are billed more than once."""
    return audit.double_charges(build_normalized_bill(spark, data_dir))


def billing_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of billed placement-days, weighted by cost."""
    return audit.audit_sample(build_normalized_bill(spark, data_dir))


def flat_fee_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flat monthly fee with the total of its daily charges."""
    return buys.flat_fee_recovery(
        build_normalized_bill(spark, data_dir), table(spark, data_dir, "plan_snapshots")
    )


def package_fee_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each flat package fee across its placements in proportion to impressions, exact to the cent."""
    return buys.allocate_package_fees(*read_delivery_and_plan(spark, data_dir))


def cpm_overdelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPM buys that exceeded their monthly impression goal, with the cost of the excess."""
    return buys.overdelivery(*read_delivery_and_plan(spark, data_dir))


def shortfall_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impression shortfall carried forward each month for each CPM buy."""
    return buys.shortfall_carryover(*read_delivery_and_plan(spark, data_dir), RUN_DATE)


def budget_capped_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily charges per CPM buy and the amount payable with monthly spend capped at the planned cost."""
    return buys.capped_spend(
        build_normalized_bill(spark, data_dir), table(spark, data_dir, "plan_snapshots")
    )


def restatement_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount billed for duplicate and superseded rows per placement-month."""
    return repricing.restatement_credits(*read_delivery_and_plan(spark, data_dir))


def late_delivery_true_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true-ups for rows that arrived after the invoice cutoff, three days after month end."""
    return repricing.late_true_ups(*read_delivery_and_plan(spark, data_dir))


def stored_plan_overbilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bill computed from all stored snapshots with the payable bill, per placement-month."""
    return repricing.overbilling(*read_delivery_and_plan(spark, data_dir))
