"""Match daily delivery to the media plan and price it."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.dates import day_key
from spendmatch.functions.pricing import delivered_cost
from spendmatch.operators.rollup import rollup_delivery
from spendmatch.operators.skew import salted_join, skew_join
from spendmatch.operators.snapshots import get_current_plan, with_as_of_snapshot

Snapshots = Literal["all", "latest", "as_of"]
ChildScope = Literal["table", "month"]

# Name substring that identifies search campaigns, which are billed elsewhere.
SEARCH_CAMPAIGNS = "DART Search"

_CHILD_SCOPES = {"table": [], "month": ["month_label"]}
_DAILY_TERMS = (
    "month_label",
    "campaign_id",
    "campaign",
    "placement",
    "placement_cost_structure",
    "placement_rate",
)

# Map daily roll-up and plan columns to their names in the bill.
DELIVERY_COLUMN_MAP = {
    "delivery_date": "delivery_date",
    "month_label": "delivery_month",
} | {name: f"delivery_{name}" for name in schemas.DAILY_DELIVERY.names[2:]}
PLAN_COLUMN_MAP = {"month_label": "plan_month"} | {
    name: f"plan_{name}" for name in schemas.PLAN.names[2:]
}


def is_billable(exclude: str = SEARCH_CAMPAIGNS) -> Column:
    """Return the predicate used by ``filter_billable``."""
    return ~F.lower("campaign").contains(F.lower(F.lit(exclude)))


def filter_billable(delivery: DataFrame, exclude: str = SEARCH_CAMPAIGNS) -> DataFrame:
    """Drop rows whose campaign name is null or contains ``exclude`` (case-insensitive)."""
    return delivery.filter(is_billable(exclude))


def count_package_children(
    plan: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count plan rows per package and ``group_cols`` as ``child_num``."""
    package_rows = plan.filter(F.col("package_id").isNotNull())
    return package_rows.groupBy("package_id", *group_cols).agg(
        F.count("*").alias("child_num")
    )


def with_child_count(plan: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each row's package size as ``child_num``, or null if the row has no package."""
    plan_with_counts = skew_join(
        plan,
        count_package_children(plan, group_cols),
        ["package_id", *group_cols],
        "left",
    )
    return plan_with_counts.select(*plan.columns, "child_num")


def filter_trafficked(plan: DataFrame) -> DataFrame:
    """Keep plan rows that were set up in the ad server. Other rows count as package children but never deliver."""
    return plan.filter(F.col("adserver_placement_id").isNotNull())


def alias_bill_columns(column_map: dict[str, str]) -> list[Column]:
    """Alias the columns in ``column_map`` to their names in the bill."""
    return [F.col(name).alias(bill_name) for name, bill_name in column_map.items()]


def join_plan(
    daily: DataFrame,
    plan_with_counts: DataFrame,
    extra_keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Left join daily groups to all plan rows with the same placement and month. Unmatched groups appear once.

    ``carry`` lists additional columns to pass through from either side.
    """
    daily_carry, plan_carry = (
        [name for name in carry if name in df.columns]
        for df in (daily, plan_with_counts)
    )
    left = daily.select(
        "placement_id",
        "month_label",
        *extra_keys,
        *alias_bill_columns(DELIVERY_COLUMN_MAP),
        *daily_carry,
    )
    placement_id = F.col("adserver_placement_id").alias("placement_id")
    plan_cols = [*alias_bill_columns(PLAN_COLUMN_MAP), "child_num", *plan_carry]
    right = filter_trafficked(plan_with_counts).select(
        placement_id, "month_label", *extra_keys, *plan_cols
    )
    joined = salted_join(left, right, ["placement_id", "month_label", *extra_keys])
    return joined.select(
        *DELIVERY_COLUMN_MAP.values(),
        *PLAN_COLUMN_MAP.values(),
        "child_num",
        *extra_keys,
        *carry,
    )


def price_days(
    daily: DataFrame,
    plan_with_counts: DataFrame,
    extra_keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the bill by pricing daily groups against a plan that already includes child counts."""
    priced = join_plan(daily, plan_with_counts, extra_keys, carry).withColumn(
        "delivered_cost", delivered_cost()
    )
    return priced.select(*schemas.BILL.names, *extra_keys, *carry)


def cost_match(
    delivery: DataFrame,
    plan: DataFrame,
    *,
    snapshots: Snapshots = "all",
    child_scope: ChildScope = "table",
    exclude: str = SEARCH_CAMPAIGNS,
) -> DataFrame:
    """Compute each placement's daily cost, with one row per daily group and matching plan row.

    ``snapshots`` selects the plan snapshots. ``all`` uses the plan as stored, so a day is charged once per
    snapshot containing its plan row. ``latest`` uses the latest snapshot. ``as_of`` uses the snapshot in
    effect on each day, and adds its ``snapshot_date`` to the result.

    ``child_scope`` selects the divisor of a package's flat fee. ``table`` counts the package's rows across
    all months of the selected plan, which understates a monthly fee. ``month`` counts only that month's rows.
    """
    if child_scope not in _CHILD_SCOPES:
        raise ValueError(f"Unknown child scope: {child_scope!r}")
    group_cols = _CHILD_SCOPES[child_scope]
    daily = rollup_delivery(filter_billable(delivery, exclude))
    if snapshots == "all":
        return price_days(daily, with_child_count(plan, group_cols))
    if snapshots == "latest":
        return price_days(daily, with_child_count(get_current_plan(plan), group_cols))
    if snapshots == "as_of":
        daily_as_of = with_as_of_snapshot(daily, "delivery_date", plan)
        return price_days(
            daily_as_of,
            with_child_count(plan.distinct(), [*group_cols, "snapshot_date"]),
            ["snapshot_date"],
        )
    raise ValueError(f"Unknown choice of snapshots: {snapshots!r}")


def build_payable_plan(plan: DataFrame) -> DataFrame:
    """Return the plan used for the payable bill: the latest snapshot, with monthly child counts."""
    return with_child_count(get_current_plan(plan), _CHILD_SCOPES["month"])


def compute_current_bill(
    delivery: DataFrame,
    plan: DataFrame,
    *,
    spelled: bool = True,
    exclude: str = SEARCH_CAMPAIGNS,
) -> DataFrame:
    """Compute the payable bill from the latest plan snapshot, dividing flat fees among each month's children.

    Summaries do not use delivery names and run faster with ``spelled=False``; see ``rollup_delivery``.
    """
    return price_days(
        rollup_delivery(filter_billable(delivery, exclude), spelled=spelled),
        build_payable_plan(plan),
    )


def filter_planned(bill: DataFrame) -> DataFrame:
    """Keep bill rows that matched a plan row."""
    return bill.filter(F.col("plan_month").isNotNull())


def extract_daily_groups(bill: DataFrame) -> DataFrame:
    """Recover the daily groups from a bill, so that they can be repriced without reading delivery again."""
    daily = bill.select(
        *(
            F.col(bill_name).alias(name)
            for name, bill_name in DELIVERY_COLUMN_MAP.items()
        )
    )
    groups = daily.groupBy("placement_id", day_key("delivery_date"), *_DAILY_TERMS)
    # The date and measures are constant within a group. Grouping by them would spread a month's days across partitions.
    first_values = (
        F.first(name).alias(name) for name in ("delivery_date", *schemas.MEASURES)
    )
    return groups.agg(*first_values).select(*DELIVERY_COLUMN_MAP)
