"""Pricing rules as column expressions over daily delivery rows joined to plan lines.

All arithmetic is decimal. Costs are rounded once, half away from zero, to six decimal places.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmatch.functions.dates import days_in_month
from spendmatch.functions.text import equals_normalized
from spendmatch.schemas import MONEY

FLAT_RULES = ("flat_child", "flat_standalone")
NO_RULE = "no_rule"


class PricingRule(NamedTuple):
    name: str
    holds: Column
    cost: Column


def cpm_cost(impressions: Column, rate: Column) -> Column:
    """Calculate the exact, unrounded cost of impressions at a CPM (per-thousand) rate."""
    return impressions.cast("decimal(19,0)") * (rate * Decimal("0.001")).cast(
        "decimal(18,9)"
    )


def daily_fee(
    monthly_fee: Column, date_col: Column, num_placements: Column | int = 1
) -> Column:
    """Prorate a monthly fee to one day, split evenly across the placements that share it."""
    return F.try_divide(monthly_fee, days_in_month(date_col) * num_placements)


def pricing_rules(impressions_col: str = "delivery_impressions") -> list[PricingRule]:
    """Return the pricing rules in order of precedence.

    The ad server's cost structure determines whether a day is priced as CPA or CPM, but the rate comes
    from the plan. CPM cost is uncapped, and flat fees accrue only on days with delivery.
    """
    fee = F.col("plan_planned_cost")
    date_col = F.col("delivery_date")
    structure_col = "delivery_placement_cost_structure"
    impression_cost = cpm_cost(F.col(impressions_col), F.col("plan_placement_rate"))
    is_flat = equals_normalized("plan_cost_method", "Flat")
    return [
        PricingRule("zero_plan", fee == 0, F.lit(0)),
        PricingRule("cpa", equals_normalized(structure_col, "CPA"), F.lit(0)),
        PricingRule("cpm", equals_normalized(structure_col, "CPM"), impression_cost),
        PricingRule(
            "flat_child",
            is_flat & equals_normalized("plan_package_type", "Child"),
            daily_fee(fee, date_col, F.col("child_num")),
        ),
        PricingRule(
            "flat_standalone",
            is_flat & equals_normalized("plan_package_type", "Standalone"),
            daily_fee(fee, date_col),
        ),
    ]


def _build_case_when(cases: list[tuple[Column, Column]]) -> Column:
    case_expr = F.when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr


def delivered_cost(impressions_col: str = "delivery_impressions") -> Column:
    """Calculate the cost using the first matching rule. Null means "not priced" and is never coalesced to 0."""
    return _build_case_when(
        [(rule.holds, rule.cost.cast(MONEY)) for rule in pricing_rules(impressions_col)]
    )


def pricing_rule() -> Column:
    """Return the name of the first matching rule, even if its cost evaluates to null."""
    return _build_case_when(
        [(rule.holds, F.lit(rule.name)) for rule in pricing_rules()]
    ).otherwise(NO_RULE)
