"""Tests for billing, using a plan and daily delivery with manually calculated expected costs."""

from datetime import date
from decimal import Decimal

import pytest

from spendmatch import schemas
from spendmatch.operators.billing import cost_match, compute_current_bill
from spendmatch.operators.flattening import flatten_plan
from spendmatch.operators.rollup import rollup_delivery
from spendmatch.operators.statements import fiscal_subtotals
from tests.rows import collect_multiset, make_df, make_rows

FEB, MAR = "2020-02-01", "2020-03-01"
RUN_DATE = date(2020, 3, 21)
COST_COLUMNS = ("delivery_date", "delivery_placement_id", "delivered_cost")

PLAN_ROWS = [
    *make_rows(
        "month_start placement_key package_type package_id adserver_placement_id "
        "cost_method planned_cost placement_rate",
        (FEB, 100, "Package", None, None, "Flat", 8700, 0),
        (FEB, 101, "Child", 100, 1, "Free", 0, 0),
        (FEB, 102, "Child", 100, 2, "Free", 0, 0),
        (FEB, 103, "Child", 100, None, "Free", 0, 0),
        (FEB, 200, "Standalone", None, 3, "Flat", 5800, 0),
        (FEB, 201, "Standalone", None, 4, "CPM", 1000, 2.5),
        (FEB, 202, "Standalone", None, 5, "CPA", 500, 10),
        (FEB, 203, "Standalone", None, 6, "CPM", 0, 4),
        (FEB, 204, "Standalone", None, 7, "CPC", 300, 0.5),
        (FEB, 205, "Child", 999, 8, "Flat", 290, 0),
        (FEB, 206, "Child", None, 9, "Flat", 290, 0),
        (FEB, 207, None, None, 10, "Flat", 290, 0),
        (FEB, 300, "Package", None, None, "CPM", 700, None),
        (FEB, 301, "Child", 300, 11, "CPM", 50, 9),
        (MAR, 100, "Package", None, None, "Flat", 6200, 0),
        (MAR, 101, "Child", 100, 1, "Free", 0, 0),
        (MAR, 102, "Child", 100, 2, "Free", 0, 0),
        (MAR, 301, "Child", 300, 11, "CPM", 50, 9),
    ),
    {
        "client": "OTHER",
        "placement_key": 400,
        "adserver_placement_id": 12,
        "cost_method": "Flat",
        "planned_cost": 290,
    },
    {
        "media": "Print",
        "placement_key": 401,
        "adserver_placement_id": 13,
        "cost_method": "Flat",
        "planned_cost": 290,
    },
]

# Inputs: date, placement ID, ad server cost structure and impressions. Expected costs: with February's plan
# only, with both months and child_scope="table", and with both months and child_scope="month".
DAILY_CASES = [
    ("2020-02-10", 1, "Flat Rate", [100], 100, 60, 100),
    ("2020-02-10", 2, "CPM", [2000], 0, 0, 0),
    ("2020-02-10", 3, "Flat Rate", [0], 200, 200, 200),
    ("2020-02-10", 4, "CPM", [1000, 3000], 10, 10, 10),
    ("2020-02-10", 5, "CPA", [50], 0, 0, 0),
    ("2020-02-10", 6, "CPM", [500], 0, 0, 0),
    ("2020-02-10", 7, "CPC", [70], None, None, None),
    ("2020-02-10", 8, "Flat Rate", [10], 10, 10, 10),
    ("2020-02-10", 9, "Flat Rate", [10], None, None, None),
    ("2020-02-10", 10, "Flat Rate", [10], None, None, None),
    ("2020-02-10", 11, "CPM", [1000], None, None, None),
    ("2020-02-10", 12, "CPA", [10], 0, 0, 0),
    ("2020-02-10", 13, "CPM", [10], None, None, None),
    ("2020-03-05", 1, "Flat Rate", [100], None, 40, 100),
    ("2020-03-05", 11, "CPM", [1000], None, None, None),
]


@pytest.fixture(scope="module")
def delivery(spark):
    billable_rows = [
        {
            "delivery_date": day,
            "placement_id": placement_id,
            "placement_cost_structure": cost_structure,
            "impressions": count,
        }
        for day, placement_id, cost_structure, impression_counts, *_ in DAILY_CASES
        for count in impression_counts
    ]
    excluded_rows = [
        {"campaign": name, "placement_id": 4}
        for name in ("DART Search : x", "my dart search", None)
    ]
    return make_df(spark, "delivery", *billable_rows, *excluded_rows)


@pytest.mark.parametrize(
    ("period", "child_scope", "column"),
    [
        ({"month": date(2020, 2, 1)}, "table", 4),
        ({"since": date(2019, 7, 1)}, "table", 5),
        ({"since": date(2019, 7, 1)}, "month", 6),
    ],
)
def test_applies_pricing_rules_in_priority_order(
    spark, delivery, period, child_scope, column
):
    plan = flatten_plan(
        make_df(spark, "plan_source", *PLAN_ROWS), "ACME", RUN_DATE, **period
    )
    bill = cost_match(delivery, plan, child_scope=child_scope)
    assert bill.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.BILL
    ]
    assert collect_multiset(bill, *COST_COLUMNS) == collect_multiset(
        (case[0], case[1], case[column]) for case in DAILY_CASES
    )


def test_duplicate_plan_load_double_bills_unless_latest_snapshot_is_used(
    spark, delivery
):
    plan = flatten_plan(
        make_df(spark, "plan_source", *PLAN_ROWS),
        "ACME",
        RUN_DATE,
        month=date(2020, 2, 1),
    )
    agg_exprs = "count(*)", "sum(delivered_cost)"
    assert cost_match(delivery, plan.union(plan)).selectExpr(*agg_exprs).first() == (
        25,
        530,
    )
    assert compute_current_bill(delivery, plan.union(plan)).selectExpr(
        *agg_exprs
    ).first() == (15, 320)


def test_costs_are_rounded_once_half_away_from_zero(spark):
    plan_rows = make_rows(
        "adserver_placement_id placement_rate",
        (1, "0.0005"),
        (2, "0.0005"),
        (3, "0.000499"),
    )
    plan_rows += [
        {
            "adserver_placement_id": 4,
            "month_label": "Apr-2020",
            "planned_cost": "-0.000015",
        }
    ]
    cpm_rows = make_rows(
        "placement_id placement_cost_structure impressions",
        (1, "CPM", 1),
        (2, "cpm  ", -1),
        (3, "CPM", 1),
    )
    delivery = make_df(
        spark, "delivery", *cpm_rows, {"placement_id": 4, "delivery_date": "2020-04-01"}
    )
    bill = cost_match(delivery, make_df(spark, "plan_snapshots", *plan_rows))
    millionth = Decimal("0.000001")
    assert collect_multiset(bill, *COST_COLUMNS[1:]) == collect_multiset(
        [(1, millionth), (2, -millionth), (3, 0), (4, -millionth)]
    )


def test_as_of_pricing_uses_only_the_effective_snapshot(spark):
    plan_rows = make_rows(
        "snapshot_date adserver_placement_id planned_cost",
        ("2020-02-05", 1, 290),
        ("2020-02-05", 1, 290),
        ("2020-02-10", 2, 29),
        ("2020-02-20", 1, 580),
    )
    days = ["2020-02-04", "2020-02-05", "2020-02-09", "2020-02-10", "2020-02-28", None]
    delivery = make_df(spark, "delivery", *({"delivery_date": day} for day in days))
    bill = cost_match(
        delivery,
        make_df(spark, "plan_snapshots", *plan_rows),
        snapshots="as_of",
        child_scope="month",
    )
    snapshot_dates = [
        None,
        "2020-02-05",
        "2020-02-05",
        "2020-02-10",
        "2020-02-20",
        None,
    ]
    costs = [None, 10, 10, None, 20, None]
    assert collect_multiset(
        bill, "delivery_date", "snapshot_date", "delivered_cost"
    ) == collect_multiset(zip(days, snapshot_dates, costs))


@pytest.mark.parametrize("snapshots", ["all", "latest", "as_of"])
def test_preserves_delivery_rows_when_plan_is_empty(spark, snapshots):
    delivery = make_df(
        spark, "delivery", {}, {"placement_id": 2, "placement_cost_structure": "CPA"}
    )
    bill = cost_match(delivery, make_df(spark, "plan_snapshots"), snapshots=snapshots)
    assert collect_multiset(bill, *COST_COLUMNS[1:]) == collect_multiset(
        [(1, None), (2, 0)]
    )


def test_fiscal_subtotals_include_grand_total_when_all_dates_are_null(spark):
    bill = compute_current_bill(
        make_df(spark, "delivery", {"delivery_date": None}),
        make_df(spark, "plan_snapshots"),
    )
    assert collect_multiset(fiscal_subtotals(bill)) == collect_multiset(
        [(0, None, None, None, 0, 0, None)]
    )


def test_rollup_ignores_case_and_trailing_spaces_but_not_accents_or_leading_spaces(
    spark,
):
    names = ["Fête", "FÊTE  ", "fête", "Fete", " fête", None, None]
    daily_rollup = rollup_delivery(
        make_df(spark, "delivery", *({"placement": name} for name in names))
    )
    expected = [
        ("FÊTE  ", 300, None),
        ("Fete", 100, None),
        (" fête", 100, None),
        (None, 200, None),
    ]
    assert collect_multiset(
        daily_rollup, "placement", "impressions", "clicks"
    ) == collect_multiset(expected)


@pytest.mark.parametrize("option", [{"snapshots": "newest"}, {"child_scope": "year"}])
def test_rejects_invalid_options(spark, delivery, option):
    with pytest.raises(ValueError):
        cost_match(delivery, make_df(spark, "plan_snapshots"), **option)
