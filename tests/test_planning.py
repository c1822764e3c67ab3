"""Tests for media plan flattening, change tracking across snapshots, and pending change detection."""

import csv
from datetime import date

import pytest
from spendmatch.operators.flattening import flatten_all_clients, flatten_plan
from spendmatch.operators.plan_review import pending_changes
from spendmatch.operators.snapshots import snapshot_diff, terms_history
from tests.rows import collect_multiset, make_df, make_rows

JAN = date(2020, 1, 1)
FEB = date(2020, 2, 1)
MAR = date(2020, 3, 1)
RUN_DATE = date(2020, 3, 21)


def test_line_inherits_same_month_package_header_or_falls_back_to_latest(spark):
    rows = make_rows(
        "month_start placement_key package_type package_id planned_cost placement_rate",
        (JAN, 9, "Package", None, 900, 1),
        (FEB, 9, "PACKAGE ", None, 200, None),
        (FEB, 9, "Package", None, 100, 7),
        (FEB, 9, "Package", None, None, 8),
        (JAN, 1, "Child", 9, 0, 5),
        (FEB, 1, "Standalone", 9, 0, 5),
        (MAR, 1, "Child", 9, 0, 5),
        (MAR, 1, "Child", 9, 0, 5),
    )
    plan_df = flatten_plan(
        make_df(spark, "plan_source", *rows), "acme ", RUN_DATE, since=JAN
    )
    expected = [
        ("Jan-2020", 900, 1),
        ("Feb-2020", 200, None),
        ("Mar-2020", 200, None),
        ("Mar-2020", 200, None),
    ]
    assert collect_multiset(
        plan_df, "month_label", "planned_cost", "placement_rate"
    ) == collect_multiset(expected)


def test_package_header_with_null_terms_overwrites_child_terms(spark):
    header = {"placement_key": 9, "package_type": "Package"}
    child = {
        "placement_key": 1,
        "package_id": 9,
        "planned_cost": 5,
        "cost_method": "Flat",
    }
    plan_df = flatten_plan(
        make_df(spark, "plan_source", header, child), "ACME", RUN_DATE, month=FEB
    )
    assert collect_multiset(plan_df, "planned_cost", "cost_method") == collect_multiset(
        [(None, None)]
    )


def test_package_terms_are_not_inherited_across_clients(spark):
    rows = make_rows(
        "client placement_key package_type package_id planned_cost",
        ("ACME", 9, "Package", None, 900),
        ("acme  ", 1, "Child", 9, 0),
        ("Other", 2, "Child", 9, 5),
        (None, 3, "Child", 9, 5),
    )
    plans_df = flatten_all_clients(make_df(spark, "plan_source", *rows), RUN_DATE, JAN)
    assert collect_multiset(plans_df, "client_key", "planned_cost") == collect_multiset(
        [("acme", 900), ("other", 5)]
    )


def test_snapshot_diff_and_history_track_removed_and_readded_line(spark):
    rows = make_rows(
        "snapshot_date placement_number cost_method planned_cost",
        ("2020-01-01", "P1", "Flat", 10),
        ("2020-01-02", "P1", "FLAT ", 10),
        ("2020-01-03", None, "Flat", 10),
        ("2020-01-04", "P1", "Flat", 10),
        ("2020-01-05", "P1", "Flat", None),
    )
    plan_df = make_df(spark, "plan_snapshots", *rows)
    expected_changes = [
        ("2020-01-03", "removed"),
        ("2020-01-04", "added"),
        ("2020-01-05", "changed"),
    ]
    assert collect_multiset(
        snapshot_diff(plan_df), "snapshot_date", "change_type"
    ) == collect_multiset(expected_changes)
    expected_periods = [
        ("2020-01-01", "2020-01-03"),
        ("2020-01-04", "2020-01-05"),
        ("2020-01-05", None),
    ]
    assert collect_multiset(
        terms_history(plan_df), "valid_from", "valid_to"
    ) == collect_multiset(expected_periods)


def test_month_argument_must_be_first_day_of_month(spark):
    with pytest.raises(ValueError):
        flatten_plan(
            make_df(spark, "plan_source"), "ACME", RUN_DATE, month=date(2020, 2, 15)
        )


def test_pending_changes_detect_added_removed_and_changed_lines(spark):
    unchanged_row = {
        "placement_number": "P1",
        "cost_method": "FLAT ",
        "adserver_placement_id": 1,
        "planned_cost": 290,
    }

    def collect_changes(source_rows: list[dict], snapshot_rows: list[dict]):
        input_dfs = make_df(spark, "plan_source", *source_rows), make_df(
            spark, "plan_snapshots", *snapshot_rows
        )
        return collect_multiset(
            pending_changes(*input_dfs, "ACME", JAN, RUN_DATE),
            "change_type",
            "old_adserver_id",
            "new_adserver_id",
        )

    assert not collect_changes([unchanged_row], [{}])
    assert collect_changes([unchanged_row], []) == collect_multiset(
        [("added", None, 1)]
    )
    assert collect_changes([], [{}]) == collect_multiset([("removed", 1, None)])
    assert collect_changes(
        [unchanged_row | {"adserver_placement_id": 2}], [{}]
    ) == collect_multiset([("changed", 1, 2)])
    assert collect_changes(
        [unchanged_row | {"package_type": "Fee"}], [{}]
    ) == collect_multiset([("changed", 1, 1)])
