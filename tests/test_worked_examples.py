"""Tests for report queries on small tables with hand-calculated results, including boundary cases.

Unless a row overrides the defaults, placement 1 delivers 100 impressions on 10 February 2020, with a monthly flat
fee of 290 (10 per day).
"""

from decimal import Decimal

import pytest

from spendmatch.queries import audits, catalog, delivery, planning
from tests.rows import collect_multiset, write_data_dir, make_rows

FEB = "Feb-2020"
READY = "REPORT_AVAILABLE"
# Overrides for a delivery row that the ad server bills by CPM, and a plan line with a CPM rate of 10.
CPM_DELIVERY = {"placement_cost_structure": "CPM"}
CPM_PLAN_LINE = {"cost_method": "CPM", "placement_rate": 10}
PACKAGE_CHILD = {"package_type": "Child", "package_id": 9}


def feb_date(day: int) -> str:
    return f"2020-02-{day:02d}"


def make_rows_with_defaults(defaults: dict, columns: str, *rows: tuple) -> list[dict]:
    return [defaults | row for row in make_rows(columns, *rows)]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected: list[tuple], **tables: list[dict]) -> None:
        assert collect_multiset(
            query(spark, write_data_dir(tmp_path, **tables))
        ) == collect_multiset(expected)

    return assert_query_result


def test_flat_fee_is_recovered_only_on_delivery_days(check):
    check(
        audits.flat_fee_recovery,
        [("package", 9, FEB, 290, 15, 2, 275), ("placement", 3, FEB, None, 0, 0, None)],
        delivery=make_rows(
            "placement_id delivery_date",
            (1, feb_date(1)),
            (2, feb_date(1)),
            (2, feb_date(2)),
            (3, feb_date(1)),
        ),
        plan_snapshots=[
            *make_rows_with_defaults(
                PACKAGE_CHILD, "adserver_placement_id", (1,), (2,)
            ),
            {"adserver_placement_id": 3, "planned_cost": None},
        ],
    )


def test_overdelivery_excludes_goals_met_exactly(check):
    check(
        audits.cpm_overdelivery,
        [
            ("placement", 2, FEB, 99, 10, 100, 1, Decimal("0.01")),
            ("placement", 3, FEB, 40, None, 100, 60, None),
        ],
        delivery=make_rows("placement_id", (1,), (2,), (3,)),
        plan_snapshots=make_rows_with_defaults(
            CPM_PLAN_LINE,
            "adserver_placement_id planned_impressions placement_rate",
            (1, 100, 10),
            (2, 99, 10),
            (3, 40, None),
        ),
    )


def test_surplus_offsets_shortfall_but_does_not_carry_over(check):
    months = ("Oct-2019",), ("Dec-2019",), ("Jan-2020",), ("Mar-2020",)
    check(
        audits.shortfall_carryover,
        [
            ("placement", 1, "2019-10-01", 100, 70, 0, 30),
            ("placement", 1, "2019-12-01", 100, 500, 30, 0),
            ("placement", 1, "2020-01-01", 100, 0, 0, 100),
        ],
        delivery=make_rows(
            "delivery_date impressions",
            ("2019-10-31", 70),
            ("2019-11-01", 999),
            ("2019-12-01", 500),
        ),
        plan_snapshots=make_rows_with_defaults(
            CPM_PLAN_LINE | {"planned_impressions": 100}, "month_label", *months
        ),
    )


def test_spend_is_capped_at_budget_and_corrections_refund_only_paid_amounts(check):
    check(
        audits.budget_capped_spend,
        [
            ("placement", 1, FEB, feb_date(day), cost, 10, paid)
            for day, cost, paid in [(1, 8, 8), (2, 5, 2), (3, -4, -1)]
        ],
        delivery=make_rows_with_defaults(
            CPM_DELIVERY,
            "delivery_date impressions",
            (feb_date(1), 800),
            (feb_date(2), 500),
            (feb_date(3), -400),
        ),
        plan_snapshots=[CPM_PLAN_LINE | {"planned_cost": 10}],
    )


def test_duplicate_imports_and_superseded_versions_are_credited(check):
    check(
        audits.restatement_credits,
        [(1, FEB, 20, 10, -10), (2, FEB, 7, 3, -4)],
        delivery=[
            *make_rows(
                "placement business_date",
                ("Old name", feb_date(10)),
                ("New name", feb_date(11)),
            ),
            *make_rows_with_defaults(
                CPM_DELIVERY,
                "placement_id business_date impressions",
                (2, feb_date(10), 100),
                *[(2, feb_date(11), 300)] * 2,
            ),
            *make_rows("placement_id", (3,), (3,)),
        ],
        plan_snapshots=[
            {},
            CPM_PLAN_LINE | {"adserver_placement_id": 2},
            {"adserver_placement_id": 3},
        ],
    )


def test_rows_are_late_from_fourth_day_after_month_end(check):
    check(
        audits.late_delivery_true_up,
        [(2, FEB, 1, 2, 1), (3, FEB, None, 10, 10)],
        delivery=[
            *make_rows(
                "placement_id business_date",
                (1, "2020-03-03"),
                (1, "2020-03-04"),
                (3, "2020-03-04"),
            ),
            *make_rows_with_defaults(
                CPM_DELIVERY,
                "placement_id business_date",
                (2, "2020-03-03"),
                (2, "2020-03-04"),
            ),
        ],
        plan_snapshots=[
            {},
            CPM_PLAN_LINE | {"adserver_placement_id": 2},
            {"adserver_placement_id": 3},
        ],
    )


def test_accumulated_snapshots_overbill_and_global_child_counts_underbill(check):
    check(
        audits.stored_plan_overbilling,
        [(1, FEB, 20, 10, -10), (2, FEB, 5, 10, 5)],
        delivery=make_rows("placement_id", (1,), (2,)),
        plan_snapshots=[
            *make_rows("snapshot_date", ("2020-01-01",), (feb_date(1),)),
            *make_rows_with_defaults(
                PACKAGE_CHILD,
                "adserver_placement_id month_label",
                (2, "Jan-2020"),
                (2, FEB),
            ),
        ],
    )


def test_unplanned_delivery_reports_reason(check):
    check(
        audits.unplanned_delivery,
        [
            (2, FEB, "dropped_from_plan", 1, 100, 0),
            (3, FEB, "outside_planned_months", 1, 100, 0),
            (4, FEB, "not_in_plan", 1, 200, 0),
        ],
        delivery=[
            *make_rows("placement_id", (1,), (2,), (3,), (4,), (4,)),
            {"placement_id": 5, "campaign": "dart SEARCH"},
        ],
        plan_snapshots=make_rows(
            "adserver_placement_id snapshot_date month_label",
            (1, feb_date(1), FEB),
            (2, "2020-01-01", FEB),
            (2, feb_date(1), "Jan-2020"),
            (3, feb_date(1), "Jan-2020"),
        ),
    )


def test_undelivered_plan_reports_reason_for_completed_months(check):
    expected_reasons = {None: "not_trafficked", 2: "no_delivery", 3: "no_impressions"}
    check(
        audits.undelivered_plan,
        [
            (FEB, None, "Brand", None, "P1", None, placement_id, 290, reason)
            for placement_id, reason in expected_reasons.items()
        ],
        delivery=make_rows("placement_id impressions", (1, 1), (3, 5), (3, -5)),
        plan_snapshots=[
            *make_rows("adserver_placement_id", (None,), (1,), (2,), (3,)),
            {"month_label": "Mar-2020"},
        ],
    )


def test_terms_mismatch_treats_flat_rate_as_flat_and_flags_null_rate(check):
    rates = (feb_date(1), 10), (feb_date(2), 9), (feb_date(3), None)
    check(
        audits.terms_mismatch,
        [
            (2, FEB, "rate", feb_date(2), feb_date(3), 2, 200),
            (2, FEB, "method", feb_date(10), feb_date(10), 1, 100),
        ],
        delivery=[
            *make_rows("placement_id", (1,), (2,)),
            *make_rows_with_defaults(
                CPM_DELIVERY | {"placement_id": 2},
                "delivery_date placement_rate",
                *rates,
            ),
        ],
        plan_snapshots=[{}, CPM_PLAN_LINE | {"adserver_placement_id": 2}],
    )


def test_two_placement_names_double_charge_flat_fee_but_not_cpm(check):
    check(
        audits.double_charged_days,
        [(1, feb_date(10), 2, 2, 2, 20), (3, feb_date(10), 2, 0, 1, 2)],
        delivery=[
            *make_rows("placement", ("A",), ("B",)),
            *make_rows_with_defaults(
                CPM_DELIVERY, "placement_id placement", (2, "A"), (2, "B"), (3, "A")
            ),
        ],
        plan_snapshots=[
            {},
            *make_rows_with_defaults(
                CPM_PLAN_LINE,
                "adserver_placement_id placement_number",
                (2, "P2"),
                (3, "P3"),
                (3, "P4"),
            ),
        ],
    )


def test_anomaly_thresholds_are_exclusive(check):
    day_8_impressions = {1: 400, 2: 401, 3: 25, 4: 24}
    check(
        delivery.delivery_anomalies,
        [(2, feb_date(8), 401, 100, "spike"), (4, feb_date(8), 24, 100, "drop")],
        delivery=make_rows(
            "placement_id delivery_date impressions",
            *(
                (placement_id, feb_date(day), impressions if day == 8 else 100)
                for placement_id, impressions in day_8_impressions.items()
                for day in range(1, 9)
            ),
            *((5, feb_date(day), 9999 if day == 7 else 100) for day in range(1, 8)),
        ),
    )


def test_arrival_lag_cumulative_share_reaches_one_per_month(check):
    check(
        delivery.delivery_arrival_lag,
        [
            (feb_date(1), -1, 1, 0, 0.25),
            (feb_date(1), 0, 2, 10, 0.75),
            (feb_date(1), 20, 1, 7, 1),
        ],
        delivery=make_rows(
            "business_date impressions",
            (feb_date(9), None),
            (feb_date(10), 5),
            (feb_date(10), 5),
            ("2020-03-01", 7),
        ),
    )


def test_duplicate_of_superseded_row_counts_as_duplicate(check):
    check(
        delivery.delivery_overcount,
        [(1, feb_date(1), 210, 100, 100, 10)],
        delivery=[
            {},
            {},
            *make_rows(
                "business_date impressions", (feb_date(11), 7), (feb_date(11), 3)
            ),
            {"placement_id": None},
        ],
    )


def test_quality_checks_allow_equal_or_null_metrics(check):
    check(
        delivery.delivery_quality_checks,
        [(feb_date(10), 6, 1, 1, 1, 0, 2, 1, 1)],
        delivery=[
            *make_rows(
                "impressions clicks viewable_impressions",
                (5, 5, 5),
                (5, 6, None),
                (5, 6, None),
                (None, 6, 6),
            ),
            {"placement_id": None, "campaign": None, "media_cost": -1},
            {"video_plays": 0, "video_completions": 1},
        ],
    )


def test_reverting_to_previous_placement_name_starts_new_version(check):
    names = (
        (feb_date(1), "B"),
        (feb_date(1), "A"),
        (feb_date(5), "a "),
        (feb_date(6), "A"),
        (feb_date(6), "B"),
        (feb_date(6), "b"),
        (feb_date(7), "A"),
    )
    check(
        delivery.placement_name_history,
        [
            (1, 1, "a", feb_date(1), feb_date(5), False),
            (1, 2, "b", feb_date(6), feb_date(6), False),
            (1, 3, "a", feb_date(7), feb_date(7), True),
        ],
        delivery=make_rows("delivery_date placement", *names),
    )


def test_flight_spans_month_boundary_and_includes_days_with_null_metrics(check):
    check(
        delivery.placement_flights,
        [
            (1, 1, "2020-01-31", feb_date(1), 2, 5, None),
            (1, 2, feb_date(3), feb_date(3), 1, 4, 1),
        ],
        delivery=make_rows(
            "delivery_date impressions",
            ("2020-01-31", 5),
            (feb_date(1), None),
            (feb_date(3), 2),
            (feb_date(3), 2),
        ),
    )


def test_rates_exclude_incomplete_rows_and_weekly_change_requires_previous_week(check):
    check(
        delivery.campaign_performance,
        [
            (1, feb_date(3), 1, 400, 0.02, None, None, 10, None),
            (1, feb_date(10), 1, 0, None, None, None, None, -400),
            (1, feb_date(24), 1, 50, None, None, None, None, None),
        ],
        delivery=make_rows(
            "delivery_date impressions clicks media_cost",
            (feb_date(3), 100, 2, 1),
            (feb_date(9), 300, None, None),
            (feb_date(10), 0, 1, 1),
            (feb_date(24), 50, None, None),
        ),
    )


def test_plan_integrity_checks_detect_each_issue_type(check):
    expected_issues = {
        2: "no_type",
        3: "child_without_package",
        4: "unknown_package",
        5: "header_in_other_month",
    }
    check(
        planning.plan_integrity_checks,
        [
            *((key, feb_date(1), issue, 1) for key, issue in expected_issues.items()),
            (6, feb_date(1), "repeated_key", 2),
            (6, feb_date(1), "shared_adserver_id", 2),
            (7, feb_date(1), "shared_adserver_id", 1),
            (7, feb_date(1), "negative_cost", 1),
        ],
        plan_source=[
            {
                "placement_key": 1,
                "package_type": "Package",
                "month_start": "2020-01-01",
            },
            *make_rows(
                "placement_key package_type package_id",
                (2, None, 99),
                (3, "child ", None),
                (4, "Fee", 99),
            ),
            {"placement_key": 5, "package_id": 1},
            *make_rows(
                "placement_key adserver_placement_id planned_cost",
                (6, 50, 0),
                (6, 50, 0),
                (7, 50, -1),
            ),
        ],
    )


def test_child_count_dilution_includes_all_months_snapshots_and_duplicates(check):
    overrides = (
        {"adserver_placement_id": None},
        {"month_label": "Jan-2020"},
        {"snapshot_date": "2020-01-01"},
    )
    check(
        planning.package_child_counts,
        [(9, FEB, 2, 1, 5, 2.5), (9, "Jan-2020", 1, 1, 5, 5)],
        plan_snapshots=[
            PACKAGE_CHILD,
            PACKAGE_CHILD,
            *(PACKAGE_CHILD | row for row in overrides),
        ],
    )


def test_budget_includes_child_cost_only_in_months_without_package_header(check):
    check(
        planning.plan_budget_by_quarter,
        [
            ("acme", "interactive", None, 2020, 0, 0, 100, 7, 107),
            ("acme", "interactive", None, 2021, 0, 0, 0, 0, 0),
        ],
        plan_source=[
            *[{"placement_key": 9, "package_type": "Package", "planned_cost": 100}] * 2,
            *make_rows_with_defaults(
                PACKAGE_CHILD,
                "month_start planned_cost",
                (feb_date(1), 5),
                ("2020-06-01", 7),
                ("2020-07-01", None),
            ),
        ],
    )


def test_wait_times_use_discrete_percentiles_and_deduplicate_shared_reports(check):
    runs = [
        (READY, 40),
        (READY, 10),
        (READY, 30),
        (READY, 20),
        (None, 5),
        ("PROCESSING", 3600),
        ("PROCESSING", 3601),
    ]
    polls = [(file_id, *run) for file_id, run in enumerate(runs)]
    check(
        catalog.report_wait_times,
        [("REACH", feb_date(3), 7, 4, 1, 1, 20, 40)],
        file_polls=make_rows_with_defaults(
            {"polled_at": feb_date(9)}, "file_id status elapsed_seconds", *polls
        ),
        reports=make_rows(
            "report_id profile_id report_type list_pos",
            (1, 1, "STANDARD", 1),
            (1, 2, "REACH", 1),
        ),
    )


def test_polls_after_terminal_status_count_as_wasted(check):
    polls = [
        ("00", "PROCESSING"),
        ("10", "PROCESSING"),
        ("40", READY),
        ("40", READY),
        ("50", READY),
    ]
    check(
        catalog.polling_efficiency,
        [(feb_date(1), 1, 4, 1, 30)],
        file_polls=[
            {"polled_at": f"{feb_date(1)}T09:00:{second}", "status": status}
            for second, status in polls
        ],
    )


def test_catalog_status_is_stale_only_when_latest_poll_is_terminal(check):
    polls = (
        (1, feb_date(2), READY),
        (2, feb_date(2), READY),
        (3, feb_date(1), "FAILED"),
        (3, feb_date(2), "PROCESSING"),
    )
    check(
        catalog.stale_catalog_statuses,
        [(1, 1, None, READY, f"{feb_date(2)} 00:00:00")],
        report_files=make_rows("file_id status", (1, None), (2, READY), (3, READY)),
        file_polls=make_rows("file_id polled_at status", *polls),
    )


def test_download_manifest_reports_file_name_collisions(check):
    check(
        catalog.download_manifest,
        [(1, 1, None, "2.csv", 2), (2, 1, None, "2.csv", 2), (3, 1, None, "2.xml", 1)],
        report_files=[
            *make_rows(
                "file_id file_name file_format",
                (1, "2", "CSV"),
                (2, "", "CSV"),
                (3, "2", "csv"),
            ),
            {"file_id": 4, "file_name": "2", "status": "FAILED"},
        ],
    )


def test_files_are_classified_as_landed_missing_or_unlisted(check):
    files = [
        ("A", "2020-03-13"),
        ("A", "2020-03-13"),
        ("B", "2020-03-20"),
        ("C", "2020-03-12"),
    ]
    check(
        catalog.catalog_landing_check,
        [
            ("A_2020-03-14_raw.csv", "landed", 2, 0),
            ("B_2020-03-21_raw.csv", "missing", 1, None),
            ("C_2020-03-13_raw.csv", "unlisted", 0, 2),
        ],
        report_files=[
            {
                "file_id": file_id,
                "file_name": file[0],
                "date_range": {"end_date": file[1]},
            }
            for file_id, file in enumerate(files)
        ],
        raw_reports=make_rows(
            "file_name content",
            ("A_2020-03-14_raw.csv", ""),
            ("C_2020-03-13_raw.csv", "é"),
        ),
    )


def test_first_report_matching_name_runs_once_for_all_requests(check):
    requests = (
        (1, "007", "Daily"),
        (2, "007", "Daily"),
        (3, "7", "Daily"),
        (4, "007", "daily"),
    )
    check(
        catalog.reports_to_run,
        [(1, 6, feb_date(1), None, "2020-01-31", 2)],
        report_requests=make_rows_with_defaults(
            {"run_date": feb_date(1)}, "request_id account_id report_name", *requests
        ),
        user_profiles=make_rows(
            "profile_id account_id list_pos", (2, "007", 1), (1, "007", 1)
        ),
        reports=make_rows_with_defaults(
            {"profile_id": 1, "report_name": "Daily"},
            "report_id list_pos",
            (5, 2),
            (7, 1),
            (6, 1),
        ),
    )
