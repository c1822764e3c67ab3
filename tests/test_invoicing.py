"""Tests for per-client invoicing and the monthly close ledger."""

from datetime import date

import pytest

from spendmatch.plans.invoicing import close_months, invoice_clients
from spendmatch.queries.standard import get_table_paths
from tests.faults import stopped_before_commit
from tests.rows import collect_multiset, write_data_dir, make_rows

RUN_DATE = date(2020, 3, 21)


def test_invoices_only_placements_claimed_by_exactly_one_client(spark, tmp_path):
    plan_lines = make_rows(
        "client adserver_placement_id package_type package_id",
        ("ACME", 1, "Child", 9),
        ("acme ", 1, "Child", 9),
        ("ACME", 2, "Standalone", None),
        ("Other", 2, "Child", 9),
        ("Other", None, "Child", 9),
    )
    data_dir = write_data_dir(
        tmp_path,
        plan_source=[
            line | {"placement_key": 1, "cost_method": "Flat", "planned_cost": 290}
            for line in plan_lines
        ],
        delivery=[
            *({"placement_id": n} for n in (1, 1, 2, 3, None)),
            {"campaign": "dart search"},
        ],
    )
    input_paths = get_table_paths(data_dir, "delivery", "plan_source")
    for _ in range(2):
        claims_df = invoice_clients(
            spark, *input_paths, data_dir, date(2020, 1, 1), RUN_DATE
        )
    assert collect_multiset(claims_df.drop("month_label")) == collect_multiset(
        [
            ("acme", 1, "invoiced", 200, 1, 10),
            ("acme", 2, "contested", 100, 1, 10),
            ("other", 2, "contested", 100, 1, 5),
            (None, 3, "unclaimed", 100, 0, None),
            (None, None, "unclaimed", 100, 0, None),
        ]
    )
    exported_df = spark.read.csv(f"{data_dir}/invoices_20200320", header=True)
    assert collect_multiset(
        exported_df, "client", "delivery_placement_id", "delivered_cost"
    ) == collect_multiset([("acme", "1", "10.000000")])
    assert collect_multiset(
        spark.read.parquet(f"{data_dir}/held_back_20200320"), "state"
    ) == {("contested",): 2, ("unclaimed",): 2}


def test_late_data_posts_same_adjustments_for_backfill_incremental_and_retried_closes(
    spark, tmp_path
):
    delivery_rows = make_rows(
        "delivery_date business_date",
        ("2019-12-30", "2020-01-03"),
        ("2019-12-31", "2020-01-04"),
    )
    delivery_rows += make_rows(
        "delivery_date business_date",
        ("2020-01-02", "2020-01-02"),
        ("2020-02-10", "2020-03-04"),
    )
    plan_rows = make_rows(
        "snapshot_date month_label planned_cost",
        ("2020-01-03", "Dec-2019", 310),
        ("2020-01-03", "Jan-2020", 31),
        ("2020-02-04", "Dec-2019", 155),
        ("2020-02-04", "Feb-2020", 290),
    )
    input_paths = get_table_paths(
        write_data_dir(tmp_path, delivery=delivery_rows, plan_snapshots=plan_rows),
        "delivery",
        "plan_snapshots",
    )
    expected_entries = [
        ("2020-01-03", 1, "Dec-2019", "invoice", 10, 10),
        ("2020-02-03", 1, "Dec-2019", "adjustment", 10, 20),
        ("2020-02-03", 1, "Jan-2020", "invoice", 1, 1),
        ("2020-03-03", 1, "Dec-2019", "adjustment", -10, 10),
        ("2020-03-03", 1, "Jan-2020", "adjustment", -1, 0),
    ]
    assert collect_multiset(
        close_months(spark, *input_paths, str(tmp_path / "at-once"), RUN_DATE)
    ) == collect_multiset(expected_entries)

    ledger_path = str(tmp_path / "ledger")
    assert collect_multiset(
        close_months(spark, *input_paths, ledger_path, date(2020, 2, 2))
    ) == collect_multiset(expected_entries[:1])
    with pytest.raises(FileNotFoundError):
        close_months(
            spark, input_paths[0], str(tmp_path / "nowhere"), ledger_path, RUN_DATE
        )
    with stopped_before_commit():
        close_months(spark, *input_paths, ledger_path, date(2020, 2, 3))
    for _ in range(2):
        assert collect_multiset(
            close_months(spark, *input_paths, ledger_path, RUN_DATE)
        ) == collect_multiset(expected_entries)
