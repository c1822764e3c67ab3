"""Tests for incremental table updates: unaffected partitions are preserved, and writes are atomic and idempotent."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from spendmatch import schemas
from spendmatch.operators.billing import compute_current_bill
from spendmatch.operators.rollup import rollup_delivery
from spendmatch.plans import billing, delivery
from spendmatch.session import get_checkpoint_dir
from spendmatch.sources import stores
from spendmatch.sources.scratch import create_scratch_dir, scratch_scope
from spendmatch.sources.upsert_table import superseded_folders
from spendmatch.sources.writers import write_table
from tests.faults import stopped_before_commit
from tests.rows import (
    collect_multiset,
    make_df,
    make_rows,
    write_landing_files,
    make_report,
    make_report_line,
    write_parquet,
)


def test_incremental_rollup_is_idempotent_and_rewrites_only_affected_months(
    spark, tmp_path
):
    null_date_row = {"delivery_date": None}
    history_df = make_df(
        spark,
        "delivery",
        {"delivery_date": "2020-01-05"},
        {"placement": "banner"},
        null_date_row,
    )
    increment_df = make_df(
        spark, "delivery", {"clicks": 3}, {"delivery_date": "2020-03-01"}, null_date_row
    )
    delivery_table = stores.delivery_table(spark, str(tmp_path / "loaded"))
    rollup_table = stores.rollup_table(spark, str(tmp_path / "sums"))
    delivery_table.append(history_df, "history")
    delivery.update_rollup(spark, delivery_table.path, rollup_table.path)
    january_dir = rollup_table.folders()["2020-01"]

    delivery_table.append(increment_df, "later")
    with stopped_before_commit():
        delivery.update_rollup(spark, delivery_table.path, rollup_table.path)
    assert collect_multiset(rollup_table.read()) == collect_multiset(
        rollup_delivery(history_df)
    )
    for _ in range(2):
        delivery.update_rollup(spark, delivery_table.path, rollup_table.path)
    assert collect_multiset(rollup_table.read()) == collect_multiset(
        rollup_delivery(history_df.union(increment_df))
    )
    assert rollup_table.folders()["2020-01"] == january_dir


def test_incremental_bill_matches_full_recompute(spark, tmp_path):
    plan_df = make_df(spark, "plan_snapshots", {}, {"month_label": "Jan-2020"})
    delivery_table = stores.delivery_table(spark, str(tmp_path / "loaded"))
    input_paths = delivery_table.path, write_parquet(plan_df, tmp_path / "plan")
    for load_id, rows in {
        "first": [{}, {"delivery_date": "2020-01-05"}],
        "second": [{}, {"placement_id": 2}],
    }.items():
        delivery_table.append(make_df(spark, "delivery", *rows), load_id)
        billing.update_bill(spark, *input_paths, str(tmp_path / "bill"))
    assert collect_multiset(
        billing.update_bill(spark, *input_paths, str(tmp_path / "bill"))
    ) == collect_multiset(compute_current_bill(delivery_table.read(), plan_df))

    delivery_table.append(make_df(spark, "delivery", {}), "third")
    for table_name in ("whole", "bill"):
        billing.store_bill(spark, *input_paths, str(tmp_path / table_name))
        with pytest.raises(ValueError, match="not built from the loads"):
            billing.update_bill(spark, *input_paths, str(tmp_path / table_name))


def test_backlog_rewrites_only_affected_day_partitions_once(spark, tmp_path):
    plan_df = make_df(spark, "plan_snapshots", {})
    delivery_table = stores.delivery_table(spark, str(tmp_path / "loaded"))
    paths = (
        delivery_table.path,
        write_parquet(plan_df, tmp_path / "plan"),
        str(tmp_path / "bill"),
    )
    delivery_table.append(
        make_df(
            spark,
            "delivery",
            {},
            {"delivery_date": "2020-02-11"},
            {"delivery_date": None},
        ),
        "history",
    )
    billing.update_bill(spark, *paths, grain="day")
    for load_id in ("second", "third"):
        delivery_table.append(make_df(spark, "delivery", {}), load_id)
    assert collect_multiset(billing.update_bill(spark, *paths)) == collect_multiset(
        compute_current_bill(delivery_table.read(), plan_df)
    )
    assert [Path(folder).name for folder in superseded_folders(spark, paths[-1])] == [
        "day=2020-02-10"
    ]


def test_upsert_replaces_older_metrics_for_restated_day(spark, tmp_path):
    history_rows = make_rows(
        "placement_id delivery_date business_date impressions",
        (1, "2020-03-18", "2020-03-18", 1),
        (2, "2020-03-18", "2020-03-20", 2),
        (3, "2020-03-18", "2020-03-25", 3),
        (4, "2020-01-01", "2020-01-01", 4),
        (4, "2020-01-01", "2020-01-02", 5),
    )
    lines = [
        make_report_line(placement_id, 70, "2020-03-18")
        for placement_id in (1, 1, 2, 3, "")
    ]
    raw_report = {"file_name": "R_2020-03-21_raw.csv", "content": make_report(*lines)}
    archive_path = write_parquet(
        make_df(spark, "raw_reports", raw_report), tmp_path / "archive.parquet"
    )
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "bad")
    initial_rows = collect_multiset(
        delivery.upsert_delivery(
            spark,
            make_df(spark, "delivery", *history_rows),
            table_path,
            quarantine_path,
            "history",
        )
    )

    with stopped_before_commit():
        delivery.upsert_reports(spark, archive_path, table_path, quarantine_path, "new")
    assert (
        collect_multiset(stores.read_table(spark, table_path, schemas.DELIVERY))
        == initial_rows
    )
    for _ in range(2):
        delivery.upsert_reports(spark, archive_path, table_path, quarantine_path, "new")
    upserted_df = stores.read_table(spark, table_path, schemas.DELIVERY)
    assert collect_multiset(
        upserted_df, "placement_id", "impressions"
    ) == collect_multiset([(1, 70), (1, 70), (2, 70), (3, 3), (4, 5)])
    assert spark.read.parquet(f"{quarantine_path}/unkeyed_rows").count() == 1


@pytest.mark.parametrize(
    ("grain", "untouched"), [("month", "2020-01"), ("day", "2020-01-05")]
)
def test_rebill_updates_package_siblings_and_is_idempotent(
    spark, tmp_path, grain, untouched
):
    columns = "snapshot_date month_label adserver_placement_id package_type package_id planned_cost"
    old_snapshot = make_rows(
        columns,
        ("2020-02-01", "Jan-2020", 1, "Standalone", None, 31),
        ("2020-02-01", "Feb-2020", 1, "Child", 9, 580),
        ("2020-02-01", "Feb-2020", 2, "Standalone", None, 29),
    )
    new_snapshot = make_rows(
        columns,
        ("2020-03-01", "Jan-2020", 1, "Standalone", None, 31),
        ("2020-03-01", "Feb-2020", 1, "Child", 9, 580),
        ("2020-03-01", "Feb-2020", None, "Child", 9, 580),
        ("2020-03-01", "Feb-2020", 3, "Standalone", None, 0),
    )
    delivery_rows = [
        {"delivery_date": "2020-01-05"},
        *({"placement_id": placement_id} for placement_id in (1, 2, 3, None)),
    ]
    delivery_df = make_df(spark, "delivery", *delivery_rows)
    bill_table = stores.bill_table(spark, str(tmp_path / "bill"))
    plan_path = write_parquet(
        make_df(spark, "plan_snapshots", *old_snapshot), tmp_path / "plan"
    )
    billing.store_bill(
        spark,
        write_parquet(delivery_df, tmp_path / "delivery"),
        plan_path,
        bill_table.path,
        grain=grain,
    )
    january_dir = bill_table.folders()[untouched]

    write_parquet(make_df(spark, "plan_snapshots", *new_snapshot), tmp_path / "plan")
    with stopped_before_commit():
        billing.rebill(spark, plan_path, bill_table.path, str(tmp_path))
    for _ in range(2):
        adjustments_df = billing.rebill(
            spark, plan_path, bill_table.path, str(tmp_path)
        )
        assert collect_multiset(adjustments_df.drop("month_label")) == collect_multiset(
            [(1, 20, 10, -10), (2, 1, None, -1), (3, None, 0, 0)]
        )
    assert collect_multiset(bill_table.read()) == collect_multiset(
        compute_current_bill(
            delivery_df, make_df(spark, "plan_snapshots", *new_snapshot)
        )
    )
    assert bill_table.folders()[untouched] == january_dir


def test_rebill_reprices_days_billed_before_plan_line_was_added(spark, tmp_path):
    delivery_table = stores.delivery_table(spark, str(tmp_path / "loaded"))
    bill_path = str(tmp_path / "bill")
    plan_extracts = [[{}], [{"placement_number": "P2"}, {"adserver_placement_id": 2}]]
    for day, plan_lines in zip(["2020-02-10", "2020-02-11"], plan_extracts):
        plan_path = write_parquet(
            make_df(spark, "plan_snapshots", *plan_lines), tmp_path / "plan"
        )
        delivery_table.append(
            make_df(
                spark,
                "delivery",
                *make_rows("placement_id delivery_date", (1, day), (2, day)),
            ),
            day,
        )
        billing.update_bill(spark, delivery_table.path, plan_path, bill_path)
    columns = "placement_id", "adjustment"
    assert collect_multiset(
        billing.rebill(spark, plan_path, bill_path, str(tmp_path)), *columns
    ) == collect_multiset([(1, 10), (2, 10)])

    write_parquet(
        make_df(spark, "plan_snapshots", {"placement_number": "P3"}), tmp_path / "plan"
    )
    assert collect_multiset(
        billing.rebill(spark, plan_path, bill_path, str(tmp_path)), *columns
    ) == collect_multiset([(1, 20)])
    assert collect_multiset(
        stores.bill_table(spark, bill_path).read()
    ) == collect_multiset(
        compute_current_bill(delivery_table.read(), spark.read.parquet(plan_path))
    )


def test_missing_input_raises_and_preserves_existing_export(spark, tmp_path):
    plan_df = make_df(spark, "plan_snapshots", {})
    empty_dir = write_landing_files(tmp_path / "empty", {})
    delivery_path = write_parquet(make_df(spark, "delivery", {}), tmp_path / "delivery")
    plan_path = write_parquet(plan_df, tmp_path / "plan")
    export_args = str(tmp_path), date(2020, 3, 21)
    billing.export_bill(spark, delivery_path, plan_path, *export_args)
    for input_paths in ((empty_dir, plan_path), (delivery_path, empty_dir)):
        with pytest.raises(FileNotFoundError, match="no data file"):
            billing.export_bill(spark, *input_paths, *export_args)
    with pytest.raises(ValueError, match="lacks the columns adserver_placement_id"):
        billing.export_bill(
            spark,
            delivery_path,
            write_parquet(plan_df.drop("adserver_placement_id"), tmp_path / "narrow"),
            *export_args,
        )
    exported_df = spark.read.csv(
        str(tmp_path / "cost_match_20200320"), schemas.BILL, header=True
    )
    assert collect_multiset(exported_df, "delivered_cost") == collect_multiset([(10,)])


def test_widely_spaced_file_ids_map_to_distinct_partitions(spark, tmp_path):
    files_df = make_df(
        spark, "report_files", *({"file_id": n * 2**32} for n in range(-2, 3))
    )
    assert (
        len(stores.file_catalog_table(spark, str(tmp_path)).partitions_of(files_df))
        == 5
    )


def test_replace_rejects_rows_outside_target_partitions(spark, tmp_path):
    plan_table = stores.current_plan_table(spark, str(tmp_path))
    with pytest.raises(ValueError, match="2020-02"):
        plan_table.replace(make_df(spark, "plan_snapshots", {}), ["2020-03"])
    assert plan_table.read().isEmpty()


def test_superseded_folders_excludes_current_and_uncommitted_folders(spark, tmp_path):
    plan_table = stores.current_plan_table(spark, str(tmp_path))
    february_df = make_df(spark, "plan_snapshots", {})
    plan_table.replace(
        february_df.union(make_df(spark, "plan_snapshots", {"month_label": "Mar-2020"}))
    )
    original_dir = plan_table.folders()["2020-02"]
    plan_table.replace(february_df, ["2020-02"])
    with stopped_before_commit():
        plan_table.replace(february_df, ["2020-02"])
    assert superseded_folders(spark, plan_table.path) == [
        f"{plan_table.path}/{original_dir}"
    ]


def test_append_rejects_directory_with_incompatible_layout(spark, tmp_path):
    delivery_df = make_df(spark, "delivery", {})
    with pytest.raises(ValueError, match="another layout"):
        stores.delivery_table(spark, write_parquet(delivery_df, tmp_path)).append(
            delivery_df, "first"
        )


@pytest.mark.parametrize("name", ["", "..", "a/../..", "/"])
def test_write_table_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain name"):
        write_table(make_df(spark, "delivery"), str(tmp_path / "a" / "b" / "c"), name)


def test_scratch_dirs_are_created_in_checkpoint_dir_and_deleted_on_scope_exit(spark):
    outer_dir = Path(urlparse(create_scratch_dir(spark, "lasting")).path)
    with scratch_scope():
        scoped_dir = Path(urlparse(create_scratch_dir(spark, "passing")).path)
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()
    assert outer_dir.parent == Path(urlparse(get_checkpoint_dir(spark)).path)
