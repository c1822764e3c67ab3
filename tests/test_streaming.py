"""Tests for streaming queries with late and out-of-order data, including recovery from mid-batch failures."""

import os
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql.streaming import StreamingQuery

from spendmatch.plans.billing import update_bill
from spendmatch.plans.loads import load_reports
from spendmatch.sources import stores
from spendmatch.sources.upsert_table import superseded_folders
from spendmatch.streaming import billing, delivery, ingest, planning, report_runs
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


@pytest.fixture
def arrivals(tmp_path) -> str:
    return write_landing_files(tmp_path / "arrivals", {})


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def run_to_completion(start_query: Callable[[], StreamingQuery]) -> None:
    start_query().awaitTermination()


def run_with_restart(
    start_query: Callable[[], StreamingQuery], commits_allowed: int = 0
) -> None:
    with stopped_before_commit(commits_allowed):
        run_to_completion(start_query)
    run_to_completion(start_query)


def test_reports_are_ingested_exactly_once(
    spark, tmp_path, arrivals, table, checkpoint
):
    start_query = partial(ingest.stream_reports, spark, arrivals, table, checkpoint)
    write_landing_files(
        tmp_path / "arrivals",
        {"A_2020-03-21_raw.csv": make_report(make_report_line(1), "torn")},
    )
    run_to_completion(start_query)
    write_landing_files(
        tmp_path / "arrivals",
        {
            "A_2020-01-01_raw.csv": make_report(make_report_line(2)),
            "A_raw.csv": make_report(make_report_line(3)),
        },
    )
    os.utime(tmp_path / "arrivals" / "A_2020-01-01_raw.csv", (1, 1))
    run_with_restart(start_query)
    run_to_completion(start_query)
    delivery_df = spark.read.parquet(table)
    assert collect_multiset(
        delivery_df, "placement_id", "business_date"
    ) == collect_multiset([(1, "2020-03-20"), (2, "2019-12-31")])
    rejected_df = spark.read.parquet(f"{table}/_quarantine/rejected_lines")
    assert collect_multiset(rejected_df, "file_name", "line") == collect_multiset(
        [("A_2020-03-21_raw.csv", "torn")]
    )


def test_alternating_batch_and_streaming_loads_ingest_each_report_once(
    spark, tmp_path, arrivals, table, checkpoint
):
    load_reports(
        spark,
        write_landing_files(
            tmp_path / "arrivals",
            {"A_2020-03-21_raw.csv": make_report(make_report_line(1))},
        ),
        table,
    )
    write_landing_files(
        tmp_path / "arrivals",
        {"B_2020-03-21_raw.csv": make_report(make_report_line(2))},
    )
    run_to_completion(
        partial(ingest.stream_reports, spark, arrivals, table, checkpoint)
    )
    write_landing_files(
        tmp_path / "arrivals",
        {"C_2020-03-21_raw.csv": make_report(make_report_line(3))},
    )
    assert collect_multiset(
        load_reports(spark, arrivals, table).read(), "placement_id"
    ) == collect_multiset([(1,), (2,), (3,)])


def test_stream_ingests_files_with_names_spark_ignores(
    spark, tmp_path, arrivals, table, checkpoint
):
    for batch in ({1: "_A", 2: "US: B"}, {3: ".C"}):
        write_landing_files(
            tmp_path / "arrivals",
            {
                f"{name}_2020-03-21_raw.csv": make_report(make_report_line(n))
                for n, name in batch.items()
            },
        )
        run_to_completion(
            partial(ingest.stream_reports, spark, arrivals, table, checkpoint)
        )
    assert collect_multiset(
        spark.read.parquet(table), "placement_id"
    ) == collect_multiset([(1,), (2,), (3,)])


def test_stream_rejects_bill_table_built_by_another_job(
    spark, tmp_path, table, checkpoint
):
    delivery_table = stores.delivery_table(spark, str(tmp_path / "loaded"))
    delivery_table.append(make_df(spark, "delivery", {}), "first")
    plan_path = write_parquet(make_df(spark, "plan_snapshots", {}), tmp_path / "plan")
    update_bill(spark, delivery_table.path, plan_path, table)
    with pytest.raises(ValueError, match="not built by the stream"):
        billing.stream_bill(spark, delivery_table.path, plan_path, table, checkpoint)


@pytest.mark.parametrize(
    ("job", "kept"),
    [
        (billing.stream_bill, ""),
        (billing.stream_goal_alerts, "/_state/daily_impressions"),
    ],
)
def test_late_row_rewrites_only_its_day_partition(
    spark, tmp_path, arrivals, table, checkpoint, job, kept
):
    plan_path = write_parquet(make_df(spark, "plan_snapshots", {}), tmp_path / "plan")
    for days in (["2020-02-10", "2020-02-11"], ["2020-02-10"]):
        write_parquet(
            make_df(spark, "delivery", *({"delivery_date": day} for day in days)),
            arrivals,
        )
        run_to_completion(partial(job, spark, arrivals, plan_path, table, checkpoint))
    assert [
        os.path.basename(folder) for folder in superseded_folders(spark, table + kept)
    ] == ["day=2020-02-10"]


def test_stream_reads_only_committed_loads(spark, tmp_path, table, checkpoint):
    delivery_table = stores.delivery_table(spark, str(tmp_path / "loaded"))
    delivery_df = make_df(spark, "delivery", {})
    plan_path = write_parquet(make_df(spark, "plan_snapshots", {}), tmp_path / "plan")
    start_query = partial(
        billing.stream_bill, spark, delivery_table.path, plan_path, table, checkpoint
    )
    bill_table = stores.bill_table(spark, table)
    columns = ("delivery_impressions", "delivered_cost")
    delivery_table.append(delivery_df, "first")
    delivery_table.append(delivery_df.limit(0), "empty")
    with stopped_before_commit():
        delivery_table.append(delivery_df, "second")
    run_to_completion(start_query)
    assert collect_multiset(bill_table.read(), *columns) == collect_multiset(
        [(100, 10)]
    )
    delivery_table.append(delivery_df, "second")
    run_to_completion(start_query)
    assert collect_multiset(bill_table.read(), *columns) == collect_multiset(
        [(200, 10)]
    )
    with pytest.raises(ValueError, match="rewrites its rows"):
        delivery.stream_campaign_totals(
            spark, table, str(tmp_path / "totals"), checkpoint
        )


def test_replaying_committed_batch_is_idempotent(
    spark, tmp_path, arrivals, table, checkpoint
):
    start_query = partial(
        delivery.stream_campaign_totals, spark, arrivals, table, checkpoint
    )
    write_parquet(
        make_df(
            spark, "delivery", {"delivery_date": "2020-02-28"}, {"campaign_id": None}
        ),
        arrivals,
    )
    run_to_completion(start_query)
    write_parquet(
        make_df(spark, "delivery", {"delivery_date": "2020-02-22", "impressions": 1}),
        arrivals,
    )
    run_to_completion(start_query)
    (tmp_path / "checkpoint" / "commits" / "1").unlink()
    (tmp_path / "checkpoint" / "commits" / ".1.crc").unlink()
    run_to_completion(start_query)
    totals = (
        delivery.campaign_totals_table(spark, table)
        .read()
        .orderBy("window_end")
        .collect()
    )
    assert [row.impressions for row in totals] == [1] * 6 + [101] + [100] * 6
    assert (str(totals[0].window_end), str(totals[-1].window_end)) == (
        "2020-02-22",
        "2020-03-05",
    )


def test_daily_flat_fee_is_charged_once_across_batches(
    spark, tmp_path, arrivals, table, checkpoint
):
    plan_path = write_parquet(
        make_df(
            spark, "plan_snapshots", {}, {"placement_number": "P2", "planned_cost": 29}
        ),
        tmp_path / "plan",
    )
    start_query = partial(
        billing.stream_bill, spark, arrivals, plan_path, table, checkpoint
    )
    null_key_row = {"placement_id": None, "delivery_date": None}
    write_parquet(
        make_df(
            spark,
            "delivery",
            {"placement": "banner"},
            {"placement_id": 2},
            null_key_row,
        ),
        arrivals,
    )
    run_to_completion(start_query)
    write_parquet(
        make_df(spark, "delivery", {"placement": "BANNER "}, null_key_row), arrivals
    )
    run_with_restart(start_query)
    columns = (
        "delivery_placement_id",
        "delivery_placement",
        "delivery_impressions",
        "delivered_cost",
    )
    assert collect_multiset(
        stores.bill_table(spark, table).read(), *columns
    ) == collect_multiset(
        [
            (1, "BANNER ", 200, 10),
            (1, "BANNER ", 200, 1),
            (2, "Banner", 100, None),
            (None, "Banner", 200, None),
        ]
    )


@pytest.mark.parametrize(
    "commits_allowed", [0, 1], ids=["before the rows", "before the figures"]
)
def test_older_version_does_not_overwrite_latest_metrics(
    spark, arrivals, table, checkpoint, commits_allowed
):
    start_query = partial(
        delivery.stream_newest_figures, spark, arrivals, table, checkpoint
    )
    latest_row = {"business_date": "2020-03-01", "impressions": 7}
    write_parquet(make_df(spark, "delivery", latest_row, latest_row), arrivals)
    run_to_completion(start_query)
    write_parquet(
        make_df(
            spark,
            "delivery",
            latest_row,
            latest_row | {"impressions": 1},
            {"impressions": 500},
        ),
        arrivals,
    )
    run_with_restart(start_query, commits_allowed)
    metrics_df = (
        delivery.latest_metrics_table(spark, table).read().drop("business_dates")
    )
    assert collect_multiset(metrics_df) == collect_multiset(
        [(1, "2020-02-10", "2020-03-01", 2, 2, 8, 0, 0)]
    )


def test_late_rows_update_and_retract_alerts(
    spark, tmp_path, arrivals, table, checkpoint
):
    cpm_line = {"cost_method": "CPM", "planned_impressions": 100}
    plan_path = write_parquet(
        make_df(
            spark, "plan_snapshots", cpm_line, cpm_line | {"month_label": "Mar-2020"}
        ),
        tmp_path / "plan",
    )
    start_query = partial(
        billing.stream_goal_alerts, spark, arrivals, plan_path, table, checkpoint
    )
    alerts_table = billing.goal_alerts_table(spark, table)
    columns = ("reached_on", "impressions_to_date")
    write_parquet(
        make_df(spark, "delivery", {}, {"delivery_date": "2020-03-10"}), arrivals
    )
    run_to_completion(start_query)
    assert collect_multiset(alerts_table.read(), *columns) == collect_multiset(
        [("2020-02-10", 100), ("2020-03-10", 100)]
    )
    late_rows = make_rows(
        "delivery_date impressions", ("2020-02-03", 120), ("2020-03-10", -1)
    )
    write_parquet(make_df(spark, "delivery", *late_rows), arrivals)
    run_with_restart(start_query, commits_allowed=1)
    assert collect_multiset(alerts_table.read(), *columns) == collect_multiset(
        [("2020-02-03", 120)]
    )


def test_plan_register_handles_out_of_order_snapshots(
    spark, arrivals, table, checkpoint
):
    start_query = partial(
        planning.stream_plan_register, spark, arrivals, table, checkpoint
    )
    columns = "first_seen", "last_seen", "planned_cost", "cancelled"
    write_parquet(
        make_df(
            spark,
            "plan_snapshots",
            {"snapshot_date": "2020-03-01", "planned_cost": None},
        ),
        arrivals,
    )
    run_to_completion(start_query)
    assert collect_multiset(
        planning.read_plan_register(spark, table), *columns
    ) == collect_multiset([("2020-03-01", "2020-03-01", None, False)])
    write_parquet(
        make_df(
            spark,
            "plan_snapshots",
            {},
            {"snapshot_date": "2020-04-01", "placement_number": None},
        ),
        arrivals,
    )
    run_with_restart(start_query)
    assert collect_multiset(
        planning.read_plan_register(spark, table), *columns
    ) == collect_multiset([("2020-02-01", "2020-03-01", None, True)])


def test_out_of_order_poll_updates_run_outcome(spark, arrivals, table, checkpoint):
    start_query = partial(
        report_runs.stream_run_outcomes, spark, arrivals, table, checkpoint
    )
    write_parquet(
        make_df(
            spark,
            "file_polls",
            {"polled_at": "2020-01-01T02:00", "status": "REPORT_AVAILABLE"},
        ),
        arrivals,
    )
    run_to_completion(start_query)
    write_parquet(
        make_df(
            spark,
            "file_polls",
            {"polled_at": "2020-01-01T01:30", "elapsed_seconds": 3601},
        ),
        arrivals,
    )
    run_with_restart(start_query)
    outcomes_df = report_runs.outcomes_table(spark, table).read()
    assert collect_multiset(
        outcomes_df, "outcome", "elapsed_seconds"
    ) == collect_multiset([("overdue", 3601)])


def test_download_delay_is_retracted_when_late_poll_moves_run_outside_join_window(
    spark, tmp_path, arrivals, table, checkpoint
):
    file_rows = [
        {"file_id": file_id, "file_name": "R", "date_range": {"end_date": "2020-03-20"}}
        for file_id in (1, 2, 3)
    ]
    files_path = write_parquet(
        make_df(spark, "report_files", *file_rows), tmp_path / "files"
    )
    landed_report = {
        "file_name": "R_2020-03-21_raw.csv",
        "landed_at": "2020-03-21T06:00",
    }
    landings_path = write_parquet(
        make_df(spark, "raw_reports", landed_report, {"file_name": "notes.txt"}),
        tmp_path / "landings",
    )
    start_query = partial(
        report_runs.stream_download_delays,
        spark,
        arrivals,
        landings_path,
        files_path,
        table,
        checkpoint,
    )

    def write_ready_polls(*polls: tuple) -> None:
        rows = (
            row | {"status": "REPORT_AVAILABLE"}
            for row in make_rows("file_id polled_at", *polls)
        )
        write_parquet(make_df(spark, "file_polls", *rows), arrivals)

    delays_table = report_runs.delays_table(spark, table)
    write_ready_polls(
        (1, "2020-03-21T05:59:58.1"),
        (2, "2020-03-21T06:00:00.5"),
        (3, "2020-03-21T06:00"),
    )
    run_to_completion(start_query)
    assert collect_multiset(
        delays_table.read(), "file_id", "delay_seconds"
    ) == collect_multiset([(1, 1), (3, 0)])
    write_ready_polls((1, "2020-03-20T05:59:59.9"), (2, "2020-03-20T06:00"))
    run_with_restart(start_query, commits_allowed=1)
    assert collect_multiset(
        delays_table.read(), "file_id", "delay_seconds"
    ) == collect_multiset([(2, 86400), (3, 0)])
