"""Tests for job output size and shuffle volume. All test data is synthetic."""

import gzip
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.operators.billing import (
    SEARCH_CAMPAIGNS,
    extract_daily_groups,
    cost_match,
    build_payable_plan,
)
from spendmatch.operators.invoicing import build_ledger_entries
from spendmatch.operators.repricing import late_true_ups, restatement_credits
from spendmatch.operators.restatement import newest_versions, overcount
from spendmatch.operators.rollup import rollup_delivery
from spendmatch.plans.billing import add_to_bill, export_bill
from spendmatch.plans.delivery import _merge_rollups
from spendmatch.plans.invoicing import invoice_clients
from spendmatch.plans.loads import import_delivery
from spendmatch.queries import steps
from spendmatch.queries.standard import read_delivery_and_plan, get_table_paths
from spendmatch.sources import append_table, stores, writers
from spendmatch.sources.scratch import create_empty_df
from spendmatch.sources.upsert_table import ChangeId, UpsertTable
from spendmatch.streaming.delivery import _DEDUP_STATE_SCHEMA, _deduplicate_batch
from tests.rows import collect_multiset, write_data_dir, write_parquet

RUN_DATE = date(2020, 3, 21)
DAYS = [f"2020-02-{day:02d}" for day in range(1, 29)]


def count_shuffles(df: DataFrame, *columns: str) -> int:
    """Count the shuffle exchanges in the physical plan whose input includes all the given columns."""
    query_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", query_plan)
    assert exchange_inputs
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", attributes))
        for attributes in exchange_inputs
    )


@pytest.fixture
def month(tmp_path) -> str:
    """Create a data directory with 28 days of delivery for one planned placement."""
    delivery_rows = [
        {"delivery_date": day, "business_date": day, "placement": ' Bannière, "big"\n '}
        for day in DAYS
    ]
    plan_row = {"placement_key": 1, "adserver_placement_id": 1}
    return write_data_dir(
        tmp_path, delivery=delivery_rows, plan_snapshots=[{}], plan_source=[plan_row]
    )


def test_large_bill_is_gzipped_and_overwrites_uncompressed_export(
    spark, tmp_path, month, monkeypatch
):
    input_paths = get_table_paths(month, "delivery", "plan_snapshots")
    export_dir = tmp_path / "cost_match_20200320"
    export_bill(spark, *input_paths, month, RUN_DATE)
    monkeypatch.setattr(writers, "PLAIN_EXPORT_ROWS", len(DAYS) - 1)
    bill = export_bill(spark, *input_paths, month, RUN_DATE)
    assert {
        gzip.decompress(part.read_bytes())[:14] for part in export_dir.glob("part-*")
    } == {b"delivery_date,"}
    assert collect_multiset(
        writers.read_export(spark, str(export_dir), schemas.BILL)
    ) == collect_multiset(bill)


def test_bill_is_read_back_from_gzipped_part_files(spark, month):
    bill = steps.export_cost_csv(spark, month)
    assert {name[-7:] for name in bill.inputFiles()} == {".csv.gz"}
    assert collect_multiset(
        bill, "delivery_date", "delivered_cost"
    ) == collect_multiset((day, 10) for day in DAYS)


def test_ledger_does_not_shuffle_daily_rows_with_close_dates_or_names(spark, month):
    close_dates = [date(2020, month_number, 3) for month_number in range(2, 13)]
    entries = build_ledger_entries(
        *read_delivery_and_plan(spark, month),
        create_empty_df(spark, schemas.LEDGER),
        close_dates,
    )
    assert (
        count_shuffles(entries, "delivery_date", "close_date")
        == count_shuffles(entries, "delivery_date", "campaign")
        == 0
    )
    assert collect_multiset(entries) == collect_multiset(
        [("2020-03-03", 1, "Feb-2020", "invoice", 280, 280)]
    )


def test_add_to_bill_aggregates_delivery_once(spark, month, monkeypatch):
    (delivery, plan), query_executions = read_delivery_and_plan(spark, month), []
    monkeypatch.setattr(
        UpsertTable,
        "replace",
        lambda _, df, *args: query_executions.append(df._jdf.queryExecution()),
    )
    add_to_bill(
        stores.bill_table(spark, f"{month}/bill"),
        delivery,
        build_payable_plan(plan),
        SEARCH_CAMPAIGNS,
    )
    assert query_executions[0].analyzed().toString().count("sum(impressions#") == 1


def test_large_invoices_are_gzipped(spark, month, monkeypatch):
    monkeypatch.setattr(writers, "PLAIN_EXPORT_ROWS", len(DAYS) - 1)
    invoice_clients(
        spark,
        *get_table_paths(month, "delivery", "plan_source"),
        month,
        date(2020, 1, 1),
        RUN_DATE,
    )
    exported = spark.read.csv(
        f"{month}/invoices_20200320", header=True, multiLine=True, escape='"'
    )
    assert {name[-7:] for name in exported.inputFiles()} == {".csv.gz"}
    assert collect_multiset(exported, "client", "delivery_date") == collect_multiset(
        ("acme", day) for day in DAYS
    )


def test_streaming_dedup_matches_full_length_digests_without_shuffling_names(
    spark, month
):
    delivery, _ = read_delivery_and_plan(spark, month)
    state_table = stores.date_partitioned_table(
        spark, f"{month}/seen", _DEDUP_STATE_SCHEMA, "business_date"
    )
    state_columns = {
        "digest": F.unhex(F.sha2(F.to_json(F.struct("*")), 256)),
        "first_batch": F.lit("earlier"),
    }
    state_table.replace(
        delivery.filter(F.col("delivery_date") > DAYS[0]).withColumns(state_columns)
    )
    deduplicated = _deduplicate_batch(
        delivery.union(delivery), state_table, ChangeId("stream")
    )
    assert count_shuffles(deduplicated, "placement") == 0
    assert collect_multiset(deduplicated, "delivery_date") == collect_multiset(
        [(DAYS[0],)]
    )


@pytest.mark.parametrize(
    ("step", "shuffles"), [(28, 0), (1, 1)], ids=["in load order", "scattered"]
)
def test_history_is_shuffled_only_if_not_clustered_by_date(
    spark, tmp_path, month, configure, monkeypatch, step, shuffles
):
    configure({"spark.sql.files.openCostInBytes": "128m"})
    num_files = max(8, spark.sparkContext.defaultParallelism)
    calls = []
    business_date = F.date_add(
        F.lit(RUN_DATE), (F.floor(F.col("id") / step) % 28).cast("int")
    ).alias("business_date")
    template_df = read_delivery_and_plan(spark, month)[0].drop("business_date").limit(1)
    history = (
        spark.range(0, 28 * num_files, 1, num_files)
        .select(business_date)
        .crossJoin(F.broadcast(template_df))
    )
    monkeypatch.setattr(
        append_table,
        "clustered",
        lambda *args: calls.append(args) or writers.clustered(*args),
    )
    import_delivery(
        spark, write_parquet(history, tmp_path / "history"), f"{month}/table"
    )
    assert len(calls) == shuffles
    assert collect_multiset(
        stores.delivery_table(spark, f"{month}/table").read()
    ) == collect_multiset(history, *schemas.DELIVERY.names)


@pytest.mark.parametrize("recount", [restatement_credits, late_true_ups])
def test_repricing_does_not_shuffle_placement_names(spark, month, recount):
    assert (
        count_shuffles(
            recount(*read_delivery_and_plan(spark, month)), "delivery_date", "placement"
        )
        == 0
    )


def count_rows_per_task(df: DataFrame, configure) -> list[int]:
    """Count the rows in each non-empty partition, with auto-broadcast and AQE coalescing disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return list(collect_multiset(df.select(F.spark_partition_id())).values())


def test_rollup_keeps_placement_month_in_one_partition(spark, month, configure):
    delivery, _ = read_delivery_and_plan(spark, month)
    assert count_rows_per_task(
        rollup_delivery(delivery.union(delivery)), configure
    ) == [len(DAYS)]


def test_extract_daily_groups_keeps_placement_month_in_one_partition(
    spark, month, configure
):
    delivery, plan = read_delivery_and_plan(spark, month)
    daily_groups = extract_daily_groups(cost_match(delivery, plan.union(plan)))
    assert collect_multiset(daily_groups) == collect_multiset(rollup_delivery(delivery))
    assert count_rows_per_task(daily_groups, configure) == [len(DAYS)]


def test_incremental_merge_keeps_placement_month_in_one_partition(
    spark, month, configure
):
    delivery, _ = read_delivery_and_plan(spark, month)
    merged = _merge_rollups(rollup_delivery(delivery), delivery)
    assert collect_multiset(merged, "delivery_date", "impressions") == collect_multiset(
        (day, 200) for day in DAYS
    )
    assert count_rows_per_task(merged, configure) == [len(DAYS)]


def test_newest_versions_keeps_placement_month_in_one_partition(
    spark, month, configure
):
    delivery, _ = read_delivery_and_plan(spark, month)
    assert count_rows_per_task(newest_versions(delivery, delivery), configure) == [
        len(DAYS)
    ]


def test_overcount_scans_delivery_once_without_shuffling_names(spark, month):
    counts = overcount(read_delivery_and_plan(spark, month)[0])
    assert count_shuffles(counts, "placement") == 0
    assert counts._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
