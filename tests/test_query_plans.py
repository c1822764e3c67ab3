"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.operators.billing import cost_match
from spendmatch.operators.skew import skew_join, with_running_totals
from spendmatch.operators.snapshots import get_current_plan
from spendmatch.queries import delivery
from spendmatch.sources import stores
from tests.rows import collect_multiset, make_df


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan")[0]
    )


@pytest.fixture
def as_on_a_cluster(configure):
    """Simulate large inputs by disabling auto-broadcast joins and lowering the AQE skew threshold to 4 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, as_on_a_cluster):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "sha2(string(id), 512) AS payload"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(skewed_df.join(key_counts_df, "key"))
    assert "skew=true" in get_final_plan(skew_join(skewed_df, key_counts_df, ["key"]))
    aggregated_df = (
        skew_join(skewed_df, key_counts_df, ["key"], "left")
        .groupBy("key", "count")
        .agg(F.max("payload"))
    )
    assert "skew=true" in get_final_plan(aggregated_df)


def test_cost_match_distributes_skewed_placement_id_across_partitions(
    spark, as_on_a_cluster
):
    placement_number = F.col("placement_number")
    lines_df = make_df(spark, "plan_snapshots", {}).withColumn(
        "placement_number", F.explode(F.expr("sequence(1, 9000)"))
    )
    plan_df = lines_df.withColumn(
        "adserver_placement_id",
        F.when(placement_number % 3 == 0, 0).otherwise(placement_number).cast("long"),
    )
    bill_df = cost_match(
        make_df(spark, "delivery", *({"placement_id": n} for n in (0, 1, -1, None))),
        plan_df,
    )
    row_counts = collect_multiset(
        bill_df.select("delivery_placement_id", F.spark_partition_id())
    )
    assert Counter(placement_id for placement_id, _ in row_counts.elements()) == {
        0: 3000,
        1: 1,
        -1: 1,
        None: 1,
    }
    assert max(row_counts.values()) < 600


def test_running_totals_accumulate_across_range_partitions(spark, as_on_a_cluster):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, id % 7, 99) AS team")
    totals_df = with_running_totals(
        df, group_by=["team"], order_by=[F.desc("id")], ids=F.col("id")
    )
    expected = []
    for team in [*range(7), 99]:
        ids = [
            n for n in reversed(range(3000)) if (n % 7 if n % 3 == 0 else 99) == team
        ]
        expected += [
            (n, team, running_total, sum(ids))
            for n, running_total in zip(ids, accumulate(ids))
        ]
    assert len(totals_df.inputFiles()) > 1
    assert collect_multiset(totals_df) == collect_multiset(expected)


def test_global_running_total_avoids_single_partition(spark):
    physical_plan = get_final_plan(
        with_running_totals(
            spark.range(3000), group_by=[], order_by=["id"], ids=F.col("id")
        )
    )
    assert (
        "Broadcast" not in physical_plan and "SortMergeJoin [range_no" in physical_plan
    )


def test_get_current_plan_prunes_to_one_snapshot_partition(
    spark, tmp_path, as_on_a_cluster
):
    table = stores.plan_table(spark, str(tmp_path))
    table.append(
        make_df(
            spark,
            "plan_snapshots",
            *({"snapshot_date": date(2020, 1, day)} for day in (1, 2)),
        ),
        "history",
    )
    physical_plan = get_final_plan(
        get_current_plan(stores.read_table(spark, table.path, schemas.PLAN))
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*snapshot_date#\d+ = \w*Subquery", physical_plan
    )
