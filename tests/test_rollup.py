"""Tests for the rollup table and its partial aggregation step. All names and values are synthetic."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spendmatch.operators.partial_sums import compute_partial_sums
from spendmatch.operators.rollup import preaggregate_delivery, rollup_delivery
from spendmatch.plans.delivery import merge_into_rollup
from spendmatch.sources import stores
from tests.rows import collect_multiset, make_df


def test_merge_shuffles_once_without_pre_shuffle_sort(spark, tmp_path, monkeypatch):
    physical_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        physical_plans.append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for load_name, placement_name in {"history": "banner ", "later": "Banner"}.items():
        merged_df = merge_into_rollup(
            spark,
            make_df(spark, "delivery", {"placement": placement_name}),
            str(tmp_path),
            load_name,
        )
    assert collect_multiset(merged_df, "placement", "impressions") == collect_multiset(
        [("Banner", 200)]
    )
    assert [plan.count("Exchange") for plan in physical_plans] == [1, 1]
    assert not any("Sort" in plan.partition("Exchange")[2] for plan in physical_plans)


def test_merge_into_day_partitioned_rollup_writes_one_file_per_day(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    delivery_df = make_df(
        spark,
        "delivery",
        *({"placement_id": placement_id} for placement_id in range(40))
    )
    stores.rollup_table(spark, str(tmp_path), "day").replace(
        rollup_delivery(delivery_df)
    )
    assert (
        len(merge_into_rollup(spark, delivery_df, str(tmp_path), "later").inputFiles())
        == 1
    )


def test_preaggregation_preserves_groups_and_sums(spark):
    rng = random.Random(5)
    values_by_column = {
        "delivery_date": [None, "2020-02-28", "2020-02-29", "2020-03-01"],
        "placement_id": [None, 1],
        "placement": [None, "", " ", "bannière", "BANNIÈRE ", " bannière", "banniere"],
        "placement_rate": [None, "0", "2.5"],
        "impressions": [None, -3, 2**53 + 1],
        "media_cost": [None, "-0.000001", "1234567.654321"],
    }
    delivery_df = make_df(
        spark,
        "delivery",
        *(
            {column: rng.choice(values) for column, values in values_by_column.items()}
            for _ in range(500)
        )
    )
    assert collect_multiset(
        rollup_delivery(preaggregate_delivery(delivery_df))
    ) == collect_multiset(rollup_delivery(delivery_df))
    assert rollup_delivery(preaggregate_delivery(delivery_df.limit(0))).isEmpty()


@pytest.mark.parametrize(("chunk_bytes", "chunks"), [(1, 10), (10**6, 1)])
def test_partial_sums_are_computed_per_chunk(spark, configure, chunk_bytes, chunks):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    df = spark.range(0, 100, 1, 1).withColumn("key", F.col("id") % 2)
    partial_sums_df = compute_partial_sums(df, ["key"], ["id"], chunk_bytes)
    assert collect_multiset(
        partial_sums_df.groupBy("key").agg(F.count("*"), F.sum("id"))
    ) == collect_multiset([(0, chunks, 2450), (1, chunks, 2500)])


@pytest.mark.parametrize(
    "figure", [{"impressions": 2**62}, {"media_cost": "999999999999.999999"}]
)
def test_partial_sums_never_overflow(spark, figure):
    delivery_df = make_df(spark, "delivery", figure, figure).coalesce(1)
    assert collect_multiset(
        compute_partial_sums(delivery_df, ["placement_id"], list(figure))
    ) == collect_multiset(delivery_df, "placement_id", *figure)
