"""Streaming jobs that incrementally update the bill and goal alerts from delivery data.

Both jobs read the plan once at startup. After a new plan snapshot, rebill the table and restart the job.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendmatch import schemas
from spendmatch.functions.dates import Grain, parse_month_label, month_label
from spendmatch.operators.billing import SEARCH_CAMPAIGNS, build_payable_plan
from spendmatch.operators.buys import (
    BUY_MONTH_KEY,
    PLACEMENT_MONTH_KEY,
    get_cpm_members,
)
from spendmatch.operators.rollup import sum_daily_impressions, sum_monthly_impressions
from spendmatch.operators.skew import skew_join
from spendmatch.plans.billing import add_to_bill
from spendmatch.schemas import DATE, LONG, TEXT, build_schema
from spendmatch.sources import stores
from spendmatch.sources.scratch import cached, materialize
from spendmatch.sources.stores import read_plan
from spendmatch.sources.upsert_table import ChangeId, UpsertTable
from spendmatch.streaming.batches import start_table_stream, validate_table_ownership


def stream_bill(
    spark: SparkSession,
    arrivals: str,
    plan: str,
    table: str,
    checkpoint: str,
    grain: Grain = "day",
    every: str | None = None,
    exclude: str = SEARCH_CAMPAIGNS,
) -> StreamingQuery:
    """Incrementally update the bill table. A day split across batches is fully aggregated and charged once.

    Each batch rewrites only the days it contains. The table must be new or owned by this stream.
    """
    bill_table = stores.bill_table(spark, table, grain)
    validate_table_ownership(bill_table, checkpoint)
    payable_plan_df = materialize(
        build_payable_plan(read_plan(spark, plan)), "payable-plan"
    )

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        add_to_bill(bill_table, batch_df, payable_plan_df, exclude, change_id)

    return start_table_stream(
        spark, arrivals, schemas.DELIVERY, checkpoint, process_batch, every
    )


def find_reached_goals(daily_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return the first date on which each CPM buy's month-to-date impressions reached its goal."""
    delivery_df = daily_df.withColumns(
        {
            "adserver_placement_id": F.col("placement_id"),
            "month_label": month_label("delivery_date"),
        }
    )
    month_to_date = Window.partitionBy(*BUY_MONTH_KEY).orderBy("delivery_date")
    return (
        skew_join(members_df, delivery_df, PLACEMENT_MONTH_KEY)
        .groupBy(*BUY_MONTH_KEY, "delivery_date")
        .agg(F.sum("impressions").alias("impressions"))
        .withColumn("to_date", F.sum("impressions").over(month_to_date))
        .join(
            members_df.groupBy(*BUY_MONTH_KEY).agg(F.max("goal").alias("goal")),
            BUY_MONTH_KEY,
        )
        .filter(F.col("to_date") >= F.col("goal"))
        .groupBy(*BUY_MONTH_KEY, "goal")
        .agg(
            F.min("delivery_date").alias("reached_on"),
            F.min_by("to_date", "delivery_date").alias("impressions_to_date"),
        )
    )


def goal_alerts_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = build_schema(
        buy_type=TEXT,
        buy_id=LONG,
        month_label=TEXT,
        goal=LONG,
        reached_on=DATE,
        impressions_to_date=LONG,
    )
    return stores.date_partitioned_table(
        spark, path, schema, parse_month_label("month_label")
    )


def stream_goal_alerts(
    spark: SparkSession,
    arrivals: str,
    plan: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of CPM buys that have reached their monthly goal, so they can be paused.

    Late-arriving rows and negative corrections can shift or retract an alert, so daily totals are kept as state
    and alerts are recomputed from them for the buys affected by each batch.
    """
    alerts_table = goal_alerts_table(spark, table)
    daily_schema = build_schema(placement_id=LONG, delivery_date=DATE, impressions=LONG)
    daily_table = stores.date_partitioned_table(
        spark, f"{table}/_state/daily_impressions", daily_schema, "delivery_date", "day"
    )
    validate_table_ownership(daily_table, checkpoint)
    members_df = materialize(get_cpm_members(read_plan(spark, plan)), "cpm-members")

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        with cached(sum_daily_impressions(batch_df)) as incoming_df:
            affected_days = daily_table.merge(
                incoming_df,
                lambda stored, new: sum_daily_impressions(stored.unionByName(new)),
                change_id,
            )
            affected_buys_df = skew_join(
                members_df,
                sum_monthly_impressions(incoming_df),
                PLACEMENT_MONTH_KEY,
                "left_semi",
            )
            affected_buys_df = materialize(
                affected_buys_df.select(*BUY_MONTH_KEY).distinct(), "touched-buys"
            )
        months = {day[: len("yyyy-MM")] for day in affected_days}
        daily_df = daily_table.read(
            [day for day in daily_table.folders() if day.startswith(tuple(months))]
        )
        recomputed_df = find_reached_goals(
            daily_df,
            skew_join(members_df, affected_buys_df, BUY_MONTH_KEY, "left_semi"),
        )
        unchanged_df = skew_join(
            alerts_table.read(months), affected_buys_df, BUY_MONTH_KEY, "left_anti"
        )
        alerts_table.replace(recomputed_df.unionByName(unchanged_df), months, change_id)

    return start_table_stream(
        spark, arrivals, schemas.DELIVERY, checkpoint, process_batch, every
    )
