"""Incrementally maintain a register of plan lines from plan snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendmatch import schemas
from spendmatch.functions.dates import parse_month_label
from spendmatch.operators.snapshots import PLAN_LINE_KEYS
from spendmatch.schemas import DATE, LONG, MONEY, TEXT, build_schema
from spendmatch.sources import stores
from spendmatch.sources.upsert_table import ChangeId, UpsertTable
from spendmatch.streaming.batches import start_table_stream

_PLAN_TERM_TYPES = {
    "planned_cost": MONEY,
    "placement_rate": MONEY,
    "adserver_placement_id": LONG,
}


def _register_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = build_schema(
        placement_number=TEXT,
        month_label=TEXT,
        first_seen=DATE,
        last_seen=DATE,
        **_PLAN_TERM_TYPES
    )
    return stores.date_partitioned_table(
        spark, path, schema, parse_month_label("month_label")
    )


def _merge_entries(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    updates_df = arrived.withColumns(
        dict.fromkeys(["first_seen", "last_seen"], F.col("snapshot_date"))
    )
    return (
        stored.unionByName(updates_df.select(*stored.columns))
        .groupBy(*PLAN_LINE_KEYS)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct("last_seen", *_PLAN_TERM_TYPES)).alias("newest"),
        )
        .select(*PLAN_LINE_KEYS, "first_seen", "newest.*")
    )


def stream_plan_register(
    spark: SparkSession,
    arrivals: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest terms for each plan line. Snapshots may span batches or arrive out of order."""
    register_table = _register_table(spark, table)

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        register_table.merge(batch_df, _merge_entries, change_id)

    return start_table_stream(
        spark, arrivals, schemas.PLAN, checkpoint, process_batch, every
    )


def read_plan_register(spark: SparkSession, table: str) -> DataFrame:
    """Read the register, flagging plan lines missing from the latest snapshot as ``cancelled``.

    The flag is computed at read time, because storing it would force each snapshot to rewrite month partitions
    it has no rows for. Rows with a null placement number are stored only to determine the latest snapshot date.
    """
    register_df = _register_table(spark, table).read()
    latest_snapshot_date = register_df.select(F.max("last_seen")).scalar()
    return register_df.filter(F.col("placement_number").isNotNull()).withColumn(
        "cancelled", F.col("last_seen") < latest_snapshot_date
    )
