"""Jobs that maintain the tables derived from delivery."""

from pyspark.sql import DataFrame, SparkSession

from spendmatch import schemas
from spendmatch.functions.dates import Grain
from spendmatch.operators import activity, delivery_review, parsing
from spendmatch.operators.restatement import newest_versions, filter_null_key_rows
from spendmatch.operators.rollup import (
    preaggregate_delivery,
    drop_null_keys,
    rollup_delivery,
)
from spendmatch.operators.timelines import name_history
from spendmatch.sources import stores
from spendmatch.sources.scratch import cached
from spendmatch.sources.stores import read_table
from spendmatch.sources.text_files import open_files
from spendmatch.sources.upsert_table import ChangeId
from spendmatch.sources.writers import write_small_table, write_table


def write_rollup(spark: SparkSession, delivery: str, out: str) -> DataFrame:
    """Aggregate all delivery to the daily billing grain and write it partitioned by month."""
    daily = rollup_delivery(
        preaggregate_delivery(read_table(spark, delivery, schemas.DELIVERY))
    )
    return write_table(daily, out, "daily_delivery", ["month_label"])


def _merge_rollups(stored: DataFrame, increment: DataFrame) -> DataFrame:
    return rollup_delivery(
        preaggregate_delivery(stored.unionByName(increment, allowMissingColumns=True))
    )


def merge_into_rollup(
    spark: SparkSession, increment: DataFrame, table: str, change_name: str
) -> DataFrame:
    """Merge newly loaded rows into the rollup table and return the table.

    Only the affected partitions are read and rewritten. The merge is idempotent: replaying an increment
    with the same ``change_name`` is a no-op.
    """
    rollup = stores.rollup_table(spark, table)
    change = ChangeId(change_name)
    if not rollup.has_applied(change):
        rollup.merge(increment, _merge_rollups, change)
    return rollup.read()


def update_rollup(
    spark: SparkSession, delivery_table: str, table: str, grain: Grain = "month"
) -> DataFrame:
    """Merge all pending delivery loads into the rollup table in a single commit."""
    delivery = stores.delivery_table(spark, delivery_table)
    rollup = stores.rollup_table(spark, table, grain)
    if pending := stores.get_pending_loads(delivery, rollup):
        rollup.merge(
            delivery.read_loads(*pending), _merge_rollups, *map(ChangeId, pending)
        )
    return rollup.read()


def upsert_delivery(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    quarantine: str,
    batch: str,
    grain: Grain = "month",
) -> DataFrame:
    """Upsert rows by placement and day, so that a restated day replaces its previous version; return the table.

    Rows with a null key are quarantined under the ``batch`` name.
    """
    target = stores.restated_delivery_table(spark, table, grain)
    write_small_table(
        filter_null_key_rows(updates), f"{quarantine}/unkeyed_rows", f"batch={batch}"
    )
    target.merge(drop_null_keys(updates), newest_versions)
    return target.read()


def import_restated_delivery(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    grain: Grain = "month",
) -> DataFrame:
    """Bootstrap a restated delivery table from stored delivery, keeping the latest version per placement and day."""
    return upsert_delivery(
        spark,
        read_table(spark, source, schemas.DELIVERY),
        table,
        quarantine,
        "history",
        grain,
    )


def upsert_reports(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    batch: str,
    grain: Grain = "month",
    leading: int = parsing.LEADING_LINES,
    trailing: int = parsing.TRAILING_LINES,
) -> DataFrame:
    """Upsert raw report rows by placement and day. Reloading the same reports is idempotent."""
    with cached(
        parsing.parse_reports(open_files(spark, landing).lines(), leading, trailing)
    ) as parsed:
        write_small_table(
            parsing.select_rejected_rows(parsed, "line"),
            f"{quarantine}/rejected_lines",
            f"batch={batch}",
        )
        return upsert_delivery(
            spark,
            parsing.select_valid_rows(parsed, schemas.DELIVERY),
            table,
            quarantine,
            batch,
            grain,
        )


def check_delivery(spark: SparkSession, delivery: str, out: str) -> DataFrame:
    """Write invalid delivery rows with their failed checks, and return the failure counts per business date."""
    delivery_df = read_table(spark, delivery, schemas.DELIVERY)
    write_small_table(
        delivery_review.find_invalid_rows(delivery_df), out, "faulty_delivery"
    )
    return delivery_review.summarise_quality(delivery_df)


def write_name_history(spark: SparkSession, delivery: str, out: str) -> DataFrame:
    """Write each placement's name history, with the date range of each name."""
    return write_table(
        name_history(read_table(spark, delivery, schemas.DELIVERY)),
        out,
        "placement_name_history",
    )


def summarise_activity(spark: SparkSession, delivery: str, out: str) -> DataFrame:
    """Write daily placement and campaign sketches, and return approximate distinct counts per period."""
    daily = activity.build_daily_activity(read_table(spark, delivery, schemas.DELIVERY))
    return activity.roll_up_activity(write_table(daily, out, "daily_activity"))
