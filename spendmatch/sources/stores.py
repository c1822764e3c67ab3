"""Definitions and partitioning schemes of the tables shared between jobs."""

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendmatch import schemas
from spendmatch.functions.dates import Grain, parse_month_label, period_partition
from spendmatch.sources.append_table import (
    AppendTable,
    is_append_table,
    read_committed_loads,
)
from spendmatch.sources.folders import Location
from spendmatch.sources.upsert_table import (
    UpsertTable,
    get_current_partition_dirs,
    is_upsert_table,
    read_current_version,
    get_partition_column,
)

# File IDs increase monotonically, so range partitioning limits each day's changes to the latest partitions.
FILE_IDS_PER_PARTITION = 2**20


def _get_stored_columns(spark: SparkSession, directory: str) -> set[str] | None:
    """Return the lowercased column names of a Parquet directory, or None if it has no data files."""
    try:
        return {name.lower() for name in spark.read.parquet(directory).columns}
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a plain Parquet, upsert or append table with its declared schema.

    Missing input must not be mistaken for empty input. Raises if the path does not exist, if a plain directory has
    no data files, or if the data lacks a declared column, which Spark would otherwise fill with nulls.
    """
    Location(spark, path).require()
    if is_upsert_table(spark, path):
        df = read_current_version(spark, path, schema)
        partition_dirs = get_current_partition_dirs(spark, path)
        columns = (
            _get_stored_columns(spark, partition_dirs[0]) if partition_dirs else None
        )
    elif is_append_table(spark, path):
        df, columns = read_committed_loads(spark, path, schema), _get_stored_columns(
            spark, path
        )
    elif columns := _get_stored_columns(spark, path):
        df = spark.read.schema(schema).parquet(path).select(*schema.names)
    else:
        raise FileNotFoundError(f"Input has no data file: {path}")
    if columns and (missing := [name for name in schema.names if name not in columns]):
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df


def read_plan(spark: SparkSession, path: str) -> DataFrame:
    """Read plan snapshots. A current-plan table is treated as a single snapshot with its latest ``snapshot_date``."""
    plan = read_table(spark, path, schemas.PLAN)
    if not is_upsert_table(spark, path):
        return plan
    return plan.withColumn(
        "snapshot_date",
        F.lit(plan.agg(F.max("snapshot_date")).first()[0]).cast(schemas.DATE),
    )


def get_pending_loads(source: AppendTable, target: UpsertTable) -> list[str]:
    """Return the committed loads of ``source`` that have not yet been merged into ``target``.

    Raises if the target has rows but none of the loads: it was built another way, and merging would duplicate rows.
    """
    Location(source.spark, source.path).require()
    committed_loads = source.finished_loads()
    applied_changes = target.applied_changes()
    if target.folders() and applied_changes.keys().isdisjoint(committed_loads):
        raise ValueError(f"{target.path} was not built from the loads of {source.path}")
    return [load for load in committed_loads if load not in applied_changes]


def date_partitioned_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_col: Column | str,
    grain: Grain = "month",
) -> UpsertTable:
    """Return an upsert table partitioned by the month or day of ``date_col``. A non-empty table keeps its grain.

    Updates rewrite whole partitions, so use the daily grain when monthly partitions are too large to rewrite.
    """
    grain = get_partition_column(spark, path) or grain
    return UpsertTable(spark, path, schema, grain, period_partition(date_col, grain))


def file_id_partitioned_table(
    spark: SparkSession, path: str, schema: StructType
) -> UpsertTable:
    """Return an upsert table partitioned by ``file_id`` range, which bounds partition size as history grows."""
    id_range = F.call_function("div", F.col("file_id"), F.lit(FILE_IDS_PER_PARTITION))
    return UpsertTable(spark, path, schema, "id_range", id_range.cast("string"))


def delivery_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of ad-server facts as loaded, partitioned by the source report's business date."""
    return AppendTable(spark, path, schemas.DELIVERY, "business_date")


def plan_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of full plan snapshots, partitioned by snapshot date."""
    return AppendTable(spark, path, schemas.PLAN, "snapshot_date")


def ledger_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of invoices and adjustments posted at each accounting close."""
    return AppendTable(spark, path, schemas.LEDGER, "close_date")


def restated_delivery_table(
    spark: SparkSession, path: str, grain: Grain = "month"
) -> UpsertTable:
    """Return the delivery table that holds only the latest version for each placement and day."""
    return date_partitioned_table(spark, path, schemas.DELIVERY, "delivery_date", grain)


def rollup_table(spark: SparkSession, path: str, grain: Grain = "month") -> UpsertTable:
    """Return the table of delivery aggregated to the daily billing grain.

    Monthly partitions are written directly by the aggregation tasks. Daily ones are reshuffled to limit the file count.
    """
    table = date_partitioned_table(
        spark, path, schemas.DAILY_DELIVERY, "delivery_date", grain
    )
    return replace(table, shuffle=table.partition_name != "month")


def current_plan_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that holds the plan currently in effect."""
    return date_partitioned_table(
        spark, path, schemas.PLAN, parse_month_label("month_label")
    )


def bill_table(spark: SparkSession, path: str, grain: Grain = "month") -> UpsertTable:
    """Return the table of priced delivery."""
    return date_partitioned_table(spark, path, schemas.BILL, "delivery_date", grain)


def file_catalog_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the catalog of the reporting service's files in their last known state."""
    return file_id_partitioned_table(spark, path, schemas.REPORT_FILES)
