"""Shared run parameters and table access helpers for the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmatch import schemas
from spendmatch.operators.billing import compute_current_bill
from spendmatch.sources.archive import unpack_archive
from spendmatch.sources.scratch import create_scratch_dir
from spendmatch.sources.stores import read_table
from spendmatch.sources.text_files import TextFiles, open_files

CLIENT = "ACME"
RUN_DATE = date(2020, 3, 21)
FIRST_MONTH = date(2018, 7, 1)
CLOSING_MONTH = date(2020, 2, 1)


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def get_table_paths(data_dir: str, *table_names: str) -> list[str]:
    return [get_table_path(data_dir, table_name) for table_name in table_names]


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return read_table(
        spark, get_table_path(data_dir, table_name), schemas.TABLES[table_name]
    )


def read_delivery_and_plan(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "delivery"), table(spark, data_dir, "plan_snapshots")


def build_normalized_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current bill with normalized ad-server names, for use in summaries."""
    return compute_current_bill(*read_delivery_and_plan(spark, data_dir), spelled=False)


def archived(spark: SparkSession, data_dir: str, archive_name: str) -> TextFiles:
    """Open the files stored in an archive table."""
    return open_files(spark, get_table_path(data_dir, archive_name))


def unpack_to_scratch_dir(spark: SparkSession, data_dir: str, archive_name: str) -> str:
    """Unpack an archive table's files into a scratch directory and return its path."""
    scratch_dir = create_scratch_dir(spark, archive_name)
    unpack_archive(table(spark, data_dir, archive_name), scratch_dir)
    return scratch_dir
