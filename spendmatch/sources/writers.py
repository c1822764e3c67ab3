"""Write Parquet tables, CSV exports and text files.

Each writer takes an output directory and a name, and overwrites only ``<folder>/<name>``. The rest of the
directory is left unchanged.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendmatch.sources.folders import Location, validate_path_component
from spendmatch.sources.scratch import materialize
from spendmatch.sources.single_parts import write_single_file_partitions

Compression = Literal["none", "gzip"]

# Roughly the row limit of a spreadsheet. Larger exports are only read by programs, which can handle gzip.
PLAIN_EXPORT_ROWS = 1_000_000

MAX_SINGLE_PART_BYTES = 16 * 1024 * 1024
_MAX_FILE_FANOUT = 4

# RFC 4180 quoting. Spark would otherwise escape quotes with a backslash and trim whitespace around names.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Create a writer that overwrites the entire target, regardless of the session's partition overwrite mode."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def clustered(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns to avoid small files while splitting skewed partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def is_clustered(df: DataFrame, partition_by: str) -> bool:
    """Return whether writing ``df`` without rebalancing would produce only a few files per partition and task.

    Returns False if there are too few tasks to use half the cores, since a shuffle then improves write parallelism.
    """
    task_partitions = df.select(
        F.spark_partition_id().alias("task"), partition_by
    ).distinct()
    num_files, num_tasks, num_partitions = task_partitions.agg(
        F.count("*"), F.count_distinct("task"), F.count_distinct(partition_by)
    ).first()
    return (
        2 * num_tasks >= df.sparkSession.sparkContext.defaultParallelism
        and num_files <= _MAX_FILE_FANOUT * (num_tasks + num_partitions)
    )


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``<folder>/<name>`` and return a DataFrame that reads from it."""
    path = f"{folder}/{validate_path_component(name)}"
    create_overwrite_writer(clustered(rows, partition_by), partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_small_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Like ``write_table``, but rebalance first to avoid small files when tasks have few rows, such as rejects."""
    return write_table(rows.hint("rebalance"), folder, name)


def choose_compression(df: DataFrame) -> Compression:
    """Choose gzip for large tables. A bill is about 30 times larger as plain text than as Parquet."""
    return "gzip" if df.count() > PLAIN_EXPORT_ROWS else "none"


def export_csv(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    compression: Compression = "none",
) -> None:
    """Overwrite ``<folder>/<name>`` with UTF-8 CSV part files, each with a header. Nulls become empty fields."""
    writer = create_overwrite_writer(
        clustered(rows, partition_by), partition_by
    ).option("zlib.compress.level", "THREE")
    writer.options(**CSV_DIALECT).csv(
        f"{folder}/{validate_path_component(name)}", compression=compression
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, preserving the written values exactly. Malformed records raise an error."""
    Location(spark, path).require()
    # With the default empty nullValue, quoted empty strings would also be read as null.
    read_options = {
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": "\0",
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return spark.read.options(**CSV_DIALECT, **read_options).csv(path, schema)


def write_ordered_text(
    rows: DataFrame,
    folder: str,
    name: str,
    *,
    partition_by: Sequence[str],
    order_by: str,
    text: str,
) -> None:
    """Write one line of ``text`` per row to ``<folder>/<name>``, overwriting only the partitions present in ``rows``.

    Reading a partition's part files in name order yields its lines in order. A small partition held by one task is
    written as a single file, and the rest use Spark's writer. Partition values must not be null or empty.
    """
    path = f"{folder}/{validate_path_component(name)}"
    keys = list(partition_by)
    rows = rows.select(*(F.col(key).cast("string") for key in keys), order_by, text)
    is_large = (F.min("task") != F.max("task")) | (
        F.sum(F.octet_length(text) + 1) > MAX_SINGLE_PART_BYTES
    )
    size_flags = (
        rows.withColumn("task", F.spark_partition_id())
        .groupBy(*keys)
        .agg(is_large.alias("is_large"))
    )
    large_partitions = materialize(
        size_flags.filter("is_large").select(*keys), "large-partitions"
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct(order_by, text)))[text]
    content = F.concat(F.array_join(sorted_lines, "\n", ""), F.lit("\n")).alias(
        "content"
    )
    small_partitions = (
        rows.join(large_partitions, keys, "left_anti").groupBy(*keys).agg(content)
    )
    remaining_partitions = large_partitions.union(
        write_single_file_partitions(small_partitions, path, keys)
    )
    if not remaining_partitions.isEmpty():
        lines = rows.join(remaining_partitions, keys, "left_semi").repartitionByRange(
            *keys, order_by
        )
        lines = lines.sortWithinPartitions(*keys, order_by).select(*keys, text)
        create_overwrite_writer(lines, keys).option(
            "partitionOverwriteMode", "dynamic"
        ).text(path)
