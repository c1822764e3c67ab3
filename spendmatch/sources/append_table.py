"""Append-only Parquet tables in which each named load is committed exactly once."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendmatch import schemas
from spendmatch.sources.folders import Location, validate_path_component
from spendmatch.sources.scratch import create_empty_df
from spendmatch.sources.writers import (
    clustered,
    create_overwrite_writer,
    write_small_table,
)

log = logging.getLogger(__name__)

_MARKERS_FOLDER = "_loads/finished"
_FILES_FOLDER = "_loads/files"
_SOURCE_FILES = schemas.build_schema(file_name=schemas.TEXT)


def get_commit_markers_dir(spark: SparkSession, path: str) -> Location:
    """Return the commit marker directory. Each committed load has one marker file containing its name."""
    return Location(spark, f"{path}/{_MARKERS_FOLDER}")


def is_append_table(spark: SparkSession, path: str) -> bool:
    return Location(spark, path).holds(_MARKERS_FOLDER)


def _add_load_column(schema: StructType) -> StructType:
    return schemas.build_schema(**schemas.get_column_types(schema), load=schemas.TEXT)


def read_loads(
    spark: SparkSession, path: str, schema: StructType, loads: Sequence[str]
) -> DataFrame:
    """Read the given loads from the table at ``path`` without listing the other load partitions."""
    if not loads:
        return create_empty_df(spark, schema)
    load_dirs = (f"{path}/load={load}" for load in loads)
    return (
        spark.read.schema(_add_load_column(schema))
        .option("basePath", path)
        .parquet(*load_dirs)
        .select(*schema.names)
    )


def read_committed_loads(
    spark: SparkSession, path: str, schema: StructType, folder: str = ""
) -> DataFrame:
    """Read all committed loads from the table at ``path``, or from its ``folder`` subdirectory if given."""
    committed = get_commit_markers_dir(spark, path).names()
    data_dir = Location(spark, f"{path}/{folder}")
    if not committed or not data_dir.exists():
        return create_empty_df(spark, schema)
    df = spark.read.schema(_add_load_column(schema)).parquet(data_dir.text)
    # Listing markers first and partitions last also excludes loads that start or commit while the table is opened.
    uncommitted = {name.removeprefix("load=") for name in data_dir.names()} - set(
        committed
    )
    return df.filter(~F.col("load").isin(sorted(uncommitted))).select(*schema.names)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned as ``load=<name>/<partition_by>=<value>/``, readable as plain Parquet.

    Each load writes only its own partition, followed by a commit marker. Loads are idempotent: retrying an
    interrupted load overwrites its partial output, and retrying a committed load is a no-op.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str

    def finished_loads(self) -> list[str]:
        return get_commit_markers_dir(self.spark, self.path).names()

    def has_finished(self, load: str) -> bool:
        return (get_commit_markers_dir(self.spark, self.path) / load).exists()

    def append(
        self,
        rows: DataFrame,
        load: str,
        source_files: DataFrame | None = None,
        shuffle: bool = True,
    ) -> None:
        """Append ``rows`` as the named load, recording each ``file_name`` in ``source_files`` if given.

        Pass ``shuffle=False`` if the rows are already clustered by the partition column.
        """
        if self.has_finished(validate_path_component(load)):
            log.info("%s: already has load %s; nothing is added", self.path, load)
            return
        if any(
            not name.startswith("load=")
            for name in Location(self.spark, self.path).names()
        ):
            raise ValueError(
                f"{self.path} holds data in another layout; import it into a new table first."
            )
        markers_dir = get_commit_markers_dir(self.spark, self.path)
        partition_cols = [self.partition_by]
        markers_dir.make_folder()
        if source_files is not None:
            write_small_table(
                source_files.select("file_name"),
                f"{self.path}/{_FILES_FOLDER}",
                f"load={load}",
            )
        rows = rows.select(*self.schema.names)
        writer = create_overwrite_writer(
            clustered(rows, partition_cols) if shuffle else rows, partition_cols
        )
        writer.parquet(f"{self.path}/load={load}")
        markers_dir.publish(load, text=load)
        log.info("%s: finished load %s", self.path, load)

    def read(self) -> DataFrame:
        """Read the rows of all committed loads."""
        return read_committed_loads(self.spark, self.path, self.schema)

    def read_loads(self, *loads: str) -> DataFrame:
        return read_loads(self.spark, self.path, self.schema, loads)

    def source_files(self) -> DataFrame:
        """Return the names of the source files ingested by committed loads."""
        return read_committed_loads(self.spark, self.path, _SOURCE_FILES, _FILES_FOLDER)
