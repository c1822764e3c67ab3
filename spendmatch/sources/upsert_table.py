"""Mutable Parquet tables with atomic partition rewrites."""

import json
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendmatch.sources.folders import Location
from spendmatch.sources.scratch import create_empty_df
from spendmatch.sources.writers import clustered

log = logging.getLogger(__name__)

_POINTERS_FOLDER = "_pointers"


class ChangeId(NamedTuple):
    """Idempotency key for a write. Serial numbers increase monotonically for each source."""

    source: str
    serial: int = 0

    @property
    def name(self) -> str:
        return f"{self.source}-{self.serial:08d}"


def _pointers(spark: SparkSession, path: str) -> Location:
    return Location(spark, f"{path}/{_POINTERS_FOLDER}")


def _read_current_pointer(spark: SparkSession, path: str) -> dict:
    pointers_dir = _pointers(spark, path)
    pointer_files = pointers_dir.names()
    if not pointer_files:
        return {"number": 0, "folders": {}, "changes": {}}
    return json.loads((pointers_dir / pointer_files[-1]).read_text())


def is_upsert_table(spark: SparkSession, path: str) -> bool:
    return Location(spark, path).holds(_POINTERS_FOLDER)


def get_partition_column(spark: SparkSession, path: str) -> str | None:
    """Return the partition column of the table at ``path``, or None if the table is empty."""
    partition_dir = next(
        iter(_read_current_pointer(spark, path)["folders"].values()), None
    )
    return partition_dir and partition_dir.rpartition("/")[2].partition("=")[0]


def get_current_partition_dirs(
    spark: SparkSession, path: str, partitions: Collection[str] | None = None
) -> list[str]:
    """Return the table's current partition directories, optionally limited to ``partitions``."""
    dirs = _read_current_pointer(spark, path)["folders"]
    return [
        f"{path}/{subdir}"
        for value, subdir in dirs.items()
        if partitions is None or value in partitions
    ]


def read_current_version(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read the current version of the table at ``path``, optionally limited to ``partitions``."""
    partition_dirs = get_current_partition_dirs(spark, path, partitions)
    return (
        spark.read.schema(schema).parquet(*partition_dirs)
        if partition_dirs
        else create_empty_df(spark, schema)
    )


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List an upsert table's obsolete partition directories, which can be deleted once no reader needs them.

    Directories of a write that may still be in progress are excluded.
    """
    _pointers(spark, table).require()
    pointer = _read_current_pointer(spark, table)
    versions = Location(spark, f"{table}/versions")
    finished = [
        name
        for name in versions.names()
        if int(name.partition("-")[0]) <= pointer["number"]
    ]
    all_dirs = {
        f"versions/{version}/{partition}"
        for version in finished
        for partition in (versions / version).names()
    }
    return [
        f"{table}/{subdir}"
        for subdir in sorted(all_dirs - set(pointer["folders"].values()))
    ]


@dataclass(frozen=True)
class UpsertTable:
    """A copy-on-write table laid out as ``versions/<version>/<partition_name>=<value>/``.

    Parquet cannot be updated in place, and overwriting a directory while reading it destroys the data. Each
    write therefore puts the changed partitions in a new version directory, then commits a small pointer file
    mapping each partition to its version. Readers see the previous version until the commit. Other partitions
    are not rewritten and nothing is deleted; see ``superseded_folders``. Concurrent writers are not supported.

    ``partition`` computes a row's partition value as a path-safe string. It must have low cardinality,
    such as months, days or wide ID ranges. If ``shuffle`` is False, rows are written without repartitioning,
    so a partition gets one file from each task that has rows for it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_name: str
    partition: Column
    shuffle: bool = True

    def applied_changes(self) -> dict[str, int]:
        """Return the last applied serial number for each source."""
        return _read_current_pointer(self.spark, self.path)["changes"]

    def has_applied(self, *changes: ChangeId) -> bool:
        """Return whether any of the changes has already been applied."""
        applied = self.applied_changes()
        return any(applied.get(source, -1) >= serial for source, serial in changes)

    def folders(self) -> dict[str, str]:
        """Return a mapping from each partition value to its current directory."""
        return _read_current_pointer(self.spark, self.path)["folders"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return read_current_version(self.spark, self.path, self.schema, partitions)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return {value for (value,) in df.select(self.partition).distinct().collect()}

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *changes: ChangeId,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``, even if that leaves partitions empty.

        This is a no-op if any of ``changes`` has already been applied.
        A full overwrite without ``changes`` clears the record of applied changes.
        """
        if self.has_applied(*changes):
            return
        if partitions is not None and get_partition_column(
            self.spark, self.path
        ) not in (None, self.partition_name):
            raise ValueError(
                f"{self.path} is not partitioned by {self.partition_name}; rebuild it as a whole first"
            )
        pointers_dir = _pointers(self.spark, self.path)
        old_pointer = _read_current_pointer(self.spark, self.path)
        pointers_dir.make_folder()
        version = old_pointer["number"] + 1
        new_dirs = self._write(df, f"versions/{version}-{uuid4().hex[:8]}")
        if partitions is not None and (
            unexpected_partitions := new_dirs.keys() - partitions
        ):
            raise ValueError(
                f"Rows lie outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        replaced = old_pointer["folders"] if partitions is None else partitions
        retained_changes = (
            {} if partitions is None and not changes else old_pointer["changes"]
        )
        new_pointer = {
            "number": version,
            "folders": {
                value: subdir
                for value, subdir in old_pointer["folders"].items()
                if value not in replaced
            }
            | new_dirs,
            "changes": retained_changes | dict(changes),
        }
        pointers_dir.publish(
            f"{version:012d}.json", json.dumps(new_pointer, indent=1, sort_keys=True)
        )
        log.info(
            "%s: version %d wrote %d of %d partitions",
            self.path,
            version,
            len(new_dirs),
            len(new_pointer["folders"]),
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *changes: ChangeId,
    ) -> set[str]:
        """Rewrite the affected partitions as ``merge_fn(existing rows, updates)`` and return their partition values."""
        if not self.folders():
            self.replace(merge_fn(self.read(), updates), None, *changes)
            return set(self.folders())
        affected_partitions = self.partitions_of(updates)
        if affected_partitions:
            self.replace(
                merge_fn(self.read(affected_partitions), updates),
                affected_partitions,
                *changes,
            )
        return affected_partitions

    def _write(self, df: DataFrame, version_dir: str) -> dict[str, str]:
        path = f"{self.path}/{version_dir}"
        name = self.partition_name
        typed_df = df.to(self.schema).withColumn(name, self.partition)
        (clustered(typed_df, [name]) if self.shuffle else typed_df).write.partitionBy(
            name
        ).parquet(path)
        return {
            entry.removeprefix(f"{name}="): f"{version_dir}/{entry}"
            for entry in Location(self.spark, path).names()
        }
