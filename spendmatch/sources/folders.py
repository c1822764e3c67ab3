"""Directory and marker file utilities for any file system supported by the session's Hadoop configuration."""

import os
import re
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def validate_path_component(name: str) -> str:
    """Validate that ``name`` is a single, safe path component and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][\w=.-]*", name):
        raise ValueError(f"Not a plain name: {name!r}")
    return name


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing tasks at the shuffle partition count instead of one per path, unless already configured.

    The setting is not restored, because a streaming query keeps listing files long after it starts.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, _get_shuffle_partitions(spark))


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan to at most the shuffle partition count. Spark starts a task per 32 files, however small."""
    return df.coalesce(_get_shuffle_partitions(df.sparkSession))


def _get_basenames(spark: SparkSession, paths: object) -> list[str]:
    """Return the basename of each path in a JVM array, fetched in bulk to avoid several Py4J calls per path."""
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def get_input_file_names(df: DataFrame) -> list[str]:
    """Return the names of a DataFrame's input files, including empty files."""
    return [
        unquote(name) for name in _get_basenames(df.sparkSession, df._jdf.inputFiles())
    ]


class ListedFile(NamedTuple):
    name: str
    size: int
    modified_millis: int


class Location:
    """A file or directory, identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.text}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every executor."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether this is a directory containing ``name``. Some file systems reject paths under a file."""
        return self._files.isDirectory(self._path) and (self / name).exists()

    def require(self) -> None:
        """Raise if the path does not exist, so that missing input is never mistaken for empty input."""
        if not self.exists():
            raise FileNotFoundError(f"Input does not exist: {self.text}")

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        return sorted(
            name
            for name in _get_basenames(self._spark, paths)
            if not name.startswith((".", "_"))
        )

    def _may_hold(self, pattern: str) -> bool:
        """Return False if no name in a local directory matches the glob. This avoids Hadoop's per-file stat calls."""
        uri = self._files.makeQualified(self._path).toUri()
        if uri.getScheme() != "file" or not os.path.isdir(uri.getPath()):
            return True
        glob = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobPattern").compile(
            pattern
        )
        return any(
            map(
                re.compile(glob.pattern(), re.DOTALL).fullmatch,
                os.listdir(uri.getPath()),
            )
        )

    def files_like(self, pattern: str) -> list[ListedFile]:
        """List the files in this directory that match a glob pattern, including hidden files."""
        if not self._may_hold(pattern):
            return []
        statuses = self._files.listStatus(
            self._path, self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        files = (status for status in statuses if status.isFile())
        return [
            ListedFile(
                file.getPath().getName(), file.getLen(), file.getModificationTime()
            )
            for file in files
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(
                self._spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a file in this directory. Raise ``FileExistsError`` if it already exists."""
        temp_file = self / f".draft-{uuid4().hex}"
        target = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._files.rename(temp_file._path, target._path):
            raise FileExistsError(f"Another writer has already created {target.text}")


class TemporaryFolder(Location):
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(
            spark, f"{parent_dir}/{validate_path_component(prefix)}-{uuid4().hex}"
        )
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
