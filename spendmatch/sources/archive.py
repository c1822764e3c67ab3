"""Archive tables store downloaded files, one row per file, so that loads can be replayed."""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, copy_files
from pyspark.sql import DataFrame

from spendmatch.sources.folders import Location

TEMP_FILE_PREFIX = ".draft-"


def to_arrow_uri(folder: Location) -> str:
    return folder.uri.replace("s3a://", "s3://", 1)


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Write each row's ``content``, byte for byte, to ``<folder>/<file_name>``.

    Spark's writers generate their own file names, so the executors write these files directly. Each file is
    written to a temporary path and then renamed, so streams never read a partial file and task retries are safe.
    """
    target_dir = Location(archive.sparkSession, folder)
    target_dir.make_folder()
    uri = to_arrow_uri(target_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"Not a plain file name: {name!r}")
                temp_path = f"{root}/{TEMP_FILE_PREFIX}{uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    written_df = archive.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def copy_and_rename_files(
    names_df: DataFrame, source_dir: str, target_dir: str
) -> None:
    """Copy each ``<source_dir>/<file_name>`` to ``<target_dir>/<new_name>`` on the executors."""
    uris = [
        to_arrow_uri(Location(names_df.sparkSession, folder))
        for folder in (source_dir, target_dir)
    ]

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (src_fs, src_root), (dst_fs, dst_root) = map(FileSystem.from_uri, uris)
        for batch in batches:
            for row in batch.to_pylist():
                copy_files(
                    f"{src_root}/{row['file_name']}",
                    f"{dst_root}/{row['new_name']}",
                    src_fs,
                    dst_fs,
                )
            yield batch

    names_df.mapInArrow(copy_partition, names_df.schema).write.format("noop").mode(
        "append"
    ).save()
