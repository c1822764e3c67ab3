"""Write large numbers of small partitions as one file each.

Spark's output committer moves partitions into place sequentially from a single process. Here each task commits
its own partitions instead.
"""

import re
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame

from spendmatch.sources.archive import TEMP_FILE_PREFIX, to_arrow_uri
from spendmatch.sources.folders import Location
from spendmatch.sources.scratch import materialize

SINGLE_PART_FILE_NAME = "part-00000.txt"

# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _is_arrow_accessible(uri: str) -> bool:
    try:
        fs, root = FileSystem.from_uri(uri)
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def write_single_file_partitions(
    partitions: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Write each row's ``content`` as its partition's only part file, and return the keys of skipped partitions.

    An existing part file is replaced atomically. Partitions containing differently named part files are skipped,
    as are all partitions if PyArrow cannot access the file system. The ``partition_by`` columns must be strings.
    """
    target = Location(partitions.sparkSession, path)
    keys = partitions.select(*partition_by)
    target.make_folder()
    uri = to_arrow_uri(target)
    key_columns = keys.columns

    def write_partition(
        fs: FileSystem, root: str, key: dict[str, str], content: pa.Buffer
    ) -> bool:
        path_segments = (
            f"{name}="
            + _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", key[name]
            )
            for name in key_columns
        )
        partition_dir = "/".join([root, *path_segments])
        fs.create_dir(partition_dir)
        existing_names = (
            file.base_name for file in fs.get_file_info(FileSelector(partition_dir))
        )
        if any(
            name != SINGLE_PART_FILE_NAME and not name.startswith(TEMP_FILE_PREFIX)
            for name in existing_names
        ):
            return False
        temp_path = f"{partition_dir}/{TEMP_FILE_PREFIX}{uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        fs.move(temp_path, f"{partition_dir}/{SINGLE_PART_FILE_NAME}")
        return True

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            rows = zip(batch.select(key_columns).to_pylist(), batch["content"])
            skipped_mask = [
                not write_partition(fs, root, key, content.as_buffer())
                for key, content in rows
            ]
            yield batch.select(key_columns).filter(pa.array(skipped_mask, pa.bool_()))

    skipped_keys = (
        partitions.mapInArrow(write_batches, keys.schema)
        if _is_arrow_accessible(uri)
        else keys
    )
    return materialize(skipped_keys, "unwritten-partitions")
