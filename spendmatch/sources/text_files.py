"""Read text files from a directory or an archive table as numbered lines or CSV records.

Reports have a preamble and a footer, neither of which Spark's readers can skip. With line numbers and
per-file line counts, both can be removed by a filter.

Small files in a directory are read whole and split without a shuffle. Larger files are read in blocks by
parallel tasks, so that one huge report does not exhaust memory or become a straggler.

Spark's readers ignore names that start with a dot or an underscore, cannot always open names containing a colon,
and skip empty files. All of these are still listed, and files with special names are read from renamed copies.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.sources import numbering
from spendmatch.sources.archive import TEMP_FILE_PREFIX, copy_and_rename_files
from spendmatch.sources.folders import Location, coalesce_scan, get_input_file_names
from spendmatch.sources.scratch import create_scratch_dir
from spendmatch.sources.stores import read_table

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

_LISTING_COLUMNS = ("file_name", "file_bytes", "landed_at")
_ROWS_PER_BATCH = 1024
_SPECIAL_NAME_GLOB = "{_*,.*,*:*}"
_IN_PROGRESS_NAME_PATTERN = re.compile(
    rf"{re.escape(TEMP_FILE_PREFIX)}[0-9a-f]{{32}}|.*\._COPYING_"
)

Splitter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SpecialNameFiles:
    """Files in a directory that Spark cannot read directly because of their names."""

    folder: str
    listing: DataFrame
    whole_file_bytes: int

    def copied(self, selected_listing: DataFrame) -> tuple["TextFiles", DataFrame]:
        """Return scratch copies of the files in ``selected_listing`` and a ``file_name`` to ``new_name`` mapping."""
        spark = self.listing.sparkSession
        files_to_copy = self.listing.join(selected_listing, "file_name", "left_semi")
        name_map = files_to_copy.select(
            "file_name", F.sha2("file_name", 256).alias("new_name")
        )
        scratch_dir = create_scratch_dir(spark, "renamed-files")
        copy_and_rename_files(name_map, self.folder, scratch_dir)
        return _open_directory(spark, scratch_dir, "", self.whole_file_bytes), name_map


@dataclass(frozen=True)
class TextFiles:
    """A snapshot of the files at a location when it was opened. Files that arrive later are excluded.

    ``listing`` holds each file's ``file_name``, ``file_bytes`` and ``landed_at``; the timestamp may be null for empty
    files. When reading with ``in_order``, each file's rows occupy consecutive partitions (a single partition for a
    small file), which is the fastest layout for ``write_ordered_text``.
    """

    listing: DataFrame
    whole: DataFrame
    in_blocks: DataFrame | None = None
    awkward: SpecialNameFiles | None = None
    archived: bool = False
    narrowed: bool = False

    def only(self, listing: DataFrame) -> "TextFiles | None":
        """Filter to the non-empty files in ``listing``, or return None if there are none. Older files are not read."""
        listing = listing.filter(F.col("file_bytes") > 0)
        min_landed_at = listing.agg(F.min("landed_at").cast("string")).first()[0]
        if min_landed_at is None:
            return None
        is_recent = F.col("landed_at") >= F.lit(min_landed_at).cast(schemas.TIME)
        in_blocks = None if self.in_blocks is None else self.in_blocks.filter(is_recent)
        return replace(
            self,
            listing=listing,
            whole=self.whole.filter(is_recent),
            in_blocks=in_blocks,
            narrowed=True,
        )

    def lines(self, *, in_order: bool = False) -> DataFrame:
        """Read the files as rows of ``file_name, line_no, line_count, line``."""
        return self._read(
            numbering.lines_of_files, numbering.lines_of_blocks, "line_no", in_order
        )

    def records(
        self, *, skip_lines: int = 0, cut_unclosed: bool = False, in_order: bool = False
    ) -> DataFrame:
        """Read rows of ``file_name, record_no, record_count, record``, skipping each file's first ``skip_lines`` lines.

        An unclosed quote turns the rest of a file into one record. ``cut_unclosed`` truncates it to its first line.
        """
        split_fns = numbering.records_of_files, numbering.records_of_blocks
        splitters = (
            partial(fn, skip_lines=skip_lines, cut_unclosed=cut_unclosed)
            for fn in split_fns
        )
        return self._read(*splitters, "record_no", in_order)

    def _read(
        self,
        split_files: Splitter,
        split_blocks: Splitter,
        number_col: str,
        in_order: bool,
    ) -> DataFrame:
        df, shuffled_dfs = split_files(self.whole), []
        if self.archived and not in_order:
            # An archived file is a single value regardless of size, so repartition its rows before they are parsed.
            df = df.repartition(
                "file_name", F.floor(F.col(number_col) / _ROWS_PER_BATCH)
            )
        if self.in_blocks is not None:
            shuffled_dfs.append(split_blocks(self.in_blocks))
        if self.awkward is not None:
            copies, name_map = self.awkward.copied(self.listing)
            copied_df = copies._read(
                split_files, split_blocks, number_col, in_order=False
            )
            shuffled_dfs.append(
                copied_df.withColumnRenamed("file_name", "new_name")
                .join(name_map, "new_name")
                .drop("new_name")
            )
        for shuffled_df in shuffled_dfs:
            df = df.unionByName(
                shuffled_df.repartitionByRange("file_name", number_col)
                if in_order
                else shuffled_df
            )
        return df.join(self.listing, "file_name", "left_semi") if self.narrowed else df


def _percent_decode(text: Column) -> Column:
    """Decode Spark's percent-encoding, which leaves plus signs unescaped."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def input_partition_value(name: str) -> Column:
    """Return the input file's ``<name>=<value>`` partition value, undoing both directory name and URI escaping."""
    value = F.substring_index(
        F.substring_index("_metadata.file_path", f"/{name}=", -1), "/", 1
    )
    return _percent_decode(_percent_decode(value))


def input_file_columns() -> list[Column]:
    """Return the listing columns, derived from the input file's metadata."""
    file_name = _percent_decode(F.col("_metadata.file_name"))
    values = (
        file_name,
        F.col("_metadata.file_size"),
        F.col("_metadata.file_modification_time").cast(schemas.TIME),
    )
    return [value.alias(column) for column, value in zip(_LISTING_COLUMNS, values)]


def find_special_name_files(
    spark: SparkSession,
    directory: str,
    suffix: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> SpecialNameFiles | None:
    """Return the fully written files with the given suffix and a name Spark cannot read, or None if there are none."""
    files = Location(spark, directory).files_like(_SPECIAL_NAME_GLOB)
    files = [
        file
        for file in files
        if file.name.endswith(suffix)
        and not _IN_PROGRESS_NAME_PATTERN.fullmatch(file.name)
    ]
    if not files:
        return None
    listing = spark.createDataFrame(
        pa.table(list(map(list, zip(*files))), names=_LISTING_COLUMNS)
    )
    landed_at = F.timestamp_millis("landed_at").cast(schemas.TIME)
    return SpecialNameFiles(
        directory, listing.withColumn("landed_at", landed_at), whole_file_bytes
    )


def _open_directory(
    spark: SparkSession, directory: str, suffix: str, whole_file_bytes: int
) -> TextFiles:
    Location(spark, directory).require()
    scan = spark.read.format("binaryFile").load(directory, pathGlobFilter=f"*{suffix}")
    is_readable = ~F.col("_metadata.file_name").contains(":")
    is_large = F.col("file_bytes") > whole_file_bytes
    whole_files = coalesce_scan(
        scan.filter(is_readable).select(
            *input_file_columns(), F.col("content").cast("string")
        )
    )
    file_sizes = whole_files.select(*_LISTING_COLUMNS)
    in_blocks = None
    if not file_sizes.filter(is_large).isEmpty():
        lines = spark.read.text(
            directory, lineSep="\n", pathGlobFilter=f"*{suffix}"
        ).filter(is_readable)
        line_cols = F.col("_metadata.file_block_start").alias("block"), F.col(
            "value"
        ).alias("text")
        whole_files = whole_files.filter(~is_large)
        in_blocks = lines.select(*input_file_columns(), *line_cols).filter(is_large)

    file_names = pa.table(
        {
            "file_name": pa.array(
                [name for name in get_input_file_names(scan) if ":" not in name],
                pa.string(),
            )
        }
    )
    listing = (
        spark.createDataFrame(file_names)
        .join(file_sizes, "file_name", "left")
        .fillna(0, ["file_bytes"])
    )
    special_files = find_special_name_files(spark, directory, suffix, whole_file_bytes)
    return TextFiles(
        listing.union(special_files.listing) if special_files else listing,
        whole_files,
        in_blocks,
        special_files,
    )


def open_files(
    spark: SparkSession,
    location: str,
    suffix: str = "",
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> TextFiles:
    """Open the files at ``location`` whose names end with ``suffix``. Raises if the location does not exist.

    A location ending in ``.parquet`` is read as an archive table, and any other as a directory. Every file in a
    directory is included, so download files elsewhere and move them in once they are complete.
    """
    if not location.rstrip("/").endswith(".parquet"):
        return _open_directory(spark, location, suffix, whole_file_bytes)
    files = read_table(spark, location, schemas.FILE_ARCHIVE).filter(
        F.col("file_name").endswith(suffix)
    )
    listing = files.withColumn(
        "file_bytes", F.octet_length("content").cast("long")
    ).select(*_LISTING_COLUMNS)
    return TextFiles(listing, files, archived=True)
