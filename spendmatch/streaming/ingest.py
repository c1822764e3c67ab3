"""Streaming ingestion of reports from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendmatch.functions.file_names import parse_run_date
from spendmatch.operators import parsing
from spendmatch.plans.loads import (
    append_parsed,
    get_next_file_load_name,
    find_unloaded_files,
)
from spendmatch.sources import stores
from spendmatch.sources.folders import coalesce_scan
from spendmatch.sources.text_files import (
    find_special_name_files,
    open_files,
    input_file_columns,
)
from spendmatch.sources.upsert_table import ChangeId
from spendmatch.streaming.batches import start_foreach_batch, watch

_RAW_SUFFIX = "_raw.csv"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def stream_reports(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    quarantine: str | None = None,
    every: str | None = None,
    leading: int = parsing.LEADING_LINES,
    trailing: int = parsing.TRAILING_LINES,
) -> StreamingQuery:
    """Watch a landing folder, trimming each new raw report and appending it to the delivery table exactly once.

    Files must land atomically and have unique names. Only file names are streamed; contents are read as in
    ``load_reports``. Each job skips files loaded by the other, so they are interchangeable. Files that Spark
    ignores, such as those with a leading underscore, are listed separately at startup and in each batch.
    """
    delivery_table = stores.delivery_table(spark, table)

    def load_files(file_names_df: DataFrame) -> None:
        landed_files = open_files(spark, landing, _RAW_SUFFIX)
        candidates_df = landed_files.listing.join(
            file_names_df, "file_name", "left_semi"
        ).filter(parse_run_date("file_name").isNotNull())
        if reports := landed_files.only(
            find_unloaded_files(delivery_table, candidates_df)
        ):
            parsed = parsing.parse_reports(reports.lines(), leading, trailing)
            append_parsed(
                delivery_table,
                parsed,
                "line",
                get_next_file_load_name(delivery_table),
                quarantine,
                reports.listing,
            )

    def list_ignored_files() -> DataFrame | None:
        ignored_files = find_special_name_files(spark, landing, _RAW_SUFFIX)
        return ignored_files and ignored_files.listing.select("file_name")

    def process_batch(file_names_df: DataFrame, change_id: ChangeId) -> None:
        load_files(
            coalesce_scan(
                file_names_df.union(ignored_df)
                if (ignored_df := list_ignored_files())
                else file_names_df
            )
        )

    # Every batch lists the whole folder, so processing a backlog in fixed-size batches would take quadratic time.
    reader = watch(spark, landing, files_per_batch=None)
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(pathGlobFilter=f"*{_RAW_SUFFIX}")
    )
    if initial_ignored_df := list_ignored_files():
        load_files(initial_ignored_df)
    return start_foreach_batch(
        files_df.select(*input_file_columns()).select("file_name"),
        checkpoint,
        process_batch,
        every,
    )
