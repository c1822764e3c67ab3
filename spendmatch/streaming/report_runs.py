"""Streaming jobs that track report run outcomes and download delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendmatch import schemas
from spendmatch.functions.file_names import landed_name, parse_landed_run_date
from spendmatch.functions.run_status import DEADLINE_SECONDS, is_available
from spendmatch.operators.report_runs import resolve_run_outcomes
from spendmatch.operators.skew import skew_join
from spendmatch.schemas import LONG, TEXT, TIME, get_column_types, build_schema
from spendmatch.sources import stores
from spendmatch.sources.scratch import cached
from spendmatch.sources.stores import read_table
from spendmatch.sources.upsert_table import ChangeId, UpsertTable
from spendmatch.streaming.batches import (
    read_parquet_stream,
    start_table_stream,
    start_foreach_batch,
)

MAX_DELAY_HOURS = 24


def outcomes_table(spark: SparkSession, path: str) -> UpsertTable:
    return stores.file_id_partitioned_table(
        spark, path, build_schema(**get_column_types(schemas.FILE_POLLS), outcome=TEXT)
    )


def stream_run_outcomes(
    spark: SparkSession,
    polls: str,
    table: str,
    checkpoint: str,
    deadline_seconds: int = DEADLINE_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each report run's outcome. An out-of-order poll can change a previously resolved outcome."""
    target_table = outcomes_table(spark, table)

    def merge_outcomes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return resolve_run_outcomes(
            stored_df.drop("outcome").unionByName(incoming_df), deadline_seconds
        )

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        target_table.merge(batch_df, merge_outcomes, change_id)

    return start_table_stream(
        spark, polls, schemas.FILE_POLLS, checkpoint, process_batch, every
    )


def delays_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = build_schema(file_id=LONG, landed_name=TEXT, delay_seconds=LONG)
    return stores.date_partitioned_table(
        spark, path, schema, parse_landed_run_date("landed_name"), "day"
    )


def _get_earliest_events(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("landed_name", "file_id").agg(F.min("at").alias("at"))


def _match_ready_to_landed(events_df: DataFrame) -> DataFrame:
    """Join ready events (non-null ``file_id``) to landing events (null ``file_id``) on file name to compute delays."""
    is_ready_event = F.col("file_id").isNotNull()
    landed_df = events_df.filter(~is_ready_event).select(
        "landed_name", F.col("at").alias("landed_at")
    )
    delay = F.col("landed_at") - F.col("at")
    return (
        skew_join(events_df.filter(is_ready_event), landed_df, ["landed_name"])
        .filter(
            delay.between(
                F.make_dt_interval(), F.make_dt_interval(hours=F.lit(MAX_DELAY_HOURS))
            )
        )
        .select("file_id", "landed_name", delay.cast("long").alias("delay_seconds"))
    )


def stream_download_delays(
    spark: SparkSession,
    polls: str,
    landings: str,
    files: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Measure download delays by joining completed runs to the files that landed within the next 24 hours.

    A stream-stream join cannot retract a match when a poll arrives out of order. Instead, both event types are
    stored, partitioned by the date in the file name, and each batch recomputes the join for the affected partitions.
    """
    target_table = delays_table(spark, table)
    event_schema = build_schema(landed_name=TEXT, file_id=LONG, at=TIME)
    events_table = stores.date_partitioned_table(
        spark,
        f"{table}/_state/events",
        event_schema,
        parse_landed_run_date("landed_name"),
        "day",
    )
    report_files_df = read_table(spark, files, schemas.REPORT_FILES)
    file_names_df = report_files_df.select(
        "file_id", landed_name().alias("landed_name")
    ).dropna()

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        min_file_id, max_file_id = batch_df.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        pruned_names_df = file_names_df.filter(
            F.col("file_id").between(min_file_id, max_file_id)
        )
        ready_runs_df = (
            batch_df.groupBy("file_id")
            .agg(F.min("at").alias("at"))
            .join(pruned_names_df, "file_id")
        )
        with cached(
            ready_runs_df.unionByName(batch_df.filter(F.col("file_id").isNull()))
        ) as incoming_df:
            affected_days = events_table.merge(
                incoming_df,
                lambda stored, new: _get_earliest_events(stored.unionByName(new)),
                change_id,
            )
        target_table.replace(
            _match_ready_to_landed(events_table.read(affected_days)),
            affected_days,
            change_id,
        )

    ready_df = read_parquet_stream(spark, polls, schemas.FILE_POLLS).filter(
        is_available()
    )
    landed_df = read_parquet_stream(spark, landings, schemas.FILE_ARCHIVE)
    events_df = ready_df.select("file_id", F.col("polled_at").alias("at")).unionByName(
        landed_df.select(
            F.col("file_name").alias("landed_name"), F.col("landed_at").alias("at")
        ),
        allowMissingColumns=True,
    )
    return start_foreach_batch(events_df, checkpoint, process_batch, every)
