"""Replay historical data through a streaming job to backfill its tables before switching to live data."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)


class Feed(NamedTuple):
    """Backfill data for one source: its rows, its non-null arrival time column and the stream's input directory."""

    rows: DataFrame
    arrived: str
    folder: str
    deliver: Callable[[DataFrame, str], None] = _append_parquet


def split_by_arrival(
    rows: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into roughly equal batches by arrival time. Each row belongs to exactly one batch."""
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    arrival_time = F.col(arrival_col)
    bounds = (
        rows.agg(
            F.percentile_approx(arrival_time, percentiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    arrival_type = rows.schema[arrival_col].dataType
    batch_index = sum(
        (
            (arrival_time > F.lit(bound).cast(arrival_type)).cast("int")
            for bound in bounds[:-1]
        ),
        F.lit(0),
    )
    return [rows.filter(batch_index == i) for i in range(num_batches)]


def backfill(
    start_query: Callable[[], StreamingQuery],
    feeds: Sequence[Feed],
    num_batches: int = 3,
) -> None:
    """Replay history in batches. After each, start the query from its checkpoint and wait for it to finish."""
    for batches in zip(
        *(split_by_arrival(feed.rows, feed.arrived, num_batches) for feed in feeds)
    ):
        for feed, batch in zip(feeds, batches):
            feed.deliver(batch, feed.folder)
        start_query().awaitTermination()
