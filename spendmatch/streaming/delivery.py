"""Streaming jobs that incrementally update delivery metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BinaryType

from spendmatch import schemas
from spendmatch.functions.dates import Grain
from spendmatch.functions.measures import total
from spendmatch.functions.text import DIGEST_BYTES
from spendmatch.operators.rollup import PLACEMENT_DAY_KEYS, drop_null_keys
from spendmatch.schemas import DATE, LONG, MONEY_SUM, TEXT, build_schema
from spendmatch.sources import stores
from spendmatch.sources.scratch import cached
from spendmatch.sources.upsert_table import ChangeId, UpsertTable
from spendmatch.streaming.batches import start_table_stream, validate_table_ownership

WINDOW_DAYS = 7

_METRIC_TYPES = {
    "row_count": LONG,
    "impressions": LONG,
    "clicks": LONG,
    "media_cost": MONEY_SUM,
}
_WINDOW_KEYS = ["campaign_id", "window_end"]
_VERSION_KEYS = [*PLACEMENT_DAY_KEYS, "business_date"]
_DEDUP_STATE_SCHEMA = build_schema(
    business_date=DATE, digest=BinaryType(), first_batch=TEXT
)


def _sum_metrics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sum metrics by ``keys``. Accepts raw delivery rows or pre-aggregated rows."""
    counted_df = (
        rows if "row_count" in rows.columns else rows.withColumn("row_count", F.lit(1))
    )
    return counted_df.groupBy(*keys).agg(
        *(
            total(metric).cast(dtype).alias(metric)
            for metric, dtype in _METRIC_TYPES.items()
        )
    )


def compute_rolling_totals(delivery_df: DataFrame) -> DataFrame:
    """Return campaign totals for each non-empty seven-day window, pre-aggregating by day before the explode."""
    daily_df = _sum_metrics(
        delivery_df.dropna(subset=["campaign_id", "delivery_date"]),
        ["campaign_id", "delivery_date"],
    )
    window_ends = F.sequence(
        "delivery_date", F.date_add("delivery_date", WINDOW_DAYS - 1)
    )
    return _sum_metrics(
        daily_df.withColumn("window_end", F.explode(window_ends)), _WINDOW_KEYS
    )


def campaign_totals_table(spark: SparkSession, path: str) -> UpsertTable:
    return stores.date_partitioned_table(
        spark,
        path,
        build_schema(campaign_id=LONG, window_end=DATE, **_METRIC_TYPES),
        "window_end",
    )


def stream_campaign_totals(
    spark: SparkSession,
    arrivals: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain rolling seven-day totals per campaign, including arbitrarily late data."""
    totals_table = campaign_totals_table(spark, table)
    validate_table_ownership(totals_table, checkpoint)

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        totals_table.merge(
            compute_rolling_totals(batch_df),
            lambda stored, new: _sum_metrics(stored.unionByName(new), _WINDOW_KEYS),
            change_id,
        )

    return start_table_stream(
        spark, arrivals, schemas.DELIVERY, checkpoint, process_batch, every
    )


def latest_metrics_table(
    spark: SparkSession, path: str, grain: Grain = "day"
) -> UpsertTable:
    """Return the table of latest metrics per placement and day. ``business_dates`` tracks all versions for counting."""
    base_column_types = {
        "placement_id": LONG,
        "delivery_date": DATE,
        "business_date": DATE,
        "versions": LONG,
    }
    schema = build_schema(
        **base_column_types, **_METRIC_TYPES, business_dates=ArrayType(DATE)
    )
    return stores.date_partitioned_table(spark, path, schema, "delivery_date", grain)


def _deduplicate_batch(
    batch_df: DataFrame, state_table: UpsertTable, change_id: ChangeId
) -> DataFrame:
    """Deduplicate within the batch and against earlier batches, returning version keys, metrics and a row ``digest``.

    The state holds digests rather than full rows. Duplicates share a business date, so only the batch's partitions are read.
    """

    def truncate_digest(digest: Column) -> Column:
        return F.substring(digest, 1, DIGEST_BYTES).alias("digest")

    digest = F.unhex(F.sha2(F.to_json(F.struct(*schemas.DELIVERY.names)), 256))
    distinct_df = batch_df.select(
        *_VERSION_KEYS, "impressions", "clicks", "media_cost", truncate_digest(digest)
    ).dropDuplicates(["digest"])
    seen_df = state_table.read(state_table.partitions_of(batch_df)).filter(
        F.col("first_batch") != change_id.name
    )
    unseen_df = distinct_df.join(
        seen_df.select(truncate_digest(F.col("digest"))), "digest", "left_anti"
    )
    return unseen_df.withColumn("first_batch", F.lit(change_id.name))


def _merge_latest_metrics(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert rows into the stored metrics: a newer version overwrites them, and rows of the same version add to them."""
    incoming_df = (
        _sum_metrics(rows, _VERSION_KEYS)
        .groupBy(*PLACEMENT_DAY_KEYS)
        .agg(
            F.max("business_date").alias("business_date"),
            F.collect_list("business_date").alias("business_dates"),
            *(
                F.max_by(metric, "business_date").alias(metric)
                for metric in _METRIC_TYPES
            ),
        )
    )
    latest_date = F.greatest("old.business_date", "new.business_date")
    business_dates = F.array_union(
        *(F.coalesce(f"{side}.business_dates", F.array()) for side in ("old", "new"))
    )

    def get_metric_if_latest(side: str, metric: str) -> Column:
        return F.when(
            F.col(f"{side}.business_date") == latest_date, F.col(f"{side}.{metric}")
        ).otherwise(0)

    return (
        stored.alias("old")
        .join(incoming_df.alias("new"), PLACEMENT_DAY_KEYS, "full")
        .select(
            *PLACEMENT_DAY_KEYS,
            latest_date.alias("business_date"),
            F.size(business_dates).alias("versions"),
            *(
                (
                    get_metric_if_latest("old", metric)
                    + get_metric_if_latest("new", metric)
                ).alias(metric)
                for metric in _METRIC_TYPES
            ),
            business_dates.alias("business_dates"),
        )
    )


def stream_newest_figures(
    spark: SparkSession,
    arrivals: str,
    table: str,
    checkpoint: str,
    grain: Grain = "day",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest metrics per placement and day, excluding duplicate imports and superseded versions."""
    metrics_table = latest_metrics_table(spark, table, grain)
    state_table = stores.date_partitioned_table(
        spark,
        f"{table}/_state/seen_digests",
        _DEDUP_STATE_SCHEMA,
        "business_date",
        grain,
    )
    if metrics_table.folders() and not state_table.folders():
        raise ValueError(
            f"{table} does not record which rows it has seen; start a new table"
        )

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        with cached(
            _deduplicate_batch(drop_null_keys(batch_df), state_table, change_id)
        ) as deduplicated_df:
            state_table.merge(
                deduplicated_df.select(*_DEDUP_STATE_SCHEMA.names),
                lambda stored, new: stored.unionByName(new),
                change_id,
            )
            metrics_table.merge(deduplicated_df, _merge_latest_metrics, change_id)

    return start_table_stream(
        spark, arrivals, schemas.DELIVERY, checkpoint, process_batch, every
    )
