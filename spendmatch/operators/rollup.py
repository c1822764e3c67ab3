"""Delivery aggregations. All combine map-side, so a high-volume placement sends few rows to the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.dates import day_key, month_label, month_start
from spendmatch.functions.measures import total
from spendmatch.functions.text import digest, normalize_text
from spendmatch.operators.partial_sums import compute_partial_sums

PLACEMENT_DAY_KEYS = ["placement_id", "delivery_date"]
_NAME_COLUMNS = ("campaign", "placement", "placement_cost_structure")
_RAW_DAILY_KEYS = [
    "placement_id",
    "campaign_id",
    "placement_rate",
    *_NAME_COLUMNS,
    "delivery_date",
]


def drop_null_keys(delivery: DataFrame) -> DataFrame:
    """Drop rows with a null placement id or delivery date."""
    return delivery.filter(
        F.col("placement_id").isNotNull() & F.col("delivery_date").isNotNull()
    )


def hash_name_columns(delivery: DataFrame) -> DataFrame:
    """Null out the daily grouping keys that do not affect pricing, and add a short hash of them as ``names``.

    Passing that column in the rollup's ``also_by`` yields the same groups with far less data to shuffle.
    """
    non_pricing_keys = ("campaign_id", "campaign", "placement", "placement_rate")
    names_hash = digest(
        *(
            normalize_text(name) if name in _NAME_COLUMNS else name
            for name in non_pricing_keys
        )
    )
    null_columns = {
        name: F.lit(None).cast(schemas.DELIVERY[name].dataType)
        for name in non_pricing_keys
    }
    return delivery.withColumn("names", names_hash).withColumns(null_columns)


def _daily_keys(spelled: bool) -> list[Column | str]:
    normalized_names = [
        normalize_text(name) if spelled else normalize_text(name).alias(name)
        for name in _NAME_COLUMNS
    ]
    day = day_key("delivery_date") if spelled else "delivery_date"
    return ["placement_id", day, "campaign_id", "placement_rate", *normalized_names]


def preaggregate_delivery(delivery: DataFrame) -> DataFrame:
    """Partially aggregate and repartition delivery so that ``rollup_delivery`` needs no further shuffle.

    On its own, the rollup sorts each task's entire input, which spills, and shuffles every name twice: raw and
    normalized. Here each task aggregates by the raw names one chunk at a time, and names are shuffled once.
    """
    return compute_partial_sums(
        delivery, _RAW_DAILY_KEYS, schemas.MEASURES
    ).repartition(*_daily_keys(spelled=True))


def rollup_delivery(
    delivery: DataFrame,
    *,
    spelled: bool = True,
    also_by: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Sum the six measures at the billing grain: day, campaign, placement and the ad server's terms.

    Names that differ only in case or padding are grouped together, and the minimum raw value is kept. Rolling up
    an existing rollup with additional rows gives the same result as rolling up all the rows at once.

    Keeping raw names forces a sort-based aggregation. A placement's month then stays colocated, which keeps this
    shuffle and later ones small. Callers that do not display names can set ``spelled`` to false to get the same
    groups with normalized names.
    Additional keys and named aggregates follow the standard columns.
    """
    column_types = schemas.get_column_types(schemas.DAILY_DELIVERY)
    sums = [
        F.sum(name).cast(column_types[name]).alias(name) for name in schemas.MEASURES
    ]
    display_columns = [
        F.min(name).alias(name) for name in ("delivery_date", *_NAME_COLUMNS) if spelled
    ]
    return (
        delivery.groupBy(*_daily_keys(spelled), *also_by)
        .agg(
            *display_columns,
            *sums,
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        .withColumn("month_label", month_label("delivery_date"))
        .select(*column_types, *also_by, *aggregates)
    )


def sum_daily_impressions(delivery: DataFrame) -> DataFrame:
    """Sum ``impressions`` per placement and day with delivery."""
    return (
        drop_null_keys(delivery)
        .groupBy(*PLACEMENT_DAY_KEYS)
        .agg(total("impressions").alias("impressions"))
    )


def sum_monthly_impressions(delivery: DataFrame) -> DataFrame:
    """Sum ``impressions`` per placement and month with delivery, naming the key columns to match the plan."""
    return (
        drop_null_keys(delivery)
        .groupBy("placement_id", month_start("delivery_date").alias("month_start"))
        .agg(total("impressions").alias("impressions"))
        .select(
            F.col("placement_id").alias("adserver_placement_id"),
            month_label("month_start").alias("month_label"),
            "impressions",
        )
    )
