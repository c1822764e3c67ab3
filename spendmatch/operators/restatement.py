"""Handle placement days stored in multiple versions because of overlapping reports or duplicate imports.

A version is the set of rows for one placement day and business date. The latest version is authoritative.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.dates import day_key, month_start
from spendmatch.functions.evaluation import with_pushdown_barrier
from spendmatch.functions.measures import total
from spendmatch.functions.text import digest
from spendmatch.operators.rollup import PLACEMENT_DAY_KEYS, drop_null_keys
from spendmatch.operators.skew import skew_join


def filter_null_key_rows(delivery: DataFrame) -> DataFrame:
    """Return the rows with a null placement id or delivery date."""
    return delivery.filter(
        F.col("placement_id").isNull() | F.col("delivery_date").isNull()
    )


def newest_versions(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Return all rows of each placement day's latest version, preferring ``arriving`` on equal business dates."""
    df = stored.withColumn("arriving", F.lit(0)).unionByName(
        arriving.withColumn("arriving", F.lit(1))
    )
    df = drop_null_keys(df).withColumn(
        "version", F.unix_date("business_date") * 2 + F.col("arriving")
    )
    # Sorting helps repeated names compress in the shuffle. Spark would optimize away a sort directly below the join.
    df = df.sortWithinPartitions(*PLACEMENT_DAY_KEYS).withColumn(
        "day", with_pushdown_barrier(day_key("delivery_date"))
    )
    latest_versions = df.groupBy("placement_id", "day").agg(
        F.max("version").alias("newest")
    )
    # Use >= because an equality would become a join key and spread each month across partitions again.
    is_latest = F.col("version") >= F.col("newest")
    return (
        skew_join(df, latest_versions, ["placement_id", "day"])
        .filter(is_latest)
        .select(*schemas.DELIVERY.names)
    )


def overcount(delivery: DataFrame) -> DataFrame:
    """Break down each campaign's stored monthly impressions into duplicate, superseded and clean totals."""
    version_keys = [*PLACEMENT_DAY_KEYS, "business_date", "campaign_id"]
    other_columns_hash = digest(
        *(
            name
            for name in schemas.DELIVERY.names
            if name not in (*version_keys, "impressions")
        )
    )
    versions = (
        drop_null_keys(delivery)
        .groupBy(*version_keys, "impressions", other_columns_hash)
        .agg(F.sum("impressions").alias("with_copies"))
        .groupBy(*version_keys)
        .agg(
            total("with_copies").alias("stored"), total("impressions").alias("original")
        )
    )
    deduped_impressions = F.col("original")
    is_superseded = F.col("business_date") < F.col("newest_date")
    return (
        versions.withColumn(
            "newest_date",
            F.max("business_date").over(Window.partitionBy(*PLACEMENT_DAY_KEYS)),
        )
        .groupBy("campaign_id", month_start("delivery_date").alias("month_start"))
        .agg(
            total("stored").alias("stored_impressions"),
            total(F.col("stored") - deduped_impressions).alias("repeated_impressions"),
            total(F.when(is_superseded, deduped_impressions)).alias(
                "superseded_impressions"
            ),
            total(F.when(~is_superseded, deduped_impressions)).alias(
                "clean_impressions"
            ),
        )
    )
