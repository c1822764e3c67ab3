"""Joins and running totals that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.sources.scratch import materialize

# Only the largest keys above this row count are salted. No other key can hold a significant share of the rows.
HOT_KEY_ROW_THRESHOLD = 1000
MAX_HOT_KEYS = 1000
NUM_SALT_BUCKETS = 64


def skew_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key of ``df`` across tasks.

    Spark splits a skewed partition only if neither of the join's shuffles is shared. A shuffle is shared when
    one side is already partitioned by its own aggregation on the keys, or when a later step relies on the
    join's partitioning, and "count per key, then join back" does both. Adding a hash of the keys as an extra
    join key prevents that sharing without changing the result. A side that Spark measures as small is
    still broadcast.
    """
    left, right = (
        side.withColumn("key_hash", F.xxhash64(*keys)) for side in (df, other)
    )
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")


def salted_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a left ``skew_join`` that also salts the hot keys of ``other``, which AQE cannot split.

    Hot-key rows of ``other`` are hashed into salt buckets, and matching rows of ``df`` are replicated to every
    non-empty bucket. The number of hot keys is capped, so Spark broadcasts the list and no shuffle is added.
    """
    salt = F.pmod(F.hash(*other.columns), NUM_SALT_BUCKETS)
    key_stats = other.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), salt)).alias(
            "tiles"
        ),
    )
    hot_keys = (
        key_stats.filter(F.col("size") > HOT_KEY_ROW_THRESHOLD)
        .orderBy(F.desc("size"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    buckets = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)),
        lambda bucket: F.getbit("tiles", bucket) == 1,
    )
    df, other = (
        skew_join(side, hot_keys.select(*keys, buckets.alias("tiles")), keys, "left")
        for side in (df, other)
    )
    df = df.withColumn("tile", F.explode(F.coalesce("tiles", F.array(F.lit(0)))))
    other = other.withColumn(
        "tile", F.when(F.col("tiles").isNotNull(), salt).otherwise(0)
    )
    return skew_join(
        df.drop("tiles"), other.drop("tiles"), [*keys, "tile"], "left"
    ).drop("tile")


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data, which AQE would otherwise coalesce based on byte size alone."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_running_totals(
    df: DataFrame,
    *,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_in_all`` for each named value.

    A value of 1 gives a rank. A plain window would process a whole group in one task. Instead, the rows are
    range-partitioned evenly, each range is summed independently, and only a group's range totals are combined.
    The ordering must be unique within a group, and neither the group keys nor the values may be null.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_keys = [*group_by, "range_no"]
    group_window = Window.partitionBy(*group_by)
    range_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    cross_range_columns, total_columns = [], []
    for name, value in values.items():
        offset = F.sum(name).over(group_window.orderBy("range_no")) - F.col(name)
        cross_range_columns += [
            offset.alias(f"{name}_carried"),
            F.sum(name).over(group_window).alias(f"{name}_in_all"),
        ]
        running_total = F.col(f"{name}_carried") + F.sum(value).over(range_window)
        total_columns += [running_total.alias(f"{name}_so_far"), f"{name}_in_all"]
    range_sums = partitioned.groupBy(*range_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    # Force a sort-merge join, or Spark may broadcast the rows to the single task holding the range totals.
    # The window needs this shuffle anyway.
    range_offsets = range_sums.select(*range_keys, *cross_range_columns).hint("merge")
    return partitioned.join(range_offsets, range_keys).select(
        *df.columns, *total_columns
    )
