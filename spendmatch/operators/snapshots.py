"""The plan is stored as a series of full snapshots. Select the current one, or track line changes across them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.functions.text import normalize_text
from spendmatch.operators.flattening import PACKAGE_TERM_COLUMNS

PLAN_LINE_KEYS = ["placement_number", "month_label"]


def get_latest_snapshot_date(plan: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery that enables partition pruning when used in a filter."""
    return plan.select(F.max("snapshot_date")).scalar()


def get_current_plan(plan: DataFrame) -> DataFrame:
    """Return the full latest snapshot, deduplicated.

    Taking the latest row per line instead would reintroduce cancelled lines.
    """
    return plan.filter(
        F.col("snapshot_date") == get_latest_snapshot_date(plan)
    ).distinct()


def get_earlier_snapshots(plan: DataFrame) -> DataFrame:
    """Return all snapshots before the latest one."""
    return plan.filter(F.col("snapshot_date") < get_latest_snapshot_date(plan))


def build_snapshot_sequence(plan: DataFrame) -> DataFrame:
    """Return each ``snapshot_date`` with its ``previous_date`` and ``next_date``, at most one row per calendar day."""
    dates = plan.agg(F.sort_array(F.collect_set("snapshot_date")).alias("dates"))
    position = F.col("position")
    return dates.select(
        "dates", F.posexplode("dates").alias("position", "snapshot_date")
    ).select(
        "snapshot_date",
        F.get("dates", position - 1).alias("previous_date"),
        F.get("dates", position + 1).alias("next_date"),
    )


def with_as_of_snapshot(df: DataFrame, date_column: str, plan: DataFrame) -> DataFrame:
    """Add the latest ``snapshot_date`` on or before each row's ``date_column``, or null if there is none.

    This as-of lookup is an equi-join to a calendar, which is broadcast because it has only one row per day
    from the first snapshot to the last. Later dates resolve to the last snapshot.
    """
    last_day = F.coalesce(F.date_sub("next_date", 1), "snapshot_date")
    calendar = build_snapshot_sequence(plan).select(
        F.explode(F.sequence("snapshot_date", last_day)).alias("calendar_day"),
        "snapshot_date",
    )
    lookup_day = F.when(
        F.col(date_column).isNotNull(),
        F.least(F.col(date_column), get_latest_snapshot_date(plan)),
    )
    with_join_key = df.withColumn("calendar_day", lookup_day)
    return with_join_key.join(F.broadcast(calendar), "calendar_day", "left").drop(
        "calendar_day"
    )


def _build_line_versions(plan: DataFrame) -> DataFrame:
    """Return one row per line and snapshot, with its terms in that snapshot and the previous one.

    Rows are deduplicated first, so a line's window holds at most one row per snapshot.
    """
    versions = (
        plan.filter(F.col("placement_number").isNotNull())
        .withColumn("cost_method", normalize_text("cost_method"))
        .groupBy(*PLAN_LINE_KEYS, "snapshot_date")
        .agg(F.max(F.struct(*PACKAGE_TERM_COLUMNS)).alias("terms"))
        .join(F.broadcast(build_snapshot_sequence(plan)), "snapshot_date")
    )
    line_window = Window.partitionBy(*PLAN_LINE_KEYS).orderBy("snapshot_date")
    in_previous_snapshot = F.lag("snapshot_date").over(line_window) == F.col(
        "previous_date"
    )
    return versions.withColumns(
        {
            "old_terms": F.when(in_previous_snapshot, F.lag("terms").over(line_window)),
            "removed_next": ~F.lead("snapshot_date")
            .over(line_window)
            .eqNullSafe(F.col("next_date")),
        }
    )


def snapshot_diff(plan: DataFrame) -> DataFrame:
    """Return the lines that were added, removed or had their terms changed between consecutive snapshots."""
    terms = F.col("terms")
    old_terms = F.col("old_terms")

    def build_change(
        date_column: str,
        previous_date_column: str,
        change_type: Column,
        old: Column,
        new: Column,
    ) -> Column:
        return F.struct(
            F.col(date_column).alias("snapshot_date"),
            F.col(previous_date_column).alias("previous_date"),
            change_type.alias("change_type"),
            old.alias("old"),
            new.alias("new"),
        )

    added_or_changed = F.when(old_terms.isNull(), "added").when(
        old_terms != terms, "changed"
    )
    upsert = build_change(
        "snapshot_date", "previous_date", added_or_changed, old_terms, terms
    )
    removal = build_change(
        "next_date",
        "snapshot_date",
        F.when(F.col("removed_next"), "removed"),
        terms,
        F.lit(None),
    )
    return (
        _build_line_versions(plan)
        .select(*PLAN_LINE_KEYS, F.inline(F.array(upsert, removal)))
        .filter(F.col("change_type").isNotNull() & F.col("previous_date").isNotNull())
        .select(
            "snapshot_date",
            *PLAN_LINE_KEYS,
            "previous_date",
            "change_type",
            F.col("old.planned_cost").alias("old_cost"),
            F.col("new.planned_cost").alias("new_cost"),
            F.col("old.placement_rate").alias("old_rate"),
            F.col("new.placement_rate").alias("new_rate"),
        )
    )


def terms_history(plan: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each line's terms. ``valid_to`` is exclusive, and null for current rows."""
    is_new_version = ~F.col("old_terms").eqNullSafe(F.col("terms"))
    valid_from = F.max(F.when(is_new_version, F.col("snapshot_date")))
    return (
        _build_line_versions(plan)
        .withColumn(
            "valid_from",
            valid_from.over(
                Window.partitionBy(*PLAN_LINE_KEYS).orderBy("snapshot_date")
            ),
        )
        .groupBy(*PLAN_LINE_KEYS, "valid_from", "terms")
        .agg(F.max_by("next_date", "snapshot_date").alias("valid_to"))
        .select(
            *PLAN_LINE_KEYS,
            "valid_from",
            "valid_to",
            "terms.cost_method",
            "terms.planned_cost",
            "terms.planned_impressions",
            "terms.placement_rate",
        )
    )
