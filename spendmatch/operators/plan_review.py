"""Data quality checks and summaries of the plan, before any delivery is priced against it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmatch.functions.dates import fiscal_quarter, fiscal_year
from spendmatch.functions.measures import money_total
from spendmatch.functions.text import normalize_text, equals_normalized
from spendmatch.operators.billing import count_package_children
from spendmatch.operators.flattening import (
    INTERACTIVE,
    PACKAGE_TERM_COLUMNS,
    flatten_plan,
    is_header,
    filter_package_headers,
    filter_plan_lines,
)
from spendmatch.operators.skew import skew_join
from spendmatch.operators.snapshots import (
    PLAN_LINE_KEYS,
    get_current_plan,
    get_latest_snapshot_date,
)

_PRICING_COLUMNS = (
    *PACKAGE_TERM_COLUMNS,
    "adserver_placement_id",
    "package_id",
    "package_type",
)
_DISPLAY_COLUMNS = {
    "cost": "planned_cost",
    "rate": "placement_rate",
    "adserver_id": "adserver_placement_id",
    "package_id": "package_id",
}


def _get_header_months(source: DataFrame) -> DataFrame:
    months = (
        filter_package_headers(source)
        .select(F.col("placement_key").alias("package_id"), "month_start")
        .distinct()
    )
    return months.withColumn("header_in_month", F.lit(True))


def integrity_findings(source: DataFrame) -> DataFrame:
    """Count integrity issues in the planning view that silently change the bill, per line and month."""
    df = source.filter(F.col("month_start").isNotNull())
    line_month_keys = ["placement_key", "month_start"]
    adserver_month_keys = ["adserver_placement_id", "month_start"]
    header_months = _get_header_months(df)
    packages = header_months.select(
        "package_id", F.lit(True).alias("has_header")
    ).distinct()
    shared_ids = (
        filter_plan_lines(df)
        .groupBy(*adserver_month_keys)
        .agg((F.min("placement_key") != F.max("placement_key")).alias("id_is_shared"))
        .filter("id_is_shared")
    )
    df = skew_join(df, header_months, ["package_id", "month_start"], "left")
    df = skew_join(df, packages, ["package_id"], "left")
    df = skew_join(df, shared_ids, adserver_month_keys, "left")

    is_line = ~is_header()
    package_id = F.col("package_id")
    issue_counts = {
        "no_type": F.count_if(F.col("package_type").isNull()),
        "child_without_package": F.count_if(
            equals_normalized("package_type", "Child") & package_id.isNull()
        ),
        "unknown_package": F.count_if(
            is_line & package_id.isNotNull() & F.col("has_header").isNull()
        ),
        "header_in_other_month": F.count_if(
            is_line & F.col("has_header") & F.col("header_in_month").isNull()
        ),
        "repeated_key": F.when(F.count("*") > 1, F.count("*")),
        "shared_adserver_id": F.count_if(is_line & F.col("id_is_shared")),
        "negative_cost": F.count_if(F.col("planned_cost") < 0),
    }
    return (
        df.groupBy(*line_month_keys)
        .agg(*(count.alias(issue) for issue, count in issue_counts.items()))
        .unpivot(line_month_keys, list(issue_counts), "issue", "row_count")
        .filter(F.col("row_count") > 0)
    )


def pending_changes(
    source: DataFrame,
    plan: DataFrame,
    client: str,
    since: date,
    run_date: date,
    media: str = INTERACTIVE,
) -> DataFrame:
    """Preview the lines that an extract on the run date would add, remove or change, before it is loaded.

    A line is changed if any pricing column differs: its terms, ad-server id, package or type. For each side, the
    greatest row missing from the other side is shown. Rows with a null placement number are treated as one line.
    """
    prior_snapshots = plan.filter(F.col("snapshot_date") < run_date)
    extract = flatten_plan(source, client, run_date, since=since, media=media)
    is_new = F.col("snapshot_date") == run_date
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    version = F.struct((in_old != in_new).alias("differs"), *_PRICING_COLUMNS)
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        get_current_plan(prior_snapshots)
        .unionByName(extract)
        .withColumns(
            {name: normalize_text(name) for name in ("cost_method", "package_type")}
        )
        .groupBy(*PLAN_LINE_KEYS, *_PRICING_COLUMNS)
        .agg(F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias("in_new"))
        .groupBy(*PLAN_LINE_KEYS)
        .agg(
            F.max(F.when(in_old, version)).alias("old"),
            F.max(F.when(in_new, version)).alias("new"),
        )
        .filter(F.col("old.differs") | F.col("new.differs"))
        .select(
            F.lit(run_date).alias("snapshot_date"),
            *PLAN_LINE_KEYS,
            get_latest_snapshot_date(prior_snapshots).alias("previous_date"),
            change_type.alias("change_type"),
            *(
                F.col(side)[name].alias(f"{side}_{label}")
                for label, name in _DISPLAY_COLUMNS.items()
                for side in ("old", "new")
            ),
        )
    )


def child_count_dilution(plan: DataFrame) -> DataFrame:
    """Compute the ratio of each package's table-wide child count to its actual child count in each month."""
    monthly_counts = (
        get_current_plan(plan)
        .groupBy("package_id", "month_label")
        .agg(
            F.count("*").alias("month_children"),
            F.count("adserver_placement_id").alias("trafficked_children"),
        )
    )
    table_counts = count_package_children(plan).withColumnRenamed(
        "child_num", "table_children"
    )
    dilution = F.col("table_children") / F.col("month_children")
    return skew_join(monthly_counts, table_counts, ["package_id"]).withColumn(
        "dilution", dilution
    )


def budget_by_quarter(source: DataFrame) -> DataFrame:
    """Sum planned cost by client, medium, product and fiscal quarter.

    A package's cost is taken from its header; its children count only in months that have no header.
    """
    df = source.filter(
        F.col("month_start").isNotNull() & F.col("package_type").isNotNull()
    )
    with_header_flag = skew_join(
        df.distinct(), _get_header_months(df), ["package_id", "month_start"], "left"
    )
    quarter = fiscal_quarter("month_start")
    cost = F.col("planned_cost")
    return (
        with_header_flag.filter(is_header() | F.col("header_in_month").isNull())
        .groupBy(
            *(
                normalize_text(name).alias(name)
                for name in ("client", "media", "product")
            ),
            fiscal_year("month_start").alias("fiscal_year"),
        )
        .agg(
            *(
                money_total(F.when(quarter == number, cost)).alias(f"q{number}_cost")
                for number in (1, 2, 3, 4)
            ),
            money_total(cost).alias("total_cost"),
        )
    )
