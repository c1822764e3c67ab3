"""Flatten the planning view, so that every placement carries its purchase terms.

In the view, a package header holds the cost terms and its children reference it through ``package_id``.
Billing does not use the hierarchy and expects one row per placement and month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.dates import month_label
from spendmatch.functions.text import normalize_text, equals_normalized
from spendmatch.operators.skew import skew_join

INTERACTIVE = "Interactive"

# Columns inherited from a package header, in tie-break order for duplicate headers.
PACKAGE_TERM_COLUMNS = (
    "planned_cost",
    "planned_impressions",
    "placement_rate",
    "cost_method",
)


def is_header() -> Column:
    """Return true for a package header, false for a plan line, and null for a row without a type, which is neither."""
    return equals_normalized("package_type", "Package")


def select_plan(
    source: DataFrame,
    client: str | None,
    *,
    month: date | None = None,
    since: date | None = None,
    media: str = INTERACTIVE,
) -> DataFrame:
    """Filter the plan by medium and client (``None`` for all), for one ``month`` or from ``since`` onward."""
    if (month is None) == (since is None):
        raise ValueError("Give either a month or a first month.")
    if month is not None and month.day != 1:
        raise ValueError(f"A month is named by its first day, not by {month}.")
    matches_client = (
        F.col("client").isNotNull()
        if client is None
        else equals_normalized("client", client)
    )
    in_period = (
        F.col("month_start") == month
        if since is None
        else F.col("month_start") >= since
    )
    return source.filter(matches_client & equals_normalized("media", media) & in_period)


def filter_package_headers(source: DataFrame) -> DataFrame:
    return source.filter(is_header())


def filter_plan_lines(source: DataFrame) -> DataFrame:
    return source.filter(~is_header())


def inherit_package_terms(
    source: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the plan lines, replacing each line's terms with those of its package header.

    All terms are copied together, including nulls, and are not prorated. The header for the line's own month
    is used, falling back to the package's latest. Among duplicate headers, the one with the greatest terms is
    kept. Headers are deduplicated before the join, so lines never fan out. ``extra_keys`` are additional
    join keys on which a header and its lines must match.
    """
    package_keys = [*extra_keys, "package_id"]
    own_terms = F.struct(*PACKAGE_TERM_COLUMNS)
    monthly_terms = (
        filter_package_headers(source)
        .groupBy(*extra_keys, F.col("placement_key").alias("package_id"), "month_start")
        .agg(F.max(own_terms).alias("month_terms"))
    )
    latest_terms = monthly_terms.groupBy(*package_keys).agg(
        F.max_by("month_terms", "month_start").alias("latest_terms")
    )
    lines = skew_join(
        filter_plan_lines(source), monthly_terms, [*package_keys, "month_start"], "left"
    )
    lines = skew_join(lines, latest_terms, package_keys, "left")
    terms = F.coalesce("month_terms", "latest_terms", own_terms)
    return lines.withColumns(
        {name: terms[name] for name in PACKAGE_TERM_COLUMNS}
    ).select(*source.columns)


def to_snapshot(
    lines: DataFrame, run_date: date, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the snapshot date and month label, then select ``extra_columns`` and the stored plan's columns."""
    snapshot = lines.withColumns(
        {"snapshot_date": F.lit(run_date), "month_label": month_label("month_start")}
    )
    return snapshot.select(*extra_columns, *schemas.PLAN.names)


def flatten_plan(
    source: DataFrame,
    client: str,
    run_date: date,
    *,
    month: date | None = None,
    since: date | None = None,
    media: str = INTERACTIVE,
) -> DataFrame:
    """Build a client's plan extract for one ``month``, or for all months from ``since`` onward."""
    selected = select_plan(source, client, month=month, since=since, media=media)
    return to_snapshot(inherit_package_terms(selected), run_date)


def flatten_all_clients(
    source: DataFrame, run_date: date, since: date, media: str = INTERACTIVE
) -> DataFrame:
    """Build every client's extract in one pass, keyed by ``client_key``. Terms are never inherited across clients."""
    selected = select_plan(source, None, since=since, media=media).withColumn(
        "client_key", normalize_text("client")
    )
    return to_snapshot(
        inherit_package_terms(selected, ["client_key"]), run_date, ["client_key"]
    )
