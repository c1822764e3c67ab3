"""Run a report on stored tables and write the result.

A report is an operator whose DataFrame parameters are named after its input tables. Reports that take
a ``bill`` read the stored bill, so a full monthly review prices delivery only once.
"""

from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from spendmatch import schemas
from spendmatch.models.projection import project_month_end
from spendmatch.operators import (
    activity,
    audit,
    buys,
    catalog,
    delivery_review,
    linking,
    listings,
    name_matching,
    pacing,
    plan_review,
    report_review,
    report_runs,
    repricing,
    restatement,
    snapshots,
    statements,
    timelines,
)
from spendmatch.sources.stores import read_plan, read_table
from spendmatch.sources.text_files import open_files
from spendmatch.sources.writers import export_csv, write_table

Report = Callable[..., DataFrame]

REPORTS: tuple[Report, ...] = (
    statements.rule_summary,
    statements.fiscal_subtotals,
    statements.top_placements,
    statements.cpm_quantiles,
    audit.terms_mismatches,
    audit.double_charges,
    audit.audit_sample,
    audit.unplanned_delivery,
    audit.undelivered_plan,
    name_matching.suggest_matches,
    repricing.restatement_credits,
    repricing.late_true_ups,
    repricing.overbilling,
    buys.flat_fee_recovery,
    buys.allocate_package_fees,
    buys.overdelivery,
    buys.capped_spend,
    buys.shortfall_carryover,
    pacing.budget_pacing,
    project_month_end,
    delivery_review.arrival_lag,
    delivery_review.anomalies,
    restatement.overcount,
    timelines.flights,
    timelines.weekly_performance,
    activity.heavy_placements,
    snapshots.snapshot_diff,
    plan_review.pending_changes,
    plan_review.child_count_dilution,
    plan_review.budget_by_quarter,
    linking.linked_groups,
    report_review.missing_days,
    catalog.landing_check,
    catalog.report_changes,
    listings.paging_check,
    report_runs.wait_times,
    report_runs.polling_efficiency,
    report_runs.stale_statuses,
)


def _read_pages(spark: SparkSession, path: str) -> DataFrame:
    return listings.parse_pages(read_table(spark, path, schemas.CATALOG_PAGES))


def _list_landed(spark: SparkSession, location: str) -> DataFrame:
    return open_files(spark, location).listing


_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "bill": partial(read_table, schema=schemas.BILL),
    "delivery": partial(read_table, schema=schemas.DELIVERY),
    "plan": read_plan,
    "source": partial(read_table, schema=schemas.PLAN_SOURCE),
    "polls": partial(read_table, schema=schemas.FILE_POLLS),
    "reports": partial(read_table, schema=schemas.REPORTS),
    "files": partial(read_table, schema=schemas.REPORT_FILES),
    "pages": _read_pages,
    "landed": _list_landed,
}


def run_report(
    spark: SparkSession,
    report: Report,
    out: str | None = None,
    file_format: Literal["parquet", "csv"] = "parquet",
    **arguments: object,
) -> DataFrame:
    """Run a report on the tables at the given paths. If ``out`` is set, write the result there under the report name."""
    tables = {
        name: _READERS[name](spark, location)
        for name, location in arguments.items()
        if name in _READERS
    }
    result = report(**arguments | tables)
    if out and file_format == "parquet":
        return write_table(result, out, report.__name__)
    if out:
        export_csv(result, out, report.__name__)
    return result
