"""Jobs that load reports and plan extracts into the stored tables.

Each load is recorded on completion, along with its source file names. Rerunning any of these jobs
therefore does only the outstanding work: it completes an interrupted load and ingests late-arriving files.
By default, rejected rows are written to ``_quarantine`` inside the table's folder.
"""

import logging
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.file_names import to_raw_name, parse_run_date
from spendmatch.operators import parsing
from spendmatch.operators.flattening import INTERACTIVE, flatten_plan
from spendmatch.plans.report_files import read_staged_reports
from spendmatch.sources import stores
from spendmatch.sources.append_table import AppendTable
from spendmatch.sources.database import DatabaseTable, read_by_position
from spendmatch.sources.scratch import cached, materialize
from spendmatch.sources.stores import read_table
from spendmatch.sources.text_files import open_files
from spendmatch.sources.writers import is_clustered, write_small_table, write_table

log = logging.getLogger(__name__)


class MissingReportError(FileNotFoundError):
    """Raised when no report has landed for the run date."""


def import_delivery(spark: SparkSession, source: str, table: str) -> None:
    """Bootstrap a delivery table from existing Parquet data, shuffling only if it is not clustered by business date."""
    delivery = stores.delivery_table(spark, table)
    source_df = read_table(spark, source, schemas.DELIVERY)
    delivery.append(
        source_df, "history", shuffle=not is_clustered(source_df, delivery.partition_by)
    )


def import_plan(spark: SparkSession, source: str, table: str) -> None:
    """Bootstrap a plan table from existing Parquet data."""
    stores.plan_table(spark, table).append(
        read_table(spark, source, schemas.PLAN), "history"
    )


def pull_delivery(
    spark: SparkSession, source: DatabaseTable, table: str, business_date: date
) -> None:
    """Bootstrap a delivery table from a database table that has the 13 report columns, in order.

    The source does not record which report each row came from, so all rows get the given business date.
    """
    source_df = read_by_position(spark, source, schemas.REPORT_ROW).withColumn(
        "business_date", F.lit(business_date)
    )
    stores.delivery_table(spark, table).append(source_df, "history")


def pull_plan(spark: SparkSession, source: DatabaseTable, table: str) -> None:
    """Bootstrap a plan table from a database table that has the 14 extract columns, in order."""
    stores.plan_table(spark, table).append(
        read_by_position(spark, source, schemas.PLAN), "history"
    )


def _get_quarantine_path(table: AppendTable, quarantine: str | None) -> str:
    return quarantine or f"{table.path}/_quarantine"


def append_parsed(
    table: AppendTable,
    parsed: DataFrame,
    text_column: str,
    load_name: str,
    quarantine: str | None = None,
    source_files: DataFrame | None = None,
) -> None:
    """Quarantine rejected lines or records, then append the valid rows under ``load_name``."""
    rejected_text = F.when(F.col("reason").isNotNull(), F.col(text_column))
    with cached(parsed.withColumn(text_column, rejected_text)) as df:
        rejects_path = (
            f"{_get_quarantine_path(table, quarantine)}/rejected_{text_column}s"
        )
        if reject_count := write_small_table(
            parsing.select_rejected_rows(df, text_column),
            rejects_path,
            f"load={load_name}",
        ).count():
            log.warning(
                "%s: load %s rejected %d %ss; see %s",
                table.path,
                load_name,
                reject_count,
                text_column,
                rejects_path,
            )
        table.append(
            parsing.select_valid_rows(df, table.schema), load_name, source_files
        )


def find_unloaded_files(table: AppendTable, listing: DataFrame) -> DataFrame:
    """Return the files in ``listing`` that no completed load has ingested."""
    new_files = listing.join(table.source_files(), "file_name", "left_anti")
    return materialize(new_files.hint("rebalance"), "new-files")


def get_next_file_load_name(table: AppendTable) -> str:
    """Return the next file load name. An interrupted load's name is reused, so its partial output is overwritten."""
    return f"files-{sum(load_name.startswith('files-') for load_name in table.finished_loads()) + 1:06d}"


def load_reports(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str | None = None,
    staging: str | None = None,
    run_date: date | None = None,
    leading: int = parsing.LEADING_LINES,
    trailing: int = parsing.TRAILING_LINES,
) -> AppendTable:
    """Append raw reports from a landing folder or archive to the delivery table, and return the table.

    Files not named like reports are listed in the quarantine. If ``run_date`` is set, only that day's reports are
    loaded, and ``MissingReportError`` is raised if there are none. If ``staging`` is set, the trimmed lines are
    written there first. ``leading`` and ``trailing`` are the number of lines to skip before and after the data rows.
    """
    delivery = stores.delivery_table(spark, table)
    landed = open_files(spark, landing, f"_{run_date}_raw.csv" if run_date else "")
    if run_date and landed.listing.filter(F.col("file_bytes") > 0).isEmpty():
        raise MissingReportError(f"No report for {run_date} has landed in {landing}")
    new_files = find_unloaded_files(delivery, landed.listing)
    is_report = parse_run_date("file_name").isNotNull()
    if not run_date:
        skipped = new_files.filter(~is_report).select("file_name")
        write_table(
            skipped, _get_quarantine_path(delivery, quarantine), "skipped_files"
        )

    if reports := landed.only(new_files.filter(is_report)):
        load_name = get_next_file_load_name(delivery)
        lines = reports.lines()
        if staging:
            lines = write_table(
                parsing.trim_lines(lines, leading, trailing),
                f"{staging}/delivery",
                f"load={load_name}",
            )
        parsed = parsing.parse_reports(lines, leading, trailing)
        append_parsed(delivery, parsed, "line", load_name, quarantine, reports.listing)
    return delivery


def load_staged_reports(
    spark: SparkSession, staging: str, table: str, quarantine: str | None = None
) -> AppendTable:
    """Append any staged reports not yet loaded to the delivery table, and return the table.

    Staged reports have no preamble, header or footer, so fields are mapped by position. They also have no line
    numbers, so a rejected line is identified by its raw file name and text.
    """
    delivery = stores.delivery_table(spark, table)
    lineage_columns = {
        "file_name": to_raw_name("clean_name", "business_date"),
        "line_no": F.lit(None).cast("long"),
    }
    lines = read_staged_reports(spark, staging).withColumns(lineage_columns)
    lines = lines.join(delivery.source_files(), "file_name", "left_anti")
    if not lines.isEmpty():
        parsed = parsing.parse_csv(lines, "line", schemas.REPORT_ROW)
        files = lines.select("file_name").distinct()
        append_parsed(
            delivery,
            parsed,
            "line",
            get_next_file_load_name(delivery),
            quarantine,
            files,
        )
    return delivery


def load_plan_files(
    spark: SparkSession, staging: str, table: str, quarantine: str | None = None
) -> AppendTable:
    """Append the CSV plan extracts in a folder to the plan table, and return the table.

    Column names vary between planning teams, so the header line is skipped and fields are mapped by position.
    """
    plan = stores.plan_table(spark, table)
    staged = open_files(spark, staging)
    if extracts := staged.only(find_unloaded_files(plan, staged.listing)):
        parsed = parsing.parse_plan_records(
            extracts.records(skip_lines=1, cut_unclosed=True)
        )
        append_parsed(
            plan,
            parsed,
            "record",
            get_next_file_load_name(plan),
            quarantine,
            extracts.listing,
        )
    return plan


def get_extract_load_name(client: str, run_date: date) -> str:
    """Return the load name for a client's plan extract on ``run_date``."""
    return f"extract-{run_date}-{sha256(client.lower().rstrip(' ').encode()).hexdigest()[:12]}"


def load_plan(
    spark: SparkSession,
    plan_source: str,
    table: str,
    client: str,
    since: date,
    run_date: date,
    staging: str | None = None,
    media: str = INTERACTIVE,
) -> AppendTable:
    """Append a client's flattened plan to the plan table as the ``run_date`` snapshot, and return the table.

    The extract is fully staged before the table is modified, so a failed extract appends nothing.
    """
    plan = stores.plan_table(spark, table)
    load_name = get_extract_load_name(client, run_date)
    if not plan.has_finished(load_name):
        source = read_table(spark, plan_source, schemas.PLAN_SOURCE)
        extract = flatten_plan(source, client, run_date, since=since, media=media)
        staging = staging or f"{table}/_staging"
        plan.append(
            write_table(extract, f"{staging}/plan", f"load={load_name}"), load_name
        )
    return plan


def daily_load(
    spark: SparkSession,
    landing: str,
    plan_source: str,
    delivery_table: str,
    plan_table: str,
    staging: str,
    client: str,
    since: date,
    run_date: date,
    media: str = INTERACTIVE,
    leading: int = parsing.LEADING_LINES,
    trailing: int = parsing.TRAILING_LINES,
) -> None:
    """Load the reports for ``run_date``, then a new plan snapshot. A retry skips completed loads."""
    load_reports(
        spark,
        landing,
        delivery_table,
        staging=staging,
        run_date=run_date,
        leading=leading,
        trailing=trailing,
    )
    load_plan(spark, plan_source, plan_table, client, since, run_date, staging, media)
