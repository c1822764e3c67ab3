"""Command-line interface with one subcommand per job and report. Options are derived from function signatures."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendmatch.models import (
    accruals,
    click_rate,
    forecast,
    projection,
    segments,
    timeout_risk,
)
from spendmatch.plans import (
    billing,
    catalog,
    delivery,
    invoicing,
    loads,
    planning,
    report_files,
)
from spendmatch.plans.reports import REPORTS, run_report
from spendmatch.session import build_session
from spendmatch.sources.database import DatabaseTable
from spendmatch.sources.upsert_table import superseded_folders
from spendmatch.streaming import (
    billing as live_billing,
    delivery as live_delivery,
    ingest,
    planning as live_planning,
    report_runs,
)

JOBS: tuple[Callable, ...] = (
    loads.import_delivery,
    loads.import_plan,
    loads.pull_delivery,
    loads.pull_plan,
    loads.load_reports,
    loads.load_staged_reports,
    loads.load_plan_files,
    loads.load_plan,
    loads.daily_load,
    report_files.stage_reports,
    report_files.trim_reports,
    report_files.write_rejects,
    report_files.check_footers,
    planning.pull_planning_view,
    planning.export_monthly_plan,
    planning.export_fiscal_plan,
    planning.store_client_plans,
    planning.query_plan,
    planning.publish_current_plan,
    planning.refresh_plan_month,
    planning.write_terms_history,
    planning.check_plan,
    delivery.write_rollup,
    delivery.update_rollup,
    delivery.import_restated_delivery,
    delivery.upsert_reports,
    delivery.check_delivery,
    delivery.write_name_history,
    delivery.summarise_activity,
    billing.export_bill,
    billing.store_bill,
    billing.update_bill,
    billing.load_and_bill,
    billing.rebill,
    billing.export_statements,
    invoicing.invoice_clients,
    invoicing.close_months,
    catalog.resolve_requests,
    catalog.plan_report_runs,
    catalog.review_report_runs,
    catalog.load_requested_reports,
    catalog.write_manifest,
    catalog.store_listings,
    catalog.import_file_catalog,
    catalog.merge_file_catalog,
    ingest.stream_reports,
    live_delivery.stream_campaign_totals,
    live_delivery.stream_newest_figures,
    live_billing.stream_bill,
    live_billing.stream_goal_alerts,
    live_planning.stream_plan_register,
    report_runs.stream_run_outcomes,
    report_runs.stream_download_delays,
    forecast.write_forecast,
    projection.write_projection,
    click_rate.evaluate_click_model,
    accruals.write_accruals,
    segments.segment_placements,
    timeout_risk.evaluate_timeout_model,
    superseded_folders,
)

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    dict: json.loads,
    DataFrame: str,
    DatabaseTable: DatabaseTable.from_file,
}

# Help text for options that have the same meaning in every command.
_HELP = {
    "landing": "folder or archive of raw reports",
    "landed": "folder or archive of raw reports",
    "delivery": "stored delivery",
    "delivery_table": "the delivery table that the load jobs keep",
    "plan": "stored plan snapshots",
    "plan_table": "the plan table that the load jobs keep",
    "plan_source": "the planning view, as Parquet",
    "bill": "a stored bill",
    "polls": "the log of status checks",
    "pages": "saved pages of catalog listings",
    "files": "the catalog's list of report files",
    "arrivals": "Parquet folder or loaded table to follow",
    "table": "the table that this job keeps",
    "out": "folder for the results",
    "staging": "folder for files on their way into a table",
    "quarantine": "folder for input that cannot be used",
    "checkpoint": "folder in which the stream records its progress",
    "every": "keep running, with a batch at this interval, such as '5 minutes'",
    "grain": "what a new table is partitioned by",
    "media": "the medium whose plan rows count",
    "exclude": "leave out campaigns whose name contains this",
    "leading": "lines, or records, before a report's rows",
    "trailing": "lines, or records, after a report's rows",
    "run_date": "day of the run, as yyyy-mm-dd",
    "since": "first day of the first month",
    "month": "first day of the month",
    "holdout_from": "first day that the model may not learn from",
    "cutoff": "last day whose data counts as known",
}


def _add_options(
    command: argparse.ArgumentParser, parameters: Iterable[inspect.Parameter]
) -> None:
    for parameter in parameters:
        hint = parameter.annotation
        if get_origin(hint) is UnionType:
            (hint,) = set(get_args(hint)) - {NoneType}
        type_kwargs = (
            {"choices": get_args(hint)}
            if get_origin(hint) is Literal
            else {"type": _CONVERTERS[hint]}
        )
        help_text = _HELP.get(parameter.name, "")
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True, "help": help_text}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": f"{help_text} (default: %(default)s)",
            }
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}", **type_kwargs, **option_kwargs
        )


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], func: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(func).replace("``", "")
    command = add_parser(
        func.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    _add_options(
        command,
        (
            param
            for name, param in inspect.signature(func).parameters.items()
            if name != "spark"
        ),
    )
    return command


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendmatch",
        description="Load ad delivery and bill it against media plans.",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    jobs = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        _add_command(jobs.add_parser, job).set_defaults(job=job)

    reports = jobs.add_parser("report", help="Run one of the reports.").add_subparsers(
        required=True, metavar="report"
    )
    shared_params = inspect.signature(run_report).parameters
    for report in REPORTS:
        command = _add_command(reports.add_parser, report)
        _add_options(command, [shared_params["out"], shared_params["file_format"]])
        command.set_defaults(job=partial(run_report, report=report))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Streaming jobs process all available input and exit or, with ``--every``, run until stopped."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    show_rows = options.pop("show")
    if "out" in options and not (options["out"] or show_rows):
        parser.error("a report needs --out, or --show before the command")
    logging.basicConfig()
    logging.getLogger("spendmatch").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif isinstance(result, DataFrame) and show_rows:
        result.show(show_rows, truncate=False)
