"""Derive report run outcomes from the status polling log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.functions.dates import week_start
from spendmatch.functions.measures import total
from spendmatch.functions.run_status import DEADLINE_SECONDS, PROCESSING, poll_outcome
from spendmatch.operators.skew import skew_join


def _select_outcome_poll(deadline_seconds: int) -> Column:
    poll = F.struct("polled_at", "report_id", "elapsed_seconds", "status")
    return F.coalesce(
        F.min(F.when(poll_outcome(deadline_seconds) != "pending", poll)), F.max(poll)
    )


def resolve_run_outcomes(
    polls: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Return one poll per run, with its ``outcome`` and the run's ``first_polled_at`` timestamp.

    Selects the earliest non-pending poll, falling back to the latest poll. The selection is associative, so
    resolved runs can be resolved again together with polls that arrive later.
    """
    return (
        polls.groupBy("file_id")
        .agg(
            _select_outcome_poll(deadline_seconds).alias("poll"),
            F.min("polled_at").alias("first_polled_at"),
        )
        .select("file_id", "poll.*", "first_polled_at")
        .withColumn("outcome", poll_outcome(deadline_seconds))
    )


def _join_checks_to_runs(polls: DataFrame, deadline_seconds: int) -> DataFrame:
    """Join each distinct poll timestamp, as ``checked_at``, to its resolved run."""
    poll_times = polls.select(
        "file_id", F.col("polled_at").alias("checked_at")
    ).distinct()
    return skew_join(
        poll_times, resolve_run_outcomes(polls, deadline_seconds), ["file_id"]
    )


def run_outcomes(
    polls: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Return each run's outcome and the number of distinct polls it took to reach it."""
    return (
        _join_checks_to_runs(polls, deadline_seconds)
        .groupBy("file_id", "report_id", "outcome", "status", "elapsed_seconds")
        .agg(F.count_if(F.col("checked_at") <= F.col("polled_at")).alias("polls"))
    )


def polling_efficiency(
    polls: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Summarize polling overhead and detection latency by run start date.

    Short intervals consume request quota, and polls after the outcome is known are wasted. Long intervals delay
    detection: ``unnoticed_seconds`` is an upper bound on the total time the day's ready reports went undetected.
    """
    checked_at = F.col("checked_at")
    resolved_at = F.col("polled_at")
    last_interval = (
        resolved_at - F.max(F.when(checked_at < resolved_at, checked_at))
    ).cast("long")
    return (
        _join_checks_to_runs(polls, deadline_seconds)
        .groupBy(
            "file_id",
            "outcome",
            "polled_at",
            F.col("first_polled_at").cast("date").alias("run_date"),
        )
        .agg(
            F.count("*").alias("checks"),
            F.count_if(checked_at > resolved_at).alias("wasted_checks"),
            F.when(F.col("outcome") == "ready", last_interval).alias(
                "unnoticed_seconds"
            ),
        )
        .groupBy("run_date")
        .agg(
            F.count("*").alias("runs"),
            *(
                total(name).alias(name)
                for name in ("checks", "wasted_checks", "unnoticed_seconds")
            ),
        )
    )


def stale_statuses(polls: DataFrame, files: DataFrame) -> DataFrame:
    """Find files whose latest poll returned a terminal status that differs from their catalog status.

    A request for such a file is either rejected although the file is ready, or routed to a download that fails.
    """
    latest_polls = (
        polls.groupBy("file_id")
        .agg(
            F.max_by("status", "polled_at").alias("checked_status"),
            F.max("polled_at").alias("checked_at"),
        )
        .filter(F.col("checked_status") != PROCESSING)
    )
    catalog = files.select(
        "file_id", "report_id", F.col("status").alias("catalog_status")
    )
    return catalog.join(latest_polls, "file_id").filter(
        ~F.col("catalog_status").eqNullSafe(F.col("checked_status"))
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Return one row per report, even if it is visible to multiple profiles."""
    return reports.groupBy("report_id").agg(
        *(F.min(name).alias(name) for name in ("report_type", "report_name"))
    )


def wait_times(
    polls: DataFrame, reports: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Compute outcome counts and the exact median and 95th percentile wait time per report type and week.

    Percentiles are computed from a histogram of whole seconds, so each window partition holds one row per
    distinct wait time instead of one per run.
    """
    group_keys = ["report_type", "week_start"]
    outcomes = ("ready", "failed", "overdue")
    histogram = (
        skew_join(
            resolve_run_outcomes(polls, deadline_seconds),
            deduplicate_reports(reports),
            ["report_id"],
            "left",
        )
        .groupBy(
            "report_type",
            week_start(F.col("first_polled_at").cast("date")).alias("week_start"),
            F.when(F.col("outcome") == "ready", F.col("elapsed_seconds")).alias("wait"),
        )
        .agg(
            F.count("*").alias("runs"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
        )
    )
    group_window = Window.partitionBy(*group_keys)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("ready_so_far") * 100 >= F.col("ready_in_all") * percent,
                F.col("wait"),
            )
        )

    return (
        histogram.withColumn(
            "ready_so_far", F.sum("ready").over(group_window.orderBy("wait"))
        )
        .withColumn("ready_in_all", F.sum("ready").over(group_window))
        .groupBy(*group_keys)
        .agg(
            total("runs").alias("runs"),
            *(total(name).alias(f"{name}_runs") for name in outcomes),
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
        )
    )
