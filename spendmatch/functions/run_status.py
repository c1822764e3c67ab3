"""Expressions for classifying the polled status of a report run."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting service statuses for finished and running reports, and the timeout for a run.
AVAILABLE = "REPORT_AVAILABLE"
PROCESSING = "PROCESSING"
DEADLINE_SECONDS = 3600


def is_available() -> Column:
    """Check whether the row's ``status`` indicates that the file is ready to download."""
    return F.col("status") == AVAILABLE


def poll_outcome(deadline_seconds: int = DEADLINE_SECONDS) -> Column:
    """Classify a poll as ``ready``, ``failed``, ``overdue`` or ``pending``. Finished reports are ready even if late."""
    return (
        F.when(is_available(), "ready")
        .when(~F.col("status").eqNullSafe(PROCESSING), "failed")
        .when(F.col("elapsed_seconds") > deadline_seconds, "overdue")
        .otherwise("pending")
    )
