"""Predict which report runs will miss the deadline, so that they can be started earlier.

Timeouts are rare, but every run provides a duration. The model therefore predicts log duration from
features available at the start of a run, then applies a per-report correction. The risk is the
probability that the duration exceeds the deadline, given the residuals of past runs.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spendmatch import schemas
from spendmatch.functions.run_status import DEADLINE_SECONDS
from spendmatch.models.regression import fit_regression, load_regression, report_metrics
from spendmatch.operators.report_runs import deduplicate_reports, resolve_run_outcomes
from spendmatch.operators.skew import skew_join, with_running_totals
from spendmatch.sources.scratch import materialize
from spendmatch.sources.stores import read_table
from spendmatch.sources.writers import write_table

# Shrinkage for per-report corrections: the regression's prediction is weighted as this many of a report's own runs.
PRIOR_RUNS = 2

_MIN_SPREAD = 0.1
_REPORT_STATS_SCHEMA = schemas.build_schema(
    report_id=schemas.LONG, runs=schemas.LONG, excess=DoubleType(), squares=DoubleType()
)


def get_finished_runs(
    polls: DataFrame, reports: DataFrame, files: DataFrame
) -> DataFrame:
    """Return runs that ended ready or overdue, with ``tokens`` encoding the features available at their start."""
    runs = resolve_run_outcomes(polls).filter(F.col("outcome").isin("ready", "overdue"))
    runs = runs.join(
        files.select("file_id", "file_format", "date_range"), "file_id", "left"
    )
    days_covered = F.datediff("date_range.end_date", "date_range.start_date") + 1
    features = {
        "type": F.col("report_type"),
        "format": F.lower("file_format"),
        "span": F.floor(F.log2(days_covered)),
        "weekday": F.weekday("first_polled_at"),
    }
    tokens = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    )
    return skew_join(runs, deduplicate_reports(reports), ["report_id"], "left").select(
        "file_id",
        "report_id",
        "first_polled_at",
        "elapsed_seconds",
        (F.col("outcome") == "overdue").alias("overdue"),
        F.array(F.lit("*"), *tokens).alias("tokens"),
    )


def train_duration_model(runs: DataFrame, model_path: str) -> None:
    """Fit and save the log-duration regression, along with per-report residual statistics."""
    examples = runs.withColumns(
        {
            "label": F.log1p(F.greatest("elapsed_seconds", F.lit(0))),
            "weight": F.lit(1.0),
        }
    )
    fit_regression(examples, model_path)
    residual = F.col("label") - F.col("prediction")
    report_stats = (
        load_regression(runs.sparkSession, model_path)
        .transform(examples)
        .groupBy("report_id")
        .agg(
            F.count("*").alias("runs"),
            F.sum(residual).alias("excess"),
            F.sum(residual * residual).alias("squares"),
        )
    )
    write_table(report_stats, model_path, "report_records")


def predict_timeout_risk(runs: DataFrame, model_path: str) -> DataFrame:
    """Score runs with a saved model, adding a ``risk`` between 0 and 1."""
    spark = runs.sparkSession
    report_stats = read_table(
        spark, f"{model_path}/report_records", _REPORT_STATS_SCHEMA
    )
    rmse = report_stats.select(
        F.greatest(F.sqrt(F.sum("squares") / F.sum("runs")), F.lit(_MIN_SPREAD))
    ).scalar()
    corrections = report_stats.select(
        "report_id",
        (F.col("excess") / (F.col("runs") + PRIOR_RUNS)).alias("correction"),
    )
    log_margin = (
        math.log1p(DEADLINE_SECONDS)
        - F.col("prediction")
        - F.coalesce("correction", F.lit(0.0))
    )
    logistic_scale = rmse * math.sqrt(3) / math.pi
    predictions = (
        load_regression(spark, model_path)
        .transform(runs)
        .select(*runs.columns, "prediction")
    )
    return skew_join(predictions, corrections, ["report_id"], "left").select(
        *runs.columns, (1 / (1 + F.exp(log_margin / logistic_scale))).alias("risk")
    )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the fraction of (overdue, ready) pairs that ``risk`` ranks correctly, with ties counting half.

    Pairs are counted with a running total to avoid a cross join.
    """
    overdue = F.col("overdue_runs")
    ready = F.col("ready_runs")
    counts_by_risk = scored.groupBy("risk").agg(
        F.count_if("overdue").alias("overdue_runs"),
        F.count_if(~F.col("overdue")).alias("ready_runs"),
    )
    concordant_pairs = F.sum(overdue * (F.col("ready_so_far") - ready / 2))
    return with_running_totals(
        counts_by_risk, group_by=[], order_by=["risk"], ready=ready
    ).agg(
        F.sum(overdue).alias("overdue_runs"),
        F.sum(ready).alias("ready_runs"),
        F.try_divide(
            concordant_pairs, F.sum(overdue).cast("double") * F.sum(ready)
        ).alias("rightly_ordered"),
    )


def evaluate_timeout_model(
    spark: SparkSession,
    polls: str,
    reports: str,
    files: str,
    out: str,
    holdout_from: date,
) -> DataFrame:
    """Train on runs started before ``holdout_from``, then score and write the holdout runs and report ROC AUC.

    If the training set is empty, every run gets a risk of 0.5.
    """
    inputs = {
        polls: schemas.FILE_POLLS,
        reports: schemas.REPORTS,
        files: schemas.REPORT_FILES,
    }
    runs = materialize(
        get_finished_runs(*(read_table(spark, *table) for table in inputs.items())),
        "finished-runs",
    )
    is_training = F.col("first_polled_at").cast("date") < holdout_from
    model_path = f"{out}/duration_model"
    if runs.filter(is_training).isEmpty():
        scored = runs.withColumn("risk", F.lit(0.5))
    else:
        train_duration_model(runs.filter(is_training), model_path)
        scored = predict_timeout_risk(runs.filter(~is_training), model_path)
    saved_scores = write_table(
        scored.select("file_id", "overdue", "risk"), out, "timeout_risks"
    )
    report_metrics(compute_roc_auc(saved_scores), out, "timeout_risk_quality")
    return saved_scores
