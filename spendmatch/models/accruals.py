"""Estimate the cost of unpriced delivery so that a month can be closed before its plan is complete.

The model has two parts. The first identifies cost structures that are usually billed at zero. The second
regresses the log cost of the rest on the ad server's CPM price when available, and otherwise on volume,
active days and placement name tokens. All features come from the delivery side of the bill.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.dates import month_start
from spendmatch.functions.measures import nullable_money_sum
from spendmatch.functions.text import (
    normalize_text,
    equals_normalized,
    extract_distinct_words,
)
from spendmatch.models.regression import fit_regression, load_regression, report_metrics
from spendmatch.operators.billing import compute_current_bill
from spendmatch.sources.scratch import materialize
from spendmatch.sources.stores import read_plan, read_table
from spendmatch.sources.writers import write_table

# Cap on predicted log cost. It exceeds any real amount and keeps extreme extrapolations finite.
_MAX_LOG_COST = 50.0
_NUMERIC_FEATURES = ("log_impressions", "log_days")
_OUTPUT_COLUMNS = ("placement_id", "month_start", "impressions", "actual_cost")
_COST_STRUCTURE_SCHEMA = schemas.build_schema(
    structure=schemas.TEXT,
    months=schemas.LONG,
    free_months=schemas.LONG,
    cost=schemas.MONEY_SUM,
    served=schemas.LONG,
)


def aggregate_placement_months(bill: DataFrame) -> DataFrame:
    """Return one row per placement month with impressions. ``actual_cost`` is null if any of its rows is unpriced."""
    impressions = F.col("delivery_impressions")
    structure_col = "delivery_placement_cost_structure"
    cpm_rate = F.when(
        equals_normalized(structure_col, "CPM"),
        F.col("delivery_placement_rate").cast("double"),
    )
    peak_day = F.max(
        F.struct(impressions, normalize_text(structure_col).alias("structure"))
    )
    return (
        bill.dropna(subset=["delivery_placement_id", "delivery_date"])
        .withColumnRenamed("delivery_placement_id", "placement_id")
        .groupBy("placement_id", month_start("delivery_date").alias("month_start"))
        .agg(
            F.sum(impressions).alias("impressions"),
            F.when(
                F.count("delivered_cost") == F.count("*"),
                nullable_money_sum("delivered_cost"),
            ).alias("actual_cost"),
            F.coalesce(peak_day["structure"], F.lit("")).alias("structure"),
            F.avg(F.when(cpm_rate > 0, cpm_rate)).alias("cpm_rate"),
            F.count("*").alias("days"),
            F.min("delivery_placement").alias("placement"),
        )
        .filter(F.col("impressions") > 0)
    )


def _with_features(months: DataFrame) -> DataFrame:
    """Add regression features. The target is log cost minus ``log_quote``, the ad server's log price if available."""
    has_quote = F.col("cpm_rate").isNotNull()
    name_tokens = extract_distinct_words(F.coalesce("placement", F.lit("")))
    fallback_tokens = F.array_append(
        name_tokens, F.concat(F.lit("structure="), "structure")
    )
    return months.withColumns(
        {
            "tokens": F.array_append(
                F.when(has_quote, F.array(F.lit("quoted="))).otherwise(fallback_tokens),
                "*",
            ),
            "log_quote": F.coalesce(
                F.log(F.col("impressions") * F.col("cpm_rate") / 1000), F.lit(0.0)
            ),
            "log_impressions": F.when(has_quote, 0.0).otherwise(F.log("impressions")),
            "log_days": F.when(has_quote, 0.0).otherwise(F.log("days")),
        }
    )


def train_cost_model(priced_months: DataFrame, model_path: str) -> None:
    """Save totals per cost structure, then fit and save the regression on months with positive cost."""
    is_paid = F.col("actual_cost") > 0
    structure_totals = priced_months.groupBy("structure").agg(
        F.count("*").alias("months"),
        F.count_if(~is_paid).alias("free_months"),
        nullable_money_sum("actual_cost").alias("cost"),
        F.sum("impressions").alias("served"),
    )
    write_table(structure_totals, model_path, "structures")
    # Give free months a negligible weight so the regression can still be fitted when there are no paid months.
    examples = _with_features(priced_months).withColumns(
        {
            "label": F.when(
                is_paid, F.log("actual_cost") - F.col("log_quote")
            ).otherwise(0.0),
            "weight": F.when(is_paid, 1.0).otherwise(1e-9),
        }
    )
    fit_regression(examples, model_path, _NUMERIC_FEATURES)


def estimate_costs(months: DataFrame, model_path: str) -> DataFrame:
    """Score placement months with a saved model, adding ``estimated_cost`` and an average-price ``baseline_cost``."""
    spark = months.sparkSession
    structure_totals = read_table(
        spark, f"{model_path}/structures", _COST_STRUCTURE_SCHEMA
    )
    average_price = structure_totals.select(
        F.sum("cost").cast("double") / F.sum("served")
    ).scalar()
    free_flags = structure_totals.select(
        "structure", (F.col("free_months") * 2 > F.col("months")).alias("free")
    )
    paid_cost = F.exp(
        F.least(F.col("prediction") + F.col("log_quote"), F.lit(_MAX_LOG_COST))
    )
    scored = (
        load_regression(spark, model_path)
        .transform(_with_features(months))
        .join(free_flags, "structure", "left")
    )
    return scored.select(
        *_OUTPUT_COLUMNS,
        (F.col("impressions") * average_price).alias("baseline_cost"),
        F.when(F.col("free"), 0.0).otherwise(paid_cost).alias("estimated_cost"),
    )


def write_accruals(
    spark: SparkSession, delivery: str, plan: str, out: str, holdout_from: date
) -> DataFrame:
    """Train on fully priced months before ``holdout_from`` and write estimates for the rest, separately from the bill.

    If there is no training data, no model is fitted and the result is empty.
    """
    inputs = read_table(spark, delivery, schemas.DELIVERY), read_plan(spark, plan)
    bill = compute_current_bill(*inputs, spelled=False)
    months = materialize(aggregate_placement_months(bill), "placement-months")
    model_path = f"{out}/cost_model"
    is_train = F.col("actual_cost").isNotNull() & (F.col("month_start") < holdout_from)
    if months.filter(is_train).isEmpty():
        placeholder_cols = {"baseline_cost": F.lit(0.0), "estimated_cost": F.lit(0.0)}
        return months.select(*_OUTPUT_COLUMNS).withColumns(placeholder_cols).limit(0)

    train_cost_model(months.filter(is_train), model_path)
    estimates = write_table(
        estimate_costs(months.filter(~is_train), model_path), out, "cost_estimates"
    )
    errors = (
        F.sum(F.abs(F.col(cost_col) - F.col("actual_cost"))).alias(metric_name)
        for cost_col, metric_name in (
            ("estimated_cost", "model_error"),
            ("baseline_cost", "baseline_error"),
        )
    )
    report_metrics(
        estimates.agg(F.count("actual_cost").alias("months_checked"), *errors),
        out,
        "cost_estimate_quality",
    )
    return estimates
