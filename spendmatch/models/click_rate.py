"""Predict the click-through rate of each placement.

Placement names encode the format and publisher, the strongest predictors for a new placement. A regression on
name tokens provides the prior, and the placement's observed rate gains weight as its history grows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.measures import total
from spendmatch.functions.text import extract_distinct_words
from spendmatch.models.regression import fit_regression, load_regression, report_metrics
from spendmatch.operators.rollup import PLACEMENT_DAY_KEYS, drop_null_keys
from spendmatch.sources.scratch import materialize
from spendmatch.sources.stores import read_table
from spendmatch.sources.writers import write_table

# Strength of the name-based prior, as a pseudo-count of clicks.
PRIOR_CLICKS = 10

_HISTORY_SCHEMA = schemas.build_schema(
    placement_id=schemas.LONG,
    placement=schemas.TEXT,
    past_impressions=schemas.LONG,
    past_clicks=schemas.LONG,
)


def aggregate_placement_days(delivery: DataFrame) -> DataFrame:
    """Return total impressions, total clicks and a placement name for each placement day."""
    measures = (total(name).alias(name) for name in ("impressions", "clicks"))
    return (
        drop_null_keys(delivery)
        .groupBy(*PLACEMENT_DAY_KEYS)
        .agg(*measures, F.min("placement").alias("placement"))
    )


def _filter_valid_days(days: DataFrame) -> DataFrame:
    return days.filter(
        (F.col("impressions") > 0) & F.col("clicks").between(0, F.col("impressions"))
    )


def _tokens() -> Column:
    """Tokenize the placement name, appending a constant token so that unnamed placements can also be fitted."""
    return F.array_append(
        extract_distinct_words(F.coalesce("placement", F.lit(""))), "*"
    )


def train_click_model(days: DataFrame, model_path: str) -> None:
    """Save each placement's historical totals, then fit and save a regression of log click rate on name tokens."""
    totals = (
        _filter_valid_days(days)
        .groupBy("placement_id")
        .agg(
            F.min("placement").alias("placement"),
            F.sum("impressions").alias("past_impressions"),
            F.sum("clicks").alias("past_clicks"),
        )
    )
    smoothed_clicks = F.col("past_clicks") + 0.5
    examples = write_table(totals, model_path, "placement_history").select(
        _tokens().alias("tokens"),
        F.log(smoothed_clicks / (F.col("past_impressions") + 1)).alias("label"),
        (smoothed_clicks / (smoothed_clicks + PRIOR_CLICKS)).alias("weight"),
    )
    fit_regression(examples, model_path)


def predict_click_rates(days: DataFrame, model_path: str) -> DataFrame:
    """Score valid placement days with a saved model, adding ``predicted_rate`` and the overall ``baseline_rate``."""
    spark = days.sparkSession
    history = read_table(
        spark, f"{model_path}/placement_history", _HISTORY_SCHEMA
    ).drop("placement")
    placements = (
        days.groupBy("placement_id")
        .agg(F.min("placement").alias("placement"))
        .withColumn("tokens", _tokens())
    )
    prior_rate = F.exp(F.least("prediction", F.lit(0.0)))
    smoothed_rate = (F.col("past_clicks") + PRIOR_CLICKS) / (
        F.col("past_impressions") + PRIOR_CLICKS / prior_rate
    )
    overall_rate = history.select(
        F.sum("past_clicks") / F.sum("past_impressions")
    ).scalar()
    rates = (
        load_regression(spark, model_path)
        .transform(placements)
        .select("placement_id", "prediction")
        .join(history, "placement_id", "left")
        .fillna(0, ["past_impressions", "past_clicks"])
        .select(
            "placement_id",
            overall_rate.alias("baseline_rate"),
            smoothed_rate.alias("predicted_rate"),
        )
    )
    return _filter_valid_days(days).drop("placement").join(rates, "placement_id")


def evaluate_click_model(
    spark: SparkSession, delivery: str, out: str, holdout_from: date
) -> DataFrame:
    """Train on days before ``holdout_from``, write predictions for the holdout days and report error metrics.

    If there is no training data, no model is fitted and the result is empty.
    """
    delivery_df = read_table(spark, delivery, schemas.DELIVERY)
    model_path = f"{out}/click_rate_model"
    days = materialize(aggregate_placement_days(delivery_df), "click-days")
    is_train = F.col("delivery_date") < holdout_from
    train = days.filter(is_train)
    test = days.filter(~is_train)
    if _filter_valid_days(train).isEmpty():
        return (
            test.drop("placement")
            .withColumns({"baseline_rate": F.lit(0.0), "predicted_rate": F.lit(0.0)})
            .limit(0)
        )

    train_click_model(train, model_path)
    scored = write_table(
        predict_click_rates(test, model_path), out, "expected_click_rates"
    )
    errors = (
        F.sum(F.abs(F.col("clicks") - F.col(rate_col) * F.col("impressions"))).alias(
            metric_name
        )
        for rate_col, metric_name in (
            ("predicted_rate", "model_error"),
            ("baseline_rate", "baseline_error"),
        )
    )
    report_metrics(
        scored.agg(F.count("*").alias("days_checked"), *errors),
        out,
        "click_rate_quality",
    )
    return scored
