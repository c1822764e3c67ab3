"""Shared helpers to fit, save and load regression models and report evaluation metrics."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch.sources.scratch import materialize
from spendmatch.sources.writers import write_table

log = logging.getLogger(__name__)

# Number of hash buckets. Feature hashing keeps the model size fixed without dropping any tokens.
HASHED_FEATURES = 2**16
MAX_ITERATIONS = 60

# Ridge penalty, expressed as a number of zero-effect pseudo-observations. Its influence shrinks as the data grows.
PRIOR_ROWS = 1.0


def fit_regression(
    examples: DataFrame, model_path: str, numeric_cols: Sequence[str] = ()
) -> None:
    """Regress ``label`` on the ``tokens`` array and ``numeric_cols``, weighted by ``weight``, and save the model.

    Uses ridge regression with L-BFGS, which takes one distributed pass per iteration. Requires at least one example.
    """
    examples = materialize(
        examples.select("tokens", "label", "weight", *numeric_cols).hint("rebalance"),
        "examples",
    )
    row_count, label_stddev = examples.agg(F.count("*"), F.stddev_pop("label")).first()
    # Spark divides the penalty by the standard deviation of the labels.
    ridge_params = {
        "regParam": PRIOR_ROWS * label_stddev / row_count,
        "standardization": False,
    }
    hashed_col = "has_token" if numeric_cols else "features"
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol=hashed_col,
            binary=True,
            numFeatures=HASHED_FEATURES,
        )
    ]
    # VectorAssembler adds schema metadata for every feature, which slows query planning, so use it only when needed.
    if numeric_cols:
        stages.append(
            VectorAssembler(inputCols=[hashed_col, *numeric_cols], outputCol="features")
        )
    stages.append(
        LinearRegression(
            weightCol="weight",
            solver="l-bfgs",
            maxIter=MAX_ITERATIONS,
            tol=1e-5,
            **ridge_params,
        )
    )
    Pipeline(stages=stages).fit(examples).write().overwrite().save(
        f"{model_path}/regression"
    )


def load_regression(spark: SparkSession, model_path: str) -> PipelineModel:
    """Load the saved model. Its ``transform`` adds a ``prediction`` column."""
    return PipelineModel.read().session(spark).load(f"{model_path}/regression")


def report_metrics(metrics: DataFrame, out: str, name: str) -> None:
    """Write and log a single row of model evaluation metrics."""
    log.info("%s: %s", name, write_table(metrics, out, name).first().asDict())
