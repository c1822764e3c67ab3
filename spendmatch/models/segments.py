"""Cluster placements into segments by click, viewability and video completion rates."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.measures import total
from spendmatch.sources.scratch import cached, materialize
from spendmatch.sources.stores import read_table
from spendmatch.sources.writers import write_table

log = logging.getLogger(__name__)

NUM_SEGMENTS = 6
MIN_IMPRESSIONS = 1000

# K-means can converge to a poor local optimum, so keep the best of several seeded initialisations.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 200
PLACEMENTS_PER_TASK = 250_000
MIN_TASKS = 4

# A standard deviation this small is floating-point noise in a constant rate.
_SPREAD_EPSILON = 1e-12
_RATE_NUMERATORS = {
    "click_rate": "clicks",
    "viewable_rate": "viewable_impressions",
    "completed_rate": "video_completions",
}


def compute_placement_rates(delivery: DataFrame) -> DataFrame:
    """Compute click, viewability and completion rates for placements with enough impressions to be reliable."""
    impressions = total("impressions")
    rates = (
        F.try_divide(total(measure), impressions).alias(rate)
        for rate, measure in _RATE_NUMERATORS.items()
    )
    return (
        delivery.filter(F.col("placement_id").isNotNull())
        .groupBy("placement_id")
        .agg(impressions.alias("served"), *rates)
        .filter(F.col("served") >= MIN_IMPRESSIONS)
        .drop("served")
    )


def _has_variance(stats: Row) -> bool:
    return (stats.spread or 0) > _SPREAD_EPSILON


def _build_feature_vectors(rates: DataFrame, scaling: Row) -> DataFrame:
    """Add the standardised rates as ``features``, and partition and sort by placement id for a deterministic layout."""
    scaled_rates = [
        (
            (F.col(rate) - scaling[rate].mean) / scaling[rate].spread
            if _has_variance(scaling[rate])
            else F.lit(0.0)
        )
        for rate in _RATE_NUMERATORS
    ]
    num_partitions = max(MIN_TASKS, scaling.placements // PLACEMENTS_PER_TASK)
    partitioned = rates.repartition(
        num_partitions, "placement_id"
    ).sortWithinPartitions("placement_id")
    return partitioned.withColumn("features", array_to_vector(F.array(*scaled_rates)))


def _fit_best_kmeans(features: DataFrame, segments: int) -> KMeansModel:
    """Return the lowest-cost model, comparing nine significant digits to ignore floating-point summation order."""
    models = (
        KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-3).fit(features)
        for seed in range(NUM_INITIALIZATIONS)
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning("The segments had not settled after %d iterations.", MAX_ITERATIONS)
    return best_model


def _write_segments(
    assignments: DataFrame, centroids: list[list[float]], out: str
) -> DataFrame:
    exploded_centroids = F.posexplode(F.lit(centroids)).alias("segment", "scaled_rates")
    write_table(
        assignments.sparkSession.range(1, numPartitions=1).select(exploded_centroids),
        out,
        "segment_centres",
    )
    return write_table(
        assignments.select("placement_id", *_RATE_NUMERATORS, "segment"),
        out,
        "placement_segments",
    )


def segment_placements(
    spark: SparkSession, delivery: str, out: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster placements by their standardised rates, and write the segments, centroids and scaling statistics.

    Results are reproducible: seeds are fixed, and partitioning is independent of the Spark cluster and the
    input order. If no rate varies, all placements are assigned to a single segment.
    """
    rates = materialize(
        compute_placement_rates(read_table(spark, delivery, schemas.DELIVERY)),
        "placement-rates",
    )
    stats = (
        F.struct(F.avg(rate).alias("mean"), F.stddev_pop(rate).alias("spread")).alias(
            rate
        )
        for rate in _RATE_NUMERATORS
    )
    scaling = write_table(
        rates.agg(F.count("*").alias("placements"), *stats), out, "segment_scaling"
    ).first()
    if not any(_has_variance(scaling[rate]) for rate in _RATE_NUMERATORS):
        return _write_segments(
            rates.withColumn("segment", F.lit(0)), [[0.0] * len(_RATE_NUMERATORS)], out
        )

    with cached(_build_feature_vectors(rates, scaling)) as features:
        model = _fit_best_kmeans(features, segments).setPredictionCol("segment")
        return _write_segments(
            model.transform(features),
            [centroid.tolist() for centroid in model.clusterCenters()],
            out,
        )
