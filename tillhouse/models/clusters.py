"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.drift import MEASURES
from tillhouse.models.training import repartition_deterministically
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize

NUM_CLUSTERS = 4
_NUM_INITS = 4
# Edge length, in standard deviations, of the grid cells that customers are binned into for training.
_GRID_CELL_SIZE = 0.05
# Floating-point sums vary in their last digits between runs, so fitted values are rounded for reproducibility.
_ROUND_DIGITS = 8


@dataclass(frozen=True)
class CustomerClusters:
    """A fitted model: ``scales`` (mean, stddev) of the log-transformed features, and standardized ``centres``."""

    scales: list[tuple[float, float]]
    centres: list[list[float]]

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Add each customer's nearest cluster as ``cluster_no``, and the squared ``distance`` to its centroid."""
        with_features = rfm.withColumn(
            "point", F.array(*_standardize_features(self.scales))
        )
        distances = [
            sum(
                F.pow(F.col("point")[axis] - value, 2)
                for axis, value in enumerate(centroid)
            )
            for centroid in self.centres
        ]
        with_distances = with_features.withColumn(
            "distances", F.array(*distances)
        ).withColumn("distance", F.array_min("distances"))
        cluster_no = (F.array_position("distances", F.col("distance")) - 1).cast("int")
        return with_distances.select(
            *rfm.columns, cluster_no.alias("cluster_no"), "distance"
        )


def fit_clusters(rfm: DataFrame, num_clusters: int = NUM_CLUSTERS) -> CustomerClusters:
    """Fit k-means on the standardized log features of a materialized customer mart, keeping the best of several seeds.

    Customers are first binned into the weighted cells of a fine grid, so the iterations cost about the same
    for a billion customers as for a million. Returns ``num_clusters`` clusters, or one per cell if there are fewer
    cells. Clusters are numbered by recency, starting with the most recent buyers.
    """
    moments = rfm.agg(
        *[
            F.struct(F.avg(_log_transform(name)), F.stddev_pop(_log_transform(name)))
            for name in MEASURES
        ]
    )
    scales = [
        (round(mean or 0.0, _ROUND_DIGITS), round(stddev or 0.0, _ROUND_DIGITS))
        for mean, stddev in moments.first()
    ]

    features = _standardize_features(scales)
    cells = materialize(
        rfm.groupBy(
            F.array(
                *[F.floor(feature / _GRID_CELL_SIZE) for feature in features]
            ).alias("cell")
        ).agg(
            F.array(
                *[F.round(F.avg(feature), _ROUND_DIGITS) for feature in features]
            ).alias("mean"),
            F.count("*").alias("weight"),
        )
    )
    num_cells = cells.count()
    if num_cells <= num_clusters:
        return CustomerClusters(
            scales,
            sorted(cell.mean for cell in cells.collect()) or [[0.0] * len(MEASURES)],
        )

    points = repartition_deterministically(cells, num_cells, "cell").select(
        array_to_vector(F.col("mean")).alias("features"), "weight"
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, weightCol="weight", maxIter=60, tol=0.005)
        for seed in range(_NUM_INITS)
    ]
    models = run_concurrently(
        rfm.sparkSession, *[partial(estimator.fit, points) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return CustomerClusters(
        scales,
        sorted(
            centroid.round(_ROUND_DIGITS).tolist()
            for centroid in best_model.clusterCenters()
        ),
    )


def _log_transform(column: str) -> Column:
    return F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0)))


def _standardize_features(scales: list[tuple[float, float]]) -> list[Column]:
    return [
        (_log_transform(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, scales)
    ]
