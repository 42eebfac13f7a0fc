"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from shoplens.models.evaluation import single_row
from shoplens.session import run_concurrently
from shoplens.sources.parquet import write_parquet

MEASURES = ("recency_days", "frequency", "monetary")


@dataclass(frozen=True)
class ClusterModel:
    """Standardization parameters for the log-transformed RFM measures, and the centroids in standardized space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, buyers: DataFrame, k: int = 6, n_init: int = 3) -> ClusterModel:
        """Fit k-means ``n_init`` times and keep the model with the lowest training cost.

        Args:
            buyers: materialized output of :func:`shoplens.operators.customers.compute_rfm_measures`.
        """
        log_measures = [_log_transform(measure) for measure in MEASURES]
        count, means, stddevs = buyers.agg(
            F.count("*"),
            array(*map(avg, log_measures)),
            array(*map(stddev_pop, log_measures)),
        ).first()
        if not count:
            origin = [0.0] * len(MEASURES)
            return cls(origin, origin, [origin])
        features = buyers.select(
            array_to_vector(array(*cls(means, stddevs, []).scaled())).alias("features")
        )
        models = run_concurrently(
            buyers.sparkSession,
            lambda seed: KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(features),
            range(n_init),
        )
        best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
        return cls(
            means,
            stddevs,
            sorted(centre.tolist() for centre in best_model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        return cls(**spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        write_parquet(single_row(spark, asdict(self)), path)

    def scaled(self) -> list[Column]:
        """Return the standardized feature columns. A zero-variance measure maps to 0."""
        return [
            (_log_transform(measure) - mean) / stddev if stddev > 1e-12 else lit(0.0)
            for measure, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]

    def nearest(self) -> Column:
        """Return the index of each buyer's nearest centroid. Centroids are sorted by ascending ``recency_days``."""
        distances = array(
            *(
                sum((value - coord) ** 2 for value, coord in zip(self.scaled(), centre))
                for centre in self.centres
            )
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def _log_transform(measure: str) -> Column:
    return log1p(greatest(col(measure).cast("double"), lit(0.0)))
