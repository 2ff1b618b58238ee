"""K-means with multiple restarts to reduce sensitivity to initialization."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from stockflow.workspace import run_concurrently


def fit_best_kmeans(df: DataFrame, kmeans: KMeans, num_seeds: int = 3) -> KMeansModel:
    """Fit ``kmeans`` concurrently with several seeds and return the lowest-cost model."""
    fit_tasks = (
        partial(kmeans.fit, df, {kmeans.seed: seed}) for seed in range(1, num_seeds + 1)
    )
    models = run_concurrently(df.sparkSession, *fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost)
