"""Cluster tickers into peer groups by volatility and trading volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lag,
    lit,
    log,
    median,
    stddev_pop,
    struct,
)

from stockflow.feeds import history
from stockflow.functions.prices import relative_change
from stockflow.models.clustering import fit_best_kmeans
from stockflow.workspace import materialize

_FEATURES = ("typical_move", "log_volume")


def compute_ticker_features(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each ticker's median absolute return and mean log volume, both robust to outliers."""
    close = col("close_price")
    abs_return = F.abs(
        relative_change(close, lag(close).over(history.ticker_date_window()))
    )
    return (
        bars.filter(history.all_positive("close_price", "volume"))
        .withColumn("move", abs_return)
        .groupBy("ticker")
        .agg(
            median("move").alias("typical_move"),
            avg(log("volume")).alias("log_volume"),
            count("move").alias("returns"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_tickers(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the standardized ticker features."""
    features = materialize(features)
    stats = features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return features.withColumn("cluster", lit(0))
    scaled = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(_FEATURES, stats)
    ]
    vectors = features.withColumn("features", array_to_vector(array(*scaled)))

    model = fit_best_kmeans(
        vectors, KMeans(k=num_clusters, tol=0.01, predictionCol="cluster")
    )
    return model.transform(vectors).drop("features")


def ticker_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all tickers with enough history into four peer groups."""
    return cluster_tickers(compute_ticker_features(history.daily_bars(spark, data_dir)))
