"""Segment tickers by volatility and liquidity using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    log,
    median,
    stddev_pop,
    struct,
)

from barlake.operators.indicators import with_true_range
from barlake.schemas import DOUBLE, INT, declare, create_local_df
from barlake.storage.lake import Lake
from barlake.storage.scratch import checkpoint

FEATURES = ("log_range", "log_volume")

# Centres are stored in unscaled feature units, with the standard deviations that scale distances.
CENTRES_SCHEMA = declare(
    cluster=INT,
    log_range=DOUBLE,
    log_volume=DOUBLE,
    log_range_scale=DOUBLE,
    log_volume_scale=DOUBLE,
)
CENTRES_TABLE = "risk_cluster_centres"


def build_risk_features(bars: DataFrame, min_bars: int = 20) -> DataFrame:
    """Compute the logs of each ticker's median relative true range and median volume."""
    close = col("close_price")
    tr = col("tr")
    volume = col("volume")
    return (
        with_true_range(bars)
        .filter((close > 0) & (tr > 0) & (volume > 0))
        .groupBy("ticker")
        .agg(
            count("*").alias("bar_count"),
            log(median(tr / close)).alias("log_range"),
            log(median(volume)).alias("log_volume"),
        )
        .filter(col("bar_count") >= min_bars)
        .drop("bar_count")
    )


def fit_centres(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the standardised features. Clusters are numbered by ascending volatility.

    With fewer distinct tickers than ``num_clusters``, each ticker forms its own cluster.
    """
    moments = features.agg(
        count("*").alias("tickers"),
        array(*map(avg, FEATURES)).alias("means"),
        array(*map(stddev_pop, FEATURES)).alias("deviations"),
    ).first()
    rows = []
    if moments.tickers:
        feature_stats = list(
            zip(FEATURES, moments.means, [value or 1.0 for value in moments.deviations])
        )
        standardised = array(
            *[(col(name) - mean) / scale for name, mean, scale in feature_stats]
        )
        # Spark's block solver fails on a single point.
        kmeans = KMeans(k=num_clusters, maxIter=100, tol=1e-3, seed=1, solver="row")
        model = kmeans.fit(
            features.select(array_to_vector(standardised).alias("features"))
        )
        for cluster, centre in enumerate(sorted(map(tuple, model.clusterCenters()))):
            unscaled_centre = [
                float(z) * scale + mean
                for z, (_, mean, scale) in zip(centre, feature_stats)
            ]
            rows.append(
                (cluster, *unscaled_centre, *[scale for _, _, scale in feature_stats])
            )
    return create_local_df(features.sparkSession, CENTRES_SCHEMA, rows)


def assign_clusters(features: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``cluster``, the id of the nearest centre. ``centres`` is small enough to collect."""
    candidates = [
        struct(
            sum(
                F.pow((col(name) - centre[name]) / centre[f"{name}_scale"], 2)
                for name in FEATURES
            ).alias("distance"),
            lit(centre.cluster).alias("cluster"),
        )
        for centre in centres.collect()
    ]
    nearest = array_min(array(*candidates))["cluster"] if candidates else lit(None)
    return features.withColumn("cluster", nearest.cast(INT))


def segment_tickers(lake: Lake, bars: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Fit and publish the centres, then assign a cluster to every ticker with enough bars."""
    features = checkpoint(build_risk_features(bars))
    centres = lake.store(
        f"models/{CENTRES_TABLE}", fit_centres(features, num_clusters).coalesce(1)
    )
    lake.publish(CENTRES_TABLE, centres)
    return assign_clusters(features, centres.read())
