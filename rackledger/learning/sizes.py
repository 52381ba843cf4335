"""Derive standard VM size profiles by clustering the inventory."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, col, lit, log2, struct

from rackledger.estate.vms import get_current_vms
from rackledger.sources.storage import materialize
from rackledger.sources.tables import Source, read_table

_AXES = {
    "cpus": "log_cpus",
    "vm_memory_mb": "log_memory",
    "vm_provisioned_mb": "log_provisioned",
}
_POINTS_PER_TASK = 250_000
_MIN_TASKS = 4
_SEED = 1


def vm_size_profiles(
    spark: SparkSession, source: Source, profiles: int = 6
) -> DataFrame:
    """Fit size profiles with k-means and assign each VM of known size to the nearest; profile 1 is the smallest.

    The features are the base-2 logarithms of CPU count, memory and provisioned storage. VMs of identical size are
    aggregated into a single weighted training point.
    """
    vms = get_current_vms(read_table(spark, source, "vm_info"), "record_id", *_AXES)
    # log2 returns null for non-positive sizes, so dropna removes those VMs too.
    points = materialize(
        vms.select(
            "record_id",
            *[log2(size_col).alias(feature) for size_col, feature in _AXES.items()],
        ).dropna()
    )
    centroids = _fit_centroids(points.groupBy(*_AXES.values()).count(), profiles)
    nearest = array_min(
        array(
            *[
                _centroid_candidate(number, centroid)
                for number, centroid in enumerate(centroids, start=1)
            ]
        )
    )
    return (
        points.select("record_id", nearest.alias("nearest"))
        .select("record_id", "nearest.*")
        .drop("distance")
    )


def _fit_centroids(size_counts: DataFrame, profiles: int) -> list[list[float]]:
    distinct_count = size_counts.count()
    if distinct_count <= profiles:
        centroids = size_counts.select(*_AXES.values()).collect() or [
            [0.0] * len(_AXES)
        ]
    else:
        centroids = _fit_kmeans(size_counts, distinct_count, profiles).clusterCenters()
    return sorted(
        ([float(value) for value in centroid] for centroid in centroids),
        key=lambda centroid: (sum(centroid), centroid),
    )


def _fit_kmeans(size_counts: DataFrame, distinct: int, profiles: int) -> KMeansModel:
    # Initialization samples per partition, so partition and sort by the features to make it deterministic.
    num_partitions = max(_MIN_TASKS, distinct // _POINTS_PER_TASK)
    partitioned = size_counts.repartition(
        num_partitions, *_AXES.values()
    ).sortWithinPartitions(*_AXES.values())
    training = materialize(
        partitioned.select(
            array_to_vector(array(*_AXES.values())).alias("features"), "count"
        )
    )
    kmeans = KMeans(k=profiles, weightCol="count", seed=_SEED, tol=0.01)
    # Initialization can yield fewer than k centroids on a small set of close points; retry with more init steps.
    while len((model := kmeans.fit(training)).clusterCenters()) < profiles:
        kmeans.setInitSteps(kmeans.getInitSteps() * 2)
    return model


def _centroid_candidate(number: int, centroid: list[float]) -> Column:
    coordinates = dict(zip(_AXES.values(), centroid))
    squared_distance = sum(
        (col(feature) - value) ** 2 for feature, value in coordinates.items()
    )
    centroid_cols = [
        lit(value).alias(f"centre_{feature}") for feature, value in coordinates.items()
    ]
    return struct(
        squared_distance.alias("distance"), lit(number).alias("profile"), *centroid_cols
    )
