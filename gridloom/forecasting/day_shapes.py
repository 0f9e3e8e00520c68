"""K-means clustering of normalized daily profiles to find typical daily patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.numbers import double_sql
from gridloom.operators.series import Series
from gridloom.workspace import checkpoint

HOURS_PER_DAY = 24
# Convergence threshold: at most this fraction of days may be closer to another cluster's centroid.
MAX_MISASSIGNED_FRACTION = 0.005


def compute_daily_profiles(hourly_df: DataFrame, series: Series) -> DataFrame:
    """Compute the ``shape`` (hourly values / daily mean) of each ``day`` with all 24 values and a positive mean."""
    pivot_sql = ", ".join(
        f"max(if(hour = {hour}, value, NULL))" for hour in range(HOURS_PER_DAY)
    )
    timestamp = series.time_column
    return (
        hourly_df.withColumns(
            {
                "day": timestamp.cast("date"),
                "hour": F.hour(timestamp),
                "value": series.value_column,
            }
        )
        .groupBy(*series.keys, "day")
        .agg(
            F.count("value").alias("n_hours"),
            F.avg("value").alias("mean"),
            F.expr(f"array({pivot_sql}) AS hours"),
        )
        .filter(f"n_hours = {HOURS_PER_DAY} AND mean > 0")
        .selectExpr(
            *series.keys, "day", "transform(hours, value -> value / mean) AS shape"
        )
    )


def cluster_daily_profiles(profiles_df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add each day's ``cluster`` and its ``distance`` from that cluster's centroid.

    MLlib provides the initial centroids. It may stop early or leave a cluster empty, so its result is checked
    against the actual cluster means and refined until it converges with as many non-empty clusters as possible.
    """
    profiles_df = checkpoint(profiles_df)
    if profiles_df.isEmpty():
        return profiles_df.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS distance"
        )
    features_df = profiles_df.select(array_to_vector("shape").alias("features"))
    centroids = (
        KMeans(k=n_clusters, seed=0, maxIter=50, tol=1e-3)
        .fit(features_df)
        .clusterCenters()
    )

    mean_profile = F.expr(
        f"array({', '.join(f'avg(shape[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    while True:
        assigned_df = profiles_df.withColumn(
            "cluster",
            F.array_min(_centroid_distances(dict(enumerate(centroids))))["cluster"],
        )
        means = dict(assigned_df.groupBy("cluster").agg(mean_profile).collect())
        distances_df = assigned_df.withColumn(
            "_all", _centroid_distances(means)
        ).withColumn(
            "distance",
            F.expr("filter(_all, other -> other.cluster = cluster)[0].distance"),
        )
        misassigned_fraction, farthest_profile, max_distance = distances_df.selectExpr(
            "avg(int(array_min(_all).distance < distance - 1e-12))",
            "max_by(shape, distance)",
            "max(distance)",
        ).first()
        can_add_cluster = len(means) < n_clusters and max_distance > 1e-9
        if misassigned_fraction <= MAX_MISASSIGNED_FRACTION and not can_add_cluster:
            return distances_df.drop("_all")
        centroids = (
            [*means.values(), farthest_profile]
            if can_add_cluster
            else list(means.values())
        )


def _centroid_distances(centroids: dict[int, list[float]]) -> Column:
    """Return the Euclidean distance from ``shape`` to each centroid, as an array of structs that sort by distance."""
    structs = []
    for cluster, centroid in centroids.items():
        sq_diffs = f"zip_with(shape, array({', '.join(map(double_sql, centroid))}), (a, b) -> (a - b) * (a - b))"
        structs.append(
            f"struct(sqrt(aggregate({sq_diffs}, 0D, (a, b) -> a + b)) AS distance, {cluster} AS cluster)"
        )
    return F.expr(f"array({', '.join(structs)})")
