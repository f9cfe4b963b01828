"""Micro-neighbourhoods: k-means clusters of listing coordinates, each with a smoothed mean rating."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, lit, try_divide

from staygauge.columns import RATING, ROW_ID
from staygauge.concurrency import map_concurrently
from staygauge.functions.expressions import constant_array, double_literal
from staygauge.functions.values import finite, is_finite
from staygauge.operators import kmeans
from staygauge.operators.encoder_fitting import smoothed_mean
from staygauge.operators.lookup import materialize_lookup, join_lookup
from staygauge.operators.partitioning import repartition_for_iteration
from staygauge.sources.workspace import truncate_lineage

Centre = tuple[float, float]

# Runs stop on convergence; this limit only guards against a run that never converges.
_MAX_ITERATIONS = 1_000


def filter_geolocated(listings: DataFrame) -> DataFrame:
    """Return the rows with a finite latitude and longitude."""
    return listings.where(is_finite("latitude") & is_finite("longitude"))


def fit_centres(
    listings: DataFrame, n_clusters: int = 50, starts: int = 10, seed: int = 42
) -> list[Centre]:
    """Return the best k-means run's centres, sorted south to north. Too few distinct points yield fewer centres."""
    coordinates = filter_geolocated(listings).select(ROW_ID, "latitude", "longitude")
    n_rows = coordinates.count()
    if not n_rows:
        return []
    features = array_to_vector(array("latitude", "longitude")).alias("features")
    repartitioned = repartition_for_iteration(coordinates, ROW_ID, n_rows)
    vectors = truncate_lineage(repartitioned.select(features))

    def init_centres(run_index: int) -> np.ndarray:
        # Cities are far apart, so early k-means|| steps only locate them; later steps place centres within each.
        return np.array(
            KMeans(k=n_clusters, seed=seed + run_index, initSteps=5, maxIter=0)
            .fit(vectors)
            .clusterCenters()
        )

    initial_centres = map_concurrently(
        listings.sparkSession, init_centres, range(starts)
    )
    runs = kmeans.run_kmeans(
        repartitioned.selectExpr("double(latitude)", "double(longitude)"),
        initial_centres,
        1e-6,
        _MAX_ITERATIONS,
    )
    return min(
        (cost, sorted(set(map(tuple, centres.tolist())))) for cost, centres in runs
    )[1]


def _squared_difference_sql(column: str, coordinate: float) -> str:
    return f"pow({column} - {double_literal(coordinate)}, 2)"


def assign_clusters(listings: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the nearest centre's index (``geo_cluster``, a string) and coordinates; null if the row has no location."""
    distances = ", ".join(
        f"{_squared_difference_sql('latitude', lat)} + {_squared_difference_sql('longitude', lon)}"
        for lat, lon in centres
    )
    min_distance = "array_min(_distances)"
    nearest = f"if({min_distance} < double('inf'), int(array_position(_distances, {min_distance})) - 1, null)"
    cluster_columns = {
        "geo_cluster": col("_nearest").cast("string"),
        "center_latitude": get(
            constant_array((lat for lat, _ in centres), "double"), "_nearest"
        ),
        "center_longitude": get(
            constant_array((lon for _, lon in centres), "double"), "_nearest"
        ),
    }
    return (
        listings.withColumn(
            "_distances", expr(f"cast(array({distances}) AS array<double>)")
        )
        .withColumn("_nearest", expr(nearest))
        .withColumns(cluster_columns)
        .drop("_distances", "_nearest")
    )


def with_cluster(listings: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add only ``geo_cluster``, for use as a model feature."""
    return assign_clusters(listings, centres).drop(
        "center_latitude", "center_longitude"
    )


def add_cluster_ratings(clustered: DataFrame) -> DataFrame:
    """Add ``cluster_rating``: the cluster's mean rating, shrunk towards the global mean if it has few ratings."""
    rating = finite(RATING)
    sums = materialize_lookup(
        clustered.groupBy("geo_cluster").agg(
            count(rating).alias("n"), F.sum(rating).alias("total")
        )
    )
    prior = lit(sums.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0]).cast(
        "double"
    )
    means = sums.select(
        "geo_cluster", smoothed_mean("n", "total", prior).alias("cluster_rating")
    )
    return join_lookup(clustered, means, ["geo_cluster"])
