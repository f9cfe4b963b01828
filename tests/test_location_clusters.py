"""Tests that location clustering and uplift computations match reference implementations in fewer data passes."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from staygauge.columns import RATING
from staygauge.functions.expressions import constant_lookup
from staygauge.models import training_set
from staygauge.models.linear import Ridge
from staygauge.models.problems import RatingRegression
from staygauge.models.training_set import TrainingSet
from staygauge.operators import geo, kmeans
from staygauge.operators.encoder_fitting import fit_encoding
from staygauge.operators.partitioning import repartition_for_iteration
from tests import brute_force


@pytest.mark.parametrize(
    ("n_points", "decimals"), [(1, 9), (65, 9), (5_001, 9), (5_001, 0)]
)
def test_tiled_cluster_sums_match_brute_force(n_points, decimals):
    rng = np.random.default_rng(0)
    points, centroids = (
        rng.normal(40, 3, (count, 2)).round(decimals) for count in (n_points, 9)
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    expected = np.zeros((len(centroids), 4))
    np.add.at(
        expected,
        squared_distances.argmin(axis=1),
        np.column_stack([points, np.ones(n_points), squared_distances.min(axis=1)]),
    )
    tiles = kmeans._split_into_tiles(points)
    np.testing.assert_allclose(
        kmeans._cluster_sums(tiles, kmeans._summarise_tiles(tiles), centroids),
        expected,
        rtol=1e-11,
    )


def test_kmeans_restarts_share_data_passes_and_match_mllib(spark, monkeypatch):
    locations_df = spark.range(1_500).selectExpr(
        "id AS row_id", "40 + sin(id) AS latitude", "cos(id * id) AS longitude"
    )
    features_col = array_to_vector(array("latitude", "longitude")).alias("features")
    features_df = repartition_for_iteration(locations_df, "row_id", 1_500).select(
        features_col
    )
    models = [
        KMeans(k=7, seed=seed, initSteps=5, maxIter=1_000, tol=1e-6).fit(features_df)
        for seed in (42, 43, 44)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    passes = []
    original_sums_of_runs = kmeans._sums_of_runs
    monkeypatch.setattr(
        kmeans,
        "_sums_of_runs",
        lambda *args: passes.append(1) or original_sums_of_runs(*args),
    )
    np.testing.assert_allclose(
        geo.fit_centres(locations_df, 7, 3),
        sorted(map(tuple, best_model.clusterCenters())),
        atol=1e-11,
    )
    assert len(passes) == max(model.summary.numIter for model in models)


def test_feature_subset_reuses_gram_matrix(spark, monkeypatch):
    df = spark.createDataFrame(
        pa.Table.from_pandas(brute_force.make_synthetic_listings(200))
    )
    full_set = TrainingSet(
        df,
        fit_encoding(df, RatingRegression().feature_spec(df, Ridge()), RATING),
        RATING,
    )
    reduced_set = full_set.restricted_to(df.drop("neighbourhood_cleansed").columns)
    expected = TrainingSet(df, reduced_set.encoding, RATING).gram
    assert len(full_set.gram) == len(expected) + 1
    monkeypatch.setattr(training_set, "sum_over_partitions", None)
    np.testing.assert_allclose(reduced_set.gram, expected, atol=1e-9)


@pytest.mark.parametrize("n_entries", [0, 5, 500])
def test_constant_lookup_matches_only_known_keys(spark, n_entries):
    entries = {f"Caf\u00e9 \U0001f3e0 {i}": float(i) for i in range(n_entries)}
    keys = [*entries, "", "elsewhere", None]
    df = spark.createDataFrame(pa.table({"key": keys}))
    actual_df = df.select("key", constant_lookup(entries, "double", col("key")))
    assert dict(actual_df.collect()) == {key: entries.get(key) for key in keys}
