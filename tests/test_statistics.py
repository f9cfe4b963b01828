"""Test statistics against numpy where no reference SQL exists."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staygauge.columns import MEASURE_COLUMNS, RATING
from staygauge.functions.values import MISSING_MARKERS
from staygauge.operators import collinearity, geo
from staygauge.plans import exploration, features
from tests.support import collect_as_pandas


def _load_listings(input_dir: str) -> pd.DataFrame:
    listings = pd.read_parquet(f"{input_dir}/raw_listings.parquet")
    return listings.mask(listings.isin([*MISSING_MARKERS, np.inf, -np.inf]))


def _compute_vifs(pdf: pd.DataFrame) -> dict[str, float]:
    imputed = pdf.fillna(pdf.dropna(axis="columns", how="all").median())
    non_constant = imputed.loc[:, imputed.nunique() > 1]
    non_constant = non_constant / non_constant.abs().max()
    vifs = dict.fromkeys(pdf.columns, np.nan)
    for name, column in non_constant.items():
        predictors = non_constant.drop(columns=name)
        residual_ratio = (
            (column - predictors @ np.linalg.lstsq(predictors, column)[0]) ** 2
        ).sum() / (column**2).sum()
        vifs[name] = np.inf if residual_ratio < 1e-9 else round(1 / residual_ratio, 2)
    return vifs


def test_perfect_collinearity_leaves_other_vifs_finite(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(99, 3)), columns=["a", "b", "free"]
    )
    pdf = pdf.assign(total=pdf.a + pdf.b, free=pdf.free * 1e9, fixed=0.1, blank=np.nan)
    actual = collect_as_pandas(
        collinearity.variance_inflation(
            spark.createDataFrame(pa.table(pdf)), list(pdf.columns)
        )
    )
    assert actual.vif.tolist() == pytest.approx(
        list(_compute_vifs(pdf).values()), nan_ok=True
    )
    assert actual.band.tolist() == [
        "severe",
        "severe",
        "acceptable",
        "severe",
        "constant",
        "constant",
    ]


def test_correlation_handles_large_offsets_and_zero_pairwise_variance(spark):
    noise = np.random.default_rng(0).normal(size=(400, 2))
    pdf = pd.DataFrame(
        {
            "far": 1e9 + noise[:, 0],
            "near": noise.sum(axis=1),
            "steps": np.repeat([0.1, 0.7], 200),
        }
    )
    pdf.loc[200:, "near"] = np.nan
    actual = collect_as_pandas(
        collinearity.correlation_matrix(
            spark.createDataFrame(pa.table(pdf)).repartition(5), list(pdf)
        )
    )
    matrix = actual.pivot(index="feature_1", columns="feature_2", values="correlation")
    assert matrix.far.near == pytest.approx(pdf.far.corr(pdf.near), abs=1e-7)
    assert np.isnan(matrix.steps.near) and matrix.steps.steps == 1


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approx_quartiles_are_within_rank_tolerance(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    melted = (
        _load_listings(input_dir)
        .fillna({"city": ""})
        .melt("city", MEASURE_COLUMNS)
        .dropna()
    )
    groups = {
        key: group.to_numpy()
        for key, group in melted.groupby(["city", "variable"]).value
    }
    actual = exploration.approx_city_quartiles(spark, input_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row.city or "", row.feature]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in {0.25: row.q1, 0.5: row.q2, 0.75: row.q3}.items():
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approx_cardinalities_are_within_tolerance(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    listings = _load_listings(input_dir)
    actual = exploration.approx_category_cardinality(spark, input_dir).collect()
    assert len(actual) == 8
    for row in actual:
        assert row.n_present == listings[row.column_name].count()
        assert row.n_distinct == pytest.approx(
            listings[row.column_name].nunique(), rel=0.05, abs=min(row.n_present, 1)
        )


def _compute_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def _compute_converged_kmeans_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centres = points[[rng.integers(len(points))]]
    while len(centres) < 50:
        min_sq_distances = _compute_squared_distances(points, centres).min(axis=1)
        centres = np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ],
            ]
        )
    for _ in range(60):
        centres = (
            pd.DataFrame(points)
            .groupby(_compute_squared_distances(points, centres).argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return _compute_squared_distances(points, centres).min(axis=1).sum()


def test_geo_cluster_cost_is_comparable_to_kmeans_plus_plus(spark, data_dir):
    listings = (
        _load_listings(data_dir)
        .dropna(subset=["latitude", "longitude"])
        .sort_values("row_id", ignore_index=True)
    )
    actual = collect_as_pandas(features.geo_clusters(spark, data_dir), "row_id")
    points = listings[["latitude", "longitude"]]
    assigned_centres = actual[["center_latitude", "center_longitude"]].to_numpy()
    costs = ((points.to_numpy() - assigned_centres) ** 2).sum(axis=1)
    assert set(actual.geo_cluster) == set(map(str, range(50)))
    np.testing.assert_allclose(
        costs,
        _compute_squared_distances(
            points.to_numpy(), np.unique(assigned_centres, axis=0)
        ).min(axis=1),
    )
    assert costs.sum() <= 1.1 * min(
        _compute_converged_kmeans_cost(points.to_numpy(), seed) for seed in range(10)
    )
    assert (
        (points - points.groupby(actual.geo_cluster).transform("mean")) ** 2
    ).sum().sum() > 0.995 * costs.sum()


def test_few_distinct_points_yield_one_cluster_each_with_smoothed_rating(spark):
    listings_df = spark.range(50).selectExpr(
        "id AS row_id",
        "if(id = 49, null, double(id DIV 20)) AS latitude",
        "1D AS longitude",
        f"CASE id DIV 20 WHEN 0 THEN 4D WHEN 1 THEN 5D END AS {RATING}",
    )
    centres = geo.fit_centres(listings_df, starts=2)
    assert centres == [(0, 1), (1, 1), (2, 1)]
    result_df = geo.add_cluster_ratings(
        geo.assign_clusters(listings_df, centres)
    ).select("geo_cluster", "cluster_rating")
    assert dict(result_df.collect()) == pytest.approx(
        {"0": 4.25, "1": 4.75, "2": 4.5, None: 4.5}
    )
