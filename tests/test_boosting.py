"""Test boosting against a brute-force NumPy reference and check that models are independent of cluster size."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from staygauge.columns import RATING
from staygauge.models import boosting
from staygauge.models.adaboost import AdaBoost
from staygauge.models.boosting import BoostedClassifier, GradientBoosting
from staygauge.models.model import fit_model, fit_models
from staygauge.models.network import Network
from staygauge.models.problems import ExcellentClassification, RatingRegression
from staygauge.models.training_set import TrainingSet
from staygauge.operators import array_sums, geo, partitioning
from staygauge.operators.encoder_fitting import fit_encoding
from tests import brute_force
from tests.support import collect_as_pandas

LISTINGS = brute_force.make_synthetic_listings(500).drop(
    columns=["city", "price", "log_price"]
)
FEATURES = brute_force.encode(LISTINGS, LISTINGS, target_encoded=()).to_numpy()
REGRESSION = RatingRegression(target_encode=())


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(pa.Table.from_pandas(LISTINGS))


def _predict(model, df) -> np.ndarray:
    return collect_as_pandas(model.predict(df), "row_id")[model.output].to_numpy()


def _brute_force_tree(learner, features, residuals, hessians, depth) -> np.ndarray:
    def score(mask) -> float:
        return residuals[mask].sum() ** 2 / (mask.sum() + learner.leaf_penalty)

    steps = np.full(
        len(residuals), residuals.sum() / (hessians.sum() + learner.leaf_penalty)
    )
    splits = (column <= value for column in features.T for value in np.unique(column))
    valid_splits = [
        left
        for left in splits
        if min(left.sum(), (~left).sum()) >= learner.min_leaf_rows
    ]
    if depth and valid_splits and len(residuals) >= learner.min_split_rows:
        best = max(valid_splits, key=lambda left: score(left) + score(~left))
        for mask in (
            (best, ~best) if score(best) + score(~best) > score(best | ~best) else ()
        ):
            steps[mask] = _brute_force_tree(
                learner, features[mask], residuals[mask], hessians[mask], depth - 1
            )
    return steps


@pytest.mark.parametrize("leaf_penalty", [0.0, 10.0])
def test_regression_starts_from_mean_and_applies_shrinkage_and_leaf_penalty(
    rows, leaf_penalty
):
    learner = GradientBoosting(
        22, 2, 0.2, min_split_rows=150, min_leaf_rows=8, leaf_penalty=leaf_penalty
    )
    labels = LISTINGS[RATING].to_numpy()
    expected = np.full(len(labels), labels.mean())
    for _ in range(learner.n_trees):
        expected += 0.2 * _brute_force_tree(
            learner, FEATURES, labels - expected, np.ones(len(labels)), 2
        )
    np.testing.assert_allclose(
        _predict(REGRESSION.fit(rows, learner), rows), expected, atol=1e-5
    )


def test_classification_takes_newton_steps_from_log_odds(rows):
    learner = BoostedClassifier(n_trees=4, max_depth=2, min_leaf_rows=8)
    problem = ExcellentClassification()
    labels = (LISTINGS[RATING] >= 4.8).to_numpy()
    probs = np.full(len(labels), labels.mean())
    for _ in range(learner.n_trees):
        steps = _brute_force_tree(
            learner, FEATURES, labels - probs, probs * (1 - probs), 2
        )
        probs = 1 / (1 + (1 / probs - 1) * np.exp(-0.1 * steps))
    np.testing.assert_allclose(
        _predict(problem.fit(problem.labelled(rows), learner), rows), probs, atol=1e-5
    )


def test_jointly_trained_models_match_individually_trained_models(rows, monkeypatch):
    learner = GradientBoosting(n_trees=2, row_share=0.7)
    encoding = fit_encoding(rows, REGRESSION.feature_spec(rows, learner), RATING)
    training_sets = [
        TrainingSet(rows, encoding, RATING),
        TrainingSet(
            rows, encoding.restricted_to(["host_is_superhost"]), RATING, "log1p"
        ),
        TrainingSet(rows, replace(encoding, numbers=[], one_hots=[]), RATING),
    ]
    expected = [
        _predict(fit_model(learner, training), rows) for training in training_sets
    ]
    monkeypatch.setattr(boosting, "_HISTOGRAM_CELLS_PER_PASS", 1)
    monkeypatch.setattr(array_sums, "_MAX_CELLS_COLLECTED", 0)
    np.testing.assert_array_equal(
        [_predict(model, rows) for model in fit_models(learner, training_sets)],
        expected,
    )


def test_models_and_geo_clusters_are_independent_of_core_count(rows, monkeypatch):
    monkeypatch.setattr(partitioning, "_MIN_ROWS_PER_ITERATING_TASK", 100)
    learners = (
        Network(hidden_layers="8", max_passes=2),
        GradientBoosting(n_trees=3, row_share=0.8),
        AdaBoost(2),
    )

    def run_with_cores(cores: int) -> list:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        repartitioned_df = rows.repartition(cores)
        locations_df = repartitioned_df.selectExpr(
            "row_id", "sin(id) AS latitude", "cos(id * id) AS longitude"
        )
        models = (REGRESSION.fit(repartitioned_df, learner) for learner in learners)
        return [
            geo.fit_centres(locations_df, 8, starts=1),
            *(_predict(model, rows) for model in models),
        ]

    for few_cores_result, many_cores_result in zip(
        run_with_cores(2), run_with_cores(7)
    ):
        np.testing.assert_allclose(few_cores_result, many_cores_result, rtol=1e-9)


def test_builds_histogram_only_for_smaller_sibling(rows, monkeypatch):
    row_counts, original_count = [], boosting._count

    def spy_count(blocks, n_tasks, stages, nodes):
        (histograms,) = original_count(blocks, n_tasks, stages, nodes)
        row_counts.append(histograms[0, :, : stages[0].first_bins[1]].sum())
        return [histograms]

    monkeypatch.setattr(boosting, "_count", spy_count)
    REGRESSION.fit(rows, GradientBoosting(n_trees=1))
    assert (
        row_counts[0] == len(LISTINGS) and 0 < max(row_counts[1:]) <= len(LISTINGS) / 2
    )


def test_merges_task_histograms_before_collect(spark, monkeypatch):
    df = spark.range(12, numPartitions=12)
    counts = np.arange(-20_000, 20_000)
    collected_sizes = []
    original_collect = type(df).collect

    def spy_collect(self):
        collected_sizes.append(len(collected := original_collect(self)))
        return collected

    monkeypatch.setattr(type(df), "collect", spy_collect)
    monkeypatch.setattr(array_sums, "_CELLS_PER_SLICE", 30_000)
    np.testing.assert_array_equal(
        array_sums.sum_counts(df, lambda _: counts, len(counts), 12), 12 * counts
    )
    assert collected_sizes == [2]
