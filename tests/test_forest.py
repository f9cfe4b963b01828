"""Test forests against a brute-force reference and check that results are independent of partitioning."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staygauge.columns import RATING
from staygauge.models import forest, forest_scoring, permutation, tree_nodes
from staygauge.models.binning import Binning, pack_bins
from staygauge.models.forest import ExtraTrees, RandomForest
from staygauge.models.model import Model, fit_model
from staygauge.models.problems import RatingRegression
from staygauge.models.training_set import TrainingSet
from staygauge.models.validation import CrossValidation
from staygauge.operators.encoder_fitting import fit_encoding
from tests import brute_force
from tests.support import collect_as_pandas

LISTINGS = brute_force.make_synthetic_listings(500).drop(columns=["price", "log_price"])


class NoBootstrapTree(RandomForest):
    bootstrap = False


@pytest.fixture(scope="module")
def training(spark):
    df = spark.createDataFrame(pa.Table.from_pandas(LISTINGS))
    spec = RatingRegression(target_encode=()).feature_spec(df, RandomForest())
    return TrainingSet(df, fit_encoding(df, spec, RATING), RATING)


def _fit_and_predict(learner, training) -> np.ndarray:
    return collect_as_pandas(
        fit_model(learner, training).predict(training.rows), "row_id"
    ).prediction.to_numpy()


def _brute_force_tree(
    features, labels, depth, min_split_rows, min_leaf_rows
) -> np.ndarray:
    splits = [column <= value for column in features.T for value in np.unique(column)]
    valid_splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]
    predictions = np.full(len(labels), labels.mean())
    if depth and valid_splits and len(labels) >= min_split_rows:
        best = min(
            valid_splits,
            key=lambda left: sum(
                labels[mask].var() * mask.sum() for mask in (left, ~left)
            ),
        )
        for mask in (best, ~best):
            predictions[mask] = _brute_force_tree(
                features[mask], labels[mask], depth - 1, min_split_rows, min_leaf_rows
            )
    return predictions


def test_single_tree_without_sampling_matches_greedy_optimum(training):
    tree = NoBootstrapTree(
        n_trees=1, max_depth=6, min_split_rows=25, min_leaf_rows=4, feature_share=1.0
    )
    features = brute_force.encode(LISTINGS, LISTINGS, target_encoded=()).to_numpy()
    expected = _brute_force_tree(features, LISTINGS[RATING].to_numpy(), 6, 25, 4)
    np.testing.assert_allclose(_fit_and_predict(tree, training), expected, atol=1e-5)


@pytest.mark.parametrize(
    "learner",
    [RandomForest(n_trees=6, max_depth=5), ExtraTrees(n_trees=6, max_depth=5)],
)
def test_distributed_splitting_matches_single_task_splitting(
    training, monkeypatch, learner
):
    expected = _fit_and_predict(learner, training)
    monkeypatch.setattr(forest, "_HISTOGRAM_CELLS_PER_PASS", 2_000)
    repartitioned = TrainingSet(training.rows.repartition(3), training.encoding, RATING)
    np.testing.assert_array_equal(
        _fit_and_predict(replace(learner, task_rows=150), repartitioned), expected
    )


@pytest.mark.parametrize(
    "learner",
    [RandomForest(n_trees=4, max_depth=5), ExtraTrees(n_trees=4, max_depth=5)],
)
def test_tasks_grow_only_subtrees_even_on_small_table(training, monkeypatch, learner):
    subtree_row_counts = []
    original_grow_packs = forest._grow_packs

    def spy_grow_packs(df, growth, *args):
        subtree_row_counts.extend(growth.frontier["rows"])
        return original_grow_packs(df, growth, *args)

    monkeypatch.setattr(forest, "_grow_packs", spy_grow_packs)
    subtree_predictions = _fit_and_predict(learner, training)
    assert 0 < max(subtree_row_counts) <= training.label_summary.n_rows / 2
    monkeypatch.setattr(
        forest, "_split_large_nodes", lambda binned, growth, task_rows: growth
    )
    np.testing.assert_array_equal(
        subtree_predictions, _fit_and_predict(learner, training)
    )


def test_forest_too_large_to_collect_is_stored_with_same_predictions(
    spark, training, monkeypatch, tmp_path
):
    learner = RandomForest(n_trees=40, max_depth=6, task_rows=300)
    collected = fit_model(learner, training)
    monkeypatch.setattr(forest, "MAX_GATHERED_BYTES", 0)
    monkeypatch.setattr(forest, "_TASKS_PER_CORE_AND_SHUFFLE", 8)
    fit_model(learner, training).save(spark, str(tmp_path))
    stored = Model.load(spark, str(tmp_path))
    assert len(stored.predictor.nodes) < len(collected.predictor.nodes) / 2
    predictions = (
        collect_as_pandas(model.predict(training.rows), "row_id")
        for model in (stored, collected)
    )
    pd.testing.assert_frame_equal(*predictions, rtol=1e-12)
    assert stored.top_features() == pytest.approx(collected.top_features())


def test_stored_forest_scoring_does_not_materialize_encoded_columns(
    training, monkeypatch
):
    materialized_columns = []
    original_materialize = forest_scoring.materialize

    def spy_materialize(df, label):
        materialized_columns.extend(df.columns)
        return original_materialize(df, label)

    monkeypatch.setattr(forest, "MAX_GATHERED_BYTES", 0)
    monkeypatch.setattr(forest_scoring, "materialize", spy_materialize)
    predictions_df = fit_model(RandomForest(n_trees=2, max_depth=5), training).predict(
        training.rows
    )
    assert predictions_df.columns == [*training.rows.columns, "prediction"]
    assert materialized_columns and set(materialized_columns).isdisjoint(
        training.encoding.code_columns
    )


def test_respects_min_leaf_rows_and_max_bins_on_large_table(spark):
    df = spark.createDataFrame(
        pa.Table.from_pandas(brute_force.make_synthetic_listings(45_000))
    )
    tree = NoBootstrapTree(n_trees=1, min_leaf_rows=1, feature_share=1.0, max_bins=128)
    large_set = TrainingSet(
        df, fit_encoding(df, RatingRegression().feature_spec(df, tree), RATING), RATING
    )
    trees = (tree, replace(tree, min_leaf_rows=2), replace(tree, max_bins=4))
    base_nodes, larger_leaf_nodes, coarse_nodes = (
        fit_model(learner, large_set).predictor.nodes for learner in trees
    )
    assert len(base_nodes) > 1.3 * len(larger_leaf_nodes) > len(coarse_nodes)
    assert (base_nodes["high"].max() > 100, coarse_nodes["high"].max()) == (True, 2)


def test_importance_ranks_informative_features_and_category_highest(training):
    importances = fit_model(RandomForest(n_trees=30), training).top_features(top=1_000)
    assert sum(importances.values()) == pytest.approx(1)
    assert set(list(importances)[:3]) == {
        "num__amenities_count",
        "num__host_is_superhost",
        "cat__neighbourhood_cleansed_area 39",
    }
    assert importances["num__maximum_nights"] == 0


def test_bootstrap_draws_are_independent_poisson_counts():
    weights = tree_nodes.bootstrap_weights(
        tree_nodes.splitmix64(np.array([42]), np.arange(2)), np.arange(-50_000, 50_000)
    )
    np.testing.assert_allclose(
        [weights.mean(), weights.var(), (weights == 0).mean()],
        [1, 1, np.exp(-1)],
        atol=0.01,
    )
    assert abs(np.corrcoef(weights)[0, 1]) < 0.01


def test_rows_are_shuffled_to_subtree_tasks_in_blocks(training, monkeypatch):
    block_counts, df_class = [], type(training.rows)
    original_repartition = df_class.repartitionById

    def spy_repartition(self, *args):
        if "cells" in self.columns:
            block_counts.append(self.count())
        return original_repartition(self, *args)

    monkeypatch.setattr(df_class, "repartitionById", spy_repartition)
    fit_model(
        ExtraTrees(n_trees=3, max_depth=4),
        TrainingSet(training.rows.coalesce(1), training.encoding, RATING),
    )
    assert 0 < sum(block_counts) <= 3 * 2**3


@pytest.mark.parametrize("random_cuts", [False, True])
def test_subtree_is_independent_of_batch_size(monkeypatch, random_cuts):
    rng = np.random.default_rng(0)
    params = tree_nodes.TreeParams(30, 2, 2, 3, 16, random_cuts, np.arange(6) == 5)
    bins = rng.integers(0, 16, (2_000, 6), np.uint8)
    row_indices = np.arange(2_000)
    label_stats = tree_nodes.pack_label_stats(
        rng.integers(0, tree_nodes.LABEL_STEPS, 2_000)
    ) * rng.integers(1, 4, 2_000)

    def grow_and_predict() -> np.ndarray:
        root = np.zeros(1, tree_nodes.NODE)
        frontier = np.zeros(1, tree_nodes.OPEN_NODE)
        nodes = tree_nodes.grow_subtrees(
            root, frontier, np.array([2_000]), bins, label_stats, params
        )
        return nodes["value"][
            tree_nodes.find_leaves(nodes, bins, row_indices, np.zeros_like(row_indices))
        ]

    expected = grow_and_predict()
    monkeypatch.setattr(tree_nodes, "VISITS_AT_A_TIME", 50)
    np.testing.assert_array_equal(grow_and_predict(), expected)
    assert len(np.unique(expected)) > 500


@pytest.mark.parametrize("shelf_bytes", [None, 1, 1 << 20])
def test_forest_permutation_importance_does_not_duplicate_rows_per_column(
    training, monkeypatch, shelf_bytes
):
    learner = RandomForest(n_trees=4, max_depth=7)
    row_counts = []
    original_materialize = forest_scoring.materialize

    def compute_importances() -> pd.DataFrame:
        model = fit_model(learner, training)
        return collect_as_pandas(
            permutation.permutation_importance(model, training.rows, repeats=2),
            "feature",
        )

    def spy_materialize(df, label):
        row_counts.append((materialized_df := original_materialize(df, label)).count())
        return materialized_df

    with monkeypatch.context() as generic_model_patch:
        generic_model_patch.setattr(
            permutation, "ForestPredictor", type(None), raising=False
        )
        expected = compute_importances()
    if shelf_bytes:
        monkeypatch.setattr(forest, "MAX_GATHERED_BYTES", 0)
        monkeypatch.setattr(forest, "VISITS_AT_A_TIME", 100)
        monkeypatch.setattr(forest_scoring, "_SHELF_BYTES", shelf_bytes, raising=False)
        monkeypatch.setattr(
            forest_scoring, "_MAX_ROWS_PER_SCORING_TASK", 400, raising=False
        )
    monkeypatch.setattr(forest_scoring, "materialize", spy_materialize)
    pd.testing.assert_frame_equal(
        compute_importances(), expected, rtol=1e-9, atol=1e-12
    )
    assert max(row_counts, default=0) <= 2 * len(LISTINGS)


def _canonicalize_tree(nodes: np.ndarray, node: int) -> tuple:
    """Return the tree as nested tuples that are independent of node numbering."""
    left, *fields = nodes[node].item()
    return (
        (*fields, _canonicalize_tree(nodes, left), _canonicalize_tree(nodes, left + 1))
        if left
        else tuple(fields)
    )


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(n_trees=3),
        RandomForest(n_trees=3, min_leaf_rows=1, feature_share=1.0, max_bins=256),
        RandomForest(
            n_trees=3, max_depth=7, min_split_rows=20, min_leaf_rows=2, max_bins=131
        ),
        ExtraTrees(n_trees=3, min_leaf_rows=1),
    ],
)
def test_compiled_and_vectorized_paths_grow_identical_trees(
    spark, monkeypatch, learner
):
    df = spark.createDataFrame(
        pa.Table.from_pandas(brute_force.make_synthetic_listings(3_000))
    ).repartition(3)
    spec = RatingRegression(target_encode=()).feature_spec(df, learner)
    training_set = TrainingSet(df, fit_encoding(df, spec, RATING), RATING)

    def fit_trees() -> list[tuple]:
        nodes = fit_model(learner, training_set).predictor.nodes
        return [_canonicalize_tree(nodes, tree) for tree in range(learner.n_trees)]

    vectorized_trees = fit_trees()
    monkeypatch.setattr(forest, "_MIN_VISITS_TO_COMPILE", 0)
    monkeypatch.setattr(forest, "_open_shipments", None)
    assert fit_trees() == vectorized_trees


@pytest.fixture
def encoding_passes(training, monkeypatch) -> list:
    """Return a list that records each encoded DataFrame passed to Python through ``mapInArrow``."""
    passes, df_class = [], type(training.rows)
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(self, *args):
        if any(name.startswith("_code_") for name in self.columns):
            passes.append(self)
        return original_map_in_arrow(self, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return passes


def test_search_trials_encode_rows_once_per_bin_count(training, encoding_passes):
    shared_set = TrainingSet(training.rows, training.encoding, RATING)
    trials = [
        RandomForest(2, 3),
        RandomForest(3, 4, feature_share=0.8),
        RandomForest(2, 3, max_bins=4),
    ]
    actual = [_fit_and_predict(trial, shared_set) for trial in trials]
    assert len(encoding_passes) == 2
    standalone_set = TrainingSet(training.rows, training.encoding, RATING)
    np.testing.assert_array_equal(
        actual[1], _fit_and_predict(trials[1], standalone_set)
    )


def test_feature_subsets_reuse_encoded_rows(training, encoding_passes):
    learner = RandomForest(n_trees=3, max_depth=4)
    validation = CrossValidation(training.rows, RatingRegression(), [training.encoding])
    subsets = (
        ["host_is_superhost", "neighbourhood_cleansed"],
        ["city", "amenities_count"],
    )
    models = [validation.restricted_to(columns).fit(learner) for columns in subsets]
    assert len(encoding_passes) == 1
    for model in models:
        standalone_model = fit_model(
            learner, TrainingSet(training.rows, model.encoding, RATING)
        )
        np.testing.assert_array_equal(
            model.predictor.nodes, standalone_model.predictor.nodes
        )


def test_row_replication_does_not_grow_with_forest_shard_count(training, monkeypatch):
    learner = ExtraTrees(n_trees=20, max_depth=6)
    copies_per_block = []
    df_class = type(training.rows)
    expected = _fit_and_predict(learner, training)
    original_repartition = df_class.repartitionById

    def spy_repartition(self, *args):
        if "block" in self.columns:
            copies_per_block.extend(
                self.dropna(subset="block").groupBy("block").count().toPandas()["count"]
            )
        return original_repartition(self, *args)

    monkeypatch.setattr(df_class, "repartitionById", spy_repartition)
    monkeypatch.setattr(forest, "MAX_GATHERED_BYTES", 0)
    monkeypatch.setattr(forest, "VISITS_AT_A_TIME", 100)
    monkeypatch.setattr(forest_scoring, "_SHELF_BYTES", 1)
    monkeypatch.setattr(forest_scoring, "_ROWS_PER_BLOCK", 7)
    np.testing.assert_allclose(
        _fit_and_predict(learner, training), expected, rtol=1e-12
    )
    assert len(copies_per_block) > 64 and max(copies_per_block) == 6


def test_shuffled_rows_are_smaller_than_bit_packed_bins(spark, monkeypatch):
    bin_counts = np.array([2, 32, 2, 4] * 5)
    keys = np.arange(8_000)
    bins = (
        np.random.default_rng(0)
        .integers(0, bin_counts, (len(keys), len(bin_counts)))
        .astype(np.uint8)
    )
    binned_df = spark.createDataFrame(
        pa.table({"key": keys, "label": keys % 7, "cells": pack_bins(bins)})
    ).coalesce(1)
    growth = ExtraTrees(1)._seedlings(
        Binning([range(n_bins - 1) for n_bins in bin_counts], [], 32),
        len(keys),
        3.0,
        42,
    )
    shuffle_bytes = []
    original_repartition = type(binned_df).repartitionById

    def spy_repartition(self, *args):
        shuffle_bytes.append(self.selectExpr("sum(length(cells))").first()[0])
        return original_repartition(self, *args)

    monkeypatch.setattr(type(binned_df), "repartitionById", spy_repartition)
    forest._grow_packs(binned_df, growth, len(keys))
    assert 0 < 8 * sum(shuffle_bytes) < len(keys) * np.log2(bin_counts).sum()
