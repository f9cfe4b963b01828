"""Test each model type on a small dataset: closed-form solutions where available, holdout accuracy and persistence."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from staygauge.columns import RATING
from staygauge.models import linear
from staygauge.models.adaboost import AdaBoost
from staygauge.models.linear import ElasticNet, Logistic, Ridge
from staygauge.models.model import Model
from staygauge.models.network import Network, NetworkPredictor, parse_layers
from staygauge.models.problems import ExcellentClassification, RatingRegression
from staygauge.models.search import sample_trials
from staygauge.models.validation import FoldScores, best_score_index
from tests import brute_force
from tests.support import collect_as_pandas, pairwise_auc, rmse

TRAIN = brute_force.make_synthetic_listings(400)
TEST = brute_force.make_synthetic_listings(200, seed=1)
REGRESSION = RatingRegression()
CLASSIFICATION = ExcellentClassification()


def _fit_model(spark, learner, problem=REGRESSION, rows=TRAIN) -> Model:
    table = pa.Table.from_pandas(
        rows, pa.Schema.from_pandas(TRAIN, preserve_index=False), preserve_index=False
    )
    return problem.fit(problem.labelled(spark.createDataFrame(table)), learner)


def _predict(spark, model: Model, rows=TEST) -> np.ndarray:
    return collect_as_pandas(
        model.predict(spark.createDataFrame(pa.Table.from_pandas(rows))), "row_id"
    )[model.output].to_numpy()


@pytest.mark.parametrize("gram_limit", [1_024, 0], ids=["gram", "mllib"])
def test_linear_models_match_reference_solutions(spark, monkeypatch, gram_limit):
    monkeypatch.setattr(linear, "MAX_GRAM_FEATURES", gram_limit)
    expected = brute_force.linear_predictions(TRAIN, TEST, brute_force.ridge, 30.0)
    np.testing.assert_allclose(
        _predict(spark, _fit_model(spark, Ridge(30.0))), expected, atol=1e-5
    )
    expected = brute_force.linear_predictions(
        TRAIN, TEST, brute_force.elastic_net, 0.02, 0.3
    )
    np.testing.assert_allclose(
        _predict(spark, _fit_model(spark, ElasticNet(0.02, 0.3))), expected, atol=1e-5
    )
    expected = brute_force.logistic_probabilities(TRAIN, TEST, 10.0)
    np.testing.assert_allclose(
        _predict(spark, _fit_model(spark, Logistic(10.0), CLASSIFICATION)),
        expected,
        atol=5e-4,
    )


@pytest.mark.parametrize(
    ("l1", "l2"), [(1e-4, 1e-6), (1e-3, 0.0), (0.05, 0.05), (9.0, 1.0)]
)
def test_minimise_quadratic_converges_quickly_with_collinear_features(l1, l2):
    rng = np.random.default_rng(0)
    features = np.repeat(rng.normal(size=(200, 15)), 3, axis=1) + rng.normal(
        0, 0.01, (200, 45)
    )
    labels = features[:, 0] - features[:, 7] + rng.normal(size=200)
    hessian = features.T @ features / 200 + l2 * np.eye(45)
    linear_term = features.T @ labels / 200
    weights = linear.minimise_quadratic(hessian, linear_term, l1, max_iterations=30)
    negative_gradient = linear_term - hessian @ weights
    assert np.abs(negative_gradient).max() <= l1 + 1e-10
    np.testing.assert_allclose(
        negative_gradient[weights != 0], l1 * np.sign(weights[weights != 0]), atol=1e-10
    )


@pytest.mark.parametrize(
    ("model_type", "settings", "target_transform"),
    [
        ("ridge", {}, "log1p"),
        ("random_forest", {"n_trees": 20}, "quantile_normal"),
        ("extra_trees", {"n_trees": 20}, "reflected_log"),
        ("gradient_boosting", {"n_trees": 4, "row_share": 0.8}, "none"),
        ("hist_gradient_boosting", {"n_trees": 4, "leaf_penalty": 2.0}, "none"),
        ("adaboost", {"n_trees": 3}, "none"),
        (
            "mlp",
            {"hidden_layers": "16,8", "learning_rate": 0.02, "max_passes": 6},
            "none",
        ),
    ],
)
def test_saved_regressor_beats_mean_baseline_on_holdout(
    spark, tmp_path, model_type, settings, target_transform
):
    problem = RatingRegression(target_transform=target_transform)
    model = _fit_model(spark, problem.learner(model_type, settings), problem)
    model.save(spark, str(tmp_path))
    predictions = _predict(spark, Model.load(spark, str(tmp_path)))
    np.testing.assert_array_equal(predictions, _predict(spark, model))
    assert rmse(TEST[RATING], predictions) < 0.9 * rmse(
        TEST[RATING], TRAIN[RATING].mean()
    )


@pytest.mark.parametrize(
    ("model_type", "settings"),
    [
        ("logistic", {}),
        ("random_forest", {"n_trees": 20}),
        ("gradient_boosting", {"n_trees": 4}),
    ],
)
def test_saved_classifier_has_high_auc_on_holdout(
    spark, tmp_path, model_type, settings
):
    _fit_model(
        spark, CLASSIFICATION.learner(model_type, settings), CLASSIFICATION
    ).save(spark, str(tmp_path))
    probabilities = _predict(spark, Model.load(spark, str(tmp_path)))
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert pairwise_auc(TEST[RATING] >= 4.8, probabilities) > 0.85


def test_single_class_or_empty_training_set_yields_constant_model(spark):
    assert set(
        _predict(
            spark,
            _fit_model(spark, Logistic(), CLASSIFICATION, TRAIN[TRAIN[RATING] > 4.9]),
        )
    ) == {1.0}
    assert np.isnan(_predict(spark, _fit_model(spark, Ridge(), rows=TRAIN[:0]))).all()


def _find_leaf(tree, features):
    while isinstance(tree, list):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def test_adaboost_weights_trees_by_loss_and_predicts_weighted_median(spark):
    train_pdf = TRAIN[["row_id", "amenities_count", "price", RATING]]
    model = REGRESSION.fit(
        spark.createDataFrame(pa.Table.from_pandas(train_pdf)),
        AdaBoost(n_trees=4, learning_rate=0.5),
    )
    tree_predictions = np.array(
        [
            [_find_leaf(tree, row) for row in train_pdf.to_numpy()[:, 1:3]]
            for tree in model.predictor.trees
        ]
    )
    sample_weights = np.ones(len(train_pdf))
    tree_weights = []
    for errors in np.abs(tree_predictions - train_pdf[RATING].to_numpy()):
        loss = np.average(errors / errors.max(), weights=sample_weights)
        tree_weights.append(0.5 * np.log((1 - loss) / loss))
        sample_weights *= (loss / (1 - loss)) ** (0.5 * (1 - errors / errors.max()))
    assert (
        model.predictor.votes == pytest.approx(tree_weights) and len(tree_weights) == 4
    )
    expected = np.quantile(
        tree_predictions, 0.5, axis=0, weights=tree_weights, method="inverted_cdf"
    )
    np.testing.assert_allclose(_predict(spark, model, train_pdf), expected)


@pytest.mark.parametrize("activation", ["relu", "tanh"])
def test_network_gradient_matches_finite_differences(activation):
    rng = np.random.default_rng(0)
    network = NetworkPredictor(
        rng.normal(size=4 * 4 + 5 * 2 + 3), [3, 4, 2, 1], activation, 0.0, 1.0
    )
    features = rng.normal(size=(9, 3))
    targets = rng.normal(size=9)

    def compute_loss(weights):
        return (
            np.mean(
                (
                    replace(network, weights=weights).signals(features)[-1][:, 0]
                    - targets
                )
                ** 2
            )
            / 2
        )

    perturbations = 1e-6 * np.eye(len(network.weights))
    expected = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        network.gradient(features, targets, penalty=0.0), expected, atol=1e-7
    )


def test_parse_layers_accepts_string_int_or_list():
    assert [parse_layers(layers) for layers in ("100, 50", 7, [3, 2])] == [
        (100, 50),
        (7,),
        (3, 2),
    ]


@pytest.mark.parametrize(
    "learner", [*REGRESSION.model_types.values(), *CLASSIFICATION.model_types.values()]
)
def test_trials_are_valid_distinct_and_deterministic(learner):
    trials = sample_trials(learner.search_space, 20, seed=42)
    assert trials == sample_trials(learner.search_space, 20, seed=42)
    assert len({replace(learner, **settings) for settings in trials}) == (
        4 if isinstance(learner, Logistic) else 20
    )


def test_trials_cover_log_range_uniformly():
    alphas = [
        settings["alpha"]
        for settings in sample_trials(ElasticNet.search_space, 20, seed=42)
    ]
    assert np.histogram(np.log10(alphas), bins=5, range=(-4, 1))[0].tolist() == [4] * 5


def test_missing_fold_scores_propagate_and_rank_last():
    assert FoldScores([0.5, None]).mean is None
    assert [best_score_index(scores) for scores in ([None, 2, 1, 1], [None, None])] == [
        2,
        0,
    ]


def test_invalid_model_type_setting_or_path_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown model type 'mlp'"):
        CLASSIFICATION.learner("mlp")
    with pytest.raises(ValueError, match="no setting 'depth'"):
        REGRESSION.learner("ridge", {"depth": 3})
    with pytest.raises(FileNotFoundError, match="No saved model"):
        Model.load(spark, str(tmp_path))


def test_network_flushes_subnormal_weights_to_zero(spark, monkeypatch):
    original_start = Network._start

    def start_with_subnormal_weights(self, *args):
        state = original_start(self, *args)
        state.network.weights[:-1] = -1e-310
        return state

    monkeypatch.setattr(Network, "_start", start_with_subnormal_weights)
    weights = _fit_model(
        spark, Network(hidden_layers="4", max_passes=1, validation_share=0)
    ).predictor.weights
    assert weights[-1] and not weights[:-1].any()
