"""Controlled experiments that compare target transforms, feature sets and additional features."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from staygauge.columns import (
    FEATURE_SETS,
    RATING,
    get_excluded_columns,
    feature_columns,
)
from staygauge.concurrency import map_concurrently
from staygauge.models.base import Learner
from staygauge.models.boosting import HistogramBoosting
from staygauge.models.linear import Ridge
from staygauge.models.model import fit_models
from staygauge.models.problems import RatingRegression
from staygauge.models.training_set import TrainingSet
from staygauge.models.validation import (
    CrossValidation,
    best_score_index,
    evaluate_holdout,
)
from staygauge.operators import geo
from staygauge.operators.encoder_fitting import fit_encoding
from staygauge.operators.splitting import assign_splits, get_train_and_test
from staygauge.operators.target_transforms import TRANSFORM_NAMES
from staygauge.operators.text_scores import attach_scores
from staygauge.sources.tables import (
    Table,
    read_labelled,
    read_processed,
    create_small_table,
)
from staygauge.sources.workspace import materialize

_METRIC_COLUMNS = ("test_rmse", "test_mae", "test_r2", "dummy_rmse", "improvement_pct")


def compare_setups(
    spark: SparkSession,
    processed: Table,
    learner: Learner = HistogramBoosting(),
    feature_sets: Sequence[str] = tuple(FEATURE_SETS),
    transforms: Sequence[str] = TRANSFORM_NAMES,
    seed: int = 42,
) -> DataFrame:
    """Train and evaluate every combination of feature set and target transform on the same train/test split.

    The input table must contain the full feature set. Metrics are computed on the original rating scale.
    """
    labelled_df = read_labelled(spark, processed)
    train_df, test_df = get_train_and_test(assign_splits(labelled_df, seed=seed))
    encoding = fit_encoding(
        train_df, RatingRegression().feature_spec(labelled_df, learner), RATING
    )
    encodings = {
        name: encoding.restricted_to(
            feature_columns(labelled_df.columns, get_excluded_columns(name))
        )
        for name in feature_sets
    }

    setups = list(product(feature_sets, transforms))
    training_sets = [
        TrainingSet(train_df, encodings[name], RATING, transform)
        for name, transform in setups
    ]
    models = fit_models(learner, training_sets, seed)
    holdout_metrics = map_concurrently(
        spark, lambda model: evaluate_holdout(model, test_df), models
    )
    best_index = best_score_index([metrics.test_rmse for metrics in holdout_metrics])
    results = (
        (
            *setup,
            len(encodings[setup[0]].columns),
            metrics.n_test,
            *(metrics[name] for name in _METRIC_COLUMNS),
            i == best_index,
        )
        for i, (setup, metrics) in enumerate(zip(setups, holdout_metrics))
    )
    metric_fields = ", ".join(f"{name} double" for name in _METRIC_COLUMNS)
    schema = f"feature_set string, target_transform string, n_features int, n_test bigint, {metric_fields}, is_best boolean"
    return create_small_table(spark, results, schema)


def measure_text_uplift(
    spark: SparkSession,
    processed: Table,
    scores: Table,
    learner: Learner = Ridge(),
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate with and without text scores on the same folds. ``scores`` has one row per ``listing_id``."""
    labelled_df = read_labelled(spark, processed)
    enriched_df = materialize(
        attach_scores(labelled_df, read_processed(spark, scores)), "with-text-scores"
    )
    n_enriched = enriched_df.where("enriched").count()
    cv = CrossValidation.in_load_order(
        enriched_df.drop("enriched"), RatingRegression(), learner, n_folds
    )
    variants = {"without": cv.restricted_to(labelled_df.columns), "with": cv}
    cv_rmses = map_concurrently(
        spark, lambda variant: variant.score([learner])[0].mean, variants.values()
    )

    def compute_improvement_pct(rmse: float | None) -> float | None:
        if rmse is None:
            return None
        return 100 * (cv_rmses[0] - rmse) / cv_rmses[0] if cv_rmses[0] else 0.0

    results = (
        (
            name,
            len(variant.encodings[-1].columns),
            cv.n_rows,
            n_enriched,
            rmse,
            compute_improvement_pct(rmse),
        )
        for (name, variant), rmse in zip(variants.items(), cv_rmses)
    )
    schema = "variant string, n_features int, n_rows bigint, n_enriched bigint, cv_rmse double, improvement_pct double"
    return create_small_table(spark, results, schema)


def measure_cluster_uplift(
    spark: SparkSession,
    processed: Table,
    learner: Learner = Ridge(),
    n_folds: int = 5,
    n_clusters: int = 50,
) -> DataFrame:
    """Cross-validate with and without the location cluster feature on the same folds.

    Returns one row with the metrics and cluster centres. Clusters are fitted on coordinates only, and their mean
    ratings are recomputed within each fold.
    """
    labelled_df = read_labelled(spark, processed)
    centres = geo.fit_centres(labelled_df, n_clusters)
    clustered_df = materialize(geo.with_cluster(labelled_df, centres), "with-clusters")
    n_rows, n_clustered = clustered_df.agg(count("*"), count("geo_cluster")).first()
    baseline_rmse = cluster_rmse = None
    if n_rows >= n_folds:
        cv = CrossValidation.in_load_order(
            clustered_df, RatingRegression(), learner, n_folds
        )
        variants = (cv.restricted_to(labelled_df.drop("geo_cluster").columns), cv)
        baseline_rmse, cluster_rmse = map_concurrently(
            spark, lambda variant: variant.score([learner])[0].mean, variants
        )
    improvement_pct = (
        100 * (baseline_rmse - cluster_rmse) / baseline_rmse if baseline_rmse else None
    )
    schema = (
        "n_rows bigint, n_clustered bigint, cv_rmse_without double, cv_rmse_with double, improvement_pct double, "
        "center_latitudes array<double>, center_longitudes array<double>"
    )
    coordinates = ([centre[axis] for centre in centres] for axis in (0, 1))
    return create_small_table(
        spark,
        [
            (
                n_rows,
                n_clustered,
                baseline_rmse,
                cluster_rmse,
                improvement_pct,
                *coordinates,
            )
        ],
        schema,
    )
