"""End-to-end training jobs on raw listings: the serving model for uploads, and a model that uses all columns."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from staygauge.columns import RATING, ROW_ID, NON_FORM_FEATURES
from staygauge.concurrency import run_concurrently
from staygauge.jobs.preprocess import preprocess_files
from staygauge.jobs.train import TrainingOptions, TrainingResult, train_model
from staygauge.models.base import Learner
from staygauge.models.linear import Ridge
from staygauge.models.model import Model
from staygauge.models.problems import RatingRegression
from staygauge.operators import cleaning, geo
from staygauge.operators.cleaning import CleaningOptions
from staygauge.operators.template import FeatureTemplate
from staygauge.operators.text_scores import attach_scores
from staygauge.sources import storage
from staygauge.sources.tables import Table, read_labelled, read_processed, read_table
from staygauge.sources.workspace import materialize

DEFAULT_LEAF_PENALTY = 5.0


@dataclass(frozen=True)
class ServingFiles:
    model: str
    metrics: str
    template: str
    centres: str

    @classmethod
    def under(cls, base_dir: str) -> "ServingFiles":
        names = ("model", "metrics.json", "feature_template.json", "geo_centres.json")
        return cls(*(f"{base_dir}/{name}" for name in names))


def train_for_serving(
    spark: SparkSession,
    listings: Table,
    text_scores: Table,
    paths: ServingFiles,
    leaf_penalty: float = DEFAULT_LEAF_PENALTY,
) -> TrainingResult:
    """Fit gradient-boosted trees on the features used to score raw rows, and save the model and feature template.

    ``listings`` contains loaded export rows, and ``text_scores`` has one row per ``listing_id``. The features are the
    upload input fields plus the text scores, location cluster and missing-value indicators. The result's
    ``scored`` DataFrame includes all of these features.
    """
    processed = cleaning.process_listings(
        read_table(spark, listings), CleaningOptions(missing_indicators=True)
    )
    merged = attach_scores(
        processed.drop(*NON_FORM_FEATURES), read_processed(spark, text_scores)
    ).drop("enriched")
    merged = materialize(merged, "with-text-scores")
    centres = geo.fit_centres(merged)
    storage.write_json(spark, paths.centres, {"centres": centres})
    features = materialize(geo.with_cluster(merged, centres), "serving-features")

    options = TrainingOptions(
        "hist_gradient_boosting", {"leaf_penalty": leaf_penalty}, folds=0
    )
    result, _ = run_concurrently(
        spark,
        lambda: train_model(
            spark, features, paths.model, paths.metrics, options=options
        ),
        lambda: FeatureTemplate.learn(features).save(spark, paths.template),
    )
    return replace(result, scored=features.join(result.scored.drop(RATING), ROW_ID))


def train_on_exports(
    spark: SparkSession,
    exports: str | Sequence[str] | DataFrame,
    output_dir: str,
    learner: Learner = Ridge(),
) -> Model:
    """Clean CSV exports whose schema isn't known in advance, and fit a rating model on all of their columns.

    Writes to ``output_dir`` the ``processed`` table, ``cleaning_summary.json`` listing each extra column and its type,
    and the ``model``, which is trained on all labelled rows with no holdout set.
    """
    summary_path = f"{output_dir}/cleaning_summary.json"
    cleaned = preprocess_files(
        spark, exports, f"{output_dir}/processed", summary_path, keep_further=True
    )
    model = RatingRegression().fit(read_labelled(spark, cleaned.table), learner)
    model.save(spark, f"{output_dir}/model")
    return model
