"""Train rating models and excellent-listing classifiers. Every query saves its model; most also save metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from staygauge.columns import OFTEN_MISSING_COLUMNS, RATING, ROW_ID
from staygauge.functions.prompts import TEXT_SCORE_NAMES
from staygauge.functions.ratings import predicted_class
from staygauge.jobs import reports, retrain
from staygauge.jobs.end_to_end import RunFiles, run_stages
from staygauge.jobs.train import TrainingOptions, TrainingResult, train_model
from staygauge.models.base import Learner
from staygauge.models.linear import ElasticNet, LinearPredictor, Logistic, Ridge
from staygauge.models.model import Model
from staygauge.models.problems import ExcellentClassification, Problem, RatingRegression
from staygauge.operators.splitting import SPLIT_COLUMN
from staygauge.plans.inputs import (
    load_table,
    load_processed_listings,
    raw_listings,
    load_text_scores,
)
from staygauge.sources import storage
from staygauge.sources.tables import (
    read_processed,
    create_small_table,
    create_table_from_records,
)
from staygauge.sources.workspace import output_folder

# Best gradient-boosting hyperparameters from previous tuning runs.
BEST_BOOSTING_PARAMS = {
    "n_trees": 200,
    "max_depth": 5,
    "min_split_rows": 5,
    "learning_rate": 0.05,
}

_COEFFICIENT_SCHEMA = "feature string, source_column string, coefficient double"
_END_TO_END_SCHEMA = (
    "original_rows bigint, final_rows bigint, n_test bigint, n_predictions bigint, rating_mean double, "
    "prediction_min double, prediction_max double, prediction_mean double, prediction_std double, "
    "test_rmse double, dummy_rmse double"
)


def run_training(
    spark: SparkSession, data_dir: str, problem: Problem, options: TrainingOptions
) -> TrainingResult:
    """Run the training job on the processed listings from ``data_dir``."""
    output_dir = output_folder(spark, f"train_{options.model_type}")
    listings_df = load_processed_listings(spark, data_dir)
    return train_model(
        spark,
        listings_df,
        f"{output_dir}/model",
        f"{output_dir}/metrics.json",
        problem,
        options,
    )


def fit_and_save(
    labelled_df: DataFrame,
    learner: Learner = Ridge(),
    problem: Problem = RatingRegression(),
) -> str:
    """Fit a model on all rows, without a holdout set, then save it and return its path."""
    spark = labelled_df.sparkSession
    path = f"{output_folder(spark, type(learner).__name__.lower())}/model"
    problem.fit(labelled_df, learner).save(spark, path)
    return path


def _train_and_predict_ratings(
    spark: SparkSession, data_dir: str, options: TrainingOptions
) -> DataFrame:
    return run_training(
        spark, data_dir, RatingRegression(), options
    ).scored.withColumnRenamed(RATING, "rating")


def _with_predicted_class(scored_df: DataFrame) -> DataFrame:
    insert_index = scored_df.columns.index("probability") + 1
    predicted = predicted_class("probability").alias("predicted")
    return scored_df.select(
        *scored_df.columns[:insert_index], predicted, *scored_df.columns[insert_index:]
    )


def train_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and cross-validate a random forest; return each listing's split, prediction and out-of-fold prediction."""
    return _train_and_predict_ratings(spark, data_dir, TrainingOptions("random_forest"))


def gradient_boosting_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rating using gradient-boosted trees with the best known hyperparameters."""
    return _train_and_predict_ratings(
        spark,
        data_dir,
        TrainingOptions("gradient_boosting", BEST_BOOSTING_PARAMS, folds=0),
    )


def hist_boosting_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rating using histogram-based gradient boosting with shallow trees."""
    return _train_and_predict_ratings(
        spark, data_dir, TrainingOptions("hist_gradient_boosting", folds=0)
    )


def extra_trees_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rating using extra trees (random splits, no bootstrap sampling)."""
    return _train_and_predict_ratings(
        spark, data_dir, TrainingOptions("extra_trees", folds=0)
    )


def adaboost_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rating using AdaBoost, which upweights listings with large errors."""
    return _train_and_predict_ratings(
        spark, data_dir, TrainingOptions("adaboost", folds=0)
    )


def mlp_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rating using a multilayer perceptron with one hidden layer."""
    return _train_and_predict_ratings(spark, data_dir, TrainingOptions("mlp", folds=0))


def train_excellent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and cross-validate a random forest to identify excellent listings; return probabilities and classes."""
    result = run_training(
        spark, data_dir, ExcellentClassification(), TrainingOptions("random_forest")
    )
    return _with_predicted_class(result.scored)


def boosted_excellent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's probability of an excellent rating using gradient-boosted trees."""
    result = run_training(
        spark,
        data_dir,
        ExcellentClassification(),
        TrainingOptions("gradient_boosting", folds=0),
    )
    return _with_predicted_class(result.scored)


def _get_coefficients(model: Model) -> list[tuple[str, str | None, float]]:
    """Return (feature, source column, coefficient) tuples, intercept last; empty if there were no training rows."""
    encoding = model.encoding
    predictor = model.predictor
    if not isinstance(predictor, LinearPredictor):
        predictor = LinearPredictor(
            encoding.label.mean, [0.0] * len(encoding.feature_names)
        )
    terms = zip(
        encoding.feature_names, encoding.feature_sources, predictor.coefficients
    )
    return (
        [*terms, ("intercept", None, predictor.intercept)]
        if encoding.label.n_rows
        else []
    )


def ridge_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the ridge model used by the scoring queries; return each encoded feature's coefficient."""
    model = Model.load(spark, fit_and_save(load_processed_listings(spark, data_dir)))
    return create_small_table(
        spark, _get_coefficients(model), _COEFFICIENT_SCHEMA
    ).drop("source_column")


def train_on_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bulk export files, keeping all columns, then fit a ridge model and return its coefficients."""
    exports_df = load_table(spark, data_dir, "bulk_listing_files")
    model = retrain.train_on_exports(
        spark, exports_df, output_folder(spark, "train_on_all_columns")
    )
    n_rows = lit(model.encoding.label.n_rows).cast("bigint")
    return create_small_table(
        spark, _get_coefficients(model), _COEFFICIENT_SCHEMA
    ).withColumn("n_rows", n_rows)


def train_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted model for uploads, with its template; return engineered features and predictions."""
    files = retrain.ServingFiles.under(output_folder(spark, "train_serving_model"))
    result = retrain.train_for_serving(
        spark, raw_listings(spark, data_dir), load_text_scores(spark, data_dir), files
    )
    added_features = (
        *(f"{name}_missing" for name in OFTEN_MISSING_COLUMNS),
        *TEXT_SCORE_NAMES,
        "geo_cluster",
    )
    return result.scored.select(
        ROW_ID, col(RATING).alias("rating"), *added_features, SPLIT_COLUMN, "prediction"
    )


def saved_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a ridge model, then report its holdout errors using the saved artifacts."""
    output_dir = output_folder(spark, "saved_model_report")
    listings_df = load_processed_listings(spark, data_dir)
    artifact_paths = (f"{output_dir}/model", f"{output_dir}/metrics.json")
    train_model(
        spark, listings_df, *artifact_paths, options=TrainingOptions("ridge", folds=0)
    )
    return reports.report_on_saved_model(
        spark, *artifact_paths, listings_df, f"{output_dir}/report"
    )


def elastic_net_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rating using an elastic net fitted on all listings."""
    listings_df = load_processed_listings(spark, data_dir)
    model = Model.load(spark, fit_and_save(listings_df, ElasticNet()))
    return model.predict(listings_df).select(
        ROW_ID, col(RATING).alias("rating"), "prediction"
    )


def logistic_excellent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's probability of an excellent rating using logistic regression fitted on all listings."""
    problem = ExcellentClassification()
    labelled_df = problem.labelled(load_processed_listings(spark, data_dir))
    model = Model.load(spark, fit_and_save(labelled_df, Logistic(), problem))
    return _with_predicted_class(
        model.predict(labelled_df).select(ROW_ID, problem.label, problem.output)
    )


def rating_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export files, train, score and summarise; return one row of metrics from the stage outputs."""
    files = RunFiles.under(output_folder(spark, "rating_end_to_end"))
    run_stages(
        spark,
        load_table(spark, data_dir, "listing_files"),
        files,
        options=TrainingOptions(folds=0),
    )
    metrics = storage.read_json(spark, files.metrics)["metrics"]
    summary = {
        **storage.read_json(spark, files.cleaning_summary),
        **storage.read_json(spark, files.prediction_summary),
        **metrics,
        "rating_mean": read_processed(spark, files.processed, in_order=False)
        .agg(avg(RATING))
        .first()[0],
    }
    return create_table_from_records(spark, [summary], _END_TO_END_SCHEMA)
