"""Queries that evaluate previously trained models from their logged predictions and metrics files."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.columns import RATING
from staygauge.functions.ratings import is_excellent
from staygauge.functions.values import is_finite
from staygauge.jobs import reports, score
from staygauge.operators import evaluation, experiments, profiling
from staygauge.operators.deliveries import deduplicate_events
from staygauge.operators.splitting import SPLIT_COLUMN
from staygauge.plans.inputs import load_table
from staygauge.sources.workspace import output_folder


def _load_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prediction_log")


def _get_classifier_predictions(prediction_log: DataFrame) -> DataFrame:
    valid_predictions = prediction_log.where(
        is_finite(RATING) & is_finite("probability")
    ).withColumn("excellent", is_excellent(RATING))
    return deduplicate_events(
        valid_predictions,
        "prediction_id",
        "model_id",
        SPLIT_COLUMN,
        "excellent",
        "probability",
    )


def summarize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean and standard deviation of each model's predictions."""
    predictions = deduplicate_events(
        _load_prediction_log(spark, data_dir), "prediction_id", "model_id", "prediction"
    )
    output_path = f"{output_folder(spark, 'summarize_predictions')}/summary.json"
    return score.summarize_by(spark, predictions, output_path, "model_id")


def model_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each regression model's test errors and improvement over the mean baseline, and write its chart data."""
    return reports.report_on_models(
        spark,
        _load_prediction_log(spark, data_dir),
        output_folder(spark, "model_performance_report"),
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each regression model's test residuals, using 50 equal-width bins."""
    residuals = evaluation.held_out_residuals(
        _load_prediction_log(spark, data_dir), RATING
    )
    deduplicated = deduplicate_events(
        residuals, "prediction_id", "model_id", "residual"
    )
    return profiling.histogram(
        deduplicated,
        "residual",
        reports.HISTOGRAM_BINS,
        ["model_id"],
        extremes_from=residuals,
    )


def error_by_city_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each regression model's errors by city and actual rating category."""
    predictions = deduplicate_events(
        _load_prediction_log(spark, data_dir),
        "prediction_id",
        "model_id",
        "city",
        SPLIT_COLUMN,
        RATING,
        "prediction",
    )
    return evaluation.errors_by_category(predictions, RATING, ["model_id", "city"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix, accuracy, precision, recall, F1 and majority-class baseline."""
    report = evaluation.classification_report(
        _get_classifier_predictions(_load_prediction_log(spark, data_dir)),
        "excellent",
        by=["model_id"],
    )
    return report.where("tn + fp + fn + tp > 0")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each classifier and split."""
    prediction_log = _load_prediction_log(spark, data_dir)
    return evaluation.roc_auc(
        _get_classifier_predictions(prediction_log),
        "excellent",
        by=["model_id", SPLIT_COLUMN],
        sketch_from=prediction_log,
    )


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best training run for each model type, target transform and feature set."""
    return experiments.leaderboard(load_table(spark, data_dir, "experiment_reports"))


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features of each training run, with display names."""
    return experiments.top_importances(
        load_table(spark, data_dir, "experiment_reports")
    )
