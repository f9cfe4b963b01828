"""Queries that score listings, uploads and form requests with the saved ridge model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staygauge.columns import RATING, ROW_ID
from staygauge.functions.prompts import TEXT_SCORE_NAMES
from staygauge.jobs import score
from staygauge.models.model import Model
from staygauge.operators import cleaning, text_scores, uploads
from staygauge.operators.cleaning import CleaningOptions
from staygauge.operators.deliveries import deduplicate_events
from staygauge.operators.extractors import RecordedExtractor
from staygauge.operators.template import FeatureTemplate
from staygauge.plans.inputs import (
    load_table,
    load_processed_listings,
    raw_listings,
    load_text_scores,
)
from staygauge.plans.training import fit_and_save
from staygauge.sources.workspace import materialize, output_folder


def _load_template(spark: SparkSession, data_dir: str) -> FeatureTemplate:
    return FeatureTemplate.from_table(load_table(spark, data_dir, "feature_template"))


def save_template(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Save the feature template from ``data_dir`` as JSON for the scoring jobs and return its path."""
    path = f"{output_dir}/feature_template.json"
    _load_template(spark, data_dir).save(spark, path)
    return path


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "listing_uploads")


def _train_model_with_text_scores(spark: SparkSession, data_dir: str) -> str:
    text_scores_df = load_text_scores(spark, data_dir)
    train_df = text_scores.attach_scores(
        cleaning.process_listings(raw_listings(spark, data_dir)), text_scores_df
    )
    return fit_and_save(materialize(train_df.drop("enriched"), "with-text-scores"))


def prepare_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each request to the feature template, filling missing values with defaults and deriving features."""
    prepared_df = uploads.prepare_features(
        _load_uploads(spark, data_dir),
        _load_template(spark, data_dir),
        keep=["request_id"],
    )
    return deduplicate_events(prepared_df, "request_id")


def score_prepared_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for all processed listings, including unrated ones."""
    prepared_df = load_processed_listings(
        spark, data_dir, CleaningOptions(keep_unrated=True)
    )
    output_path = f"{output_folder(spark, 'score_prepared_listings')}/predictions.csv"
    scored_df = score.score_processed(
        spark,
        fit_and_save(cleaning.filter_rated(prepared_df)),
        prepared_df,
        output_path,
    )
    return scored_df.select(ROW_ID, "id", RATING, "prediction")


def score_raw_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each request, even if input columns are missing."""
    output_dir = output_folder(spark, "score_raw_uploads")
    model_path = fit_and_save(load_processed_listings(spark, data_dir))
    template_path = save_template(spark, data_dir, output_dir)
    requests_df = deduplicate_events(_load_uploads(spark, data_dir), "request_id")
    scored_df = score.score_raw(
        spark, model_path, template_path, requests_df, f"{output_dir}/predictions.csv"
    )
    return scored_df.select("request_id", "upload_id", "prediction")


def batch_scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score file uploads with a model that includes text scores, adding per-upload statistics to each row."""
    output_dir = output_folder(spark, "batch_scoring_report")
    model_path = _train_model_with_text_scores(spark, data_dir)
    requests_df = deduplicate_events(
        _load_uploads(spark, data_dir).where(col("channel") == "file"), "request_id"
    )
    return score.report_on_uploads(
        spark,
        model_path,
        save_template(spark, data_dir, output_dir),
        requests_df,
        output_dir,
    ).select(
        "request_id",
        "upload_id",
        "predicted_rating",
        "rating_category",
        *(f"prepared.{name}" for name in TEXT_SCORE_NAMES),
        "upload_rows",
        "upload_mean",
        "upload_min",
        "upload_max",
    )


def score_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each form request using its city centre's coordinates and add the difference from the mean rating."""
    model = Model.load(spark, fit_and_save(load_processed_listings(spark, data_dir)))
    forms_df = _load_uploads(spark, data_dir).where(col("channel") == "form")
    centres_df = load_table(spark, data_dir, "city_centers")
    scored_df = score.predict_forms(
        forms_df,
        centres_df,
        model,
        _load_template(spark, data_dir),
        model.encoding.label.mean,
    )
    return deduplicate_events(
        scored_df,
        "request_id",
        *(
            f"prepared.{name}"
            for name in ("latitude", "longitude", "host_response_time")
        ),
        "prediction",
        "rating_category",
        "avg_rating",
        "delta",
    )


def score_upload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each file or form request using text scores from recorded LLM responses."""
    output_dir = output_folder(spark, "score_upload_texts")
    requests_df = _load_uploads(spark, data_dir)
    artifact_paths = (
        _train_model_with_text_scores(spark, data_dir),
        save_template(spark, data_dir, output_dir),
    )
    centres_df = load_table(spark, data_dir, "city_centers")
    return score.score_with_texts(
        spark,
        *artifact_paths,
        requests_df,
        RecordedExtractor(requests_df),
        output_dir,
        centres_df,
    ).select(
        "request_id",
        "upload_id",
        "channel",
        "sent",
        "listing_block",
        "parsed",
        *TEXT_SCORE_NAMES,
        "predicted_rating",
        "rating_category",
    )
