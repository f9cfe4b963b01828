"""Feature engineering queries: splits, folds, encodings, target transforms and geographic clusters."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.columns import RATING, ROW_ID, TARGET_ENCODED_COLUMNS, feature_columns
from staygauge.functions.ratings import is_excellent
from staygauge.operators import geo, splitting
from staygauge.operators.encoder_fitting import FeatureSpec, fit_encoding
from staygauge.operators.encoding import Encoding, code_column
from staygauge.operators.target_transforms import FormulaTransform, fit_transform
from staygauge.operators.template import FeatureTemplate
from staygauge.plans.inputs import (
    load_cleaned_listings,
    load_processed_listings,
    load_rated_listings,
    raw_listings,
)
from staygauge.sources.workspace import output_folder

SCALED_COLUMNS = (
    "latitude",
    "longitude",
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "minimum_nights",
    "maximum_nights",
    "number_of_reviews",
    "host_listings_count",
    "estimated_occupancy_l365d",
)
ONE_HOT_COLUMNS = ("city", "host_response_time", "room_type")


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_rated_listings(spark, data_dir).withColumnRenamed(RATING, "rating")


def _load_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_rated_listings(spark, data_dir).select(
        ROW_ID, is_excellent(RATING).alias("excellent")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of rated listings, with exactly 20% (rounded up) in the test set."""
    return splitting.assign_splits(_load_ratings(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a train/test split stratified by the ``excellent`` label."""
    return splitting.assign_splits(
        _load_class_labels(spark, data_dir), stratify_by="excellent"
    )


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rated listings in load order and assign them to five contiguous folds."""
    return splitting.assign_contiguous_folds(
        load_rated_listings(spark, data_dir).select(ROW_ID)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rated listings to five unshuffled folds stratified by the ``excellent`` label."""
    labels_df = _load_class_labels(spark, data_dir)
    return labels_df.withColumn(
        "fold", splitting.contiguous_fold_id(labels_df, stratify_by="excellent")
    )


def _fit_on_rated_and_encode(
    spark: SparkSession, data_dir: str, spec: FeatureSpec
) -> tuple[Encoding, DataFrame]:
    """Fit an encoding on rated rows, apply it to all rows, and return the encoding and the result."""
    columns = (*spec.numeric, *spec.target_encoded, *spec.one_hot)
    encoding = fit_encoding(
        load_rated_listings(spark, data_dir, *columns), spec, RATING
    )
    return encoding, encoding.encode(load_cleaned_listings(spark, data_dir, *columns))


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute and standardize numeric columns using statistics from rated rows."""
    _, encoded_df = _fit_on_rated_and_encode(
        spark, data_dir, FeatureSpec(numeric=SCALED_COLUMNS)
    )
    return encoded_df.selectExpr(
        ROW_ID, *(f"{code_column(name)} AS {name}" for name in SCALED_COLUMNS)
    )


def target_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode neighbourhood and property type with their smoothed mean ratings."""
    _, encoded_df = _fit_on_rated_and_encode(
        spark, data_dir, FeatureSpec(target_encoded=TARGET_ENCODED_COLUMNS)
    )
    features_df = encoded_df.select(ROW_ID, *map(code_column, TARGET_ENCODED_COLUMNS))
    return features_df.toDF(ROW_ID, "neighbourhood_encoded", "property_type_encoded")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode three low-cardinality columns in a stable order; values unseen in rated rows are all zeros."""
    encoding, encoded_df = _fit_on_rated_and_encode(
        spark, data_dir, FeatureSpec(one_hot=ONE_HOT_COLUMNS)
    )
    return encoded_df.select(
        ROW_ID,
        encoding.indicator_array().alias("indicators"),
        encoding.active_indicators().alias("active_features"),
    )


def encode_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the full model encoding, and return the feature matrix with one row per listing and feature."""
    processed_df = load_processed_listings(spark, data_dir)
    encoding = fit_encoding(
        processed_df,
        FeatureSpec.by_type(processed_df, feature_columns(processed_df.columns)),
        RATING,
    )
    encoding.save(spark, output_folder(spark, "encode_feature_matrix"))
    return encoding.feature_rows(processed_df, ROW_ID)


def build_feature_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the template used to score raw rows: feature order, numeric medians and categorical modes."""
    path = f"{output_folder(spark, 'build_feature_template')}/feature_template.json"
    FeatureTemplate.learn(load_processed_listings(spark, data_dir)).save(spark, path)
    return FeatureTemplate.load(spark, path).to_table(spark)


def transform_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log, reflected-log and quantile-normal transforms to the skewed ratings, plus the quantile inverse."""
    ratings_df = _load_ratings(spark, data_dir)
    quantile_transform = fit_transform("quantile_normal", ratings_df, "rating")
    transformed_columns = {
        "log_target": FormulaTransform("log1p").forward("rating"),
        "reflected_target": FormulaTransform("reflected_log").forward("rating"),
        "quantile_level": quantile_transform.level("rating"),
        "normal_target": quantile_transform.forward("rating"),
        "restored": quantile_transform.inverse(quantile_transform.forward("rating")),
    }
    return ratings_df.withColumns(transformed_columns)


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geolocated listing to one of 50 clusters and add the cluster's smoothed mean rating."""
    locations_df = geo.filter_geolocated(raw_listings(spark, data_dir)).select(
        ROW_ID, "latitude", "longitude", RATING
    )
    clustered_df = geo.assign_clusters(locations_df, geo.fit_centres(locations_df))
    return geo.add_cluster_ratings(clustered_df).drop("latitude", "longitude", RATING)
