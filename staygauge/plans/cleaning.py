"""Queries that load, validate and clean listings and derive their features."""

from pyspark.sql import DataFrame, SparkSession

from staygauge import columns
from staygauge.columns import ROW_ID, SOURCE_FILE
from staygauge.jobs import preprocess
from staygauge.operators import audit, cleaning
from staygauge.operators.cleaning import CleaningOptions
from staygauge.plans.inputs import load_cleaned_listings, load_table, raw_listings
from staygauge.sources.listing_csv import parse_files
from staygauge.sources.tables import create_table_from_records
from staygauge.sources.workspace import output_folder

_FILE_SUMMARY_SCHEMA = (
    "files_read bigint, files_skipped bigint, rows_quarantined bigint, original_rows bigint, original_cols bigint, "
    "rows_dropped_missing_target bigint, duplicates_removed bigint, final_rows bigint, final_cols bigint"
)


def ingest_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw export files into typed records, regardless of each file's columns and column order."""
    return parse_files(load_table(spark, data_dir, "listing_files")).records()


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records quarantined for extra fields or an unclosed quote, so they can be fixed upstream."""
    return parse_files(load_table(spark, data_dir, "listing_files")).quarantined()


def preprocess_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the raw export files into a single CSV table and return the job's summary counts."""
    output_dir = output_folder(spark, "preprocess_listing_files")
    files = load_table(spark, data_dir, "listing_files")
    summary = preprocess.preprocess_files(
        spark, files, f"{output_dir}/processed.csv", f"{output_dir}/summary.json"
    ).summary
    return create_table_from_records(spark, [summary], _FILE_SUMMARY_SCHEMA)


def _preprocess(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    output_dir = output_folder(spark, f"preprocess_{feature_set}")
    options = CleaningOptions(feature_set=feature_set)
    listings = raw_listings(spark, data_dir)
    return preprocess.preprocess_table(
        spark,
        listings,
        f"{output_dir}/processed",
        f"{output_dir}/summary.json",
        options,
    ).table


def preprocess_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lean training table: rated listings only, cleaned and deduplicated, with derived features."""
    return _preprocess(spark, data_dir, "lean")


def preprocess_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table including the weak features, to test whether they still only add noise."""
    return _preprocess(spark, data_dir, "full")


def clean_listing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices, percentages and boolean flags as numbers. Missing or unparseable values become null."""
    return load_cleaned_listings(
        spark, data_dir, "price", *columns.PERCENT_COLUMNS, *columns.FLAG_COLUMNS
    )


def amenity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listing's amenity count, key amenity flags and safety amenity count."""
    return cleaning.add_amenity_features(
        load_cleaned_listings(spark, data_dir, "amenities")
    ).drop("amenities")


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listing's text lengths and the counts of luxury and warning keywords in its description."""
    texts = load_cleaned_listings(
        spark, data_dir, "description", "name", "neighborhood_overview", "host_about"
    )
    return cleaning.add_row_features(texts).select(ROW_ID, *columns.TEXT_FEATURES)


def host_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listing's host features: days of experience, response time score and verification count."""
    hosts = load_cleaned_listings(
        spark,
        data_dir,
        SOURCE_FILE,
        "host_since",
        "host_response_time",
        "host_verifications",
    )
    features = cleaning.add_row_features(cleaning.add_host_experience(hosts))
    return features.select(
        ROW_ID,
        "host_experience_days",
        "response_time_score",
        "host_verifications_count",
    )


def ratio_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-guest ratios, minimum stay cost, room type flags and log transforms of long-tailed columns."""
    input_cols = dict.fromkeys(
        (
            *columns.PER_GUEST_COLUMNS,
            *columns.LOGGED_COLUMNS,
            "accommodates",
            "room_type",
        )
    )
    features = cleaning.add_row_features(
        load_cleaned_listings(spark, data_dir, *input_cols)
    )
    return features.select(ROW_ID, *columns.RATIO_FEATURES, *columns.LOG_FEATURES)


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag nulls in six frequently missing columns, so that a model can learn from missingness."""
    cleaned = load_cleaned_listings(spark, data_dir, *columns.OFTEN_MISSING_COLUMNS)
    return cleaning.add_missing_indicators(cleaned).drop(*columns.OFTEN_MISSING_COLUMNS)


def invalid_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all unparseable values to a quarantine table and return them. Fatal ones would fail a strict run."""
    quarantine_path = f"{output_folder(spark, 'invalid_value_audit')}/quarantine"
    return preprocess.audit_listings(
        spark, raw_listings(spark, data_dir), quarantine_path
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values by source file and column, flagging columns that are entirely missing from a file."""
    return audit.profile_missing_values(raw_listings(spark, data_dir))
