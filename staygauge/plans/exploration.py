"""Exploratory analysis queries for listings and their ratings."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.columns import CATEGORY_COLUMNS, MEASURE_COLUMNS, RATING, ROW_ID
from staygauge.jobs import reports
from staygauge.operators import cleaning, profiling
from staygauge.plans.inputs import (
    load_cleaned_listings,
    load_rated_listings,
    raw_listings,
)
from staygauge.sources.workspace import materialize, output_folder

_CHART_COLUMNS = (
    ROW_ID,
    "city",
    "room_type",
    "latitude",
    "longitude",
    "price",
    "host_is_superhost",
    RATING,
)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write chart data for the processed listings and return their summary statistics."""
    deduplicated_df = cleaning.drop_duplicate_listings(
        cleaning.derive_listings(raw_listings(spark, data_dir))
    )
    chart_df = materialize(deduplicated_df.select(*_CHART_COLUMNS), "charted")
    return reports.explore(spark, chart_df, output_folder(spark, "exploration_report"))


def city_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, exact median and standard deviation of ratings per city."""
    return profiling.city_statistics(load_rated_listings(spark, data_dir, "city"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings in 50 equal-width bins to show their concentration near the maximum."""
    return profiling.histogram(
        load_rated_listings(spark, data_dir), RATING, reports.HISTOGRAM_BINS
    )


def city_rating_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating quartiles, whiskers and outlier counts per city."""
    return profiling.rating_boxplot(
        load_rated_listings(spark, data_dir, "city"), "city"
    )


def room_type_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated listings by room type and city."""
    return profiling.combination_counts(
        load_rated_listings(spark, data_dir, "room_type", "city"), ["room_type", "city"]
    )


def top_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent property types among rated listings."""
    return profiling.most_frequent(
        load_rated_listings(spark, data_dir, "property_type"), "property_type", top=20
    )


def rating_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the four rating categories and the binary ``excellent`` label per city."""
    return profiling.class_balance(load_rated_listings(spark, data_dir, "city"), "city")


def host_portfolio_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count, rating statistics and mean price per host, regardless of portfolio size."""
    return profiling.host_portfolios(
        load_cleaned_listings(spark, data_dir, "host_id", "id", "price", RATING)
    )


def amenity_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency and rating statistics per amenity to guide the selection of amenity flags."""
    return profiling.amenity_profile(load_rated_listings(spark, data_dir, "amenities"))


def description_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare description word frequencies for ratings >= 4.9 and < 4.5 to help revise the keyword lists."""
    return profiling.word_profile(
        load_rated_listings(spark, data_dir, "description"), "description"
    )


def price_rating_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 5,000 listings priced at most 500 for a price vs. rating plot."""
    return reports.price_sample(load_rated_listings(spark, data_dir, "city", "price"))


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 5,000 rated listings with coordinates for a map."""
    return reports.sample_locations(
        cleaning.filter_rated(raw_listings(spark, data_dir))
    )


def approx_city_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column per city."""
    cleaned_df = load_cleaned_listings(spark, data_dir, "city", *MEASURE_COLUMNS)
    return profiling.approximate_quartiles(cleaned_df, MEASURE_COLUMNS, "city")


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each ID and categorical column to guide the choice of encoding."""
    columns = ("id", "host_id", *CATEGORY_COLUMNS)
    return profiling.approximate_cardinality(
        load_cleaned_listings(spark, data_dir, *columns), columns
    )
