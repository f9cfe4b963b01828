"""Transform raw listings into the processed table: parse values, derive features and deduplicate.

Every step tolerates missing columns; a feature is skipped if its source column is absent.
Column expressions are cached because they are data-independent and take thousands of JVM calls to build.
"""

import datetime
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    datediff,
    ifnull,
    isnotnull,
    isnull,
    lit,
    try_multiply,
)

from staygauge import columns
from staygauge.columns import RATING, ROW_ID, SOURCE_FILE
from staygauge.functions import listing, strict_json, values
from staygauge.functions.expressions import (
    sum_columns,
    constant_array,
    indicator,
    quoted,
)
from staygauge.operators.lookup import materialize_lookup, join_lookup
from staygauge.operators.partitioning import repartition_across_cores


@dataclass(frozen=True)
class CleaningOptions:
    """``keep_unrated`` is for scoring; ``as_of`` overrides the per-file reference date for host experience."""

    keep_unrated: bool = False
    feature_set: str = "lean"
    as_of: datetime.date | None = None
    missing_indicators: bool = False


@cache
def _clean_column(name: str, kind: str) -> Column:
    if kind != "string":
        return values.finite(quoted(name))
    if name == "price":
        return values.to_price(name)
    if name in columns.PERCENT_COLUMNS:
        return values.to_percentage(name)
    if name in columns.FLAG_COLUMNS:
        return values.to_flag(name)
    return values.present_text(quoted(name))


def clean_values(listings: DataFrame) -> DataFrame:
    """Parse prices, percentages and flags as numbers, and normalise all missing values to null."""
    cleanable = [
        (name, dtype)
        for name, dtype in listings.dtypes
        if dtype in ("string", "double", "float")
    ]
    return listings.withColumns(
        {
            name: _clean_column(name, dtype)
            for name, dtype in cleanable
            if name != SOURCE_FILE
        }
    )


def filter_rated(listings: DataFrame) -> DataFrame:
    """Return the rows that have a finite rating."""
    return listings.where(values.is_finite(RATING))


@cache
def _amenity_items() -> Column:
    return listing.lowercase_items(strict_json.items("amenities"))


@cache
def _amenity_features() -> dict[str, Column]:
    flags = {
        flag: listing.has_any("_key_amenities", names)
        for flag, names in columns.AMENITY_FLAGS.items()
    }
    return {
        "amenities_count": listing.item_count("amenities", "_amenities"),
        **flags,
        "safety_amenities_count": sum_columns(
            flags[flag] for flag in columns.SAFETY_FLAGS
        ),
    }


def add_amenity_features(cleaned: DataFrame) -> DataFrame:
    """Add the amenity count, key amenity flags and safety amenity count, parsing each value only once."""
    if "amenities" not in cleaned.columns:
        return cleaned
    key_amenities = constant_array(
        name for names in columns.AMENITY_FLAGS.values() for name in names
    )
    return (
        cleaned.withColumn("_amenities", _amenity_items())
        .withColumn("_key_amenities", array_intersect("_amenities", key_amenities))
        .withColumns(_amenity_features())
        .drop("_amenities", "_key_amenities")
    )


def _not_null_indicator(text: str) -> Column:
    return indicator(isnotnull(text))


def _equals_indicator(text: str, expected: str) -> Column:
    return indicator(col(text) == expected)


# Maps each row-level feature to the function that computes it and its input columns.
_ROW_FEATURES = {
    "description_length": (listing.text_length, ["description"]),
    "description_word_count": (listing.word_count, ["description"]),
    "luxury_count": (
        partial(listing.keyword_count, keywords=listing.LUXURY_KEYWORDS),
        ["description"],
    ),
    "warning_count": (
        partial(listing.keyword_count, keywords=listing.WARNING_KEYWORDS),
        ["description"],
    ),
    "name_length": (listing.text_length, ["name"]),
    "has_neighborhood_overview": (_not_null_indicator, ["neighborhood_overview"]),
    "has_host_about": (_not_null_indicator, ["host_about"]),
    "host_about_length": (listing.text_length, ["host_about"]),
    "host_verifications_count": (listing.verification_count, ["host_verifications"]),
    "response_time_score": (listing.response_time_score, ["host_response_time"]),
    **{
        f"{name}_per_person": (listing.per_guest, [name, "accommodates"])
        for name in columns.PER_GUEST_COLUMNS
    },
    "min_stay_cost": (try_multiply, ["price", "minimum_nights"]),
    **{
        flag: (partial(_equals_indicator, expected=room_type), ["room_type"])
        for flag, room_type in listing.ROOM_TYPE_FLAGS.items()
    },
    **{f"log_{name}": (listing.log_amount, [name]) for name in columns.LOGGED_COLUMNS},
}


@cache
def _row_feature(name: str) -> Column:
    compute, input_cols = _ROW_FEATURES[name]
    return compute(*input_cols)


def add_row_features(cleaned: DataFrame) -> DataFrame:
    """Add text metrics, host scores, per-guest ratios, room-type flags and log transforms of long-tailed columns."""
    available = set(cleaned.columns)
    computable = (
        name
        for name, (_, input_cols) in _ROW_FEATURES.items()
        if available.issuperset(input_cols)
    )
    return cleaned.withColumns({name: _row_feature(name) for name in computable})


def _with_host_since_date(listings: DataFrame) -> DataFrame:
    return listings.withColumn("_joined_on", values.to_date("host_since"))


def _with_host_experience_days(
    df: DataFrame, all_listings: DataFrame, as_of: datetime.date | None
) -> DataFrame:
    if as_of is None:
        latest_dates = (
            _with_host_since_date(all_listings)
            .groupBy(SOURCE_FILE)
            .agg(F.max("_joined_on").alias("_as_of"))
        )
        df = join_lookup(df, materialize_lookup(latest_dates), [SOURCE_FILE])
    else:
        df = df.withColumn("_as_of", lit(as_of))
    days = ifnull(datediff("_as_of", "_joined_on"), lit(0))
    return df.withColumn("host_experience_days", days).drop("_as_of", "_joined_on")


def add_host_experience(
    listings: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Add the days from ``host_since`` to ``as_of``, which defaults to each source file's latest ``host_since``."""
    if "host_since" not in listings.columns:
        return listings
    return _with_host_experience_days(_with_host_since_date(listings), listings, as_of)


def add_missing_indicators(cleaned: DataFrame) -> DataFrame:
    """Add missing-value indicators for frequently null columns."""
    available = (
        name for name in columns.OFTEN_MISSING_COLUMNS if name in cleaned.columns
    )
    return cleaned.withColumns(
        {f"{name}_missing": indicator(isnull(name)) for name in available}
    )


def derive_listings(
    listings: DataFrame, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Clean the listings, derive all features and drop the raw text columns. Does not deduplicate."""
    partitioned = repartition_across_cores(
        listings if options.keep_unrated else filter_rated(listings), ROW_ID
    )
    derived = add_row_features(add_amenity_features(clean_values(partitioned)))
    if options.missing_indicators:
        derived = add_missing_indicators(derived)
    if "host_since" in listings.columns:
        # Join last to avoid shuffling raw text. Unrated rows also count towards their file's latest date.
        derived = _with_host_experience_days(
            _with_host_since_date(derived), listings, options.as_of
        )
    return derived.drop(
        SOURCE_FILE, *columns.RAW_ONLY_COLUMNS, *columns.LOG_REPLACED_COLUMNS
    )


def drop_duplicate_listings(derived: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the lowest ``row_id``.

    Partial aggregation merges duplicates before the shuffle, so a heavily duplicated listing doesn't cause skew.
    """
    dedup_cols = [quoted(name) for name in derived.columns if name != ROW_ID]
    return derived.groupBy(*dedup_cols).agg(F.min(ROW_ID).alias(ROW_ID))


def select_feature_set(derived: DataFrame, feature_set: str = "lean") -> DataFrame:
    """Select the feature set's columns in order: ``row_id``, passthrough columns, derived features, rating."""
    excluded = columns.get_excluded_columns(feature_set)
    selected = [name for name in derived.columns if name not in excluded]
    trailing_cols = (*columns.DERIVED_FEATURES, RATING)
    passthrough_cols = [
        name for name in selected if name != ROW_ID and name not in trailing_cols
    ]
    return derived.selectExpr(
        ROW_ID,
        *map(quoted, passthrough_cols),
        *(name for name in trailing_cols if name in selected),
    )


def process_listings(
    listings: DataFrame, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Build the processed table from raw listings, which must have a unique ``row_id`` and a ``source_file``."""
    return select_feature_set(
        drop_duplicate_listings(derive_listings(listings, options)), options.feature_set
    )
