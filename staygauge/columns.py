"""Data dictionary: export columns, derived features and model feature sets."""

ROW_ID = "row_id"
SOURCE_FILE = "source_file"
RATING = "review_scores_rating"

# Raw schema of a city's listing export, before cleaning.
EXPORT_COLUMNS = {
    "id": "bigint",
    "city": "string",
    "listing_url": "string",
    "scrape_id": "bigint",
    "last_scraped": "string",
    "source": "string",
    "name": "string",
    "description": "string",
    "neighborhood_overview": "string",
    "picture_url": "string",
    "host_id": "bigint",
    "host_url": "string",
    "host_name": "string",
    "host_since": "string",
    "host_about": "string",
    "host_response_time": "string",
    "host_response_rate": "string",
    "host_acceptance_rate": "string",
    "host_is_superhost": "string",
    "host_thumbnail_url": "string",
    "host_picture_url": "string",
    "host_neighbourhood": "string",
    "host_listings_count": "double",
    "host_total_listings_count": "double",
    "host_verifications": "string",
    "host_has_profile_pic": "string",
    "host_identity_verified": "string",
    "neighbourhood_cleansed": "string",
    "latitude": "double",
    "longitude": "double",
    "property_type": "string",
    "room_type": "string",
    "accommodates": "double",
    "bathrooms": "double",
    "bathrooms_text": "string",
    "bedrooms": "double",
    "beds": "double",
    "amenities": "string",
    "price": "string",
    "minimum_nights": "double",
    "maximum_nights": "double",
    "minimum_minimum_nights": "double",
    "maximum_minimum_nights": "double",
    "minimum_maximum_nights": "double",
    "maximum_maximum_nights": "double",
    "minimum_nights_avg_ntm": "double",
    "maximum_nights_avg_ntm": "double",
    "has_availability": "string",
    "availability_30": "double",
    "availability_60": "double",
    "availability_90": "double",
    "number_of_reviews": "double",
    "number_of_reviews_ltm": "double",
    "number_of_reviews_l30d": "double",
    "estimated_occupancy_l365d": "double",
    "first_review": "string",
    "last_review": "string",
    RATING: "double",
    "instant_bookable": "string",
    "calculated_host_listings_count_entire_homes": "double",
    "calculated_host_listings_count_private_rooms": "double",
    "calculated_host_listings_count_shared_rooms": "double",
}
MEASURE_COLUMNS = tuple(
    name for name, dtype in EXPORT_COLUMNS.items() if dtype == "double"
)

CATEGORY_COLUMNS = (
    "city",
    "neighbourhood_cleansed",
    "host_neighbourhood",
    "property_type",
    "room_type",
    "host_response_time",
)

# Export columns that store numeric or boolean values as strings.
PERCENT_COLUMNS = ("host_response_rate", "host_acceptance_rate")
FLAG_COLUMNS = (
    "host_is_superhost",
    "host_has_profile_pic",
    "host_identity_verified",
    "instant_bookable",
    "has_availability",
)

# URLs, scrape metadata, dates, free text and personal names. Dropped after feature engineering.
RAW_ONLY_COLUMNS = (
    "listing_url",
    "scrape_id",
    "last_scraped",
    "source",
    "name",
    "description",
    "neighborhood_overview",
    "picture_url",
    "host_url",
    "host_name",
    "host_since",
    "host_about",
    "host_thumbnail_url",
    "host_picture_url",
    "host_neighbourhood",
    "host_verifications",
    "bathrooms_text",
    "amenities",
    "first_review",
    "last_review",
)

# Long-tailed counts that are replaced by their log transform.
LOG_REPLACED_COLUMNS = ("number_of_reviews", "host_listings_count")

# Identifiers and near-duplicates of other columns. Used for deduplication, but not as model features.
REDUNDANT_COLUMNS = (
    "host_id",
    "host_total_listings_count",
    "host_has_profile_pic",
    "room_type",
    "minimum_minimum_nights",
    "maximum_minimum_nights",
    "minimum_maximum_nights",
    "maximum_maximum_nights",
    "minimum_nights_avg_ntm",
    "maximum_nights_avg_ntm",
    "availability_30",
    "availability_60",
    "availability_90",
    "number_of_reviews_ltm",
    "number_of_reviews_l30d",
    "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms",
    "calculated_host_listings_count_shared_rooms",
)

# Maps each amenity flag to the lowercase amenity names it matches.
AMENITY_FLAGS = {
    "has_wifi": ("wifi", "wireless internet"),
    "has_kitchen": ("kitchen",),
    "has_ac": ("air conditioning", "central air conditioning"),
    "has_heating": ("heating", "central heating"),
    "has_washer": ("washer", "washer / dryer"),
    "has_dryer": ("dryer", "washer / dryer"),
    "has_free_parking": (
        "free parking",
        "free parking on premises",
        "free street parking",
    ),
    "has_workspace": ("dedicated workspace",),
    "has_tv": ("tv", "hdtv"),
    "has_hot_water": ("hot water",),
    "has_self_checkin": ("self check-in", "lockbox", "keypad", "smart lock"),
    "has_smoke_alarm": ("smoke alarm", "smoke detector"),
    "has_carbon_alarm": ("carbon monoxide alarm", "carbon monoxide detector"),
    "has_fire_extinguisher": ("fire extinguisher",),
    "has_first_aid": ("first aid kit",),
    "has_pool": ("pool", "private pool", "shared pool"),
    "has_hot_tub": ("hot tub", "jacuzzi"),
    "has_gym": ("gym", "fitness center"),
    "has_pets_allowed": ("pets allowed",),
}
SAFETY_FLAGS = (
    "has_smoke_alarm",
    "has_carbon_alarm",
    "has_fire_extinguisher",
    "has_first_aid",
)

PER_GUEST_COLUMNS = ("price", "bedrooms", "beds", "bathrooms")
LOGGED_COLUMNS = (*LOG_REPLACED_COLUMNS, "price", "minimum_nights")

# Columns that are null often enough to warrant a missing-value indicator, named "<column>_missing".
OFTEN_MISSING_COLUMNS = ("price", "beds", "bedrooms", "bathrooms", *PERCENT_COLUMNS)

TEXT_FEATURES = (
    "description_length",
    "description_word_count",
    "luxury_count",
    "warning_count",
    "name_length",
    "has_neighborhood_overview",
    "has_host_about",
    "host_about_length",
)
HOST_FEATURES = (
    "host_verifications_count",
    "host_experience_days",
    "response_time_score",
)
RATIO_FEATURES = (
    *(f"{name}_per_person" for name in PER_GUEST_COLUMNS),
    "min_stay_cost",
    "is_entire_home",
    "is_private_room",
)
LOG_FEATURES = tuple(f"log_{name}" for name in LOGGED_COLUMNS)

# All derived features, in the processed table's column order.
DERIVED_FEATURES = (
    "amenities_count",
    *AMENITY_FLAGS,
    *TEXT_FEATURES,
    *HOST_FEATURES,
    *RATIO_FEATURES,
    "safety_amenities_count",
    *LOG_FEATURES,
)

# Features that add more noise than signal. Included in the "full" feature set but excluded from "lean".
WEAK_FEATURES = (
    "host_acceptance_rate",
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "has_kitchen",
    "has_ac",
    "has_washer",
    "has_dryer",
    "has_free_parking",
    "has_tv",
    "has_self_checkin",
    "has_carbon_alarm",
    "has_fire_extinguisher",
    "has_pool",
    "has_pets_allowed",
    "description_word_count",
    "name_length",
    "has_neighborhood_overview",
    "host_about_length",
    "is_entire_home",
    "is_private_room",
)
FEATURE_SETS = {"lean": (*REDUNDANT_COLUMNS, *WEAK_FEATURES), "full": REDUNDANT_COLUMNS}

# Lean features that uploads and forms don't collect, so the serving model excludes them.
NON_FORM_FEATURES = (
    "city",
    "neighbourhood_cleansed",
    "host_identity_verified",
    "has_availability",
    "log_number_of_reviews",
)

# High-cardinality categoricals. Rating models use target encoding (smoothed mean rating) instead of one-hot encoding.
TARGET_ENCODED_COLUMNS = ("neighbourhood_cleansed", "property_type")

# Columns of a processed table that are never model inputs.
NON_FEATURES = (ROW_ID, "id", RATING)


def get_excluded_columns(feature_set: str) -> tuple[str, ...]:
    """Return the columns excluded from the given feature set."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(
            f"Unknown feature set {feature_set!r}; choose from {', '.join(FEATURE_SETS)}"
        )
    return FEATURE_SETS[feature_set]


def feature_columns(columns, exclude=()) -> list[str]:
    """Return the feature columns of a processed table, preserving column order."""
    return [
        name for name in columns if name not in NON_FEATURES and name not in exclude
    ]
