"""DuckDB SQL equivalent of the upload preparation query."""

from staygauge.columns import OFTEN_MISSING_COLUMNS
from staygauge.functions.prompts import TEXT_SCORE_NAMES
from staygauge.plans.cleaning_sql import RESPONSE_TIME_SCORE
from staygauge.plans.sql_fragments import expand_template, finite, parse_number, present

_DESCRIPTIVE_NUMERIC_COLUMNS = (
    "amenities_count",
    "has_wifi",
    "has_heating",
    "has_workspace",
    "has_hot_water",
    "has_smoke_alarm",
    "has_first_aid",
    "has_hot_tub",
    "has_gym",
    "description_length",
    "luxury_count",
    "warning_count",
    "has_host_about",
    "host_verifications_count",
    "host_experience_days",
)
_UPLOADED_NUMERIC_COLUMNS = (
    "host_response_rate",
    "latitude",
    "longitude",
    "price",
    "minimum_nights",
    "maximum_nights",
    "estimated_occupancy_l365d",
    "accommodates",
    "bedrooms",
    "beds",
    "bathrooms",
    "geo_cluster",
    *_DESCRIPTIVE_NUMERIC_COLUMNS,
    *TEXT_SCORE_NAMES,
)

_DEFAULT_NUMBER = (
    f"(SELECT {finite('default_number')} FROM feature_template WHERE feature = '@')"
)
_DEFAULT_TEXT = "(SELECT default_text FROM feature_template WHERE feature = '@')"
_PARSE_BOOLEAN_TEMPLATE = (
    f"(lower({present('@')}) IN ('true', 't', 'yes', '1'))::DOUBLE"
)

PREPARE_UPLOADS_SQL = f"""
WITH filled AS (
    SELECT DISTINCT request_id,
        {expand_template(f"coalesce({present('@')}, {_DEFAULT_TEXT}) AS @", ("host_response_time", "property_type"))},
        {expand_template(f"coalesce({_PARSE_BOOLEAN_TEMPLATE}, {_DEFAULT_NUMBER}, 0) AS @", ("host_is_superhost", "instant_bookable"))},
        {expand_template(f"coalesce({parse_number('@')}, {_DEFAULT_NUMBER}, 0) AS @", _UPLOADED_NUMERIC_COLUMNS)},
        {expand_template(f"coalesce({_DEFAULT_NUMBER}, 0) AS @", ["log_host_listings_count"])}
    FROM listing_uploads),
amounts AS (
    SELECT *, if(price = 0, 100, price) AS cost, if(minimum_nights = 0, 2, minimum_nights) AS nights,
        greatest(if(accommodates = 0, 2, accommodates), 1) AS guests
    FROM filled)
SELECT request_id, host_response_time, host_response_rate, host_is_superhost, latitude, longitude, property_type,
    price, minimum_nights, maximum_nights, estimated_occupancy_l365d, instant_bookable,
    {expand_template("0::DOUBLE AS @_missing", OFTEN_MISSING_COLUMNS)},
    {", ".join(_DESCRIPTIVE_NUMERIC_COLUMNS)},
    ({RESPONSE_TIME_SCORE})::DOUBLE AS response_time_score,
    cost / guests AS price_per_person,
    {expand_template("if(@ = 0, 1, @) / guests AS @_per_person", ("bedrooms", "beds", "bathrooms"))},
    cost * nights AS min_stay_cost,
    (has_smoke_alarm = 1)::DOUBLE + (has_first_aid = 1)::DOUBLE AS safety_amenities_count,
    geo_cluster, log_host_listings_count,
    CASE WHEN cost > -1 THEN ln(1 + cost) END AS log_price,
    CASE WHEN nights > -1 THEN ln(1 + nights) END AS log_minimum_nights,
    {", ".join(TEXT_SCORE_NAMES)}
FROM amounts"""
