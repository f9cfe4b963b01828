"""DuckDB reference SQL for the cleaning queries."""

from staygauge import columns
from staygauge.functions.listing import LUXURY_KEYWORDS, WARNING_KEYWORDS
from staygauge.plans import sql_fragments as sql
from staygauge.plans.sql_fragments import (
    expand_template,
    finite,
    present,
    string_literals,
)

_AMOUNT_COLUMNS = ("price", *columns.PERCENT_COLUMNS)

_PARSE_FLAG_TEMPLATE = """(CASE WHEN @ IN ('t', '1', 'true', 'True', 'TRUE') THEN 1
    WHEN @ IN ('f', '0', 'false', 'False', 'FALSE') THEN 0 END)::DOUBLE"""

RESPONSE_TIME_SCORE = """CASE host_response_time WHEN 'within an hour' THEN 1 WHEN 'within a few hours' THEN 2
    WHEN 'within a day' THEN 3 WHEN 'a few days or more' THEN 4 ELSE 5 END"""


def _item_count(text_col: str, json_col: str) -> str:
    return f"""(CASE WHEN coalesce({sql.trimmed(present(text_col))}, '') = '' THEN 0
        WHEN json_type({json_col}) = 'ARRAY' THEN json_array_length({json_col})
        WHEN json_type({json_col}) = 'OBJECT' THEN len(list_distinct(json_keys({json_col})))
        ELSE len(string_split({text_col}, ',')) END)::INTEGER"""


def _keyword_count(keywords: tuple[str, ...]) -> str:
    return f"len(list_filter([{string_literals(keywords)}], lambda word: contains(lower(description), word)))::INTEGER"


CLEAN_LISTING_VALUES_SQL = f"""
SELECT row_id, {", ".join(f"{sql.amount(name)} AS {name}" for name in _AMOUNT_COLUMNS)},
    {expand_template(_PARSE_FLAG_TEMPLATE + " AS @", columns.FLAG_COLUMNS)}
FROM raw_listings"""

_AMENITY_FLAGS = ", ".join(
    f"coalesce(list_has_any(items, [{string_literals(names)}]), false)::INTEGER AS {flag}"
    for flag, names in columns.AMENITY_FLAGS.items()
)

AMENITY_FEATURES_SQL = f"""
SELECT row_id, {_item_count("amenities", "document")} AS amenities_count, {_AMENITY_FLAGS},
    has_smoke_alarm + has_carbon_alarm + has_fire_extinguisher + has_first_aid AS safety_amenities_count
FROM (
    SELECT *, {sql.string_items("document")} AS items
    FROM (SELECT row_id, amenities, {sql.strict_json("amenities")} AS document FROM raw_listings))"""

TEXT_FEATURES_SQL = f"""
SELECT row_id,
    length(description)::INTEGER AS description_length,
    len(regexp_extract_all(description, '[^{sql.WHITE_SPACE}]+'))::INTEGER AS description_word_count,
    {_keyword_count(LUXURY_KEYWORDS)} AS luxury_count,
    {_keyword_count(WARNING_KEYWORDS)} AS warning_count,
    length(name)::INTEGER AS name_length,
    (neighborhood_overview != '')::INTEGER AS has_neighborhood_overview,
    (host_about != '')::INTEGER AS has_host_about,
    length(host_about)::INTEGER AS host_about_length
FROM (
    SELECT row_id,
        {expand_template(f"coalesce({present('@')}, '') AS @", ("description", "name", "neighborhood_overview", "host_about"))}
    FROM raw_listings)"""

_DOUBLE_QUOTED_VERIFICATIONS = "replace(host_verifications, chr(39), chr(34))"

HOST_FEATURES_SQL = f"""
SELECT row_id,
    coalesce(max(since) OVER (PARTITION BY source_file) - since, 0)::INTEGER AS host_experience_days,
    {RESPONSE_TIME_SCORE} AS response_time_score,
    {_item_count("host_verifications", "document")} AS host_verifications_count
FROM (
    SELECT *, {sql.date("host_since")} AS since, {sql.strict_json(_DOUBLE_QUOTED_VERIFICATIONS)} AS document
    FROM raw_listings)"""

_COUNT_COLUMNS = (
    "accommodates",
    "bedrooms",
    "beds",
    "bathrooms",
    "minimum_nights",
    *columns.LOG_REPLACED_COLUMNS,
)

RATIO_LOG_FEATURES_SQL = f"""
SELECT row_id,
    {expand_template("@ / if(accommodates = 0, 1, accommodates) AS @_per_person", columns.PER_GUEST_COLUMNS)},
    price * minimum_nights AS min_stay_cost,
    (room_type IS NOT DISTINCT FROM 'Entire home/apt')::INTEGER AS is_entire_home,
    (room_type IS NOT DISTINCT FROM 'Private room')::INTEGER AS is_private_room,
    {expand_template("ln(1 + greatest(coalesce(@, 0), 0)) AS log_@", columns.LOGGED_COLUMNS)}
FROM (
    SELECT row_id, room_type, {sql.amount("price")} AS price, {expand_template(finite("@") + " AS @", _COUNT_COLUMNS)}
    FROM raw_listings)"""

MISSING_INDICATORS_SQL = f"""
SELECT row_id, {expand_template("(@ IS NULL)::INTEGER AS @_missing", columns.OFTEN_MISSING_COLUMNS)}
FROM ({CLEAN_LISTING_VALUES_SQL})
JOIN (SELECT row_id, {expand_template(finite("@") + " AS @", _COUNT_COLUMNS)} FROM raw_listings) USING (row_id)"""

_INVALID_VALUE_CONDITIONS = {
    **{
        name: f"{sql.trimmed(sql.strip_symbols(name))} != '' AND {sql.amount(name)} IS NULL"
        for name in _AMOUNT_COLUMNS
    },
    **{
        name: _PARSE_FLAG_TEMPLATE.replace("@", name) + " IS NULL"
        for name in columns.FLAG_COLUMNS
    },
    "host_since": f"{sql.date('host_since')} IS NULL",
    "amenities": f"""json_type({sql.strict_json("amenities")}) IS DISTINCT FROM 'ARRAY'
        OR len(list_filter(json_type({sql.strict_json("amenities")}, '$[*]'), lambda kind: kind != 'VARCHAR')) > 0""",
}

INVALID_VALUE_AUDIT_SQL = "\nUNION ALL".join(
    f"""
    SELECT row_id, '{name}' AS column_name, source_file, {name} AS raw_value, {name in _AMOUNT_COLUMNS} AS fatal
    FROM raw_listings WHERE {present(name)} IS NOT NULL AND ({condition})"""
    for name, condition in _INVALID_VALUE_CONDITIONS.items()
)

_NULL_NORMALIZERS = {"string": present, "double": finite, "bigint": str}

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL".join(
    f"""
    SELECT source_file, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        count({name}) - count({_NULL_NORMALIZERS[data_type](name)}) AS n_disguised,
        100 * (n_null + n_disguised) / n_rows AS missing_pct, n_null + n_disguised = n_rows AS all_missing
    FROM raw_listings GROUP BY source_file"""
    for name, data_type in columns.EXPORT_COLUMNS.items()
)

_NON_PASSTHROUGH_COLUMNS = (
    *columns.RAW_ONLY_COLUMNS,
    *columns.LOG_REPLACED_COLUMNS,
    *_AMOUNT_COLUMNS,
    *columns.FLAG_COLUMNS,
)
_PASSTHROUGH_SELECT_LIST = ", ".join(
    f"{_NULL_NORMALIZERS[data_type](name)} AS {name}"
    for name, data_type in columns.EXPORT_COLUMNS.items()
    if name not in _NON_PASSTHROUGH_COLUMNS
)

_DISTINCT_LISTINGS = f"""
SELECT min(row_id) AS row_id, * EXCLUDE (row_id)
FROM (
    SELECT * FROM (SELECT row_id, {_PASSTHROUGH_SELECT_LIST} FROM raw_listings)
    JOIN ({CLEAN_LISTING_VALUES_SQL}) USING (row_id)
    JOIN ({AMENITY_FEATURES_SQL}) USING (row_id)
    JOIN ({TEXT_FEATURES_SQL}) USING (row_id)
    JOIN ({HOST_FEATURES_SQL}) USING (row_id)
    JOIN ({RATIO_LOG_FEATURES_SQL}) USING (row_id))
WHERE review_scores_rating IS NOT NULL
GROUP BY ALL"""

LEAN_FEATURES = (
    "city",
    "host_response_time",
    "host_response_rate",
    "host_is_superhost",
    "host_identity_verified",
    "neighbourhood_cleansed",
    "latitude",
    "longitude",
    "property_type",
    "price",
    "minimum_nights",
    "maximum_nights",
    "has_availability",
    "estimated_occupancy_l365d",
    "instant_bookable",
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
    "response_time_score",
    "price_per_person",
    "bedrooms_per_person",
    "beds_per_person",
    "bathrooms_per_person",
    "min_stay_cost",
    "safety_amenities_count",
    "log_number_of_reviews",
    "log_host_listings_count",
    "log_price",
    "log_minimum_nights",
)

PREPROCESS_LISTINGS_SQL = f"""
SELECT row_id, id, {", ".join(LEAN_FEATURES)}, review_scores_rating FROM ({_DISTINCT_LISTINGS})"""

_FULL_FEATURES = [
    name
    for name in (*columns.EXPORT_COLUMNS, *columns.DERIVED_FEATURES)
    if name in LEAN_FEATURES or name in columns.WEAK_FEATURES
]

PREPROCESS_FULL_FEATURES_SQL = f"""
SELECT row_id, id, {", ".join(_FULL_FEATURES)}, review_scores_rating FROM ({_DISTINCT_LISTINGS})"""
