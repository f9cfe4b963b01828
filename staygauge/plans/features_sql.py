"""DuckDB SQL equivalents of the fold and encoding queries."""

from collections.abc import Sequence

from staygauge.columns import CATEGORY_COLUMNS, TARGET_ENCODED_COLUMNS
from staygauge.plans.cleaning_sql import LEAN_FEATURES, PREPROCESS_LISTINGS_SQL
from staygauge.plans.features import ONE_HOT_COLUMNS, SCALED_COLUMNS
from staygauge.plans.sql_fragments import (
    RATED_LISTINGS,
    expand_template,
    finite,
    present,
    string_literals,
)

CONTIGUOUS_FOLDS_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_index,
    (ntile(5) OVER (ORDER BY row_id) - 1)::INTEGER AS fold
FROM {RATED_LISTINGS}"""

STRATIFIED_FOLDS_SQL = f"""
WITH classes AS (
    SELECT row_id, (rating >= 4.8)::INTEGER AS excellent, min(row_id) OVER (PARTITION BY excellent) AS first_row,
        row_number() OVER (PARTITION BY excellent ORDER BY row_id) AS seat
    FROM {RATED_LISTINGS}),
dealt AS (SELECT excellent, (row_number() OVER (ORDER BY first_row, row_id) - 1) % 5 AS fold FROM classes),
seats AS (SELECT *, row_number() OVER (PARTITION BY excellent ORDER BY fold) AS seat FROM dealt)
SELECT row_id, excellent, fold::INTEGER AS fold FROM classes JOIN seats USING (excellent, seat)"""


def _unpivot_sql(table: str, value_template: str, columns: Sequence[str]) -> str:
    """Build SQL that unpivots ``columns`` to name/value rows; ``rating`` is null for rows excluded from fitting."""
    return f"""
    SELECT row_id, {finite("review_scores_rating")} AS rating,
        unnest([{string_literals(columns)}]) AS name, unnest([{expand_template(value_template, columns)}]) AS value
    FROM {table}"""


def _impute_and_scale_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
    WITH cells AS ({_unpivot_sql(table, finite("@::DOUBLE"), columns)}),
    medians AS (SELECT name, median(value) FILTER (rating IS NOT NULL) AS median FROM cells GROUP BY name),
    filled AS (SELECT row_id, rating, name, coalesce(value, median, 0) AS value FROM cells JOIN medians USING (name)),
    scales AS (
        SELECT name, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS scale
        FROM filled WHERE rating IS NOT NULL GROUP BY name)
    SELECT row_id, name, coalesce((value - mean) / scale, value) AS encoded FROM filled LEFT JOIN scales USING (name)"""


def _impute_categories_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
    WITH cells AS ({_unpivot_sql(table, present("@"), columns)}),
    modes AS (
        SELECT name, value AS mode FROM cells WHERE rating IS NOT NULL AND value IS NOT NULL GROUP BY name, value
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1)
    SELECT row_id, rating, name, coalesce(value, mode) AS value FROM cells LEFT JOIN modes USING (name)"""


def _target_encode_sql(table: str) -> str:
    return f"""
    WITH filled AS ({_impute_categories_sql(table, TARGET_ENCODED_COLUMNS)}),
    means AS (
        SELECT name, value, avg(rating) AS mean, 1 / (1 + exp(-(count(rating) - 20) / 10)) AS weight
        FROM filled GROUP BY ALL)
    SELECT row_id, name, value, coalesce(weight * mean + (1 - weight) * prior, prior) AS encoded
    FROM (SELECT *, avg(rating) OVER () AS prior FROM filled) LEFT JOIN means USING (name, value)"""


IMPUTE_AND_SCALE_SQL = f"""
SELECT row_id, {expand_template("max(encoded) FILTER (name = '@') AS @", SCALED_COLUMNS)}
FROM ({_impute_and_scale_sql("raw_listings", SCALED_COLUMNS)}) GROUP BY row_id"""

TARGET_ENCODE_CATEGORIES_SQL = f"""
SELECT row_id, max(encoded) FILTER (name = 'neighbourhood_cleansed') AS neighbourhood_encoded,
    max(encoded) FILTER (name = 'property_type') AS property_type_encoded
FROM ({_target_encode_sql("raw_listings")}) GROUP BY row_id"""

ONE_HOT_ENCODE_SQL = f"""
WITH filled AS ({_impute_categories_sql("raw_listings", ONE_HOT_COLUMNS)}),
known AS (
    SELECT name, list_position([{string_literals(ONE_HOT_COLUMNS)}], name) AS place,
        list_sort(list_distinct(list(CASE WHEN rating IS NOT NULL THEN value END))) AS categories
    FROM filled GROUP BY name)
SELECT row_id,
    flatten(list(list_transform(categories, lambda category: (category = value)::INTEGER) ORDER BY place))
        AS indicators,
    flatten(list(if(list_contains(categories, value), ['cat__' || name || '_' || value], []) ORDER BY place))
        AS active_features
FROM filled JOIN known USING (name) GROUP BY row_id"""

_LEAN_NUMERIC_FEATURES = [
    name for name in LEAN_FEATURES if name not in CATEGORY_COLUMNS
]

ENCODE_FEATURE_MATRIX_SQL = f"""
WITH processed AS MATERIALIZED ({PREPROCESS_LISTINGS_SQL})
SELECT row_id, 'num__' || name AS feature, encoded FROM ({_impute_and_scale_sql("processed", _LEAN_NUMERIC_FEATURES)})
UNION ALL
SELECT row_id, 'target__' || name, encoded FROM ({_target_encode_sql("processed")}) WHERE value IS NOT NULL
UNION ALL
SELECT row_id, 'cat__' || name || '_' || value, 1
FROM ({_impute_categories_sql("processed", ("city", "host_response_time"))}) WHERE value IS NOT NULL"""


def _template_row_sql(position: int, name: str) -> str:
    mode = f"(SELECT {name} FROM processed GROUP BY {name} ORDER BY count({name}) DESC, {name} LIMIT 1)"
    median = f"(SELECT median({name}::DOUBLE) FROM processed)"
    default_number, default_text = (
        ("NULL::DOUBLE", mode)
        if name in CATEGORY_COLUMNS
        else (median, "NULL::VARCHAR")
    )
    return f"SELECT '{name}' AS feature, {position} AS feature_no, {default_number} AS default_number, {default_text} AS default_text"


BUILD_FEATURE_TEMPLATE_SQL = f"""
WITH processed AS MATERIALIZED ({PREPROCESS_LISTINGS_SQL})
{" UNION ALL ".join(_template_row_sql(position, name) for position, name in enumerate(LEAN_FEATURES, 1))}"""
