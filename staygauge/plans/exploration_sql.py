"""DuckDB SQL equivalents of the exploration queries."""

from staygauge.plans import sql_fragments as sql
from staygauge.plans.cleaning_sql import PREPROCESS_LISTINGS_SQL
from staygauge.plans.sql_fragments import RATED_LISTINGS, present

EXPLORATION_REPORT_SQL = f"""
SELECT count(*) AS total_listings, avg(review_scores_rating) AS avg_rating, avg(price) AS avg_price,
    100 * avg(host_is_superhost) AS superhost_pct
FROM ({PREPROCESS_LISTINGS_SQL})"""


def _round_to_three_decimals(value: str) -> str:
    """Build SQL that rounds half to even at three decimals, tolerating floating-point error around ties."""
    return f"round_even(round({value} * 1000, 7), 0) / 1000"


CITY_RATING_STATS_SQL = f"""
SELECT city, count(*) AS n_rated, {_round_to_three_decimals("avg(rating)")} AS rating_mean,
    {_round_to_three_decimals("median(rating)")} AS rating_median, {_round_to_three_decimals("stddev_samp(rating)")} AS rating_std
FROM {RATED_LISTINGS} WHERE {present("city")} IS NOT NULL GROUP BY city"""

RATING_HISTOGRAM_SQL = f"""
SELECT * EXCLUDE (grp) FROM ({sql.histogram(f"SELECT 0 AS grp, rating AS x FROM {RATED_LISTINGS}")})"""

CITY_RATING_BOXPLOT_SQL = f"""
WITH boxes AS (
    SELECT city, quantile_cont(rating, 0.25) AS q1, median(rating) AS q2, quantile_cont(rating, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM {RATED_LISTINGS} WHERE {present("city")} IS NOT NULL GROUP BY city)
SELECT city, count(*) AS n_rated, q1, q2, q3,
    min(rating) FILTER (rating BETWEEN low AND high) AS whisker_low,
    max(rating) FILTER (rating BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (rating < low) AS n_low_outliers, count(*) FILTER (rating > high) AS n_high_outliers
FROM {RATED_LISTINGS} JOIN boxes USING (city) GROUP BY ALL"""

ROOM_TYPE_BY_CITY_SQL = f"""
SELECT room_type, city, count(*) AS n_rows
FROM {RATED_LISTINGS} WHERE {present("room_type")} IS NOT NULL AND {present("city")} IS NOT NULL GROUP BY ALL"""

TOP_PROPERTY_TYPES_SQL = f"""
SELECT property_type, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, property_type)::INTEGER AS place
FROM {RATED_LISTINGS} WHERE {present("property_type")} IS NOT NULL GROUP BY property_type QUALIFY place <= 20"""

RATING_CLASS_BALANCE_SQL = f"""
SELECT *, 100 * n_rows / sum(n_rows) OVER (PARTITION BY city) AS category_pct,
    100 * sum(n_rows) OVER (PARTITION BY city, excellent) / sum(n_rows) OVER (PARTITION BY city) AS class_pct
FROM (
    SELECT {present("city")} AS city, {sql.rating_category("rating")} AS rating_category,
        (rating >= 4.8)::INTEGER AS excellent, count(*) AS n_rows
    FROM {RATED_LISTINGS} GROUP BY 1, 2, 3)"""

HOST_PORTFOLIO_STATS_SQL = f"""
SELECT host_id, count(*) AS n_rows, count(DISTINCT id) AS n_listings, count(rating) AS n_rated,
    avg(rating) AS rating_mean, median(rating) AS rating_median, stddev_samp(rating) AS rating_std,
    100 * avg((rating >= 4.8)::INTEGER) AS excellent_pct, avg({sql.amount("price")}) AS avg_price
FROM (SELECT *, {sql.finite("review_scores_rating")} AS rating FROM raw_listings)
WHERE host_id IS NOT NULL GROUP BY host_id"""

AMENITY_RATING_PROFILE_SQL = f"""
SELECT amenity, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM {RATED_LISTINGS}) AS share_pct,
    avg(rating) AS rating_mean, 100 * avg((rating >= 4.8)::INTEGER) AS excellent_pct
FROM (
    SELECT rating, unnest({sql.string_items("document")}) AS amenity
    FROM (SELECT rating, {sql.strict_json("amenities")} AS document FROM {RATED_LISTINGS}))
GROUP BY amenity"""

DESCRIPTION_WORD_PROFILE_SQL = rf"""
WITH sides AS (
    SELECT regexp_replace(lower({present("description")}), '<[^<>]*>', ' ', 'g') AS text, rating >= 4.9 AS is_top,
        count(*) FILTER (is_top) OVER () AS all_top, count(*) FILTER (NOT is_top) OVER () AS all_low
    FROM {RATED_LISTINGS} WHERE rating >= 4.9 OR rating < 4.5)
SELECT word, count(*) FILTER (is_top) AS n_top, count(*) FILTER (NOT is_top) AS n_low,
    ln((n_top + 0.5) / (max(all_top) - n_top + 0.5) / (n_low + 0.5) * (max(all_low) - n_low + 0.5)) AS log_odds_ratio
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(text, '[\pL\pM]+'))) AS word FROM sides)
GROUP BY word"""
