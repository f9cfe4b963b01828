"""DuckDB reference SQL for the correlation queries."""

from staygauge.plans.diagnostics import NUMERIC_INPUTS
from staygauge.plans.sql_fragments import expand_template, finite, string_literals

_FEATURE_NAMES_ARRAY = f"[{string_literals(NUMERIC_INPUTS)}]"

CORRELATION_MATRIX_SQL = f"""
WITH cells AS (
    SELECT row_id, unnest({_FEATURE_NAMES_ARRAY}) AS feature, unnest([{expand_template(finite("@"), NUMERIC_INPUTS)}]) AS value
    FROM raw_listings
    UNION ALL SELECT NULL, unnest({_FEATURE_NAMES_ARRAY}), NULL)
SELECT one.feature AS feature_1, other.feature AS feature_2, count(one.value + other.value) AS n_pairs,
    {finite("corr(one.value, other.value)")} AS correlation
FROM cells AS one JOIN cells AS other ON one.row_id IS NOT DISTINCT FROM other.row_id
GROUP BY one.feature, other.feature"""

CORRELATED_PAIRS_SQL = f"""
SELECT feature_1, feature_2, rounded AS correlation, band,
    row_number() OVER (PARTITION BY band ORDER BY abs(rounded) DESC, place_1, place_2)::INTEGER AS place
FROM (
    SELECT *, round(correlation, 4) AS rounded, if(abs(correlation) > 0.9, 'high', 'moderate') AS band,
        list_position({_FEATURE_NAMES_ARRAY}, feature_1) AS place_1, list_position({_FEATURE_NAMES_ARRAY}, feature_2) AS place_2
    FROM ({CORRELATION_MATRIX_SQL}) WHERE abs(correlation) > 0.7)
WHERE place_1 < place_2"""
