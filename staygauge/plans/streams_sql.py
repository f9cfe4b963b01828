"""DuckDB SQL equivalents of the streaming jobs' final sink tables."""

from staygauge.plans.cleaning_sql import PREPROCESS_LISTINGS_SQL
from staygauge.plans.enrichment_sql import (
    LATEST_SCORES,
    PRICED_CALLS,
    PARSED_CALLS,
    SCORES_OR_DEFAULTS,
)
from staygauge.plans.evaluation_sql import PREDICTION_AGGREGATES, PREDICTION_LOG

STREAM_PREPROCESS_LISTINGS_SQL = PREPROCESS_LISTINGS_SQL

STREAM_ENRICH_LISTINGS_SQL = f"""
SELECT listing_id, coalesce(parsed, false) AS parsed, {SCORES_OR_DEFAULTS}
FROM (SELECT DISTINCT id AS listing_id FROM raw_listings WHERE id IS NOT NULL)
LEFT JOIN (
    SELECT * FROM {PARSED_CALLS} QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY call_id DESC) = 1
) USING (listing_id)"""

STREAM_UPSERT_TEXT_SCORES_SQL = f"SELECT * FROM {LATEST_SCORES}"

STREAM_SPEND_MONITOR_SQL = f"""
SELECT run_id, count(*) AS n_calls, sum(input_tokens)::BIGINT AS input_tokens,
    sum(output_tokens)::BIGINT AS output_tokens, sum(micro_cost)::DOUBLE / 1e6 AS total_cost,
    max(called_at) AS last_called_at,
    coalesce(sum(micro_cost) >= nullif(max(max_cost), 0)::DECIMAL(30, 4) * 1000000, false) AS budget_reached
FROM {PRICED_CALLS} LEFT JOIN llm_runs USING (run_id) GROUP BY run_id"""

STREAM_PREDICTION_SUMMARY_SQL = f"""
SELECT model_id, scored_at::DATE AS scored_day, {PREDICTION_AGGREGATES}, count(*) FILTER (prediction >= 4.8) AS n_excellent
FROM {PREDICTION_LOG} WHERE prediction IS NOT NULL GROUP BY model_id, scored_day"""
