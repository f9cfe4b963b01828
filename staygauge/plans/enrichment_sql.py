"""DuckDB reference SQL for the text score and cost queries."""

from staygauge.functions.prompts import TEXT_SCORE_NAMES
from staygauge.plans import sql_fragments as sql
from staygauge.plans.sql_fragments import expand_template

SCORE_SELECT_LIST = ", ".join(TEXT_SCORE_NAMES)
SCORES_OR_DEFAULTS = """coalesce(sentiment_score, 0) AS sentiment_score,
    coalesce(professionalism_score, 3) AS professionalism_score,
    coalesce(cleanliness_emphasis, 0) AS cleanliness_emphasis,
    coalesce(hospitality_score, 3) AS hospitality_score, coalesce(accuracy_risk, 3) AS accuracy_risk"""

_EXTENDED_NUMERIC_FIELDS = (
    "unique_selling_points_count",
    "location_quality_mentions",
    "amenities_highlight_score",
)
_NUMERIC_FIELDS = (*TEXT_SCORE_NAMES, *_EXTENDED_NUMERIC_FIELDS)

PARSED_CALLS = f"""(
    WITH calls AS (SELECT *, {sql.trimmed("response_text")} AS bare FROM (SELECT DISTINCT * FROM llm_calls)),
    unfenced AS (
        SELECT *,
            if(starts_with(bare, '```'), array_to_string(string_split(bare, chr(10))[2:-2], chr(10)), bare) AS body
        FROM calls),
    members AS (
        SELECT *, {expand_template(sql.json_member("reply", "'@'") + " AS @", ("target_audience", *_NUMERIC_FIELDS))}
        FROM (SELECT *, {sql.strict_json("body")} AS reply FROM unfenced))
    SELECT call_id, run_id, listing_id, input_tokens, output_tokens,
        json_type(reply) IS NOT DISTINCT FROM 'OBJECT' AS parsed,
        {sql.json_text("target_audience")} AS target_audience, {expand_template(sql.parse_number("(@ ->> '$')") + " AS @", _NUMERIC_FIELDS)}
    FROM members)"""

LATEST_SCORES = f"""(
    SELECT listing_id, call_id, run_id, {SCORES_OR_DEFAULTS} FROM {PARSED_CALLS} WHERE parsed AND listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY call_id DESC) = 1)"""

_MICRO_COST = """coalesce(input_tokens, 0) * coalesce(input_price, 1)
    + coalesce(output_tokens, 0) * coalesce(output_price, 1)"""

PRICED_CALLS = f"""(
    SELECT call_id, run_id, model_name, provider, called_at, error_text, {_MICRO_COST} AS micro_cost,
        coalesce(input_tokens, 0) AS input_tokens, coalesce(output_tokens, 0) AS output_tokens
    FROM (SELECT DISTINCT * FROM llm_calls) LEFT JOIN llm_prices USING (model_name))"""

_ROWS_IN_RUN_RANGES = """(
    SELECT run_id, model_name, max_cost, original_index, row_id, id AS listing_id
    FROM llm_runs JOIN (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_id) - 1 AS original_index
        FROM raw_listings) USING (source_file)
    WHERE original_index >= coalesce(start_row, 0)
        AND (max_rows IS NULL OR original_index < coalesce(start_row, 0)::HUGEINT + max_rows))"""

PARSE_LLM_RESPONSES_SQL = (
    f"SELECT call_id, listing_id, parsed, {SCORES_OR_DEFAULTS} FROM {PARSED_CALLS}"
)

PARSE_EXTENDED_ATTRIBUTES_SQL = f"""
SELECT call_id, listing_id, target_audience, {", ".join(_EXTENDED_NUMERIC_FIELDS)} FROM {PARSED_CALLS}
WHERE target_audience IS NOT NULL OR coalesce({", ".join(_EXTENDED_NUMERIC_FIELDS)}) IS NOT NULL"""

MERGE_TEXT_SCORES_SQL = f"""
SELECT row_id, id, call_id IS NOT NULL AS enriched, {SCORES_OR_DEFAULTS}
FROM raw_listings LEFT JOIN {LATEST_SCORES} ON id = listing_id"""

TEXT_SCORE_SUMMARY_SQL = f"""
SELECT run_id, score_name, count(*) AS n_calls, count(*) FILTER (parsed) AS n_parsed,
    avg(score) AS score_mean, stddev_samp(score) AS score_std
FROM (
    SELECT run_id, parsed, unnest([{sql.string_literals(TEXT_SCORE_NAMES)}]) AS score_name, unnest([{SCORE_SELECT_LIST}]) AS score
    FROM (SELECT run_id, parsed, {SCORES_OR_DEFAULTS} FROM {PARSED_CALLS}))
GROUP BY run_id, score_name"""

ENRICHMENT_COST_ESTIMATE_SQL = """
SELECT run_id, n_rows, 600 * n_rows AS input_tokens, 100 * n_rows AS output_tokens,
    (n_rows * micro_per_row)::DOUBLE / 1e6 AS estimated_cost,
    n_rows * micro_per_row > 1000000 AND coalesce(max_cost, 0) = 0 AS needs_confirmation
FROM (
    SELECT *, (SELECT count(*) FROM raw_listings WHERE source_file = llm_runs.source_file) AS n_rows,
        600 * coalesce(input_price, 0.10) + 100 * coalesce(output_price, 0.10) AS micro_per_row
    FROM llm_runs LEFT JOIN llm_prices USING (model_name))"""

LLM_COST_SUMMARY_SQL = f"""
SELECT model_name, provider, count(*) AS n_calls, count(error_text) AS n_failed,
    sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens,
    sum(micro_cost)::DOUBLE / 1e6 AS total_cost
FROM {PRICED_CALLS} GROUP BY model_name, provider"""

BUDGET_CUTOFF_SQL = f"""
WITH spend AS (
    SELECT *, sum(micro_cost) OVER (PARTITION BY run_id ORDER BY call_id) AS micro_spent FROM {PRICED_CALLS}),
stopped AS (
    SELECT spend.*,
        min(call_id) FILTER (micro_spent >= nullif(max_cost, 0)::DECIMAL(30, 4) * 1000000)
            OVER (PARTITION BY run_id) AS stop_id
    FROM spend LEFT JOIN llm_runs USING (run_id))
SELECT call_id, run_id, micro_cost::DOUBLE / 1e6 AS call_cost, micro_spent::DOUBLE / 1e6 AS running_cost,
    CASE WHEN call_id = stop_id THEN 'stop' WHEN call_id > stop_id THEN 'over' ELSE 'kept' END AS outcome
FROM stopped"""

SPEND_NOTIFICATIONS_SQL = f"""
WITH spend AS (
    SELECT call_id, run_id, (floor(sum(micro_cost) OVER so_far)::HUGEINT // 10000000 * 10)::BIGINT AS threshold,
        (sum(micro_cost) OVER so_far)::DOUBLE / 1e6 AS running_cost, count(*) OVER so_far AS n_calls,
        {expand_template("(sum(@) OVER so_far)::BIGINT AS @", ("input_tokens", "output_tokens"))}
    FROM {PRICED_CALLS} WINDOW so_far AS (PARTITION BY run_id ORDER BY call_id))
SELECT * FROM spend
QUALIFY threshold > greatest(0, max(threshold) OVER (
    PARTITION BY run_id ORDER BY call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

ENRICHMENT_BACKLOG_SQL = f"""
SELECT run_id, original_index, row_id, listing_id, count(DISTINCT call_id) AS failed_calls
FROM {_ROWS_IN_RUN_RANGES} LEFT JOIN llm_calls USING (run_id, listing_id)
GROUP BY ALL HAVING count(response_text) = 0"""

ENRICH_LISTING_TEXT_SQL = f"""
WITH answers AS (
    SELECT * FROM {PARSED_CALLS} QUALIFY row_number() OVER (PARTITION BY run_id, listing_id ORDER BY call_id DESC) = 1),
spend AS (
    SELECT *, sum({_MICRO_COST}) OVER (PARTITION BY run_id ORDER BY original_index) AS micro_spent
    FROM {_ROWS_IN_RUN_RANGES} LEFT JOIN answers USING (run_id, listing_id) LEFT JOIN llm_prices USING (model_name))
SELECT run_id, original_index, listing_id, coalesce(parsed, false) AS parsed, {SCORES_OR_DEFAULTS},
    micro_spent::DOUBLE / 1e6 AS running_cost
FROM spend
QUALIFY coalesce(max_cost, 0) = 0
    OR max(micro_spent) OVER (PARTITION BY run_id ORDER BY original_index) < max_cost::DECIMAL(30, 4) * 1000000"""

ENRICHMENT_RUN_NOTICES_SQL = f"""
WITH answers AS (
    SELECT * FROM {PARSED_CALLS} QUALIFY row_number() OVER (PARTITION BY run_id, listing_id ORDER BY call_id DESC) = 1),
spend AS (
    SELECT run_id, original_index, count(*) OVER so_far AS n_rows, sum({_MICRO_COST}) OVER so_far AS spent,
        sum(coalesce(input_tokens, 0)) OVER so_far AS n_in, sum(coalesce(output_tokens, 0)) OVER so_far AS n_out,
        spent - spent % 10000000 AS tens, (spent >= nullif(max_cost, 0)::DECIMAL(30, 4) * 1000000) IS TRUE AS reached
    FROM {_ROWS_IN_RUN_RANGES} LEFT JOIN answers USING (run_id, listing_id) LEFT JOIN llm_prices USING (model_name)
    WINDOW so_far AS (PARTITION BY run_id ORDER BY original_index)),
processed AS (
    SELECT *, tens > greatest(max(tens) OVER earlier, 0) AS is_record FROM spend
    WINDOW earlier AS (PARTITION BY run_id ORDER BY original_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY bool_or(reached) OVER earlier IS NOT TRUE)
SELECT run_id, original_index, kind, n_rows, n_in::BIGINT AS input_tokens, n_out::BIGINT AS output_tokens,
    spent::DOUBLE / 1e6 AS running_cost
FROM processed, (VALUES ('spend'), ('progress'), ('budget_stop'), ('summary')) AS kinds(kind)
QUALIFY CASE kind WHEN 'spend' THEN is_record WHEN 'budget_stop' THEN reached
    WHEN 'progress' THEN original_index % 100 = 99 AND NOT reached
    ELSE original_index = max(original_index) OVER (PARTITION BY run_id) END"""
