"""Queries for LLM text scoring: prompts, replies, costs, budgets and the enrichment job."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.columns import ROW_ID
from staygauge.functions.prompts import EXTENDED_ATTRIBUTES, TEXT_SCORE_NAMES
from staygauge.jobs.enrich import (
    EnrichmentOptions,
    EnrichmentResult,
    enrich,
    log_notices,
)
from staygauge.operators import spending, stretches, text_scores
from staygauge.operators.extractors import ReplayExtractor
from staygauge.plans.inputs import (
    load_calls_for_parsing,
    load_table,
    raw_listings,
    load_text_scores,
)
from staygauge.sources.sinks import write_and_reopen
from staygauge.sources.workspace import output_folder


def _load_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "llm_calls")


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "llm_runs")


def _load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "llm_prices")


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each listing's text scoring prompt and flag whether its text was truncated."""
    prompts = text_scores.with_prompts(raw_listings(spark, data_dir))
    return prompts.selectExpr(
        ROW_ID, "id AS listing_id", "listing_block", "truncated", "prompt"
    )


def parse_llm_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five text scores from each call's raw reply, using neutral defaults for missing or invalid values."""
    return text_scores.parse_call_scores(
        load_calls_for_parsing(spark, data_dir), "listing_id"
    )


def parse_extended_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four extended text attributes, keeping calls whose reply contains at least one."""
    return text_scores.parse_call_attributes(
        load_calls_for_parsing(spark, data_dir), EXTENDED_ATTRIBUTES
    )


def merge_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listings to their latest successfully parsed text scores, write the result and return the scores."""
    merged = text_scores.attach_scores(
        raw_listings(spark, data_dir), load_text_scores(spark, data_dir)
    )
    written = write_and_reopen(
        merged, f"{output_folder(spark, 'merge_text_scores')}/listings"
    )
    return written.select(ROW_ID, "id", "enriched", *TEXT_SCORE_NAMES)


def text_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each text score per enrichment run."""
    return text_scores.summarize_scores(
        text_scores.parse_call_scores(
            load_calls_for_parsing(spark, data_dir), "run_id"
        ),
        ["run_id"],
    )


def enrichment_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's cost for its entire source file, before any call is made."""
    return spending.cost_estimates(
        _load_runs(spark, data_dir),
        raw_listings(spark, data_dir),
        _load_prices(spark, data_dir),
    )


def llm_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate LLM call counts, token usage and cost by model."""
    return spending.cost_by_model(
        _load_calls(spark, data_dir), _load_prices(spark, data_dir)
    )


def budget_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative cost by call and mark the call that reaches its budget."""
    return spending.budget_outcomes(
        _load_calls(spark, data_dir),
        _load_runs(spark, data_dir),
        _load_prices(spark, data_dir),
    )


def spend_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls at which a run's cumulative cost reaches a new multiple of $10."""
    return spending.spend_notifications(
        _load_calls(spark, data_dir), _load_prices(spark, data_dir)
    )


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending rows of each stopped or partially failed run."""
    return stretches.get_pending_rows(
        _load_runs(spark, data_dir),
        raw_listings(spark, data_dir),
        _load_calls(spark, data_dir),
    )


def _replay_runs(
    spark: SparkSession, data_dir: str, job_name: str, options: EnrichmentOptions
) -> EnrichmentResult:
    listings = raw_listings(spark, data_dir)
    runs = _load_runs(spark, data_dir)
    prices = _load_prices(spark, data_dir)
    extractor = ReplayExtractor(_load_calls(spark, data_dir))
    return enrich(
        spark,
        listings,
        runs,
        prices,
        extractor,
        output_folder(spark, job_name),
        options,
    )


def enrich_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each enrichment run against the logged replies and return its scores up to the budget cutoff."""
    return _replay_runs(
        spark, data_dir, "enrich_listing_text", EnrichmentOptions()
    ).scores


def enrichment_run_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replayed runs' notifications: $10 spend thresholds, progress, budget stops and summaries."""
    return _replay_runs(
        spark, data_dir, "enrichment_run_notices", EnrichmentOptions(notify=log_notices)
    ).notices
