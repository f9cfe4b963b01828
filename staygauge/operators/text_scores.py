"""Build LLM prompts and parse text scores from the replies."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from staygauge.functions import aggregates, prompts
from staygauge.functions.expressions import with_pushdown_barrier
from staygauge.functions.prompts import TEXT_SCORE_NAMES, TEXT_SCORES, ReplyField
from staygauge.operators.deliveries import deduplicate_events
from staygauge.operators.lookup import join_lookup_on_non_null_keys


def with_prompts(
    listings: DataFrame, fields: Sequence[ReplyField] = TEXT_SCORES
) -> DataFrame:
    """Truncate the text columns and add ``truncated``, ``listing_block`` and a ``prompt`` requesting ``fields``."""
    missing_cols = {
        name: lit(None).cast("string")
        for name in prompts.PROMPT_TEXTS
        if name not in listings.columns
    }
    return (
        listings.withColumns(missing_cols)
        .withColumn("truncated", prompts.is_truncated())
        .withColumns(prompts.truncate_prompt_texts())
        .withColumn("listing_block", prompts.listing_block())
        .withColumn("prompt", prompts.prompt("listing_block", fields))
    )


@cache
def _reply_object() -> Column:
    return with_pushdown_barrier(prompts.parse_reply("response_text"))


@cache
def _reply_field_value(field: ReplyField) -> Column:
    return prompts.field_value("_reply", field)


def with_reply_fields(
    replies: DataFrame, fields: Sequence[ReplyField] = TEXT_SCORES
) -> DataFrame:
    """Parse ``response_text`` into one column per field, plus ``parsed`` (true if it holds a single JSON object)."""
    parsed_cols = {
        "parsed": isnotnull("_reply"),
        **{field.name: _reply_field_value(field) for field in fields},
    }
    return (
        replies.withColumn("_reply", _reply_object())
        .withColumns(parsed_cols)
        .drop("_reply")
    )


def parse_call_scores(calls: DataFrame, *columns: str) -> DataFrame:
    """Return one row per call with ``columns``, ``parsed`` and the scores. Replies are parsed before any shuffle."""
    return deduplicate_events(
        with_reply_fields(calls), "call_id", *columns, "parsed", *TEXT_SCORE_NAMES
    )


def parse_call_attributes(calls: DataFrame, fields: Sequence[ReplyField]) -> DataFrame:
    """Return one row per call with a parseable reply and at least one non-null field after applying defaults."""
    field_names = [field.name for field in fields]
    valid_calls = (
        with_reply_fields(calls, fields)
        .where("parsed")
        .dropna(how="all", subset=field_names)
    )
    return deduplicate_events(valid_calls, "call_id", "listing_id", *field_names)


def get_latest_scores(calls: DataFrame) -> DataFrame:
    """Return each listing's scores from its parseable call with the highest ``call_id``. Supports streaming input."""
    valid_calls = with_reply_fields(calls.where(isnotnull("listing_id"))).where(
        "parsed"
    )
    latest_values = (
        max_by(name, "call_id").alias(name) for name in ("run_id", *TEXT_SCORE_NAMES)
    )
    return valid_calls.groupBy("listing_id").agg(
        F.max("call_id").alias("call_id"), *latest_values
    )


def attach_scores(listings: DataFrame, scores: DataFrame) -> DataFrame:
    """Join ``scores`` (one row per ``listing_id``) and add ``enriched``. Unmatched listings get default scores."""
    score_lookup = scores.select(
        col("listing_id").alias("id"), lit(True).alias("enriched"), *TEXT_SCORE_NAMES
    )
    defaults = {
        "enriched": False,
        **{field.name: field.default for field in TEXT_SCORES},
    }
    return join_lookup_on_non_null_keys(listings, score_lookup, ["id"]).fillna(defaults)


def summarize_scores(scored_calls: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the call count, parsed reply count, mean and sample standard deviation for each group and score."""
    score_stats = (
        struct(
            lit(name).alias("score_name"),
            aggregates.mean(name).alias("score_mean"),
            aggregates.sample_stddev(name).alias("score_std"),
        )
        for name in TEXT_SCORE_NAMES
    )
    group_stats = scored_calls.groupBy(*by).agg(
        count("*").alias("n_calls"),
        count_if("parsed").alias("n_parsed"),
        array(*score_stats).alias("scores"),
    )
    # Positive and negative scores that cancel out leave floating-point error, so report near-zero values as 0.
    denoised = {
        name: when(F.abs(name) <= 1e-9, 0.0).otherwise(col(name))
        for name in ("score_mean", "score_std")
    }
    return group_stats.select(*by, "n_calls", "n_parsed", inline("scores")).select(
        *by,
        "score_name",
        "n_calls",
        "n_parsed",
        *(value.alias(name) for name, value in denoised.items())
    )
