"""Incrementally update text scores and spend from streams of listings and LLM calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ifnull, isnotnull, lit, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from staygauge.columns import ROW_ID
from staygauge.functions.prompts import TEXT_SCORE_NAMES, truncate_prompt_texts
from staygauge.operators import spending, text_scores
from staygauge.operators.deliveries import deduplicate_stream
from staygauge.operators.extractors import Extractor
from staygauge.sources.batched_table import BatchedTable
from staygauge.sources.workspace import materialize
from staygauge.streaming.arrivals import write_stream_to_table


def enrich_new_listings(
    listings: DataFrame, extractor: Extractor, table: BatchedTable, model_name: str = ""
) -> DataStreamWriter:
    """Append text scores for each new listing id. Ids already in the table are never sent to the extractor."""

    def score_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        texts = {
            name: text
            for name, text in truncate_prompt_texts().items()
            if name in batch_df.columns
        }
        earliest = min_by(
            struct(ROW_ID, *(text.alias(name) for name, text in texts.items())), ROW_ID
        )
        requests = (
            batch_df.where(isnotnull("id"))
            .groupBy(col("id").alias("listing_id"))
            .agg(earliest.alias("earliest"))
            .select("listing_id", "earliest.*", lit(model_name).alias("model_name"))
        )
        if batch_id > 0:
            existing_df = table.rows_matching(
                batch_df.selectExpr("id AS listing_id"), "listing_id"
            )
            requests = requests.join(existing_df, "listing_id", "left_anti")
        requests = materialize(requests, "requests")
        replies = extractor.narrowed_to(requests).answer(
            text_scores.with_prompts(requests)
        )
        return text_scores.with_reply_fields(replies).select(
            "listing_id", "parsed", *TEXT_SCORE_NAMES
        )

    return write_stream_to_table(listings, table, score_batch)


def upsert_scores(calls: DataFrame, table: BatchedTable) -> DataStreamWriter:
    """Upsert the scores from each listing's latest parseable call. Read them with ``table.current(["listing_id"])``."""
    return write_stream_to_table(
        text_scores.get_latest_scores(calls), table, keys=["listing_id"]
    )


def monitor_spend(
    calls: DataFrame, runs: DataFrame, prices: DataFrame, table: BatchedTable
) -> DataStreamWriter:
    """Upsert each run's usage totals and budget status. Read them with ``table.current(["run_id"])``."""
    usage = calls.select(
        "call_id", "run_id", "model_name", "called_at", "input_tokens", "output_tokens"
    )
    totals = (
        spending.with_cost(
            spending.with_prices(deduplicate_stream(usage, "call_id"), prices)
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("n_calls"),
            *(
                F.sum(name).alias(name)
                for name in ("input_tokens", "output_tokens", "micro_cost")
            ),
            F.max("called_at").alias("last_called_at"),
        )
    )

    def add_budget_status(batch_df: DataFrame, _: int) -> DataFrame:
        return batch_df.join(
            runs.select("run_id", "max_cost"), "run_id", "left"
        ).select(
            "run_id",
            "n_calls",
            "input_tokens",
            "output_tokens",
            spending.to_dollars("micro_cost").alias("total_cost"),
            "last_called_at",
            ifnull(col("micro_cost") >= spending.budget(), lit(False)).alias(
                "budget_reached"
            ),
        )

    return write_stream_to_table(totals, table, add_budget_status, keys=["run_id"])
