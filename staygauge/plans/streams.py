"""Queries that replay a full stored table through a streaming job and return the job's sink table."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.columns import ROW_ID, SOURCE_FILE
from staygauge.functions.prompts import PROMPT_TEXTS
from staygauge.operators.extractors import ReplayExtractor
from staygauge.plans.inputs import load_table, load_processed_listings, raw_listings
from staygauge.plans.scoring import save_template
from staygauge.plans.training import fit_and_save
from staygauge.sources.batched_table import BatchedTable
from staygauge.sources.workspace import output_folder
from staygauge.streaming import enrichment, listings, predictions
from staygauge.streaming.arrivals import replay


def stream_ingest_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming export file exactly once and return the ingestion manifest."""
    tables = listings.IngestTables.under(
        spark, output_folder(spark, "stream_ingest_listing_files")
    )
    replay(
        load_table(spark, data_dir, "listing_files"),
        lambda df: listings.ingest_files(df, tables),
    )
    return tables.manifest.rows()


def stream_preprocess_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the processed table as export files arrive, deduplicating across files."""
    table = BatchedTable(spark, output_folder(spark, "stream_preprocess_listings"))
    replay(
        raw_listings(spark, data_dir),
        lambda df: listings.maintain_processed(df, table),
        together=SOURCE_FILE,
    )
    return listings.read_current_processed(table)


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming uploads, appending each request's predicted rating exactly once."""
    output_dir = output_folder(spark, "stream_score_uploads")
    model_path = fit_and_save(load_processed_listings(spark, data_dir))
    template_path = save_template(spark, data_dir, output_dir)
    output_path = f"{output_dir}/predictions"
    uploads_df = load_table(spark, data_dir, "listing_uploads")
    replay(
        uploads_df,
        lambda df: predictions.score_uploads(
            df, model_path, template_path, output_path
        ),
    )
    return spark.read.parquet(output_path)


def stream_enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text scores only for the first occurrence of each listing ID."""
    table = BatchedTable(spark, output_folder(spark, "stream_enrich_listings"))
    extractor = ReplayExtractor(
        load_table(spark, data_dir, "llm_calls"), keys=["listing_id"]
    )
    texts_df = raw_listings(spark, data_dir).select(ROW_ID, "id", *PROMPT_TEXTS)
    replay(texts_df, lambda df: enrichment.enrich_new_listings(df, extractor, table))
    return table.rows()


def stream_upsert_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest text scores per listing, handling late, duplicate and out-of-order LLM responses."""
    table = BatchedTable(spark, output_folder(spark, "stream_upsert_text_scores"))
    replay(
        load_table(spark, data_dir, "llm_calls"),
        lambda df: enrichment.upsert_scores(df, table),
    )
    return table.current(["listing_id"])


def stream_spend_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each enrichment run's spend against its budget as LLM calls arrive."""
    table = BatchedTable(spark, output_folder(spark, "stream_spend_monitor"))
    runs_df = load_table(spark, data_dir, "llm_runs")
    prices_df = load_table(spark, data_dir, "llm_prices")
    replay(
        load_table(spark, data_dir, "llm_calls"),
        lambda df: enrichment.monitor_spend(df, runs_df, prices_df, table),
    )
    return table.current(["run_id"])


def stream_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a daily summary of each model's predictions as they are logged."""
    table = BatchedTable(spark, output_folder(spark, "stream_prediction_summary"))
    replay(
        load_table(spark, data_dir, "prediction_log"),
        lambda df: predictions.summarize_daily(df, table),
    )
    return table.current(predictions.DAILY_SUMMARY_KEYS)
