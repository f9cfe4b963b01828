"""Loaders for the input tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.columns import RATING, ROW_ID
from staygauge.operators import cleaning, text_scores
from staygauge.operators.cleaning import CleaningOptions
from staygauge.operators.partitioning import repartition_across_cores
from staygauge.session import apply_runtime_settings
from staygauge.sources.workspace import materialize


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the runtime session settings and read a Parquet table from ``data_dir``."""
    apply_runtime_settings(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_listings")


def load_cleaned_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``row_id`` and ``columns`` for all rows, casting types and normalizing missing values to null."""
    return cleaning.clean_values(
        raw_listings(spark, data_dir).selectExpr(ROW_ID, *columns)
    )


def load_rated_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load rated rows as in ``load_cleaned_listings``, including the rating column. Duplicates are retained."""
    return cleaning.clean_values(
        cleaning.filter_rated(raw_listings(spark, data_dir)).selectExpr(
            ROW_ID, *columns, RATING
        )
    )


def load_processed_listings(
    spark: SparkSession, data_dir: str, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Return the processed listings, materialized because training reads them repeatedly."""
    return materialize(
        cleaning.process_listings(raw_listings(spark, data_dir), options), "processed"
    )


def load_calls_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the LLM call log, repartitioned across cores for queries that parse every response."""
    return repartition_across_cores(load_table(spark, data_dir, "llm_calls"), "call_id")


def load_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest text scores for each listing with a parseable LLM response."""
    return text_scores.get_latest_scores(load_calls_for_parsing(spark, data_dir))
