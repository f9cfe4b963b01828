"""Add optional features to a processed table: LLM text scores and location clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staygauge.functions.prompts import TEXT_SCORE_NAMES
from staygauge.operators import geo
from staygauge.operators.stretches import POSITION_COLUMN
from staygauge.operators.text_scores import attach_scores
from staygauge.sources import storage
from staygauge.sources.sinks import write_table
from staygauge.sources.tables import Table, read_with_row_ids, read_table


def read_text_scores(spark: SparkSession, scores_table: Table) -> DataFrame:
    """Read the enrichment output and return the latest successfully parsed scores for each listing."""
    scores_df = read_table(spark, scores_table)
    ordering_key = f"struct(bigint(run_id), bigint({POSITION_COLUMN}))"
    latest_scores = (
        expr(f"max_by(double({name}), {ordering_key})").alias(name)
        for name in TEXT_SCORE_NAMES
    )
    return (
        scores_df.where("boolean(parsed)")
        .groupBy(expr("bigint(listing_id) AS listing_id"))
        .agg(*latest_scores)
    )


def _load_or_fit_centres(
    listings_df: DataFrame, path: str, n_clusters: int
) -> list[geo.Centre]:
    spark = listings_df.sparkSession
    if not storage.exists(spark, path):
        storage.write_json(
            spark, path, {"centres": geo.fit_centres(listings_df, n_clusters)}
        )
    return storage.read_json(spark, path)["centres"]


def extend_features(
    spark: SparkSession,
    processed: Table,
    output_path: str,
    text_scores: Table | None = None,
    centres_path: str | None = None,
    n_clusters: int = 50,
) -> DataFrame:
    """Add the five text scores, the categorical ``geo_cluster`` column, or both, and write the result.

    Cluster centres are fitted and saved on the first call and reused afterwards, so cluster IDs are consistent
    between training and scoring.
    """
    listings_df = extended_df = read_with_row_ids(spark, processed)
    if text_scores is not None:
        extended_df = attach_scores(
            extended_df, read_text_scores(spark, text_scores)
        ).drop("enriched")
    if centres_path is not None:
        extended_df = geo.with_cluster(
            extended_df, _load_or_fit_centres(listings_df, centres_path, n_clusters)
        )
    write_table(extended_df, output_path)
    return extended_df
