"""Streaming jobs that score uploads and aggregate the prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import DataStreamWriter

from staygauge.functions.ratings import is_excellent, rating_category
from staygauge.functions.values import is_finite
from staygauge.models.model import Model
from staygauge.operators import evaluation, uploads
from staygauge.operators.deliveries import deduplicate_stream
from staygauge.operators.template import FeatureTemplate
from staygauge.sources.batched_table import BatchedTable
from staygauge.streaming.arrivals import write_stream_to_table

DAILY_SUMMARY_KEYS = ("model_id", "scored_day")

_REQUEST_COLUMNS = ("request_id", "upload_id", "submitted_at")


def score_uploads(
    requests: DataFrame, model_path: str, template_path: str, output: str
) -> DataStreamWriter:
    """Append each request's prediction and rating category to a Parquet table, exactly once."""
    spark = requests.sparkSession
    model = Model.load(spark, model_path)
    template = FeatureTemplate.load(spark, template_path)
    scored = model.predict(
        uploads.prepare_features(requests, template, keep=_REQUEST_COLUMNS)
    )
    # Score before deduplicating: scoring is cheap and leaves only four narrow columns to shuffle.
    results = deduplicate_stream(
        scored.select(*_REQUEST_COLUMNS, "prediction"), "request_id"
    )
    categorised = results.withColumn("rating_category", rating_category("prediction"))
    return categorised.writeStream.format("parquet").options(
        path=output, checkpointLocation=f"{output}/_checkpoint"
    )


def summarize_daily(prediction_log: DataFrame, table: BatchedTable) -> DataStreamWriter:
    """Upsert daily prediction statistics for each model. Read them with ``table.current(DAILY_SUMMARY_KEYS)``."""
    predictions = prediction_log.where(is_finite("prediction")).select(
        "prediction_id",
        "model_id",
        to_date("scored_at").alias("scored_day"),
        "prediction",
    )
    daily_stats = (
        deduplicate_stream(predictions, "prediction_id")
        .groupBy(*DAILY_SUMMARY_KEYS)
        .agg(
            *evaluation.prediction_statistics(),
            F.sum(is_excellent("prediction")).alias("n_excellent"),
        )
    )
    return write_stream_to_table(daily_stats, table, keys=DAILY_SUMMARY_KEYS)
