"""Scoring jobs: apply a saved model to processed listings, raw uploads and form requests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from staygauge.concurrency import run_concurrently
from staygauge.functions import aggregates
from staygauge.functions.expressions import quoted
from staygauge.functions.prompts import PROMPT_TEXTS, TEXT_SCORE_NAMES
from staygauge.functions.ratings import rating_category
from staygauge.models.model import Model
from staygauge.operators import evaluation, profiling, text_scores, uploads
from staygauge.operators.deliveries import deduplicate_events
from staygauge.operators.extractors import Extractor
from staygauge.operators.lookup import materialize_lookup, join_lookup
from staygauge.operators.template import FeatureTemplate
from staygauge.sources import storage
from staygauge.sources.sinks import write_table, write_tables
from staygauge.sources.tables import (
    Table,
    read_processed,
    read_table,
    create_small_table,
)
from staygauge.sources.workspace import materialize

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 100
PREDICTION_BINS = 30

# Estimated text-scoring cost per uploaded row, in dollars.
ESTIMATED_TEXT_COST = 0.0001

# Show the most relevant columns first so the preview is easy to scan.
_PREVIEW_LEADING_COLUMNS = (
    "predicted_rating",
    "rating_category",
    "price",
    "accommodates",
    "property_type",
    "host_is_superhost",
)


def predict_raw(raw: DataFrame, model: Model, template: FeatureTemplate) -> DataFrame:
    """Return the raw rows unchanged, plus the model's output and a ``prepared`` struct of its input features."""
    with_original = raw.selectExpr("*", "struct(*) AS _raw")
    scored = model.predict(
        uploads.prepare_features(with_original, template, keep=["_raw"])
    )
    passthrough_columns = (
        f"_raw.{quoted(name)}" for name in raw.columns if name != model.output
    )
    prepared_expr = f"struct({', '.join(map(quoted, template.columns))}) AS prepared"
    return scored.selectExpr(*passthrough_columns, model.output, prepared_expr)


def predict_forms(
    requests: DataFrame,
    city_centers: DataFrame,
    model: Model,
    template: FeatureTemplate,
    avg_rating: float | None,
) -> DataFrame:
    """Score single-listing form requests, and compare each prediction with the average rating."""
    average = lit(avg_rating).cast("double")
    return (
        predict_raw(uploads.with_form_defaults(requests, city_centers), model, template)
        .withColumn("rating_category", rating_category("prediction"))
        .withColumns({"avg_rating": average, "delta": col("prediction") - average})
    )


def score_processed(
    spark: SparkSession, model_path: str, listings: Table, output_path: str
) -> DataFrame:
    """Score a processed table with a saved model, without refitting, and write all columns plus the model's output."""
    scored = materialize(
        Model.load(spark, model_path).predict(read_processed(spark, listings)), "scored"
    )
    write_table(scored, output_path)
    return scored


def score_raw(
    spark: SparkSession,
    model_path: str,
    template_path: str,
    raw: Table,
    output_path: str,
) -> DataFrame:
    """Score raw user rows with any subset of columns, and write them unchanged plus the saved model's output."""
    model = Model.load(spark, model_path)
    template = FeatureTemplate.load(spark, template_path)
    scored = materialize(
        predict_raw(read_table(spark, raw), model, template).drop("prepared"), "scored"
    )
    write_table(scored, output_path)
    return scored


def summarize(spark: SparkSession, predictions: Table, output_path: str) -> dict:
    """Write the count, range, mean and spread of a table's predictions as one JSON document."""
    summary = (
        read_processed(spark, predictions, in_order=False)
        .agg(*evaluation.prediction_statistics())
        .first()
        .asDict()
    )
    storage.write_json(spark, output_path, summary)
    return summary


def summarize_by(
    spark: SparkSession, predictions: Table, output_path: str, group_column: str
) -> DataFrame:
    """Compute the ``summarize`` statistics for each group and write them as a table."""
    groups = read_processed(spark, predictions, in_order=False).groupBy(group_column)
    summary = materialize(groups.agg(*evaluation.prediction_statistics()), "summary")
    write_table(summary, output_path)
    return summary


def report_on_uploads(
    spark: SparkSession,
    model_path: str,
    template_path: str,
    raw: Table,
    output_dir: str,
) -> DataFrame:
    """Score uploaded files, using text scores from ``response_text`` if present, and write the user-facing reports.

    Writes the full results, a predictions-only file, a prediction histogram and a preview to ``output_dir``. The
    returned rows also include statistics per ``upload_id``; if that column is missing, all rows form one upload.
    """
    model = Model.load(spark, model_path)
    template = FeatureTemplate.load(spark, template_path)
    raw = read_table(spark, raw)
    raw = raw if "upload_id" in raw.columns else raw.withColumn("upload_id", lit(0))
    predicted = predict_raw(uploads.with_reply_scores(raw), model, template)
    categorised = predicted.withColumn("rating_category", rating_category("prediction"))
    scored = materialize(
        categorised.withColumnRenamed("prediction", "predicted_rating"),
        "scored-uploads",
    )

    results = scored.drop("prepared")
    preview_columns = dict.fromkeys(
        name
        for name in (*_PREVIEW_LEADING_COLUMNS, *results.columns)
        if name in results.columns
    )
    outputs = {
        "results.csv": lambda: results,
        "predictions.csv": lambda: results.selectExpr("predicted_rating AS prediction"),
        "histogram.csv": lambda: profiling.histogram(
            results, "predicted_rating", PREDICTION_BINS
        ),
        "preview.csv": lambda: results.selectExpr(*map(quoted, preview_columns)).limit(
            PREVIEW_ROWS
        ),
    }
    upload_stats = scored.groupBy("upload_id").agg(
        count("*").alias("upload_rows"),
        aggregates.mean("predicted_rating").alias("upload_mean"),
        F.min("predicted_rating").alias("upload_min"),
        F.max("predicted_rating").alias("upload_max"),
    )
    stats_lookup, _ = run_concurrently(
        spark,
        lambda: materialize_lookup(upload_stats),
        lambda: write_tables(spark, output_dir, outputs),
    )
    return join_lookup(scored, stats_lookup, ["upload_id"])


def _as_requests(raw: DataFrame) -> DataFrame:
    """Deduplicate and materialize file and form requests. Missing metadata columns default to a single file upload."""
    defaults = {
        "request_id": monotonically_increasing_id(),
        "upload_id": lit(0),
        "channel": lit("file"),
    }
    with_defaults = raw.withColumns(
        {name: value for name, value in defaults.items() if name not in raw.columns}
    )
    return materialize(
        deduplicate_events(
            with_defaults.where("channel IN ('file', 'form')"), "request_id"
        ),
        "requests",
    )


def _estimate_text_costs(requests: DataFrame, output_path: str) -> DataFrame:
    """Write the estimated text-scoring cost of each uploaded file that has text, and return a lookup of those files."""
    files = requests.where("channel = 'file'").groupBy("upload_id")
    file_stats = files.agg(
        count("*").alias("n_rows"),
        bool_or(uploads.has_text(requests)).alias("has_text"),
    )
    estimates = materialize_lookup(
        file_stats.where("has_text").withColumn(
            "estimated_cost", col("n_rows") * ESTIMATED_TEXT_COST
        )
    )
    write_table(estimates.drop("has_text"), output_path)
    n_files, total_cost = estimates.selectExpr(
        "count(*)", "ifnull(sum(estimated_cost), 0)"
    ).first()
    logger.info(
        "Scoring the texts of %d uploaded files is estimated to cost $%.4f",
        n_files,
        total_cost,
    )
    return estimates.select("upload_id", col("has_text").alias("_file_has_text"))


def score_with_texts(
    spark: SparkSession,
    model_path: str,
    template_path: str,
    raw: Table,
    extractor: Extractor,
    output_dir: str,
    city_centers: Table | None = None,
    model_name: str = "",
) -> DataFrame:
    """Extract text scores for uploaded files and forms, then predict and categorise their ratings.

    A form is sent to the extractor if it has any text; all rows of a file are sent if any of them has text. Sent
    requests use the scores in the reply, or the defaults if there is no reply. Unsent forms use the defaults, and
    unsent file rows keep their existing scores. Forms use the coordinates of their city centre. Writes
    ``estimates.csv`` to ``output_dir`` before the first extractor call, and ``results.csv`` after scoring.
    """
    model = Model.load(spark, model_path)
    template = FeatureTemplate.load(spark, template_path)
    requests = _as_requests(read_table(spark, raw))
    storage.require_empty_paths(spark, f"{output_dir}/results.csv")
    (estimates_path,) = storage.next_versioned_paths(spark, output_dir, "estimates.csv")
    flagged = join_lookup(
        requests, _estimate_text_costs(requests, estimates_path), ["upload_id"]
    )
    is_form = col("channel") == "form"
    text_requests = flagged.where(
        when(is_form, uploads.has_text(requests)).otherwise(col("_file_has_text"))
    )
    text_columns = (name for name in PROMPT_TEXTS if name in requests.columns)
    prompts = text_scores.with_prompts(
        text_requests.select(
            "request_id", lit(model_name).alias("model_name"), *text_columns
        )
    )
    replies = text_scores.with_reply_fields(extractor.answer(prompts))
    reply_struct = struct("listing_block", "parsed", *TEXT_SCORE_NAMES).alias("_reply")
    with_replies = requests.join(
        materialize(replies.select("request_id", reply_struct), "replies"),
        "request_id",
        "left",
    )

    with_scores = uploads.with_extracted_scores(with_replies, "_reply", is_form).drop(
        "_reply"
    )
    empty_centers = create_small_table(
        spark, [], "city string, latitude double, longitude double"
    )
    with_defaults = uploads.with_form_defaults(
        with_scores, read_table(spark, city_centers or empty_centers), only=is_form
    )
    predicted = predict_raw(with_defaults, model, template).withColumnRenamed(
        "prediction", "predicted_rating"
    )
    score_columns = {
        name: col("prepared")[name]
        for name in TEXT_SCORE_NAMES
        if name in template.columns
    }
    results = predicted.withColumns(
        score_columns | {"rating_category": rating_category("predicted_rating")}
    )
    results = materialize(results.drop("prepared"), "scored-uploads")
    write_table(results.drop("listing_block"), f"{output_dir}/results.csv")
    return results
