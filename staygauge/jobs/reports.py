"""Report jobs: summary statistics and chart data for listings, predictions and past training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from staygauge.columns import RATING, ROW_ID
from staygauge.concurrency import run_concurrently
from staygauge.functions.values import is_finite
from staygauge.models.model import Model
from staygauge.models.validation import evaluate_against_mean
from staygauge.operators import evaluation, experiments, geo, profiling
from staygauge.operators.deliveries import deduplicate_events
from staygauge.operators.lookup import materialize_lookup, join_lookup
from staygauge.operators.sampling import sample_rows
from staygauge.operators.splitting import SPLIT_COLUMN, assign_splits
from staygauge.sources import storage
from staygauge.sources.metrics_files import read_metrics_files
from staygauge.sources.sinks import write_table, write_tables
from staygauge.sources.tables import (
    Table,
    read_labelled,
    read_table,
    create_small_table,
)
from staygauge.sources.workspace import materialize

HISTOGRAM_BINS = 50

# Limit the points per scatter plot or map, and exclude price outliers that would distort the axis scale.
PLOT_POINTS = 5_000
PLOT_PRICE_CAP = 500


def price_sample(
    labelled_df: DataFrame,
    max_price: float = PLOT_PRICE_CAP,
    size: int = PLOT_POINTS,
    seed: int = 42,
) -> DataFrame:
    """Sample cleaned listings for a scatter plot of price against rating."""
    plot_columns = [
        name for name in (ROW_ID, "city", "price") if name in labelled_df.columns
    ]
    eligible = labelled_df.where(col("price") <= max_price).select(
        *plot_columns, col(RATING).alias("rating")
    )
    return sample_rows(eligible, size, ROW_ID, seed)


def sample_locations(
    labelled_df: DataFrame, size: int = PLOT_POINTS, seed: int = 42
) -> DataFrame:
    """Sample geolocated listings for a map of ratings."""
    eligible = geo.filter_geolocated(labelled_df).select(
        ROW_ID, "latitude", "longitude", col(RATING).alias("rating")
    )
    return sample_rows(eligible, size, ROW_ID, seed)


def explore(spark: SparkSession, processed: Table, output_dir: str) -> DataFrame:
    """Write the data for each chart whose required columns are present, and return the summary statistics."""
    labelled_df = read_labelled(spark, processed)
    summary = profiling.summary_statistics(labelled_df)
    charts = {
        "headline.json": ((), lambda: summary),
        "rating_histogram.csv": (
            (),
            lambda: profiling.histogram(labelled_df, RATING, HISTOGRAM_BINS),
        ),
        "city_statistics.csv": (
            ("city",),
            lambda: profiling.city_statistics(labelled_df),
        ),
        "city_boxplot.csv": (
            ("city",),
            lambda: profiling.rating_boxplot(labelled_df, "city"),
        ),
        "room_types.csv": (
            ("room_type", "city"),
            lambda: profiling.combination_counts(labelled_df, ["room_type", "city"]),
        ),
        "price_sample.csv": (("price",), lambda: price_sample(labelled_df)),
        "map_sample.csv": (
            ("latitude", "longitude"),
            lambda: sample_locations(labelled_df),
        ),
    }
    available_charts = {
        name: chart
        for name, (required, chart) in charts.items()
        if set(required) <= set(labelled_df.columns)
    }
    write_tables(spark, output_dir, available_charts)
    return summary


def report_on_models(
    spark: SparkSession, prediction_log: Table, output_dir: str
) -> DataFrame:
    """Write each regression model's test metrics, residual histogram and sampled predictions; return the metrics."""
    predictions = deduplicate_events(
        read_table(spark, prediction_log),
        "prediction_id",
        "model_id",
        SPLIT_COLUMN,
        RATING,
        "prediction",
    )
    predictions = materialize(
        predictions.where(col(SPLIT_COLUMN).isin("train", "test")), "predictions"
    )
    residuals = evaluation.held_out_residuals(predictions, RATING).drop(SPLIT_COLUMN)
    charts = {
        "residual_histogram.csv": lambda: profiling.histogram(
            residuals, "residual", HISTOGRAM_BINS, ["model_id"]
        ),
        "sampled_predictions.csv": lambda: sample_rows(
            residuals, PLOT_POINTS, "prediction_id", by=["model_id"]
        ),
    }

    def write_metrics() -> DataFrame:
        metrics = materialize(
            evaluation.regression_report(predictions, RATING, by=["model_id"]).where(
                "n_test > 0"
            ),
            "metrics",
        )
        write_table(metrics, f"{output_dir}/metrics.json")
        return metrics

    return run_concurrently(
        spark, write_metrics, lambda: write_tables(spark, output_dir, charts)
    )[0]


def report_on_saved_model(
    spark: SparkSession,
    model_path: str,
    metrics_path: str,
    processed: Table,
    output_dir: str,
) -> DataFrame:
    """Evaluate a saved rating model on its test set without refitting it.

    The train/test split is reproduced from the saved metrics. Writes the data for two charts to ``output_dir``, along
    with ``report.json``: the saved metrics, recomputed error metrics and feature importances keyed by display name.
    Returns one row per test listing with its residual, histogram bin, an ``in_sample`` flag marking the rows sampled
    for the plot, and the overall error metrics.
    """
    saved_run = storage.read_json(spark, metrics_path, "metrics file")
    metrics = saved_run["metrics"]
    model = Model.load(spark, model_path)
    split_df = assign_splits(
        read_labelled(spark, processed), metrics["test_size"], metrics["random_state"]
    )
    scored = model.predict(
        split_df.where(col(SPLIT_COLUMN) == "test"), "prediction"
    ).select(ROW_ID, RATING, "prediction")
    scored = materialize(scored.where(is_finite("prediction")), "held-out")
    residuals = scored.toDF(ROW_ID, "rating", "prediction").withColumn(
        "residual", expr("rating - prediction")
    )
    error_metrics, (min_residual, max_residual), sample = run_concurrently(
        spark,
        lambda: evaluate_against_mean(scored, model.encoding.label.mean).asDict(),
        residuals.agg(F.min("residual"), F.max("residual")).first,
        lambda: materialize_lookup(sample_rows(residuals, PLOT_POINTS, ROW_ID)),
    )

    importances_df = create_small_table(
        spark, saved_run["feature_importance"].items(), "name string, importance double"
    )
    importances = dict(
        importances_df.select(
            experiments.readable_feature_name("name"), "importance"
        ).collect()
    )
    storage.write_json(
        spark,
        f"{output_dir}/report.json",
        {"metrics": metrics, "errors": error_metrics, "importances": importances},
    )
    charts = {
        "residual_histogram.csv": lambda: profiling.histogram(
            residuals, "residual", HISTOGRAM_BINS
        ),
        "sampled_predictions.csv": lambda: sample,
    }
    write_tables(spark, output_dir, charts)

    bounds = (lit(bound).cast("double") for bound in (min_residual, max_residual))
    return join_lookup(
        residuals, sample.select(ROW_ID, lit(True).alias("in_sample")), [ROW_ID]
    ).select(
        *residuals.columns,
        profiling.bin_index(col("residual"), *bounds, HISTOGRAM_BINS).alias("bin_no"),
        isnotnull("in_sample").alias("in_sample"),
        *(
            lit(value).cast("double").alias(name)
            for name, value in error_metrics.items()
            if name != "n_test"
        ),
    )


def report_on_experiments(
    spark: SparkSession, metrics_paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Write the leaderboard and each run's top features from training metrics files; return the leaderboard."""
    runs = read_metrics_files(spark, metrics_paths)
    paths = runs.select("experiment_id", "path")
    leaderboard = experiments.leaderboard(runs).join(
        paths.toDF("best_experiment_id", "path"), "best_experiment_id"
    )
    leaderboard = leaderboard.drop("best_experiment_id").orderBy("place")
    top_features = (
        experiments.top_importances(runs)
        .join(paths, "experiment_id")
        .drop("experiment_id")
    )
    write_tables(
        spark,
        output_dir,
        {
            "leaderboard.csv": lambda: leaderboard,
            "top_features.csv": lambda: top_features,
        },
    )
    return leaderboard
