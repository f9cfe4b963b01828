"""Command-line interface. For usage, run ``python -m staygauge <job> --help``."""

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from staygauge.columns import FEATURE_SETS
from staygauge.functions.ratings import EXCELLENT_THRESHOLD
from staygauge.jobs import (
    compare,
    diagnose,
    end_to_end,
    enrich,
    extend,
    preprocess,
    reports,
    retrain,
    score,
    select_features,
)
from staygauge.jobs.train import TrainingOptions, train_model
from staygauge.models.problems import ExcellentClassification, Problem, RatingRegression
from staygauge.operators.cleaning import CleaningOptions
from staygauge.operators.target_transforms import TRANSFORM_NAMES
from staygauge.operators.template import FeatureTemplate
from staygauge.session import build_session
from staygauge.sources import storage
from staygauge.sources.listing_csv import parse_paths
from staygauge.sources.tables import read_processed

Arguments = argparse.Namespace
JobResult = dict | DataFrame | None

_MAX_SHOW_ROWS = 100


def _setting(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` argument, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _training_options(args: Arguments) -> TrainingOptions:
    return TrainingOptions(
        args.model_type,
        dict(args.set),
        args.test_share,
        args.seed,
        args.folds,
        args.search,
        args.trials,
    )


def _preprocess(spark: SparkSession, args: Arguments) -> JobResult:
    """Clean CSV exports into one processed table."""
    options = CleaningOptions(
        args.keep_unrated, args.feature_set, args.as_of, args.missing_indicators
    )
    load_args = (dict(args.extra_column), args.quarantine, args.keep_further_columns)
    return preprocess.preprocess_files(
        spark, args.exports, args.output, args.summary, options, args.strict, *load_args
    ).summary


def _extend(spark: SparkSession, args: Arguments) -> JobResult:
    """Add text scores or location clusters to a processed table."""
    extend.extend_features(
        spark,
        args.processed,
        args.output,
        args.text_scores,
        args.geo_centres,
        args.clusters,
    )


def _train(spark: SparkSession, args: Arguments) -> JobResult:
    """Train, evaluate and save a rating model."""
    problem = RatingRegression(args.exclude, args.target_encode, args.target_transform)
    return train_model(
        spark,
        args.processed,
        args.model,
        args.metrics,
        problem,
        _training_options(args),
    ).metrics


def _classify(spark: SparkSession, args: Arguments) -> JobResult:
    """Train, evaluate and save a classifier of excellent listings."""
    problem = ExcellentClassification(args.threshold, args.exclude, args.target_encode)
    return train_model(
        spark,
        args.processed,
        args.model,
        args.metrics,
        problem,
        _training_options(args),
    ).metrics


def _train_for_serving(spark: SparkSession, args: Arguments) -> JobResult:
    """Train the boosted model for raw uploads from CSV exports, and write its template."""
    listings = parse_paths(spark, args.exports).listings()
    scores = extend.read_text_scores(spark, args.text_scores)
    files = retrain.ServingFiles.under(args.output)
    return retrain.train_for_serving(
        spark, listings, scores, files, args.leaf_penalty
    ).metrics


def _train_on_exports(spark: SparkSession, args: Arguments) -> JobResult:
    """Clean CSV exports and fit a rating model on every column that they have."""
    retrain.train_on_exports(
        spark, args.exports, args.output, RatingRegression().learner(args.model_type)
    )


def _template(spark: SparkSession, args: Arguments) -> JobResult:
    """Write the feature template that scoring raw rows needs."""
    FeatureTemplate.learn(read_processed(spark, args.processed)).save(
        spark, args.output
    )


def _predict(spark: SparkSession, args: Arguments) -> JobResult:
    """Append a saved model's predictions to a table."""
    if args.template:
        score.score_raw(spark, args.model, args.template, args.listings, args.output)
    else:
        score.score_processed(spark, args.model, args.listings, args.output)


def _summarize(spark: SparkSession, args: Arguments) -> JobResult:
    """Summarise a table of predictions."""
    return score.summarize(spark, args.predictions, args.output)


def _run_all(spark: SparkSession, args: Arguments) -> JobResult:
    """Preprocess, train, predict and summarise in one go."""
    files = end_to_end.RunFiles.under(args.output)
    problem = RatingRegression(
        target_encode=args.target_encode, target_transform=args.target_transform
    )
    end_to_end.run_stages(
        spark, args.exports, files, args.stages, _training_options(args), problem
    )


def _diagnose(spark: SparkSession, args: Arguments) -> JobResult:
    """Find redundant and useless features."""
    return diagnose.diagnose_features(
        spark, args.processed, args.output, args.exclude, args.seed
    )


def _select_features(spark: SparkSession, args: Arguments) -> JobResult:
    """Find how many of the most important features predict best."""
    return select_features.sweep_feature_counts(
        spark, args.processed, args.output, args.seed
    ).drop("features")


def _compare(spark: SparkSession, args: Arguments) -> JobResult:
    """Compare target transforms and feature sets on one test set."""
    return compare.compare_setups(
        spark,
        args.processed,
        RatingRegression().learner(args.model_type),
        seed=args.seed,
    )


def _explore(spark: SparkSession, args: Arguments) -> JobResult:
    """Write the figures and chart data of a processed table."""
    return reports.explore(spark, args.processed, args.output)


def _report_models(spark: SparkSession, args: Arguments) -> JobResult:
    """Write each model's errors and chart data from a prediction log."""
    return reports.report_on_models(spark, args.prediction_log, args.output)


def _evaluate(spark: SparkSession, args: Arguments) -> JobResult:
    """Write a saved rating model's errors and chart data on its own test rows."""
    reports.report_on_saved_model(
        spark, args.model, args.metrics, args.processed, args.output
    )
    return storage.read_json(spark, f"{args.output}/report.json")["errors"]


def _leaderboard(spark: SparkSession, args: Arguments) -> JobResult:
    """Rank past training runs by their metrics files."""
    return reports.report_on_experiments(spark, args.metrics_files, args.output)


def _report_uploads(spark: SparkSession, args: Arguments) -> JobResult:
    """Score uploaded rows and write results, histogram and preview."""
    score.report_on_uploads(spark, args.model, args.template, args.uploads, args.output)


def _score_texts(spark: SparkSession, args: Arguments) -> JobResult:
    """Have a hosted language model score the texts of uploads, then predict their ratings."""
    extractor = enrich.make_extractor(
        spark, "hosted", args.source, args.requests_per_second
    )
    score.score_with_texts(
        spark,
        args.model,
        args.template,
        args.uploads,
        extractor,
        args.output,
        args.city_centers,
        args.model_name,
    )


def _enrich(spark: SparkSession, args: Arguments) -> JobResult:
    """Have a language model score the texts of CSV exports."""
    extractor = enrich.make_extractor(
        spark, args.extractor, args.source, args.requests_per_second
    )
    run_spec = enrich.Order(
        args.model_name, args.start_row, args.max_rows, args.max_cost
    )
    options = enrich.EnrichmentOptions(
        args.sample,
        args.estimate_only,
        args.confirm,
        args.save_every,
        args.retry_failed,
        args.spend_interval,
    )
    result = enrich.enrich_exports(
        spark, args.exports, run_spec, args.prices, extractor, args.output, options
    )
    return result.report or result.estimates


def _add_training_arguments(
    parser: argparse.ArgumentParser, problem: type[Problem]
) -> None:
    defaults = TrainingOptions()
    parser.add_argument(
        "--model-type", choices=problem.model_types, default=defaults.model_type
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a model setting",
    )
    parser.add_argument("--test-share", type=float, default=defaults.test_share)
    parser.add_argument("--seed", type=int, default=defaults.seed)
    parser.add_argument(
        "--folds", type=int, default=defaults.folds, help="0 skips cross-validation"
    )
    parser.add_argument(
        "--search",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="search model settings",
    )
    parser.add_argument("--trials", type=int, default=defaults.trials)
    parser.add_argument(
        "--target-encode",
        nargs="*",
        default=problem.target_encode,
        metavar="COLUMN",
        help="instead of one-hot",
    )
    if problem is RatingRegression:
        parser.add_argument(
            "--target-transform", choices=TRANSFORM_NAMES, default="none"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staygauge",
        description="Listing analytics on Spark. Table paths ending in .csv are CSV, others Parquet.",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of via spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        func: Callable[[SparkSession, Arguments], JobResult],
        input_arg: str,
        *path_options: str,
    ):
        job = subparsers.add_parser(
            func.__name__.strip("_").replace("_", "-"),
            help=func.__doc__,
            description=func.__doc__,
        )
        job.set_defaults(run=func)
        job.add_argument(
            input_arg, nargs="+" if input_arg in ("exports", "metrics_files") else None
        )
        for option in path_options:
            job.add_argument(f"--{option}", required=True, metavar="PATH")
        return job

    job = add_job(_preprocess, "exports", "output", "summary")
    job.add_argument(
        "--keep-unrated",
        action="store_true",
        help="keep rows without a rating, for scoring",
    )
    job.add_argument("--feature-set", choices=FEATURE_SETS, default="lean")
    job.add_argument(
        "--as-of",
        type=datetime.date.fromisoformat,
        help="the day up to which host experience counts",
    )
    job.add_argument(
        "--missing-indicators",
        action="store_true",
        help="add flags for often absent values",
    )
    job.add_argument(
        "--strict",
        action="store_true",
        help="fail on unreadable prices and percentages",
    )
    job.add_argument(
        "--extra-column",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=TYPE",
    )
    job.add_argument(
        "--keep-further-columns",
        action="store_true",
        help="keep every unknown column as a feature",
    )
    job.add_argument(
        "--quarantine", metavar="PATH", help="where to write malformed records"
    )

    job = add_job(_extend, "processed", "output")
    job.add_argument(
        "--text-scores", metavar="PATH", help="scores written by the enrich job"
    )
    job.add_argument(
        "--geo-centres",
        metavar="PATH",
        help="a JSON file of cluster centres; fitted if it is absent",
    )
    job.add_argument("--clusters", type=int, default=50)

    job = add_job(_train, "processed", "model", "metrics")
    job.add_argument(
        "--exclude", nargs="*", default=RatingRegression.exclude, metavar="COLUMN"
    )
    _add_training_arguments(job, RatingRegression)

    job = add_job(_classify, "processed", "model", "metrics")
    job.add_argument(
        "--exclude",
        nargs="*",
        default=ExcellentClassification.exclude,
        metavar="COLUMN",
    )
    job.add_argument("--threshold", type=float, default=EXCELLENT_THRESHOLD)
    _add_training_arguments(job, ExcellentClassification)

    job = add_job(_train_for_serving, "exports", "text-scores", "output")
    job.add_argument("--leaf-penalty", type=float, default=retrain.DEFAULT_LEAF_PENALTY)
    job = add_job(_train_on_exports, "exports", "output")
    job.add_argument(
        "--model-type", choices=RatingRegression.model_types, default="ridge"
    )

    add_job(_template, "processed", "output")
    job = add_job(_predict, "listings", "model", "output")
    job.add_argument(
        "--template",
        metavar="PATH",
        help="treat the rows as raw and fill them from this template",
    )
    add_job(_summarize, "predictions", "output")

    job = add_job(_run_all, "exports", "output")
    job.add_argument(
        "--stages", nargs="+", choices=end_to_end.STAGES, default=end_to_end.STAGES
    )
    _add_training_arguments(job, RatingRegression)

    job = add_job(_diagnose, "processed", "output")
    job.add_argument("--exclude", nargs="*", default=["city"], metavar="COLUMN")
    job.add_argument("--seed", type=int, default=42)
    add_job(_select_features, "processed", "output").add_argument(
        "--seed", type=int, default=42
    )
    job = add_job(_compare, "processed")
    job.add_argument(
        "--model-type",
        choices=RatingRegression.model_types,
        default="hist_gradient_boosting",
    )
    job.add_argument("--seed", type=int, default=42)

    add_job(_explore, "processed", "output")
    add_job(_report_models, "prediction_log", "output")
    add_job(_evaluate, "processed", "model", "metrics", "output")
    add_job(_leaderboard, "metrics_files", "output")
    add_job(_report_uploads, "uploads", "model", "template", "output")
    job = add_job(_score_texts, "uploads", "model", "template", "output")
    job.add_argument("--source", required=True, help="the endpoint's base URL")
    job.add_argument("--model-name", required=True)
    job.add_argument(
        "--city-centers",
        metavar="PATH",
        help="a table of city, latitude and longitude, for forms",
    )
    job.add_argument("--requests-per-second", type=float, default=1.0)

    job = add_job(_enrich, "exports", "output")
    job.add_argument("--extractor", choices=enrich.EXTRACTOR_NAMES, default="hosted")
    job.add_argument(
        "--source",
        required=True,
        help="the endpoint's base URL, or the call log to replay",
    )
    job.add_argument("--model-name", required=True)
    job.add_argument(
        "--prices",
        metavar="PATH",
        help="a table of model_name, provider, input_price and output_price",
    )
    job.add_argument("--start-row", type=int)
    job.add_argument("--max-rows", type=int)
    job.add_argument("--max-cost", type=Decimal, help="the budget in dollars")
    job.add_argument("--sample", type=int, metavar="ROWS")
    job.add_argument("--requests-per-second", type=float, default=1.0)
    job.add_argument(
        "--save-every",
        type=int,
        metavar="ROWS",
        help=f"{enrich.LIVE_BATCH_ROWS} for a hosted model",
    )
    job.add_argument(
        "--retry-failed",
        action="store_true",
        help="ask again for the rows whose stored call failed",
    )
    job.add_argument(
        "--spend-interval",
        type=Decimal,
        default=10,
        help="the dollars between two spend notices",
    )
    job.add_argument("--estimate-only", action="store_true")
    job.add_argument(
        "--confirm",
        action="store_true",
        help="go ahead without a budget, whatever the estimate",
    )
    return parser


def run_job(spark: SparkSession, args: Arguments) -> None:
    result = args.run(spark, args)
    if isinstance(result, DataFrame):
        result.show(_MAX_SHOW_ROWS, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2))


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("staygauge").setLevel(logging.INFO)
    spark = build_session(args.local)
    try:
        run_job(spark, args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"error: {error}") from error
    finally:
        spark.stop()
