"""Compare past training runs using their saved metrics files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    replace,
    sort_array,
    struct,
    transform,
)

from staygauge.functions import strict_json
from staygauge.functions.expressions import ColumnOrName, with_pushdown_barrier
from staygauge.operators.ordering import add_row_numbers, with_range_blocks
from staygauge.sources.workspace import materialize

# Maps encoded feature name prefixes to display prefixes. Replacements are applied in order.
READABLE_PREFIXES = {"num__": "", "target__": "target_encoded_", "cat__": ""}

_CONFIG_FIELDS = ("model_type", "target_transform", "feature_set")
_METRIC_FIELDS = ("test_rmse", "test_mae", "test_r2", "dummy_rmse")


def _report_section(name: str) -> Column:
    return strict_json.token_object(strict_json.member("report", name))


def _parse_reports(reports: DataFrame) -> DataFrame:
    return reports.withColumn(
        "report", with_pushdown_barrier(strict_json.parse_object("report_json"))
    )


def leaderboard(reports: DataFrame) -> DataFrame:
    """Return the run with the lowest test RMSE per configuration, ranked from 1. Malformed reports are skipped."""
    runs = (
        _parse_reports(reports)
        .withColumn("metrics", with_pushdown_barrier(_report_section("metrics")))
        .withColumn(
            "model_type",
            strict_json.token_text(strict_json.member("metrics", "model_type")),
        )
        .withColumns(
            {
                name: strict_json.token_number(strict_json.member("metrics", name))
                for name in _METRIC_FIELDS
            }
        )
        .where(isnotnull("test_rmse"))
    )
    best_run = F.min(
        struct(
            "test_rmse",
            col("experiment_id").alias("best_experiment_id"),
            *_METRIC_FIELDS[1:],
        )
    )
    config_metrics = (
        runs.groupBy(*_CONFIG_FIELDS)
        .agg(
            count("*").alias("n_experiments"),
            avg("test_rmse").alias("mean_test_rmse"),
            best_run.alias("best"),
        )
        .select(
            *_CONFIG_FIELDS,
            "n_experiments",
            "mean_test_rmse",
            "best.best_experiment_id",
            *(f"best.{name}" for name in _METRIC_FIELDS),
        )
        .withColumn("rmse_gain", col("dummy_rmse") - col("test_rmse"))
    )
    bucketed = with_range_blocks(materialize(config_metrics, "setups"), "test_rmse")
    ranked = add_row_numbers(
        bucketed, [], ["test_rmse", "best_experiment_id"], "place", start=1
    )
    return ranked.withColumn("place", col("place").cast("int"))


def readable_feature_name(name: ColumnOrName) -> Column:
    for prefix, replacement in READABLE_PREFIXES.items():
        name = replace(name, lit(prefix), lit(replacement))
    return name


def top_importances(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most important features per run, sorting within each row to avoid a shuffle."""

    def sort_key(entry: Column) -> Column:
        return struct(
            (-strict_json.token_number(entry["token"])).alias("negated"),
            entry["name"].alias("name"),
        )

    sortable = transform(
        strict_json.members(_report_section("feature_importance")), sort_key
    )
    top_features = F.slice(
        sort_array(F.filter(sortable, lambda entry: isnotnull(entry["negated"]))),
        1,
        top_n,
    )
    return (
        _parse_reports(reports)
        .select("experiment_id", posexplode(top_features).alias("index", "entry"))
        .select(
            "experiment_id",
            (col("index") + 1).alias("place"),
            col("entry.name").alias("raw_name"),
            readable_feature_name("entry.name").alias("feature"),
            (-col("entry.negated")).alias("importance"),
        )
    )
