"""Evaluation metrics for the stored predictions of one or more models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt, try_divide, when

from staygauge.functions import aggregates
from staygauge.functions.expressions import ColumnOrName, as_column
from staygauge.functions.ratings import predicted_class, rating_category
from staygauge.functions.values import finite, is_finite
from staygauge.operators.ordering import add_cumulative_columns, with_range_blocks
from staygauge.operators.splitting import SPLIT_COLUMN

_CONFUSION_CELLS = ("tn", "fp", "fn", "tp")


def prediction_statistics(prediction: str = "prediction") -> list[Column]:
    """Return aggregates for the row count and the min, max, mean and sample stddev of the finite predictions."""
    value = finite(prediction)
    return [
        count("*").alias("n_predictions"),
        F.min(value).alias("prediction_min"),
        F.max(value).alias("prediction_max"),
        aggregates.mean(value).alias("prediction_mean"),
        aggregates.sample_stddev(value).alias("prediction_std"),
    ]


def error_reduction_pct(baseline_error: ColumnOrName, error: ColumnOrName) -> Column:
    """Return the percentage reduction in error relative to the baseline."""
    return aggregates.percent(
        as_column(baseline_error) - as_column(error), baseline_error
    )


def root_mean_square(value: Column) -> Column:
    return sqrt(avg(value * value))


def held_out_residuals(
    scored: DataFrame, actual: str, prediction: str = "prediction"
) -> DataFrame:
    """Return test rows with finite actual and predicted values, adding ``residual`` (actual minus predicted)."""
    test_rows = scored.where(
        (col(SPLIT_COLUMN) == "test") & is_finite(actual) & is_finite(prediction)
    )
    return test_rows.withColumn("residual", col(actual) - col(prediction))


def regression_report(
    scored: DataFrame,
    actual: str,
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute test-set regression metrics in one pass, including a baseline that predicts the training mean."""
    test_label = when(
        (col(SPLIT_COLUMN) == "test") & is_finite(prediction), finite(actual)
    )
    train_label = when(col(SPLIT_COLUMN) == "train", finite(actual))
    values = scored.select(
        *by,
        test_label.alias("tested"),
        train_label.alias("trained"),
        (test_label - col(prediction)).alias("residual"),
    )
    metrics = values.groupBy(*by).agg(
        count("tested").alias("n_test"),
        F.expr("avg(residual * residual)").alias("mse"),
        avg(F.abs("residual")).alias("test_mae"),
        avg("residual").alias("residual_mean"),
        sqrt(aggregates.population_variance("residual")).alias("residual_std"),
        aggregates.population_variance("tested").alias("variance"),
        (aggregates.mean("tested") - aggregates.mean("trained")).alias("drift"),
    )
    dummy_rmse = F.expr("sqrt(variance + drift * drift)")
    return metrics.select(
        *by,
        "n_test",
        sqrt("mse").alias("test_rmse"),
        "test_mae",
        (1 - try_divide("mse", "variance")).alias("test_r2"),
        "residual_mean",
        "residual_std",
        dummy_rmse.alias("dummy_rmse"),
        error_reduction_pct(dummy_rmse, sqrt("mse")).alias("improvement_pct"),
    )


def errors_by_category(
    scored: DataFrame, actual: str, by: Sequence[str], prediction: str = "prediction"
) -> DataFrame:
    """Compute test errors and the number of correct category predictions per group and actual rating category."""
    category = rating_category(actual)
    return (
        held_out_residuals(scored, actual, prediction)
        .groupBy(*by, category.alias("rating_category"))
        .agg(
            count("*").alias("n_rows"),
            avg("residual").alias("residual_mean"),
            avg(F.abs("residual")).alias("mae"),
            root_mean_square(col("residual")).alias("rmse"),
            count_if(rating_category(prediction) == category).alias("n_same_category"),
        )
    )


def classification_report(
    scored: DataFrame,
    label: str,
    probability: str = "probability",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the test confusion matrix and metrics, including a baseline that predicts the training majority class."""
    in_test = col(SPLIT_COLUMN) == "test"
    in_train = col(SPLIT_COLUMN) == "train"
    cell_index = 2 * col(label) + predicted_class(probability)
    counts = (
        scored.where(is_finite(probability))
        .groupBy(*by)
        .agg(
            *(
                count_if(in_test & (cell_index == i)).alias(cell)
                for i, cell in enumerate(_CONFUSION_CELLS)
            ),
            F.sum(when(in_train, 2 * col(label) - 1)).alias("lead"),
        )
    )
    metric_exprs = {
        "test_accuracy": "ifnull(try_divide(tn + tp, tn + fp + fn + tp), 0)",
        "test_precision": "ifnull(try_divide(tp, tp + fp), 0)",
        "test_recall": "ifnull(try_divide(tp, tp + fn), 0)",
        "test_f1": "ifnull(try_divide(2 * tp, 2 * tp + fp + fn), 0)",
        "majority_class": "int(lead > 0)",
        "baseline_accuracy": (
            "try_divide(CASE WHEN lead > 0 THEN fn + tp WHEN lead <= 0 THEN tn + fp END, tn + fp + fn + tp)"
        ),
    }
    improvement_pct = aggregates.percent(
        col("test_accuracy") - col("baseline_accuracy"), "baseline_accuracy"
    )
    metrics = counts.withColumns(
        {name: F.expr(expr) for name, expr in metric_exprs.items()}
    )
    return metrics.withColumn("improvement_pct", improvement_pct).drop("lead")


def roc_auc(
    scored: DataFrame,
    label: str,
    probability: str = "probability",
    by: Sequence[str] = (),
    sketch_from: DataFrame | None = None,
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting as half.

    To avoid a self-join, rows are counted per probability and a cumulative sum gives the lower-ranked negatives.
    """
    counts = (
        scored.where(is_finite(probability))
        .groupBy(*by, probability)
        .agg(F.sum(label).alias("positives"), F.sum(1 - col(label)).alias("negatives"))
    )
    bucketed = with_range_blocks(
        counts, probability, scored if sketch_from is None else sketch_from
    )
    return (
        add_cumulative_columns(
            bucketed, by, [probability], {"negatives_through": "negatives"}
        )
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.expr("sum(positives * (negatives_through - negatives / 2))").alias(
                "ordered_pairs"
            ),
        )
        .withColumn(
            "auc", F.expr("try_divide(ordered_pairs, double(n_positive) * n_negative)")
        )
        .drop("ordered_pairs")
    )
