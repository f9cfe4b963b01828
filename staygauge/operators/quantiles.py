"""Exact quantiles from value counts.

Spark's built-in ``percentile`` holds every distinct value of a group in one task's memory. This module instead
counts equal values before the shuffle, ranks the counts block by block, and selects the required ranks with
ordinary aggregates. The aggregate expressions operate on the output of ``rank_counts`` or ``rank_values``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, try_divide

from staygauge.operators.ordering import add_cumulative_columns, with_range_blocks


def rank_counts(
    counts_df: DataFrame, keys: Sequence[str], sketch_from: DataFrame | None = None
) -> DataFrame:
    """Rank ``(*keys, value, n)`` rows, where ``n`` is the frequency of a finite value.

    Adds the inclusive cumulative count ``n_through`` and the group totals ``n_total`` and ``value_sum``.
    """
    return add_cumulative_columns(
        with_range_blocks(counts_df, "value", sketch_from),
        keys,
        ["value"],
        steps={"n_through": "n", "sum_through": expr("n * value")},
        finals={"n_total": "n_through", "value_sum": "sum_through"},
    )


def rank_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the values in ``column`` and rank them with ``rank_counts``. Values must be finite and non-null."""
    values_df = df.select(*keys, col(column).alias("value"))
    return rank_counts(
        values_df.groupBy(*keys, "value").agg(count("*").alias("n")),
        keys,
        sketch_from=values_df,
    )


def quantile(share: float) -> Column:
    """Return the quantile of ranked values, linearly interpolated at position ``share * (n_total - 1)``."""
    position = f"({float(share)!r}D * (n_total - 1))"
    lower = f"min(value) FILTER (WHERE n_through > floor({position}))"
    upper = f"min(value) FILTER (WHERE n_through > ceil({position}))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")


def ranked_mean() -> Column:
    """Return the mean of ranked values."""
    return expr("least(greatest(max(value_sum / n_total), min(value)), max(value))")


def ranked_squared_deviations() -> Column:
    """Return the sum of squared deviations of ranked values from their mean."""
    return expr(
        "if(min(value) = max(value), 0, sum(n * pow(value - value_sum / n_total, 2)))"
    )


def ranked_sample_stddev() -> Column:
    """Return the sample standard deviation of ranked values, or null for a single observation."""
    return sqrt(try_divide(ranked_squared_deviations(), F.max("n_total") - 1))


def quantile_grid(n_steps: int) -> Column:
    """Aggregate ranked values into an ascending array of the values at ``n_steps + 1`` evenly spaced ranks.

    Each value appears once, as ``(value, first_step, last_step)``, so there are at most ``n_steps + 1`` elements.
    """
    step_template = f"ceil(({{rank}} - 0.5D) * {n_steps} / greatest(n_total - 1, 1))"
    first_step = f"if(n_through = n, 0, {step_template.format(rank='n_through - n')})"
    last_step = f"if(n_through = n_total, {n_steps}, {step_template.format(rank='n_through')} - 1)"
    grid_point = f"named_struct('value', value, 'first_step', {first_step}, 'last_step', {last_step})"
    return expr(
        f"sort_array(collect_list(if({first_step} <= {last_step}, {grid_point}, null)))"
    )
