"""Plan the next batch of rows for each enrichment run, deriving progress solely from its stored results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    ifnull,
    isnotnull,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from staygauge.operators import spending
from staygauge.operators.lookup import join_lookup
from staygauge.operators.stretches import POSITION_COLUMN
from staygauge.sources.batched_table import BATCH_COLUMN

RUN_ROW_KEYS = ("run_id", POSITION_COLUMN)

_USAGE_COLUMNS = ("input_tokens", "output_tokens", "micro_cost")


def filter_to_row_ranges(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the results within their run's row range, from ``first_row`` (inclusive) to ``end_row`` (exclusive)."""
    joined = join_lookup(
        results, runs.select("run_id", "first_row", "end_row"), ["run_id"], "inner"
    )
    return joined.where(
        f"first_row <= {POSITION_COLUMN} AND {POSITION_COLUMN} < end_row"
    ).drop("first_row", "end_row")


def merge_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest result for each run and row, with tokens and cost summed across all attempts."""
    value_cols = [name for name in attempts.columns if name not in RUN_ROW_KEYS]
    agg_exprs = (
        (F.sum(name) if name in _USAGE_COLUMNS else max_by(name, BATCH_COLUMN)).alias(
            name
        )
        for name in value_cols
    )
    return attempts.groupBy(*RUN_ROW_KEYS).agg(*agg_exprs)


def with_initial_progress(runs: DataFrame) -> DataFrame:
    """Initialize the ``with_progress`` columns for runs with no stored results."""
    return runs.withColumns({"next_row": col("first_row"), "micro_spent": lit(0)})


def with_progress(
    runs: DataFrame, completed: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Add ``next_row`` (the run's first row not in ``completed``) and ``micro_spent`` (the cost of earlier rows)."""
    candidates = completed.selectExpr(
        "run_id", f"{POSITION_COLUMN} + 1 AS {POSITION_COLUMN}"
    ).union(runs.select("run_id", "first_row"))
    next_rows = (
        candidates.join(completed, list(RUN_ROW_KEYS), "anti")
        .groupBy("run_id")
        .agg(F.min(POSITION_COLUMN).alias("next_row"))
    )
    prior_attempts = join_lookup(attempts, next_rows, ["run_id"], "inner").where(
        f"{POSITION_COLUMN} < next_row"
    )
    run_costs = prior_attempts.groupBy("run_id").agg(
        F.sum("micro_cost").alias("micro_spent")
    )
    return (
        runs.join(next_rows, "run_id")
        .join(run_costs, "run_id", "left")
        .fillna(0, subset=["micro_spent"])
    )


def _max_rows_within_budget(n_completed: Column) -> Column:
    """Return a batch size limit that avoids significantly exceeding the run's budget, or null if it has no budget.

    Each batch targets half of the remaining budget, at the higher of the estimated and observed cost per row, and is
    capped at ten times the completed row count. Batches thus shrink as the budget runs out, down to a single row.
    """
    observed_row_cost = try_divide(col("micro_spent").cast("double"), n_completed)
    row_cost = greatest(spending.estimated_row_cost().cast("double"), observed_row_cost)
    target_rows = floor(
        try_divide(
            (spending.budget() - col("micro_spent")).cast("double") / 2, row_cost
        )
    )
    return when(
        isnotnull(target_rows), greatest(lit(1), least(target_rows, 10 * n_completed))
    )


def plan_next_batch(
    run_progress: DataFrame, max_batch_size: int, is_billable: bool
) -> DataFrame:
    """Return unfinished runs with ``first_row`` and ``end_row`` set to their next batch, plus an ``is_last`` flag."""
    next_row = col("next_row")
    n_completed = col("next_row") - col("first_row")
    batch_size = (
        least(lit(max_batch_size), _max_rows_within_budget(n_completed))
        if is_billable
        else lit(max_batch_size)
    )
    budget_exhausted = (n_completed > 0) & ifnull(
        col("micro_spent") >= spending.budget(), lit(False)
    )
    batch_cols = {
        "first_row": next_row,
        "end_row": least("end_row", next_row + batch_size),
        "is_last": col("end_row") <= next_row + batch_size,
    }
    return run_progress.where(
        ~budget_exhausted & (next_row < col("end_row"))
    ).withColumns(batch_cols)
