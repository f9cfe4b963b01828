"""Cost tracking and budget limits for LLM calls.

Prices are in dollars per million tokens, so tokens times price gives a cost in micro-dollars. Costs are kept as
decimals so that budget comparisons are exact, and are cast to double only for display.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    ifnull,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from staygauge.columns import SOURCE_FILE
from staygauge.functions.expressions import ColumnOrName, as_column
from staygauge.operators.deliveries import deduplicate_events
from staygauge.operators.lookup import materialize_lookup, join_lookup
from staygauge.operators.ordering import add_cumulative_columns, with_range_blocks
from staygauge.sources.workspace import materialize

MICRODOLLARS_PER_DOLLAR = 1_000_000

# Fallback prices for unlisted models, in dollars per million tokens, for billing and estimates respectively.
FALLBACK_PRICE = Decimal("1.00")
FALLBACK_ESTIMATE_PRICE = Decimal("0.10")

# Typical token counts for one listing's prompt and response.
ESTIMATED_INPUT_TOKENS = 600
ESTIMATED_OUTPUT_TOKENS = 100

# A run without a budget requires user confirmation if its estimated cost exceeds this many dollars.
CONFIRMATION_LIMIT = 1

PROGRESS_ROWS = 100

TOKEN_COLUMNS = ("input_tokens", "output_tokens")


def to_dollars(micro_dollars: ColumnOrName) -> Column:
    return as_column(micro_dollars).cast("double") / MICRODOLLARS_PER_DOLLAR


def budget() -> Column:
    """Return a run's ``max_cost`` in micro-dollars, or null if it has no budget (``max_cost`` is null or 0)."""
    return when(col("max_cost") != 0, col("max_cost") * MICRODOLLARS_PER_DOLLAR)


def with_prices(
    df: DataFrame, prices_df: DataFrame, fallback: Decimal = FALLBACK_PRICE
) -> DataFrame:
    """Join the provider and token prices on ``model_name``, filling missing prices with ``fallback``."""
    joined_df = join_lookup(df, prices_df, ["model_name"])
    return joined_df.withColumns(
        {name: ifnull(name, lit(fallback)) for name in ("input_price", "output_price")}
    )


def with_cost(priced_df: DataFrame) -> DataFrame:
    """Fill null token counts with 0 and add ``micro_cost``."""
    filled_df = priced_df.fillna(0, subset=list(TOKEN_COLUMNS))
    return filled_df.withColumn(
        "micro_cost", expr("input_tokens * input_price + output_tokens * output_price")
    )


def estimated_row_cost() -> Column:
    """Return the estimated cost of scoring one listing, in micro-dollars. Requires the ``with_prices`` columns."""
    return ESTIMATED_INPUT_TOKENS * col("input_price") + ESTIMATED_OUTPUT_TOKENS * col(
        "output_price"
    )


def cost_estimates(
    runs_df: DataFrame, listings_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Estimate each run's cost of scoring its entire source file, and flag runs that require confirmation."""
    row_counts_df = listings_df.groupBy(SOURCE_FILE).agg(count("*").alias("n_rows"))
    token_estimates = {
        "input_tokens": col("n_rows") * ESTIMATED_INPUT_TOKENS,
        "output_tokens": col("n_rows") * ESTIMATED_OUTPUT_TOKENS,
    }
    usage_df = (
        join_lookup(runs_df, row_counts_df, [SOURCE_FILE])
        .fillna({"n_rows": 0})
        .withColumns(token_estimates)
    )
    return with_cost(with_prices(usage_df, prices_df, FALLBACK_ESTIMATE_PRICE)).select(
        "run_id",
        "n_rows",
        *TOKEN_COLUMNS,
        to_dollars("micro_cost").alias("estimated_cost"),
        (
            (col("micro_cost") > CONFIRMATION_LIMIT * MICRODOLLARS_PER_DOLLAR)
            & isnull(budget())
        ).alias("needs_confirmation"),
    )


def cost_by_model(calls_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return call, failure, token and cost totals per model. Prices are applied after aggregation."""
    flagged_df = calls_df.withColumn("failed", isnotnull("error_text"))
    totals_df = (
        deduplicate_events(
            flagged_df, "call_id", "model_name", "failed", *TOKEN_COLUMNS
        )
        .groupBy("model_name")
        .agg(
            count("*").alias("n_calls"),
            count_if("failed").alias("n_failed"),
            *(F.sum(name).alias(name) for name in TOKEN_COLUMNS),
        )
    )
    return with_cost(with_prices(totals_df, prices_df)).select(
        "model_name",
        "provider",
        "n_calls",
        "n_failed",
        *TOKEN_COLUMNS,
        to_dollars("micro_cost").alias("total_cost"),
    )


def running_spend(calls_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return one row per call with its ``micro_cost`` and cumulative totals per run, in ``call_id`` order."""
    costs_df = with_cost(
        with_prices(
            deduplicate_events(
                calls_df, "call_id", "run_id", "model_name", *TOKEN_COLUMNS
            ),
            prices_df,
        )
    )
    steps = {
        "micro_spent": "micro_cost",
        "n_calls": lit(1),
        **{name: name for name in TOKEN_COLUMNS},
    }
    return add_cumulative_columns(
        with_range_blocks(costs_df, "call_id", sketch_from=calls_df),
        ["run_id"],
        ["call_id"],
        steps,
    )


def with_budget_outcome(
    spend_df: DataFrame, runs_df: DataFrame, order_col: str
) -> DataFrame:
    """Add an ``outcome`` column with each row's budget status.

    The first row of a run whose ``micro_spent`` reaches the budget is 'stop', later rows are 'over', and all
    others are 'kept'. The 'stop' row is billed, but its result is discarded.
    """
    spend_df = materialize(spend_df, "running-spend")
    budgets_df = runs_df.select("run_id", budget().alias("budget")).where(
        isnotnull("budget")
    )
    stops_df = (
        join_lookup(spend_df, budgets_df, ["run_id"], "inner")
        .where("micro_spent >= budget")
        .groupBy("run_id")
        .agg(F.min(order_col).alias("_stop"))
    )
    position = col(order_col)
    stop_position = col("_stop")
    outcome = (
        when(position == stop_position, "stop")
        .when(position > stop_position, "over")
        .otherwise("kept")
    )
    return (
        join_lookup(spend_df, materialize_lookup(stops_df), ["run_id"])
        .withColumn("outcome", outcome)
        .drop("_stop")
    )


def budget_outcomes(
    calls_df: DataFrame, runs_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Return each call's cost, the cumulative cost of its run, and its budget outcome."""
    spend_df = running_spend(calls_df, prices_df).select(
        "call_id", "run_id", "micro_cost", "micro_spent"
    )
    return with_budget_outcome(spend_df, runs_df, "call_id").select(
        "call_id",
        "run_id",
        to_dollars("micro_cost").alias("call_cost"),
        to_dollars("micro_spent").alias("running_cost"),
        "outcome",
    )


def _find_threshold_crossings(
    spend_df: DataFrame, order_col: str, interval: Decimal | int
) -> DataFrame:
    """Return the rows where a run's cumulative spend first reaches a new ``threshold``, a multiple of ``interval``."""
    if interval <= 0:
        raise ValueError("The spend interval has to be positive")

    def floor_to_threshold(micro_dollars: str) -> Column:
        return expr(
            f"greatest({micro_dollars}, 0) DIV {Decimal(interval * MICRODOLLARS_PER_DOLLAR):f} * {Decimal(interval):f}"
        )

    thresholds_df = spend_df.withColumn("threshold", floor_to_threshold("micro_spent"))
    crossings_df = thresholds_df.where(
        col("threshold") > floor_to_threshold("micro_spent - micro_cost")
    )
    # Refunds (logged as negative tokens) can make spend cross a threshold twice, so keep only new running maxima.
    rank_key = struct("threshold", bitwise_not(order_col).alias("earliness"))
    running_max_df = add_cumulative_columns(
        materialize(crossings_df, "spend-rises"),
        ["run_id"],
        [order_col],
        {"record": rank_key},
        F.max,
    )
    return running_max_df.where(col("record") == rank_key)


def spend_notifications(
    calls_df: DataFrame, prices_df: DataFrame, interval: int = 10
) -> DataFrame:
    """Return the calls at which a run's cumulative spend first reaches a new multiple of ``interval`` dollars."""
    return _find_threshold_crossings(
        running_spend(calls_df, prices_df), "call_id", interval
    ).select(
        "call_id",
        "run_id",
        "threshold",
        to_dollars("micro_spent").alias("running_cost"),
        "n_calls",
        *TOKEN_COLUMNS,
    )


def _as_notices(df: DataFrame, position_col: str, kind: Column) -> DataFrame:
    totals = (
        col("n_rows"),
        *TOKEN_COLUMNS,
        to_dollars("micro_spent").alias("running_cost"),
    )
    return df.select("run_id", position_col, kind.alias("kind"), *totals).where(
        isnotnull("kind")
    )


def build_run_notices(
    spend_df: DataFrame, position_col: str, interval: Decimal | int = 10
) -> DataFrame:
    """Build 'spend', 'progress' and 'budget_stop' notices from rows with running totals and an ``outcome``."""
    billed_df = spend_df.where("outcome != 'over'")
    is_progress_row = (col(position_col) + 1) % PROGRESS_ROWS == 0
    notice_kind = when(col("outcome") == "stop", "budget_stop").when(
        is_progress_row, "progress"
    )
    spend_notices_df = _as_notices(
        _find_threshold_crossings(billed_df, position_col, interval),
        position_col,
        lit("spend"),
    )
    return spend_notices_df.unionByName(
        _as_notices(billed_df, position_col, notice_kind)
    )


def build_summary_notices(spend_df: DataFrame, position_col: str) -> DataFrame:
    """Build a 'summary' notice from the last billed row of each run."""
    last_row = F.max(
        struct(position_col, "n_rows", *TOKEN_COLUMNS, "micro_spent")
    ).alias("last")
    last_rows_df = (
        spend_df.where("outcome != 'over'")
        .groupBy("run_id")
        .agg(last_row)
        .select("run_id", "last.*")
    )
    return _as_notices(last_rows_df, position_col, lit("summary"))
