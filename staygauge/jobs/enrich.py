"""Resumable enrichment job that scores listing text with an extractor, subject to per-run budgets.

All runs are processed together in batches. Each batch takes the next rows of every unfinished run, fetches their
responses and persists them with their cost. These batches are the job's only checkpoint: on restart, each run's
completed rows and spend are read from them, so checkpointed rows are not requested or billed again.
"""

import itertools
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    ifnull,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from staygauge.columns import ROW_ID, SOURCE_FILE
from staygauge.concurrency import run_concurrently
from staygauge.functions.prompts import TEXT_SCORE_NAMES, truncate_prompt_texts
from staygauge.operators import spending, stretches, text_scores, waves
from staygauge.operators.extractors import Extractor, FunctionExtractor, ReplayExtractor
from staygauge.operators.ordering import add_cumulative_columns, with_range_blocks
from staygauge.operators.sampling import sample_rows
from staygauge.operators.stretches import POSITION_COLUMN
from staygauge.sources import storage
from staygauge.sources.batched_table import BATCH_COLUMN, BatchedTable
from staygauge.sources.chat_endpoint import ChatEndpoint
from staygauge.sources.listing_csv import parse_paths
from staygauge.sources.sinks import write_table
from staygauge.sources.tables import Table, read_table, create_small_table
from staygauge.sources.workspace import materialize, short_lived_scratch

logger = logging.getLogger(__name__)

EXTRACTOR_NAMES = ("replay", "hosted")

# A crash loses the in-flight batch, which is cheap to redo in a replay but has already been billed in a live run.
LIVE_BATCH_ROWS = 100
REPLAY_BATCH_ROWS = 100_000_000

_MAX_LOGGED_NOTICES_PER_BATCH = 50
_RUN_SCHEMA = "run_id bigint, source_file string, model_name string, start_row bigint, max_rows bigint, max_cost decimal(20,8)"


@dataclass(frozen=True)
class EnrichmentOptions:
    """Options for the enrichment job.

    ``sample_size`` randomly samples that many rows per file for trial runs. ``confirmed`` must be set for a live run
    with no budget and a high cost estimate. ``wave_rows`` is the batch size: the maximum number of rows processed
    per run between checkpoints. ``retry_failed`` retries rows whose checkpointed call failed, once.

    ``notify`` is called after each batch with that batch's notices: progress, each additional ``spend_interval``
    dollars spent, and budget stops. Live runs log these notices by default.
    """

    sample_size: int | None = None
    estimate_only: bool = False
    confirmed: bool = False
    wave_rows: int | None = None
    retry_failed: bool = False
    spend_interval: Decimal | int = 10
    notify: Callable[[DataFrame], None] | None = None
    seed: int = 42


@dataclass(frozen=True)
class Order:
    """Model, row range and budget in dollars for a single run."""

    model_name: str
    start_row: int | None = None
    max_rows: int | None = None
    max_cost: Decimal | None = None


@dataclass(frozen=True)
class EnrichmentResult:
    """Outputs of the enrichment job.

    ``spend`` holds per-run running totals. ``spend``, ``scores`` and ``report`` are None in estimate-only mode.
    """

    estimates: DataFrame
    options: EnrichmentOptions
    spend: DataFrame | None = None
    scores: DataFrame | None = None
    report: dict | None = None

    @cached_property
    def notices(self) -> DataFrame | None:
        """All notices across restarts, plus a final summary for each run."""
        if self.spend is None:
            return None
        run_notices_df = spending.build_run_notices(
            self.spend, POSITION_COLUMN, self.options.spend_interval
        )
        return run_notices_df.unionByName(
            spending.build_summary_notices(self.spend, POSITION_COLUMN)
        )


def make_extractor(
    spark: SparkSession, name: str, source: Table, requests_per_second: float = 1.0
) -> Extractor:
    """Create an extractor by name.

    'replay' reuses each listing's latest response from the call log ``source``. 'hosted' calls the endpoint whose
    base URL is ``source``.
    """
    if name == "replay":
        return ReplayExtractor(read_table(spark, source), keys=["listing_id"])
    if name == "hosted":
        return FunctionExtractor(
            ChatEndpoint(source), requests_per_second=requests_per_second
        )
    raise ValueError(
        f"Unknown extractor {name!r}; choose from {', '.join(EXTRACTOR_NAMES)}"
    )


def log_notices(notices: DataFrame) -> None:
    for notice in notices.orderBy("run_id", POSITION_COLUMN, "kind").take(
        _MAX_LOGGED_NOTICES_PER_BATCH
    ):
        level = logging.INFO if notice.kind == "progress" else logging.WARNING
        logger.log(
            level,
            "Run %(run_id)d, %(kind)s: $%(running_cost).2f after %(n_rows)d rows",
            notice.asDict(),
        )


def _register_runs(
    runs_df: DataFrame, indexed_df: DataFrame, registry: BatchedTable
) -> None:
    """Record each run's model and input digest, raising ValueError if either differs from its stored value."""
    digest = bit_xor(xxhash64(*sorted(set(indexed_df.columns) - {ROW_ID}))).alias(
        "input_digest"
    )
    metadata_df = runs_df.join(indexed_df.groupBy(SOURCE_FILE).agg(digest), SOURCE_FILE)
    metadata_df = metadata_df.select(
        "run_id", struct("model_name", "input_digest").alias("order")
    )
    if n_batches := registry.batch_count():
        comparison_df = metadata_df.join(
            registry.rows().toDF("run_id", "stored"), "run_id", "left"
        )
        for run in comparison_df.where(F.col("order") != F.col("stored")).take(1):
            changed_field = (
                "model" if run.order.model_name != run.stored.model_name else "input"
            )
            raise ValueError(
                f"The {changed_field} of run {run.run_id} has changed since its progress was stored"
            )
        metadata_df = comparison_df.where(isnull("stored")).drop("stored")
    registry.add_batch(metadata_df, n_batches)
    registry.compact()


def _score_requests(requests_df: DataFrame, extractor: Extractor) -> DataFrame:
    responses_df = extractor.answer(
        text_scores.with_prompts(requests_df) if extractor.is_live else requests_df
    )
    return spending.with_cost(text_scores.with_reply_fields(responses_df)).select(
        "run_id",
        POSITION_COLUMN,
        "listing_id",
        "parsed",
        *TEXT_SCORE_NAMES,
        "error_text",
        "input_tokens",
        "output_tokens",
        "micro_cost",
    )


def _running_totals(runs_df: DataFrame, progress: BatchedTable) -> DataFrame:
    """Return the checkpointed rows in each run's row range, with per-run running totals and a budget ``outcome``."""
    responses_df = waves.filter_to_row_ranges(
        progress.history().drop("error_text"), runs_df
    )
    # Retries only occur in later batches, so a single batch has no attempts to merge.
    responses_df = (
        waves.merge_attempts(responses_df)
        if progress.batch_count() > 1
        else responses_df
    )
    increments = {
        "micro_spent": "micro_cost",
        "n_rows": lit(1),
        **{name: name for name in spending.TOKEN_COLUMNS},
    }
    spend_df = add_cumulative_columns(
        with_range_blocks(responses_df, POSITION_COLUMN, progress.rows()),
        ["run_id"],
        [POSITION_COLUMN],
        increments,
    )
    return spending.with_budget_outcome(
        spend_df.drop(BATCH_COLUMN), runs_df, POSITION_COLUMN
    )


def _run_batches(
    runs_df: DataFrame,
    indexed_df: DataFrame,
    extractor: Extractor,
    progress: BatchedTable,
    options: EnrichmentOptions,
) -> None:
    """Process batches until all runs finish. The first batch is written even if empty, to establish the schema."""
    batch_size = options.wave_rows or (
        LIVE_BATCH_ROWS if extractor.is_live else REPLAY_BATCH_ROWS
    )
    notify = options.notify or (log_notices if extractor.is_live else None)
    first_batch_id = progress.batch_count()
    should_retry = (
        lit(options.retry_failed)
        & isnotnull("error_text")
        & (F.col(BATCH_COLUMN) < first_batch_id)
    )

    def process_batch(batch_id: int) -> bool:
        """Process one batch and return whether any run may have rows remaining."""
        run_progress_df = waves.with_initial_progress(runs_df)
        completed_df = None
        if batch_id:
            attempts_df = waves.filter_to_row_ranges(progress.history(), runs_df)
            completed_df = attempts_df.where(~should_retry).select(*waves.RUN_ROW_KEYS)
            run_progress_df = materialize(
                waves.with_progress(runs_df, completed_df, attempts_df), "runs"
            )
        batch_plan_df = waves.plan_next_batch(
            run_progress_df, batch_size, extractor.is_live
        )
        n_rows, is_last = batch_plan_df.selectExpr(
            "ifnull(sum(end_row - first_row), 0)", "every(is_last) IS NOT FALSE"
        ).first()
        if batch_id and not n_rows:
            return False
        requests_df = stretches.join_rows_to_ranges(batch_plan_df, indexed_df, n_rows)
        requests_df = (
            requests_df.join(completed_df, list(waves.RUN_ROW_KEYS), "anti")
            if batch_id
            else requests_df
        )
        progress.add_batch(_score_requests(requests_df, extractor), batch_id)
        progress.compact()
        if notify:
            notices_df = spending.build_run_notices(
                _running_totals(runs_df, progress),
                POSITION_COLUMN,
                options.spend_interval,
            )
            notify(waves.filter_to_row_ranges(notices_df, batch_plan_df))
        return not is_last

    for batch_id in itertools.count(first_batch_id):
        with short_lived_scratch(runs_df.sparkSession):
            if not process_batch(batch_id):
                return


def _build_report(responses_df: DataFrame, scores_df: DataFrame) -> dict:
    """Summarise billed usage, including over-budget rows, and the distribution of the output scores."""
    usage_df = responses_df.agg(
        count("*").alias("n_calls"),
        count("error_text").alias("n_failed"),
        *(
            ifnull(F.sum(name), lit(0)).alias(name)
            for name in ("input_tokens", "output_tokens")
        ),
        ifnull(spending.to_dollars(F.sum("micro_cost")), lit(0.0)).alias("total_cost"),
    )
    totals, summary = run_concurrently(
        responses_df.sparkSession,
        usage_df.first,
        text_scores.summarize_scores(scores_df, []).collect,
    )
    score_stats = {
        row.score_name: {"mean": row.score_mean, "std": row.score_std}
        for row in summary
    }
    return totals.asDict() | {"scores": score_stats}


def enrich(
    spark: SparkSession,
    listings: Table,
    runs: Table,
    prices: Table,
    extractor: Extractor,
    output_dir: str,
    options: EnrichmentOptions = EnrichmentOptions(),
) -> EnrichmentResult:
    """Score each run's row range, up to but excluding the row at which its cumulative cost reaches its budget.

    ``runs`` has columns ``run_id``, ``source_file``, ``model_name``, ``start_row``, ``max_rows`` and ``max_cost``.
    Checkpoints, ``scores.csv`` and ``report.json`` are written to ``output_dir``.

    Rerunning with the same directory resumes from the last checkpoint, including after a budget increase. If a row
    range changes, the output covers exactly the new range and reuses its checkpointed rows. Changing a run's model or
    input raises ValueError. Earlier outputs are preserved: later calls write their full results to ``scores-2.csv``
    and ``report-2.json``, and so on, and each report records its ``scores_path``.
    """
    listings, runs, prices = (
        read_table(spark, table) for table in (listings, runs, prices)
    )
    if options.sample_size is not None:
        listings = sample_rows(
            listings, options.sample_size, ROW_ID, options.seed, by=[SOURCE_FILE]
        )
    estimates_df = spending.cost_estimates(runs, listings, prices)
    if options.estimate_only:
        return EnrichmentResult(estimates_df, options)
    if extractor.is_live and not options.confirmed:
        for run in estimates_df.where("needs_confirmation").take(1):
            raise ValueError(
                f"Run {run.run_id} may cost ${run.estimated_cost:.2f}; give it a budget or confirm it"
            )

    prompt_cols = {
        name: col
        for name, col in truncate_prompt_texts().items()
        if extractor.is_live and name in listings.columns
    }
    input_df = listings.select(
        ROW_ID,
        SOURCE_FILE,
        "id",
        *(col.alias(name) for name, col in prompt_cols.items()),
    )
    indexed_df = materialize(stretches.with_file_positions(input_df), "positioned")
    # Derive row ranges from the materialized input so a source change mid-job can't leave a run waiting for more rows.
    planned_runs_df = materialize(
        spending.with_prices(stretches.with_row_ranges(runs, indexed_df), prices),
        "runs",
    )

    _register_runs(
        planned_runs_df, indexed_df, BatchedTable(spark, f"{output_dir}/runs")
    )
    progress = BatchedTable(spark, f"{output_dir}/progress")
    _run_batches(planned_runs_df, indexed_df, extractor, progress, options)

    responses_df = waves.filter_to_row_ranges(progress.rows(), planned_runs_df)
    spend_df = _running_totals(planned_runs_df, progress)
    scores_df = spend_df.where("outcome = 'kept'").select(
        *waves.RUN_ROW_KEYS,
        "listing_id",
        "parsed",
        *TEXT_SCORE_NAMES,
        spending.to_dollars("micro_spent").alias("running_cost"),
    )
    scores_path, report_path = storage.next_versioned_paths(
        spark, output_dir, "scores.csv", "report.json"
    )
    report, _ = run_concurrently(
        spark,
        lambda: _build_report(responses_df, scores_df),
        lambda: write_table(scores_df, scores_path),
    )
    report["scores_path"] = scores_path
    storage.write_json(spark, report_path, report)
    logger.info("Enrichment: %s", report)
    return EnrichmentResult(estimates_df, options, spend_df, scores_df, report)


def enrich_exports(
    spark: SparkSession,
    paths: Sequence[str],
    run_spec: Order,
    prices: Table | None,
    extractor: Extractor,
    output_dir: str,
    options: EnrichmentOptions = EnrichmentOptions(),
) -> EnrichmentResult:
    """Call ``enrich`` for a single run over concatenated CSV exports. Use an empty price table if none is given."""
    listings_df = (
        parse_paths(spark, paths).listings().withColumn(SOURCE_FILE, lit("exports"))
    )
    if "id" not in listings_df.columns:
        listings_df = listings_df.withColumn("id", lit(None).cast("bigint"))
    runs_df = create_small_table(
        spark, [(1, "exports", *astuple(run_spec))], _RUN_SCHEMA
    )
    if prices is None:
        prices = create_small_table(
            spark, [], "model_name string, input_price int, output_price int"
        )
    decimal_casts = {
        name: F.col(name).cast("decimal(12,4)")
        for name in ("input_price", "output_price")
    }
    prices = read_table(spark, prices).withColumns(decimal_casts)
    return enrich(spark, listings_df, runs_df, prices, extractor, output_dir, options)
