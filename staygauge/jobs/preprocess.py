"""Preprocessing jobs that clean export files or loaded rows and write the processed table and a summary."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from staygauge import columns
from staygauge.concurrency import run_concurrently
from staygauge.functions.values import finite
from staygauge.operators import audit, cleaning
from staygauge.operators.cleaning import CleaningOptions
from staygauge.sources import listing_csv, storage
from staygauge.sources.sinks import write_and_reopen, write_table
from staygauge.sources.tables import Table, read_processed, read_table

logger = logging.getLogger(__name__)

_MAX_SKIPPED_FILES_LISTED = 20


@dataclass(frozen=True)
class PreprocessResult:
    """Output path of the processed table and its cleaning summary."""

    spark: SparkSession
    path: str
    summary: dict

    @cached_property
    def table(self) -> DataFrame:
        return read_processed(self.spark, self.path)


def _count_quality_issues(listings_df: DataFrame) -> tuple[int, int, dict[str, int]]:
    """Count total rows, rated rows and unparseable values per amount column in a single column-pruned scan."""
    checks = audit.fatal_parse_checks(listings_df.columns)
    counts_df = listings_df.agg(
        count("*"), count(finite(columns.RATING)), *map(count_if, checks.values())
    )
    n_rows, n_rated, *unparseable_counts = counts_df.first()
    return n_rows, n_rated, dict(zip(checks, unparseable_counts))


def _process(
    listings_df: DataFrame, output_path: str, options: CleaningOptions, strict: bool
) -> PreprocessResult:
    spark = listings_df.sparkSession
    (n_rows, n_rated, unparseable_counts), derived_df = run_concurrently(
        spark,
        lambda: _count_quality_issues(listings_df),
        lambda: cleaning.derive_listings(listings_df, options),
    )
    if any(unparseable_counts.values()):
        if strict:
            raise audit.UnreadableValuesError(unparseable_counts)
        logger.warning(
            "Unreadable amounts are treated as missing: %s", unparseable_counts
        )

    processed_df = cleaning.select_feature_set(
        cleaning.drop_duplicate_listings(derived_df), options.feature_set
    )
    write_metrics = Observation()
    write_table(
        processed_df.observe(write_metrics, count("*").alias("n_rows")), output_path
    )
    n_before_dedup = n_rows if options.keep_unrated else n_rated
    n_written = write_metrics.get["n_rows"]
    summary = {
        "original_rows": n_rows,
        "rows_dropped_missing_target": n_rows - n_before_dedup,
        "duplicates_removed": n_before_dedup - n_written,
        "final_rows": n_written,
        "final_cols": len(processed_df.columns),
        "unreadable_values": unparseable_counts,
        "columns_dropped": [
            name for name in listings_df.columns if name in columns.RAW_ONLY_COLUMNS
        ],
        "columns_excluded": [
            name for name in derived_df.columns if name not in processed_df.columns
        ],
        "features_created": [
            name for name in columns.DERIVED_FEATURES if name in derived_df.columns
        ],
    }
    return PreprocessResult(spark, output_path, summary)


def preprocess_table(
    spark: SparkSession,
    listings: Table,
    output_path: str,
    summary_path: str,
    options: CleaningOptions = CleaningOptions(),
    strict: bool = False,
) -> PreprocessResult:
    """Clean loaded export rows. Unparseable prices and percentages are reported, or raise an error if ``strict``."""
    storage.require_empty_paths(spark, output_path, summary_path)
    result = _process(read_table(spark, listings), output_path, options, strict)
    storage.write_json(spark, summary_path, result.summary)
    return result


def _summarise_files(parsed: listing_csv.ParsedFiles) -> dict:
    counts_df = parsed.manifest().selectExpr(
        "count_if(outcome = 'loaded') AS files_read",
        "count_if(outcome != 'loaded') AS files_skipped",
        "ifnull(sum(n_quarantined), 0) AS rows_quarantined",
        "ifnull(max(n_columns), 0) AS original_cols",
    )
    summary = counts_df.first().asDict()
    if summary["files_skipped"]:
        skipped_files = [
            name
            for (name,) in parsed.skipped()
            .select("file_name")
            .take(_MAX_SKIPPED_FILES_LISTED)
        ]
        logger.warning(
            "Skipped %d absent or empty files, such as %s",
            summary["files_skipped"],
            skipped_files,
        )
    if ignored_cols := parsed.columns_ignored():
        logger.warning("These columns of the files were not loaded: %s", ignored_cols)
    extra_cols = [
        name for name in parsed.columns_found() if name not in columns.EXPORT_COLUMNS
    ]
    extra_col_types = {
        name: "text" if parsed.columns[name] == "string" else "numeric"
        for name in extra_cols
    }
    return summary | {
        "further_columns": extra_col_types,
        "columns_ignored": ignored_cols,
    }


def preprocess_files(
    spark: SparkSession,
    files: str | Sequence[str] | DataFrame,
    output_path: str,
    summary_path: str,
    options: CleaningOptions = CleaningOptions(),
    strict: bool = False,
    extra_columns: Mapping[str, str] | None = None,
    quarantine_path: str | None = None,
    keep_further: bool = False,
) -> PreprocessResult:
    """Clean CSV exports, given as paths or as a DataFrame of file contents. Schemas may differ between files.

    Missing and empty files are skipped with a warning. Malformed records (more fields than the header, or an unclosed
    quote) are dropped, and written to ``quarantine_path`` if set. ``extra_columns`` are passed through as additional
    features. All other columns are also passed through if ``keep_further`` is set, and reported as ignored otherwise.
    """
    storage.require_empty_paths(spark, output_path, summary_path)
    if isinstance(files, DataFrame):
        parsed = listing_csv.parse_files(files, extra_columns, keep_further)
    else:
        paths = [files] if isinstance(files, str) else files
        parsed = listing_csv.parse_paths(spark, paths, extra_columns, keep_further)
    if quarantine_path:
        write_table(parsed.quarantined(), quarantine_path)
    load_summary, result = run_concurrently(
        spark,
        lambda: _summarise_files(parsed),
        lambda: _process(parsed.listings(), output_path, options, strict),
    )
    summary = (
        load_summary
        | result.summary
        | ({} if load_summary["files_read"] else {"final_cols": 0})
    )
    storage.write_json(spark, summary_path, summary)
    return replace(result, summary=summary)


def audit_listings(
    spark: SparkSession, listings: Table, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write all unparseable values to a quarantine table, then raise an error if ``strict`` and any are fatal."""
    invalid_cells_df = write_and_reopen(
        audit.find_invalid_cells(read_table(spark, listings)), quarantine_path
    )
    if strict:
        fatal_counts = dict(
            invalid_cells_df.where("fatal").groupBy("column_name").count().collect()
        )
        if fatal_counts:
            raise audit.UnreadableValuesError(fatal_counts)
    return invalid_cells_df
