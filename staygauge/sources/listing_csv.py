"""Load listing export files, each with its own header, using a single query plan for any number of files."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    bool_or,
    col,
    count,
    explode,
    expr,
    ifnull,
    lit,
    when,
)

from staygauge.columns import (
    DERIVED_FEATURES,
    EXPORT_COLUMNS,
    RATING,
    ROW_ID,
    SOURCE_FILE,
)
from staygauge.functions.expressions import constant_array, quoted
from staygauge.operators.lookup import materialize_lookup, join_lookup
from staygauge.operators.ordering import add_cumulative_columns, with_range_blocks
from staygauge.sources.csv_files import MAX_COLUMNS, WHOLE_FILE_BYTES, CsvFiles
from staygauge.sources.tables import infer_types, typed_cell
from staygauge.sources.workspace import materialize

_METADATA_COLUMNS = (
    "file_id",
    "file_name",
    "arrived",
    "record_no",
    "header",
    "rejected_record",
)


@dataclass(frozen=True)
class ParsedFiles:
    """Export files parsed into typed records.

    ``rows`` has one row per record, with a 1-based ``record_no``, plus a row 0 per file holding its ``header``,
    if any. ``columns`` maps each loaded column to its data type.
    """

    rows: DataFrame
    columns: Mapping[str, str]

    def records(self) -> DataFrame:
        """Return the valid typed records, with null for cells missing from a record or its file."""
        valid_df = self.rows.where("record_no > 0 AND rejected_record IS NULL")
        return valid_df.selectExpr("file_id", "record_no", *map(quoted, self.columns))

    def quarantined(self) -> DataFrame:
        """Return the raw malformed records: those with more cells than their header or an unclosed quote."""
        rejected_df = self.rows.where("rejected_record IS NOT NULL")
        return rejected_df.selectExpr(
            "file_id", "file_name", "record_no", "rejected_record AS record"
        )

    def skipped(self) -> DataFrame:
        """Return the files that are missing or have no header line."""
        return self.rows.where("record_no = 0 AND header IS NULL").select(
            "file_id", "file_name"
        )

    def manifest(self) -> DataFrame:
        """Return each file's load status ('absent', 'empty' or 'loaded') with its column and record counts."""
        status = (
            when(count("header") > 0, "loaded")
            .when(bool_or("arrived"), "empty")
            .otherwise("absent")
        )
        n_missing_columns = array_size(
            array_except(constant_array(self.columns), "header")
        )
        return self.rows.groupBy("file_id").agg(
            status.alias("outcome"),
            ifnull(F.max(array_size("header")), lit(0)).alias("n_columns"),
            ifnull(F.max(n_missing_columns), lit(0)).alias("n_absent_columns"),
            expr("count_if(record_no > 0 AND rejected_record IS NULL) AS n_loaded"),
            count("rejected_record").alias("n_quarantined"),
            count(RATING).alias("n_rated"),
        )

    @cached_property
    def _header_names(self) -> list[str]:
        """Distinct header names: loaded columns first, followed by a capped number of ignored columns."""
        names_df = (
            self.rows.select(explode("header").alias("name"))
            .where("name != ''")
            .distinct()
        )
        is_ignored = ~array_contains(constant_array(self.columns), col("name"))
        return [
            name
            for (name,) in names_df.orderBy(is_ignored, "name").take(
                len(self.columns) + MAX_COLUMNS
            )
        ]

    def columns_found(self) -> list[str]:
        """Return the loaded columns that appear in at least one file's header."""
        return [name for name in self.columns if name in self._header_names]

    def columns_ignored(self) -> list[str]:
        """Return the header columns that were not loaded."""
        return [name for name in self._header_names if name not in self.columns]

    def listings(self) -> DataFrame:
        """Return records ready for cleaning, with ``row_id`` increasing in read order and the file ID as the source."""
        counts_df = self.rows.groupBy("file_id").agg(
            F.max("record_no").alias("n_records")
        )
        min_id, max_id, max_records = (
            counts_df.agg(F.min("file_id"), F.max("file_id"), F.max("n_records"))
            .fillna(0)
            .first()
        )
        if (max_id - min_id + 1) * (max_records + 1) < 2**63:
            records_df = self.records().withColumn(
                "_rows_before", (col("file_id") - min_id) * max_records
            )
        else:
            # A fixed range per file would overflow bigint for sparse IDs such as hashes, so use cumulative row counts.
            cumulative_df = add_cumulative_columns(
                with_range_blocks(counts_df, "file_id"),
                [],
                ["file_id"],
                {"last_row_id": "n_records"},
            )
            offsets_df = materialize_lookup(
                cumulative_df.selectExpr(
                    "file_id", "last_row_id - n_records AS _rows_before"
                )
            )
            records_df = join_lookup(self.records(), offsets_df, ["file_id"])
        output_columns = {*self.columns_found(), RATING}
        return records_df.selectExpr(
            f"_rows_before + record_no AS {ROW_ID}",
            f"string(file_id) AS {SOURCE_FILE}",
            *(quoted(name) for name in self.columns if name in output_columns),
        )


def _get_additional_columns(
    names: Iterable[str], known_names: Iterable[str]
) -> list[str]:
    """Return the distinct names that are not known or reserved, comparing case-insensitively as Spark does."""
    reserved = {
        name.lower()
        for name in (
            *known_names,
            *_METADATA_COLUMNS,
            ROW_ID,
            SOURCE_FILE,
            *DERIVED_FEATURES,
        )
    }
    additional_columns: dict[str, str] = {}
    for name in names:
        if name.lower() not in reserved:
            additional_columns.setdefault(name.lower(), name)
    return list(additional_columns.values())


def _parse(
    files: CsvFiles, extra_columns: Mapping[str, str] | None, keep_unknown_columns: bool
) -> ParsedFiles:
    schema = EXPORT_COLUMNS | dict(extra_columns or {})
    unknown_columns = (
        _get_additional_columns(files.column_names(), schema)
        if keep_unknown_columns
        else []
    )
    schema |= dict.fromkeys(unknown_columns, "string")
    column_exprs = (
        f"cells[{index}] AS {quoted(name)}" for index, name in enumerate(schema)
    )
    raw_df = files.cells(list(schema)).selectExpr(*_METADATA_COLUMNS, *column_exprs)
    df = materialize(
        raw_df.withColumns(
            {name: typed_cell(name, dtype) for name, dtype in schema.items()}
        ),
        "records",
    )
    dtypes = infer_types(df, unknown_columns)
    return ParsedFiles(
        df.withColumns(
            {name: typed_cell(name, dtypes[name]) for name in unknown_columns}
        ),
        schema | dtypes,
    )


def parse_files(
    files_df: DataFrame,
    extra_columns: Mapping[str, str] | None = None,
    keep_unknown_columns: bool = False,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> ParsedFiles:
    """Parse a DataFrame of ``file_id``, ``file_name`` and ``csv_text`` (null for a missing file).

    ``extra_columns`` are loaded in addition to the export columns, each as 'string', 'double' or 'bigint'. Other
    columns are ignored unless ``keep_unknown_columns`` is set, in which case they are inferred as numeric if all their
    non-missing values are numbers, and as strings otherwise. Missing values and values that can't be cast become null.
    Files over ``whole_file_bytes`` are read in chunks, with the same result.
    """
    return _parse(
        CsvFiles.of_texts(files_df, whole_file_bytes),
        extra_columns,
        keep_unknown_columns,
    )


def parse_paths(
    spark: SparkSession,
    paths: Sequence[str],
    extra_columns: Mapping[str, str] | None = None,
    keep_unknown_columns: bool = False,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> ParsedFiles:
    """Parse files, directories or glob patterns as in ``parse_files``. An unmatched path counts as a missing file."""
    return _parse(
        CsvFiles.at_paths(spark, paths, whole_file_bytes),
        extra_columns,
        keep_unknown_columns,
    )
