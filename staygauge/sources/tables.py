"""Table readers and helpers for creating small DataFrames from driver-side rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    format_string,
    isnull,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staygauge import columns
from staygauge.columns import ROW_ID
from staygauge.functions import values
from staygauge.functions.expressions import quoted
from staygauge.sources import storage
from staygauge.sources.csv_files import WHOLE_FILE_BYTES, CsvFiles, CsvLines
from staygauge.sources.workspace import materialize

Table = DataFrame | str

# Data types of the known columns in a processed table.
_PROCESSED_TYPES = {
    ROW_ID: "bigint",
    **columns.EXPORT_COLUMNS,
    **dict.fromkeys(
        (
            "price",
            *columns.PERCENT_COLUMNS,
            *columns.FLAG_COLUMNS,
            *columns.DERIVED_FEATURES,
        ),
        "double",
    ),
    "geo_cluster": "string",
    "prediction": "double",
}
_PARSERS_BY_TYPE = {
    "string": values.present_text,
    "double": values.to_number,
    "bigint": values.to_whole_number,
}


@cache
def typed_cell(name: str, kind: str) -> Column:
    """Parse a string column as 'string', 'double' or 'bigint'. Missing or invalid values become null."""
    if kind not in _PARSERS_BY_TYPE:
        raise ValueError(
            f"Unknown type {kind!r} for column {name!r}; choose from {', '.join(_PARSERS_BY_TYPE)}"
        )
    return _PARSERS_BY_TYPE[kind](quoted(name))


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def read_csv(
    spark: SparkSession,
    path: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    in_order: bool = True,
) -> DataFrame:
    """Read the union of the CSV files' columns as strings, with empty fields as null. Large files are split.

    Record order is preserved unless ``in_order`` is False, which can avoid a shuffle for large tables. A record with
    too many fields or an unclosed quote fails the job that reads it.
    """
    if (storage.total_size(spark, path) or 0) > whole_file_bytes and (
        lines := CsvLines.at_path(spark, path)
    ):
        # A gzip file is decompressed by a single task, so sort to redistribute its lines across tasks.
        return lines.table(in_order or path.rstrip("/").lower().endswith(".gz"))
    files = CsvFiles.at_paths(spark, [path], whole_file_bytes)
    names = files.column_names()
    parse_error = raise_error(
        format_string("Record %d of %s is malformed", "record_no", "file_name")
    )
    validated = when(isnull("rejected_record"), F.col("cells")).otherwise(parse_error)
    records = (
        files.cells(names)
        .where("record_no > 0")
        .orderBy("file_id", "record_no")
        .select(validated.alias("cells"))
    )
    return records.selectExpr(
        *(f"nullif(cells[{i}], '') AS {quoted(name)}" for i, name in enumerate(names))
    )


def read_table(spark: SparkSession, table: Table, in_order: bool = True) -> DataFrame:
    """Read a ``.csv`` file or folder as string columns and any other path as Parquet. Return a DataFrame unchanged."""
    if isinstance(table, DataFrame):
        return table
    if not storage.matches(spark, table):
        raise FileNotFoundError(f"No table at {table}")
    return (
        read_csv(spark, table, in_order=in_order)
        if is_csv(table)
        else spark.read.parquet(table)
    )


def infer_types(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer column types with a full scan: 'double' if every non-missing value is numeric, otherwise 'string'."""
    if not names:
        return {}
    has_text = (
        bool_or(~values.is_missing_marker(col) & isnull(values.to_number(col)))
        for col in map(quoted, names)
    )
    return {
        name: "string" if is_string else "double"
        for name, is_string in zip(names, df.agg(*has_text).first())
    }


def read_processed(
    spark: SparkSession, table: Table, in_order: bool = True
) -> DataFrame:
    """Read a processed or scored table. For CSV, known columns use their declared types and the rest are inferred."""
    df = read_table(spark, table, in_order)
    if isinstance(table, DataFrame) or not is_csv(table):
        return df
    types = _PROCESSED_TYPES | infer_types(
        df, [name for name in df.columns if name not in _PROCESSED_TYPES]
    )
    return df.withColumns({name: typed_cell(name, types[name]) for name in df.columns})


def read_with_row_ids(spark: SparkSession, table: Table) -> DataFrame:
    """Read a processed table with a unique ``row_id``, materializing it if needed to keep repeated scans cheap."""
    df = read_processed(spark, table)
    if ROW_ID not in df.columns:
        return materialize(
            df.select(monotonically_increasing_id().alias(ROW_ID), "*"), "processed"
        )
    return (
        materialize(df, "processed") if isinstance(table, str) and is_csv(table) else df
    )


def read_labelled(spark: SparkSession, table: Table) -> DataFrame:
    """Return the rows from ``read_with_row_ids`` that have a finite rating."""
    return read_with_row_ids(spark, table).where(values.is_finite(columns.RATING))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per feature or trial) via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_table_from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from mappings with ``create_small_table``, keeping only the fields in the schema."""
    names = StructType.fromDDL(schema).names
    return create_small_table(
        spark, ([record[name] for name in names] for record in records), schema
    )
