"""Write tables without ever overwriting or deleting existing output."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from staygauge.concurrency import map_concurrently
from staygauge.sources import storage
from staygauge.sources.tables import is_csv

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _new_table_writer(df: DataFrame, path: str) -> DataFrameWriter:
    storage.require_empty_paths(df.sparkSession, path)
    # Use append because Spark's default save mode fails even if the existing directory is empty.
    return df.write.mode("append")


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as part files to a new or empty directory.

    The path's extension determines the format: CSV with a header for ``.csv``, JSON Lines for ``.json``, else Parquet.
    """
    writer = _new_table_writer(df, path)
    if is_csv(path):
        writer.options(
            **_CSV_OPTIONS,
            compression="gzip" if path.rstrip("/").endswith(".gz") else "none",
        ).csv(path)
    elif path.rstrip("/").lower().endswith(".json"):
        writer.json(path, ignoreNullFields=False)
    else:
        writer.parquet(path)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> None:
    """Build and write a report's tables concurrently, each to ``output_dir/<name>``."""
    map_concurrently(
        spark,
        lambda name: write_table(builders[name](), f"{output_dir}/{name}"),
        builders,
    )


def write_and_reopen(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that downstream steps don't recompute it."""
    _new_table_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
