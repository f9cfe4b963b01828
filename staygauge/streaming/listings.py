"""Streaming ingestion and cleaning of listing exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from staygauge.columns import ROW_ID
from staygauge.concurrency import run_concurrently
from staygauge.functions.expressions import quoted
from staygauge.operators import cleaning
from staygauge.operators.cleaning import CleaningOptions
from staygauge.sources.batched_table import BatchedTable
from staygauge.sources.listing_csv import parse_files
from staygauge.sources.workspace import materialize
from staygauge.streaming.arrivals import write_stream_to_table

_FINGERPRINT_COLUMN = "fingerprint"


@dataclass(frozen=True)
class IngestTables:
    listings: BatchedTable
    quarantine: BatchedTable
    manifest: BatchedTable

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "IngestTables":
        return cls(
            *(
                BatchedTable(spark, f"{folder}/{name}")
                for name in ("listings", "quarantine", "manifest")
            )
        )


def ingest_files(files: DataFrame, tables: IngestTables) -> DataStreamWriter:
    """Append each incoming file's typed records, quarantine malformed records, and add the file to the manifest.

    The manifest is written last, so any file it lists is fully loaded.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_files(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: tables.listings.add_batch(parsed.records(), batch_id),
            lambda: tables.quarantine.add_batch(parsed.quarantined(), batch_id),
        )
        tables.listings.compact()
        tables.quarantine.compact()
        return parsed.manifest()

    return write_stream_to_table(files, tables.manifest, ingest_batch)


def maintain_processed(
    listings: DataFrame,
    table: BatchedTable,
    options: CleaningOptions = CleaningOptions(),
) -> DataStreamWriter:
    """Upsert incoming export rows into a processed table. Read it with ``read_current_processed``.

    Each source file must arrive in a single micro-batch, because host experience is computed per file. Each stored
    row has a SHA-256 fingerprint of all deduplication columns; a batch writes only rows whose fingerprint is new,
    or whose ``row_id`` is lower than the stored one.
    """

    def get_rows_to_upsert(batch_df: DataFrame, batch_id: int) -> DataFrame:
        deduped_df = cleaning.drop_duplicate_listings(
            cleaning.derive_listings(batch_df, options)
        )
        key_sql = ", ".join(
            quoted(name) for name in sorted(deduped_df.columns) if name != ROW_ID
        )
        hashed_df = deduped_df.withColumn(
            _FINGERPRINT_COLUMN, expr(f"unhex(sha2(to_json(struct({key_sql})), 256))")
        )
        incoming_df = cleaning.select_feature_set(hashed_df, options.feature_set)
        if batch_id == 0:
            return incoming_df
        incoming_df = materialize(incoming_df, "arrived")
        existing_df = table.rows_matching(incoming_df, _FINGERPRINT_COLUMN).alias(
            "stored"
        )
        is_duplicate = expr(
            f"fresh.{_FINGERPRINT_COLUMN} = stored.{_FINGERPRINT_COLUMN} AND stored.{ROW_ID} <= fresh.{ROW_ID}"
        )
        return incoming_df.alias("fresh").join(existing_df, is_duplicate, "left_anti")

    return write_stream_to_table(
        listings, table, get_rows_to_upsert, keys=[_FINGERPRINT_COLUMN]
    )


def read_current_processed(table: BatchedTable) -> DataFrame:
    return table.current([_FINGERPRINT_COLUMN]).drop(_FINGERPRINT_COLUMN)
