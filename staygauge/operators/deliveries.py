"""Deduplication for event logs with at-least-once delivery."""

from pyspark.sql import DataFrame


def deduplicate_events(events: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select the key and the given columns (all by default), and drop duplicate events.

    Rows with the same key are identical, so grouping by every selected column is safe. Unlike taking the first
    value per key, this stays a hash aggregate with string columns, and merges duplicates before the shuffle.
    """
    return (events.select(key, *columns) if columns else events).distinct()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first event per key in a stream. No watermark is set because duplicates can arrive arbitrarily late."""
    return stream.dropDuplicates([key])
