"""Resolve the range of rows that each enrichment run covers in its export file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    count,
    count_distinct,
    expr,
    greatest,
    ifnull,
    isnotnull,
    least,
    lit,
    try_add,
)

from staygauge.columns import ROW_ID, SOURCE_FILE
from staygauge.operators.lookup import (
    MAX_BROADCAST_ROWS,
    join_lookup_on_non_null_keys,
    join_lookup,
)
from staygauge.operators.ordering import add_row_numbers, with_range_blocks
from staygauge.operators.partitioning import shuffle_partitions

POSITION_COLUMN = "original_index"

_POSITIONS_PER_BUCKET = 16_384


def with_file_positions(listings_df: DataFrame) -> DataFrame:
    """Add each row's zero-based position in its file, in ``row_id`` order, and rename ``id`` to ``listing_id``."""
    indexed_df = add_row_numbers(
        with_range_blocks(listings_df, ROW_ID), [SOURCE_FILE], [ROW_ID], POSITION_COLUMN
    )
    return indexed_df.withColumnRenamed("id", "listing_id")


def with_row_ranges(runs_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Add ``first_row`` and ``end_row`` (exclusive), clamped to the file's bounds, and drop runs with empty ranges."""
    row_counts_df = listings_df.groupBy(SOURCE_FILE).agg(count("*").alias("file_rows"))
    start = ifnull("start_row", lit(0))
    bounds = {
        "first_row": greatest(start, lit(0)),
        "end_row": least(try_add(start, "max_rows"), "file_rows"),
    }
    joined_df = join_lookup(runs_df, row_counts_df, [SOURCE_FILE], "inner")
    return joined_df.withColumns(bounds).where("first_row < end_row").drop("file_rows")


def join_rows_to_ranges(
    ranges_df: DataFrame, indexed_df: DataFrame, n_positions: int | None = None
) -> DataFrame:
    """Join each range to the rows of ``indexed_df`` whose file position falls within it.

    Joining on the file alone would pair every run of a large file with every row of that file. Instead, each range
    is split into buckets, which are repartitioned and exploded into positions for an equi-join. If the total range
    length ``n_positions`` is known to be small, the positions are broadcast and ``indexed_df`` is not shuffled.
    """
    buckets_df = ranges_df.withColumn(
        "piece",
        expr(f"explode(sequence(first_row, end_row - 1, {_POSITIONS_PER_BUCKET}))"),
    )
    repartitioned_df = buckets_df.repartition(
        shuffle_partitions(ranges_df.sparkSession), "run_id", "piece"
    )
    positions = expr(
        f"explode(sequence(piece, least(piece + {_POSITIONS_PER_BUCKET}, end_row) - 1))"
    )
    positions_df = repartitioned_df.withColumn(POSITION_COLUMN, positions).drop(
        "piece", "first_row", "end_row"
    )
    if n_positions is not None and n_positions <= MAX_BROADCAST_ROWS:
        return broadcast(positions_df).join(indexed_df, [SOURCE_FILE, POSITION_COLUMN])
    # Spark's size estimate ignores the explode; without the hint it might broadcast billions of positions.
    return positions_df.hint("merge").join(indexed_df, [SOURCE_FILE, POSITION_COLUMN])


def get_pending_rows(
    runs_df: DataFrame, listings_df: DataFrame, calls_df: DataFrame
) -> DataFrame:
    """Return the rows in each run's range that have no response in that run yet, with their failed call counts."""
    ranges_df = with_row_ranges(
        runs_df.select("run_id", SOURCE_FILE, "start_row", "max_rows"), listings_df
    )
    run_rows_df = join_rows_to_ranges(
        ranges_df, with_file_positions(listings_df.select(ROW_ID, SOURCE_FILE, "id"))
    )
    attempts_df = (
        calls_df.where(isnotnull("listing_id"))
        .groupBy("run_id", "listing_id")
        .agg(
            bool_or(isnotnull("response_text")).alias("done"),
            count_distinct("call_id").alias("failed_calls"),
        )
    )
    return (
        join_lookup_on_non_null_keys(run_rows_df, attempts_df, ["run_id", "listing_id"])
        .where("done IS NOT TRUE")
        .select(
            "run_id",
            POSITION_COLUMN,
            ROW_ID,
            "listing_id",
            ifnull("failed_calls", lit(0)).alias("failed_calls"),
        )
    )
