"""Shard rows along a Hilbert curve, so that a filter on any of several columns can skip most shards and files.

Each dimension is bucketed by its exact quantiles, the cells are sorted along the curve, and the sorted rows are split
into equal-sized ranges. Only built-in functions are used, and the rows are shuffled once.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from staygauge.functions.expressions import constant_array, let, quoted
from staygauge.llm.corpus import ROW
from staygauge.sources.workspace import materialize

SHARD_COLUMNS = ("curve_index", "shard", "slot")

# Number of low bits that monotonically_increasing_id uses for a row's position within its partition.
_POSITION_BITS = 33


def _rank_rows(df: DataFrame, sort_cols: Sequence[Column]) -> tuple[DataFrame, int]:
    """Sort and materialize the rows, and return them with a zero-based ``rank``, along with the row count.

    Range partitioning splits even a skewed key using the later ``sort_cols``. Only partition sizes are collected.
    Ranks are derived from the materialized table, so they are stable if an executor is lost.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    materialized = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id()), "ranked"
    )
    partition_id = shiftright("place", _POSITION_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    rank = get(constant_array(offsets, "bigint"), partition_id) + col("place") % (
        1 << _POSITION_BITS
    )
    return materialized.withColumn("rank", rank).drop("place"), offsets[-1]


def _quantile_bucket(docs: DataFrame, dimension: str, bits: int) -> Column:
    """Return the index of the first quantile bucket that contains the row's value. Nulls sort first."""
    value = col(quoted(dimension))
    ranked, n_rows = _rank_rows(
        docs.select(value.alias("value"), "doc_id"), [col("value"), col("doc_id")]
    )
    boundary_ranks = [bucket * n_rows >> bits for bucket in range(1, 1 << bits)]
    values_by_rank = dict(
        ranked.where(col("rank").isin(boundary_ranks)).select("rank", "value").collect()
    )
    boundaries = array(*(lit(values_by_rank.get(rank)) for rank in boundary_ranks))
    return size(
        F.filter(
            boundaries,
            lambda boundary: value.isNotNull()
            & (boundary.isNull() | (boundary < value)),
        )
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a cell whose coordinates have ``bits`` bits each (Skilling, 2004)."""
    if not 0 < len(coordinates) * bits <= 63:
        raise ValueError(
            "A curve index needs from 1 to 63 bits over all its dimensions"
        )
    steps = constant_array(
        (
            {"bit": 1 << level, "axis": axis}
            for level in reversed(range(bits))
            for axis in range(len(coordinates))
        ),
        "struct<bit: bigint, axis: int>",
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return get(point, step.axis).bitwiseAND(step.bit) != 0

    def invert_or_swap(point: Column, step: Column) -> Column:
        """Invert the first axis's lower bits if the step's bit is set; otherwise swap them with this axis's."""
        lower_mask = step.bit - 1
        should_invert = is_bit_set(point, step)
        swap_mask = (
            get(point, 0).bitwiseXOR(get(point, step.axis)).bitwiseAND(lower_mask)
        )

        def update_coordinate(coordinate: Column, axis: Column) -> Column:
            should_swap = ~should_invert & ((axis == 0) | (axis == step.axis))
            xor_mask = (
                when(should_invert & (axis == 0), lower_mask)
                .when(should_swap, swap_mask)
                .otherwise(0)
            )
            return coordinate.bitwiseXOR(xor_mask)

        return transform(point, update_coordinate)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + index.bitwiseAND(1).bitwiseXOR(
                is_bit_set(point, step).cast("bigint")
            )

        return aggregate(steps, lit(0).cast("bigint"), append_bit)

    return let(
        aggregate(steps, array(*coordinates).cast("array<bigint>"), invert_or_swap),
        decode_gray_code,
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int = 16,
    bits: int = 6,
    ties: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the rows in curve order, adding ``curve_index``, ``shard`` and a zero-based ``slot`` within the shard.

    ``dimensions`` are numeric, string or date columns. Shard row counts differ by at most one, even if most rows fall
    in one cell; with fewer rows than shards, some shards are empty. Rows within a cell are ordered by ``ties``.

    Nulls sort first in every column, and text length has no effect. Duplicate rows get separate slots, and empty
    input gives an empty result. Other columns are passed through, except that any whose names collide with the three
    new columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There has to be at least one shard")
    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() not in SHARD_COLUMNS
    ]
    index = hilbert_index(
        [_quantile_bucket(docs, dimension, bits) for dimension in dimensions], bits
    )
    indexed = docs.select(
        struct(*passthrough_cols).alias(ROW), index.alias("curve_index")
    )
    ranked, n_rows = _rank_rows(
        indexed, [col("curve_index"), *(col(ROW)[name] for name in ties)]
    )
    shard = expr(f"CAST(rank * {n_shards} DIV {max(n_rows, 1)}L AS INT)")
    slot = expr(f"rank - (shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}")
    return ranked.withColumn("shard", shard).select(
        f"{ROW}.*", "curve_index", "shard", slot.alias("slot")
    )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows``, plus ``low`` and ``high`` structs with the min and max of every dimension."""
    low, high = (
        struct(*(agg_fn(quoted(name)).alias(name) for name in dimensions))
        for agg_fn in (F.min, F.max)
    )
    return sharded.groupBy("shard").agg(
        count("*").alias("n_rows"), low.alias("low"), high.alias("high")
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write the output of ``assign_shards`` under a new ``path``: ``data``, partitioned by shard, and ``bounds``.

    The rows are already in curve order, so each task writes its own range and no shard is forced through one task.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{path}/data"
    )
    shard_bounds(sharded, dimensions).write.parquet(f"{path}/bounds")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows whose dimensions lie within the inclusive (low, high) ranges, pruning non-overlapping shards."""
    bounds, df = spark.read.parquet(f"{path}/bounds"), spark.read.parquet(
        f"{path}/data"
    )
    for name, (low, high) in ranges.items():
        bounds = bounds.where((col("high")[name] >= low) & (col("low")[name] <= high))
        df = df.where(col(quoted(name)).between(low, high))
    return df.where(
        col("shard").isin([row.shard for row in bounds.select("shard").collect()])
    )
