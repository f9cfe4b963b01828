"""Cumulative aggregates and row numbers that avoid processing a whole group in one task.

An ordered window sends each group to a single task. This module instead splits the sort key's range into blocks
of roughly equal size. Each block is aggregated, the small set of block totals is accumulated, and each block
then runs its own window, starting from the cumulative value (offset) of the preceding blocks.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, first, isnull, lit, shiftright

from staygauge.functions.expressions import ColumnOrName, as_column
from staygauge.operators.partitioning import shuffle_partitions

BLOCK = "_block"

_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 32_768
_CARRY = "_carry"


def _block_count(df: DataFrame) -> int:
    return min(_BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession), _MAX_BLOCKS)


def with_range_blocks(
    df: DataFrame, column: str, sketch_from: DataFrame | None = None
) -> DataFrame:
    """Add a block ID that is non-decreasing in ``column``, which must be numeric and non-null.

    Block boundaries are approximate quantiles of the column. Pass ``sketch_from`` to compute them from a cheaper
    DataFrame with a similar distribution. The boundaries only affect load balancing, not the results.
    """
    n_blocks = _block_count(df)
    sketch_df = df if sketch_from is None else sketch_from
    boundaries = sketch_df.approxQuantile(
        column, [i / n_blocks for i in range(1, n_blocks)], 0.5 / n_blocks
    )
    splits = [-math.inf, *sorted({0.0, *filter(math.isfinite, boundaries)}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol=BLOCK).transform(df)


def with_hash_blocks(df: DataFrame, column: str) -> DataFrame:
    """Add an ordered block ID from the leading bits of a 64-bit hash, which are uniform and need no sketch."""
    return df.withColumn(BLOCK, shiftright(column, 64 - _block_count(df).bit_length()))


def add_cumulative_columns(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    steps: Mapping[str, ColumnOrName],
    agg_func: Callable[[str], Column] = F.sum,
    finals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative aggregates within each group, up to and including the current row.

    ``blocked_df`` must have block IDs for the first ``order_by`` column. ``steps`` maps output column names to the
    values to aggregate with ``agg_func``, which must be ``sum``, ``min`` or ``max``. ``finals`` maps additional
    column names to keys of ``steps``; each such column holds that aggregate over the whole group.
    """
    finals = finals or {}
    values_df = blocked_df.withColumns(
        {name: as_column(value) for name, value in steps.items()}
    )
    group_window = Window.partitionBy(*keys).orderBy(BLOCK)
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals_df = values_df.groupBy(*keys, BLOCK).agg(
        *(agg_func(name).alias(name) for name in steps)
    )
    offsets_df = block_totals_df.select(
        *keys,
        BLOCK,
        lit(True).alias(_CARRY),
        *(
            agg_func(name).over(all_blocks).alias(total_name)
            for total_name, name in finals.items()
        ),
        *(agg_func(name).over(preceding_blocks).alias(name) for name in steps),
    )

    # Union each block's offset in as an extra first row of that block to avoid a join.
    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(asc_nulls_last(_CARRY), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    output_columns = {name: agg_func(name).over(running_window) for name in steps}
    output_columns |= {
        total_name: first(total_name).over(running_window) for total_name in finals
    }
    combined_df = values_df.unionByName(offsets_df, allowMissingColumns=True)
    return combined_df.withColumns(output_columns).where(isnull(_CARRY)).drop(_CARRY)


def add_row_numbers(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, sorted by ``order_by`` and beginning at ``start``."""
    numbered_df = add_cumulative_columns(
        blocked_df, keys, order_by, {output_col: lit(1)}
    )
    return numbered_df.withColumn(output_col, col(output_col) + (start - 1)).drop(BLOCK)
