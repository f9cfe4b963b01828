"""Train/test splits and cross-validation folds of exact size.

Each strategy orders the rows by ``row_id`` or its seeded hash and divides them into contiguous slices. Two
narrow scans find the boundary keys. The result is a plain expression on ``row_id``, so the table itself is never
shuffled and the assignment is independent of storage layout.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, row_number, when

from staygauge.columns import ROW_ID
from staygauge.functions.expressions import quoted
from staygauge.operators import ordering
from staygauge.operators.ordering import BLOCK, with_hash_blocks, with_range_blocks

SPLIT_COLUMN = "data_split"
FOLD_COLUMN = "cv_fold"


class _StratifiedOrdering:
    """Orders the rows of each stratum by ``row_id``, or pseudo-randomly if a seed is given.

    The hash of a single 64-bit key is one-to-one, so neither ordering has ties. Strata must be small integers.
    """

    def __init__(self, rows: DataFrame, stratify_by: str | None, seed: int | None):
        self._stratum = quoted(stratify_by) if stratify_by else "0"
        self._key = (
            ROW_ID if seed is None else f"xxhash64({int(seed)}L, bigint({ROW_ID}))"
        )
        keys_df = rows.selectExpr(f"{self._stratum} AS stratum", f"{self._key} AS key")
        self._blocked = (
            with_range_blocks(keys_df, "key")
            if seed is None
            else with_hash_blocks(keys_df, "key")
        )
        block_stats_df = self._blocked.groupBy("stratum", BLOCK).agg(
            count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        self._blocks = {}
        for block in sorted(block_stats_df.collect(), key=lambda block: block.low):
            self._blocks.setdefault(block.stratum, []).append(block)

    @property
    def sizes(self) -> dict[int, int]:
        """The row count of each stratum, in order of first appearance."""
        return {
            stratum: sum(block.n for block in blocks)
            for stratum, blocks in self._blocks.items()
        }

    def _keys_at(self, ranks: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """Return the key at each ``(stratum, 1-based rank)``, sorting only the blocks that contain those ranks."""
        if not ranks:
            return {}
        offsets = {}
        for stratum, rank in sorted(ranks):
            ends = list(accumulate(block.n for block in self._blocks[stratum]))
            index = bisect_left(ends, rank)
            block = self._blocks[stratum][index]
            offsets[
                f"stratum = {stratum} AND key BETWEEN {block.low}L AND {block.high}L"
            ] = (ends[index] - block.n)
        offset = expr(
            "CASE "
            + " ".join(
                f"WHEN {condition} THEN {n}L" for condition, n in offsets.items()
            )
            + " END"
        )
        rank = offset + row_number().over(
            Window.partitionBy("stratum", BLOCK).orderBy("key")
        )
        matched_df = (
            self._blocked.where(isnotnull(offset))
            .select("stratum", "key", rank.alias("place"))
            .where(
                " OR ".join(
                    f"(stratum = {stratum} AND place = {rank})"
                    for stratum, rank in ranks
                )
            )
        )
        return {(row.stratum, row.place): row.key for row in matched_df.collect()}

    def cut(self, slice_sizes: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's slice index after dividing each stratum into contiguous slices of the given sizes."""
        ends = {
            stratum: list(accumulate(sizes[:-1]))
            for stratum, sizes in slice_sizes.items()
        }
        boundary_keys = self._keys_at(
            {(stratum, end) for stratum in ends for end in ends[stratum] if end}
        )
        cases = []
        for stratum, stratum_ends in ends.items():
            indicators = (
                f"int({self._key} > {boundary_keys[stratum, end]}L)" if end else "1"
                for end in stratum_ends
            )
            cases.append(f"WHEN {stratum} THEN {' + '.join(['0', *indicators])}")
        return expr(f"CASE {self._stratum} {' '.join(cases)} END") if cases else lit(0)


def _allocate_fold_sizes(sizes: Mapping[int, int], folds: int) -> dict[int, list[int]]:
    """Return each stratum's row count per fold, allocating round-robin one stratum after another."""
    if folds < 1:
        raise ValueError(f"The number of folds must be positive, not {folds}")
    fold_sizes, n_allocated = {}, 0
    for stratum, size in sizes.items():
        fold_sizes[stratum] = [
            size // folds + ((fold - n_allocated) % folds < size % folds)
            for fold in range(folds)
        ]
        n_allocated += size
    return fold_sizes


def _allocate_test_sizes(sizes: Mapping[int, int], test_share: float) -> dict[int, int]:
    """Allocate ``test_share`` of all rows, rounded up, across the strata using the largest remainder method."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    n_total = sum(sizes.values())
    n_test = math.ceil(n_total * Fraction(str(test_share)))
    test_sizes = {stratum: n_test * size // n_total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(n_test * sizes[stratum] % n_total), stratum)
    )
    for stratum in by_remainder[: n_test - sum(test_sizes.values())]:
        test_sizes[stratum] += 1
    return test_sizes


def assign_splits(
    rows: DataFrame,
    test_share: float = 0.2,
    seed: int = 42,
    folds: int = 0,
    stratify_by: str | None = None,
) -> DataFrame:
    """Add a random ``data_split`` ('train' or 'test') and, if ``folds`` is set, a ``cv_fold`` for training rows.

    ``stratify_by`` names a label column whose class proportions are preserved in the test set and in every fold.
    """
    row_order = _StratifiedOrdering(rows, stratify_by, seed)
    test_sizes = _allocate_test_sizes(row_order.sizes, test_share)
    fold_sizes = _allocate_fold_sizes(
        {
            stratum: size - test_sizes[stratum]
            for stratum, size in row_order.sizes.items()
        },
        folds or 1,
    )
    slice_index = row_order.cut(
        {stratum: [test_sizes[stratum], *fold_sizes[stratum]] for stratum in test_sizes}
    )
    split_df = rows.withColumn(
        SPLIT_COLUMN, when(slice_index == 0, "test").otherwise("train")
    )
    return (
        split_df.withColumn(FOLD_COLUMN, when(slice_index > 0, slice_index - 1))
        if folds
        else split_df
    )


def get_train_and_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_df.where(col(SPLIT_COLUMN) == "train"), split_df.where(
        col(SPLIT_COLUMN) == "test"
    )


def contiguous_fold_id(
    rows: DataFrame, folds: int = 5, stratify_by: str | None = None
) -> Column:
    """Return each row's fold ID for contiguous folds in ``row_id`` order, optionally stratified by class."""
    row_order = _StratifiedOrdering(rows, stratify_by, seed=None)
    return row_order.cut(_allocate_fold_sizes(row_order.sizes, folds))


def assign_contiguous_folds(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Add a consecutive ``row_index`` in ``row_id`` order and the contiguous ``fold`` each row belongs to."""
    blocked_df = with_range_blocks(rows, ROW_ID)
    ranked_df = ordering.add_cumulative_columns(
        blocked_df, [], [ROW_ID], {"_place": lit(1)}, finals={"_n": "_place"}
    )
    base_size = f"(_n DIV {folds})"
    remainder = f"(_n % {folds})"
    fold_sql = f"greatest(row_index DIV ({base_size} + 1), (row_index - {remainder}) DIV greatest({base_size}, 1))"
    indexed_df = ranked_df.withColumn("row_index", col("_place") - 1)
    return indexed_df.withColumn("fold", expr(fold_sql).cast("int")).drop(
        BLOCK, "_place", "_n"
    )
