"""Distributed summation of fixed-size arrays, shared by Gram matrices, histograms and neural networks."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.operators.array_blocks import compress_array, decompress_array

_MAX_CELLS_COLLECTED = 1 << 17
_CELLS_PER_SLICE = 1 << 19
_SLICE_SCHEMA = "slice int, counts binary"


def as_matrix(columns) -> np.ndarray:
    """Stack Arrow columns into a matrix of doubles, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)


def sum_over_partitions(
    rows: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays that ``aggregate_partition`` computes from each partition's batches.

    Tasks emit their non-zero elements and a grouped sum merges them, so the driver collects one array of
    ``shape``, regardless of the number of rows or tasks.
    """

    def emit_nonzero(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.ravel(aggregate_partition(batches)).astype(float, copy=False)
        indices = np.flatnonzero(values)
        yield pa.record_batch({"cell": indices, "amount": values[indices]})

    partial_sums = rows.mapInArrow(emit_nonzero, "cell bigint, amount double")
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(math.prod(shape))
    total[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return total.reshape(shape)


def _sum_by_slice(slices: Iterable[tuple[int, bytes]]) -> dict[int, np.ndarray]:
    totals = {}
    for slice_id, counts in slices:
        totals[slice_id] = totals.get(slice_id, 0) + decompress_array(counts, np.int64)
    return totals


def _slice_batch(slice_id: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slice": pa.array([slice_id], pa.int32()), "counts": [compress_array(counts)]}
    )


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return (_slice_batch(*total) for total in _sum_by_slice(slices).items())


def sum_counts(
    rows: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    n_partitions: int | None = None,
) -> np.ndarray:
    """Like ``sum_over_partitions``, but for a dense 1-D integer array, which is transferred in compressed slices.

    Executors merge the slices, so the driver collects one array. If ``n_partitions`` is known and the partial arrays
    are small in total, they are collected directly, which saves iterative callers one stage per iteration.
    """
    split_points = range(_CELLS_PER_SLICE, size, _CELLS_PER_SLICE)

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(aggregate_partition(batches)).astype(np.int64, copy=False)
        return (
            _slice_batch(*part) for part in enumerate(np.split(counts, split_points))
        )

    slices = rows.mapInArrow(emit_slices, _SLICE_SCHEMA)
    if n_partitions is None or n_partitions * size > _MAX_CELLS_COLLECTED:
        slices = slices.repartitionById(len(split_points) + 1, "slice").mapInArrow(
            _merge_slices, _SLICE_SCHEMA
        )
    total = np.zeros(size, np.int64)
    for slice_id, counts in _sum_by_slice(slices.collect()).items():
        total[slice_id * _CELLS_PER_SLICE :][: len(counts)] = counts
    return total
