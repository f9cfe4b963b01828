"""Block format for binned rows, used to aggregate them and to shuffle them to tree-building tasks."""

import math
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from staygauge.java_udfs import call_java
from staygauge.models.binning import unpack_bins
from staygauge.models.tree_nodes import TreeParams
from staygauge.operators.array_blocks import rebatch, compress_array

# Each value in ``draws`` packs a row's label with its sample weight in the lowest bits.
WEIGHT_BITS = 4
BLOCK_SCHEMA = "keys binary, draws binary, cells binary"

# A tree samples each row at most twelve times, so per-block sums can't overflow a histogram counter.
_ROWS_PER_BLOCK = 1 << 17


def read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's keys, labels and bin indices, with the bin indices in feature-major layout."""
    for block in rebatch(batches, _ROWS_PER_BLOCK):
        yield block["key"].to_numpy(), block["label"].to_numpy(), unpack_bins(
            block["cells"]
        ).T.copy()


def read_blocks_for_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``read_blocks``, but sort the rows for compression and pack each label with a zero weight."""
    for keys, labels, feature_bins in read_blocks(batches):
        # Sort by the features with the fewest bins first: long runs compress well, which reduces shuffle size.
        order = np.lexsort(
            feature_bins[np.argsort(feature_bins.max(axis=1), kind="stable")[::-1]]
        )
        yield keys.take(order), labels.take(order).astype(
            np.int32
        ) << WEIGHT_BITS, feature_bins.take(order, axis=1)


def compress_block(
    keys: np.ndarray, packed_labels: np.ndarray, feature_bins: np.ndarray
) -> dict[str, list[bytes]]:
    return {
        "keys": [compress_array(keys, keys.itemsize)],
        "draws": [compress_array(packed_labels, packed_labels.itemsize)],
        "cells": [compress_array(feature_bins, len(feature_bins))],
    }


def pack_blocks(binned_df: DataFrame, n_rows: int, weight: int = 1) -> DataFrame:
    """Pack about ``n_rows`` binned rows with the given weight into blocks, coalescing to avoid small blocks."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, packed_labels, feature_bins in read_blocks_for_shuffle(batches):
            yield pa.record_batch(
                compress_block(keys, packed_labels | weight, feature_bins)
            )

    return binned_df.coalesce(
        max(1, math.ceil(2 * n_rows / _ROWS_PER_BLOCK))
    ).mapInArrow(pack_partition, BLOCK_SCHEMA)


def call_grower_udf(
    spark: SparkSession,
    name: str,
    return_type: str,
    input_col: Column,
    tree_params: TreeParams,
    **extra_params
) -> Column:
    """Call a ``SubtreeGrower.java`` UDF, passing the tree parameters and any extra parameters as a struct."""
    params = (
        asdict(tree_params)
        | {"is_category": tree_params.is_category.tobytes()}
        | extra_params
    )
    params_struct = struct(
        *(lit(value).alias(param_name) for param_name, value in params.items())
    )
    return call_java(spark, __package__, name, return_type, input_col, params_struct)
