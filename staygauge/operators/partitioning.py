"""Helpers for choosing partition counts and repartitioning DataFrames."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

_MEGABYTE = 1 << 20

# Iterative training launches each task hundreds of times, so scheduling overhead dominates on small partitions.
_MIN_ROWS_PER_ITERATING_TASK = 10_000
_MAX_ROWS_PER_ITERATING_TASK = 1_000_000
_SHARDS_OF_A_MODEST_TABLE = 16


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which for a plain scan is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def state_partitions(df: DataFrame) -> int:
    """Return the number of streaming state store partitions to use for ``df``.

    Every state partition is written on every micro-batch, even if it is empty.
    """
    spark = df.sparkSession
    n_partitions = max(
        2, spark.sparkContext.defaultParallelism // 2, estimated_bytes(df) // _MEGABYTE
    )
    return min(n_partitions, shuffle_partitions(spark))


def repartition_across_cores(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row processing.

    Spark reads files in splits of at least 4 MB, so a few well-compressed megabytes would use only one or two
    cores. Larger tables already have enough splits and are not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    return (
        rows.repartition(n_cores, key)
        if _MEGABYTE < size_bytes < 2 * _MEGABYTE * n_cores
        else rows
    )


def iteration_partitions(n_rows: int, target: int) -> int:
    """Return a partition count for iterative jobs, adjusting ``target`` to avoid tiny or oversized partitions."""
    return max(
        2,
        min(target, n_rows // _MIN_ROWS_PER_ITERATING_TASK),
        math.ceil(n_rows / _MAX_ROWS_PER_ITERATING_TASK),
    )


def repartition_for_iteration(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition evenly by the unique ``key`` and sort each partition in pseudo-random order.

    The partition count, contents and row order depend only on the keys. Estimators that sample by position
    therefore produce the same model on any cluster and for any input layout, and a partition lost to executor
    failure is recomputed identically.
    """
    n_partitions = iteration_partitions(n_rows, _SHARDS_OF_A_MODEST_TABLE)
    return rows.repartition(n_partitions, key).sortWithinPartitions(xxhash64(key))
