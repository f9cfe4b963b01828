"""Reproducible fixed-size random sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from staygauge.functions.expressions import hash_to_unit_interval
from staygauge.operators.lookup import materialize_lookup, join_lookup


def sample_rows(
    df: DataFrame, size: int, key: str, seed: int = 42, by: Sequence[str] = ()
) -> DataFrame:
    """Sample exactly ``size`` rows (per group if ``by`` is given), or all rows where there are fewer.

    Selects the rows with the lowest hashes of the unique ``key``, so the sample is independent of storage layout.
    To reduce the shuffle, rows are pre-filtered by a hash threshold expected to keep ``size`` rows plus a margin
    of over ten standard deviations. The probability of keeping too few is below 1e-21.
    """
    n_candidates = size + 10 * math.sqrt(size) + 100
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), key))
    unit_hash = hash_to_unit_interval(col("_draw"))
    if not by:
        return (
            hashed_df.where(unit_hash * df.count() <= n_candidates)
            .orderBy("_draw", key)
            .limit(size)
            .drop("_draw")
        )
    group_sizes_df = materialize_lookup(
        df.groupBy(*by).agg(count("*").alias("_group_size"))
    )
    return (
        join_lookup(hashed_df, group_sizes_df, by)
        .where(unit_hash * col("_group_size") <= n_candidates)
        .withColumn(
            "_place", row_number().over(Window.partitionBy(*by).orderBy("_draw", key))
        )
        .where(col("_place") <= size)
        .drop("_draw", "_group_size", "_place")
    )
