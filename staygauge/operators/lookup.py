"""Skew-tolerant joins between a large table and a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    equal_null,
    isnull,
    when,
    xxhash64,
)

from staygauge.functions.expressions import quoted
from staygauge.operators.partitioning import estimated_bytes
from staygauge.sources.workspace import materialize

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 << 20

_CHEAP_LOOKUP_BYTES = 64 << 20


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table so that its actual size is known before the large side is shuffled.

    A table within the broadcast limits is returned with a broadcast hint. A larger one is written to scratch
    storage, and Spark picks the join strategy from the file sizes. A lookup with a large estimated size is
    written before the limits are checked, so it is computed only once.
    """
    is_expensive = estimated_bytes(lookup_df) > _CHEAP_LOOKUP_BYTES
    lookup_df = materialize(lookup_df, "lookup") if is_expensive else lookup_df
    head = lookup_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return lookup_df if is_expensive else materialize(lookup_df, "lookup")
    return broadcast(lookup_df.sparkSession.createDataFrame(head, lookup_df.schema))


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the lookup table's non-key columns to ``rows`` with a null-safe join on ``keys``.

    The null-safe comparison also gives each side its own shuffle, even when the lookup was just grouped by the
    same keys. Adaptive query execution only splits skewed partitions when the join has that plan shape.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_lookup_on_non_null_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``join_lookup`` in which null keys never match. Rows with null keys are salted to avoid skew."""
    has_null_key = array_contains(array(*map(isnull, keys)), True)

    def add_salt(df: DataFrame) -> DataFrame:
        hashable_columns = (
            quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
        )
        return df.withColumn(
            "_null_salt", when(has_null_key, xxhash64(*hashable_columns))
        )

    return join_lookup(
        add_salt(rows),
        add_salt(lookup_df.dropna(subset=list(keys))),
        [*keys, "_null_salt"],
    ).drop("_null_salt")
