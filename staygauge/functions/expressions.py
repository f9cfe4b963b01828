"""Small helpers for building column expressions."""

import json
import zlib
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    crc32,
    explode,
    from_json,
    get,
    lit,
    transform,
    try_element_at,
)

ColumnOrName = Column | str

_KEYS_PER_BUCKET = 16


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can safely contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def constant_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal, sending it to the JVM in one call rather than one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_map(mapping: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal with string keys, sending it to the JVM in one call."""
    return from_json(lit(json.dumps(dict(mapping))), f"map<string,{value_type}>")


def constant_lookup(
    mapping: Mapping[str, object], value_type: str, key: Column
) -> Column:
    """Look up a string key in ``mapping``, returning null if it is missing.

    Spark map lookups are linear scans, so large maps are bucketed by the key's CRC32.
    """
    buckets = [{} for _ in range(len(mapping) // _KEYS_PER_BUCKET)]
    if len(buckets) < 2:
        return try_element_at(constant_map(mapping, value_type), key)
    for name, value in mapping.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    bucket_maps = constant_array(buckets, f"map<string,{value_type}>")
    return try_element_at(
        get(bucket_maps, (crc32(key) % len(buckets)).cast("int")), key
    )


def let(col: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(col)``, evaluating ``col`` once per row no matter how often ``func`` references it."""
    return get(transform(array(col), lambda x: func(x)), 0)


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which re-evaluates it for each
    reference. Filters on a generator's output are not pushed down.
    """
    return explode(array(col))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return call_function("if", condition, lit(1), lit(0))


def hash_to_unit_interval(hash_col: Column) -> Column:
    """A 64-bit hash as a number between 0 and 1, in the same order."""
    return hash_col / 2.0**64 + 0.5


def sum_columns(cols: Iterable[Column]) -> Column:
    return reduce(add, cols)
