"""Aggregates that are exact for constant groups, where floating-point error could be mistaken for signal."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    least,
    lit,
    stddev_samp,
    try_divide,
    try_multiply,
    var_pop,
    when,
)

from staygauge.functions.expressions import ColumnOrName


def is_constant(col: ColumnOrName) -> Column:
    return F.min(col) == F.max(col)


def mean(col: ColumnOrName) -> Column:
    """Return the mean, clamped to the group's minimum and maximum."""
    return least(greatest(avg(col), F.min(col)), F.max(col))


def population_variance(col: ColumnOrName) -> Column:
    return when(is_constant(col), 0.0).otherwise(var_pop(col))


def sample_stddev(col: ColumnOrName) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return when((count(col) > 1) & is_constant(col), 0.0).otherwise(stddev_samp(col))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)
