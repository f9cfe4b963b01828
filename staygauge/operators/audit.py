"""Data-quality checks on raw listings, run before cleaning masks invalid values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    isnotnull,
    map_from_arrays,
    posexplode,
    when,
)

from staygauge.columns import FLAG_COLUMNS, PERCENT_COLUMNS, ROW_ID, SOURCE_FILE
from staygauge.functions import strict_json, values
from staygauge.functions.aggregates import percent
from staygauge.functions.expressions import constant_array, quoted

# Numeric columns that models depend on, mapped to their symbols. A parse failure in any of them aborts a strict run.
_FATAL_COLUMNS = {
    "price": values.PRICE_SYMBOLS,
    **dict.fromkeys(PERCENT_COLUMNS, values.PERCENT_SYMBOLS),
}


class UnreadableValuesError(ValueError):
    """Raised in strict mode when prices or percentages can't be parsed as numbers."""

    def __init__(self, counts: dict[str, int]):
        summary = ", ".join(
            f"{count} in {name}" for name, count in counts.items() if count
        )
        super().__init__(f"Unreadable values: {summary}")
        self.counts = counts


def fatal_parse_checks(columns: Sequence[str]) -> dict[str, Column]:
    """Return a predicate that flags unparseable values for each price or percentage column in ``columns``."""
    return {
        name: values.is_unparseable_amount(name, symbols)
        for name, symbols in _FATAL_COLUMNS.items()
        if name in columns
    }


def _lenient_parse_checks(columns: Sequence[str]) -> dict[str, Column]:
    parseable = {name: isnotnull(values.to_flag(name)) for name in FLAG_COLUMNS}
    parseable["host_since"] = isnotnull(values.to_date("host_since"))
    parseable["amenities"] = strict_json.is_string_array("amenities")
    return {
        name: ~values.is_missing_marker(name) & ~check
        for name, check in parseable.items()
        if name in columns
    }


def find_invalid_cells(listings: DataFrame) -> DataFrame:
    """Return one row for each non-missing value that cleaning can't parse."""
    checks = fatal_parse_checks(listings.columns) | _lenient_parse_checks(
        listings.columns
    )
    invalid_values = array(
        *(when(is_invalid, col(name)) for name, is_invalid in checks.items())
    ).cast("array<string>")
    cells = explode(map_from_arrays(constant_array(checks), invalid_values)).alias(
        "column_name", "raw_value"
    )
    return (
        listings.select(ROW_ID, SOURCE_FILE, cells)
        .where(isnotnull("raw_value"))
        .select(ROW_ID, "column_name", SOURCE_FILE, "raw_value")
        .withColumn("fatal", col("column_name").isin(*_FATAL_COLUMNS))
    )


def profile_missing_values(listings: DataFrame) -> DataFrame:
    """Count nulls and other missing values per file and column, and flag columns that are entirely missing."""
    dtypes = {
        name: dtype
        for name, dtype in listings.dtypes
        if name not in (ROW_ID, SOURCE_FILE)
    }

    def is_present(name: str) -> Column:
        """Return null for a null value, false for any other missing value, and true otherwise."""
        column = quoted(name)
        if dtypes[name] == "string":
            return ~values.is_missing_marker(column)
        return (
            values.is_finite(column)
            if dtypes[name] in ("double", "float")
            else when(isnotnull(column), True)
        )

    # Missing-value patterns have low cardinality, so aggregate them before exploding to one row per column.
    patterns = listings.groupBy(
        SOURCE_FILE, array(*map(is_present, dtypes)).alias("pattern")
    ).count()
    exploded = patterns.select(
        SOURCE_FILE, "count", posexplode("pattern").alias("place", "present")
    )
    counts = exploded.groupBy(SOURCE_FILE, "place").agg(
        F.sum("count").alias("n_rows"),
        expr("sum(if(present IS NULL, count, 0)) AS n_null"),
        expr("sum(if(NOT present, count, 0)) AS n_disguised"),
    )
    n_missing = col("n_null") + col("n_disguised")
    return counts.select(
        SOURCE_FILE,
        get(constant_array(dtypes), "place").alias("column_name"),
        "n_rows",
        "n_null",
        "n_disguised",
        percent(n_missing, "n_rows").alias("missing_pct"),
        (n_missing == col("n_rows")).alias("all_missing"),
    )
