"""Column expressions for detecting missing values and parsing raw strings into numbers, flags and dates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    floor,
    isnull,
    lit,
    rlike,
    translate,
    try_element_at,
    when,
)

from staygauge.functions.expressions import (
    ColumnOrName,
    as_column,
    constant_array,
    constant_map,
)

# Placeholder strings that export tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Boolean representations used in exports.
TRUE_VALUES = ("t", "1", "true", "True", "TRUE")
FALSE_VALUES = ("f", "0", "false", "False", "FALSE")

# Formatting characters to strip before parsing an amount.
PRICE_SYMBOLS = "$,"
PERCENT_SYMBOLS = "%"

_NUMBER_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def is_missing_marker(text: ColumnOrName) -> Column:
    """Return whether the string is a missing-value marker."""
    return array_contains(constant_array(MISSING_MARKERS), as_column(text))


def present_text(text: ColumnOrName) -> Column:
    """Replace empty strings and missing-value markers with null."""
    text = as_column(text)
    return when(~is_missing_marker(text), text)


def is_finite(number: ColumnOrName) -> Column:
    """Return whether the number is finite, or null for null input. NaN is false, as Spark orders it above infinity."""
    return F.abs(number) < math.inf


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    return trim_whitespace(text) == ""


def to_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a finite double. Other input, such as ``1d`` or ``0x1p3``, gives null."""
    trimmed = trim_whitespace(text)
    value = trimmed.try_cast("double")
    return when(rlike(trimmed, lit(_NUMBER_PATTERN)) & is_finite(value), value)


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse an integer as a bigint, casting through decimal rather than double to avoid precision loss."""
    trimmed = trim_whitespace(text)
    value = trimmed.try_cast("decimal(38,18)")
    return when(
        rlike(trimmed, lit(_NUMBER_PATTERN)) & (value == floor(value)),
        value.try_cast("bigint"),
    )


def to_amount(text: ColumnOrName, symbols: str) -> Column:
    """Remove all characters in ``symbols`` and parse the result as a number."""
    return to_number(translate(text, symbols, ""))


def is_unparseable_amount(text: ColumnOrName, symbols: str) -> Column:
    """Return whether a non-missing amount fails to parse: true for ``ask host``, false for ``$`` and ``N/A``."""
    stripped = translate(text, symbols, "")
    return ~is_missing_marker(text) & ~is_blank(stripped) & isnull(to_number(stripped))


def to_price(text: ColumnOrName) -> Column:
    """Parse a price, e.g. ``$1,234.56`` as 1234.56."""
    return to_amount(text, PRICE_SYMBOLS)


def to_percentage(text: ColumnOrName) -> Column:
    """Parse a percentage, e.g. ``95%`` as 95."""
    return to_amount(text, PERCENT_SYMBOLS)


def to_flag(text: ColumnOrName) -> Column:
    """Map true values to 1.0, false values to 0.0 and anything else to null."""
    flag_mapping = dict.fromkeys(TRUE_VALUES, 1.0) | dict.fromkeys(FALSE_VALUES, 0.0)
    return try_element_at(constant_map(flag_mapping, "double"), text)


def to_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for other formats and invalid dates."""
    return when(rlike(text, lit(_DATE_PATTERN)), as_column(text).try_cast("date"))
