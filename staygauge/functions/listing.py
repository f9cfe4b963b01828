"""Feature expressions for a listing's text, list and numeric columns. Expects cleaned input with null for missing."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    contains,
    greatest,
    ifnull,
    length,
    lit,
    log1p,
    lower,
    regexp_count,
    replace,
    split,
    transform,
    try_divide,
    try_element_at,
    when,
)

from staygauge.functions import strict_json
from staygauge.functions.expressions import (
    ColumnOrName,
    sum_columns,
    as_column,
    constant_map,
    indicator,
)
from staygauge.functions.values import is_blank

# Description keywords typical of highly rated and poorly rated listings, respectively.
LUXURY_KEYWORDS = (
    "view",
    "ocean",
    "luxury",
    "renovated",
    "heart",
    "spacious",
    "private",
    "quiet",
    "spotless",
    "pristine",
    "modern",
    "boutique",
)
WARNING_KEYWORDS = (
    "old",
    "noisy",
    "loud",
    "basic",
    "simple",
    "party",
    "student",
    "dated",
    "worn",
    "smell",
    "street",
    "thin walls",
    "shared",
)

# Ordinal encoding of host response time; lower is faster.
RESPONSE_TIME_SCORES = {
    "within an hour": 1,
    "within a few hours": 2,
    "within a day": 3,
    "a few days or more": 4,
}
UNKNOWN_RESPONSE_TIME_SCORE = 5

# Maps each room-type flag to the room type it matches.
ROOM_TYPE_FLAGS = {
    "is_entire_home": "Entire home/apt",
    "is_private_room": "Private room",
}


def text_length(text: ColumnOrName) -> Column:
    """Return the length in code points, or 0 for null."""
    return ifnull(length(text), lit(0))


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by Unicode whitespace, returning 0 for null."""
    return ifnull(regexp_count(text, lit(r"\P{IsWhite_Space}++")), lit(0))


def distinct_words(text: ColumnOrName) -> Column:
    """Tokenize the text into distinct lowercase alphabetic words, ignoring HTML tags."""
    return array_distinct(
        array_remove(split(lower(text), r"(?:<[^<>]*+>|[^\p{L}\p{M}])++"), "")
    )


def keyword_count(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Count how many of the lowercase ``keywords`` occur in the text, using case-insensitive substring matching."""
    lowercase_text = lower(text)
    return sum_columns(
        indicator(contains(lowercase_text, lit(keyword))) for keyword in keywords
    )


def item_count(text: ColumnOrName, items: ColumnOrName) -> Column:
    """Count the parsed ``items``. If parsing failed, count the comma-separated values in ``text`` (0 if blank)."""
    fallback_count = when(~is_blank(text), regexp_count(text, lit(",")) + 1)
    return coalesce(array_size(items), fallback_count, lit(0))


def lowercase_items(items: ColumnOrName) -> Column:
    return transform(items, lower)


def has_any(items: ColumnOrName, values: Iterable[str]) -> Column:
    """Return 1 if the array contains any of ``values``, otherwise 0."""
    return indicator(reduce(or_, (array_contains(items, value) for value in values)))


def amenity_names(text: ColumnOrName) -> Column:
    """Parse an amenities JSON string into distinct lowercase names."""
    return array_distinct(lowercase_items(strict_json.string_items(text)))


def verification_count(text: ColumnOrName) -> Column:
    """Count the elements in a list string such as ``['email', 'phone']``."""
    return item_count(text, strict_json.items(replace(text, lit("'"), lit('"'))))


def response_time_score(text: ColumnOrName) -> Column:
    score = try_element_at(constant_map(RESPONSE_TIME_SCORES, "int"), text)
    return ifnull(score, lit(UNKNOWN_RESPONSE_TIME_SCORE))


def replace_zero(col: ColumnOrName, replacement: float) -> Column:
    col = as_column(col)
    return when(col == 0, float(replacement)).otherwise(col)


def per_guest(amount: ColumnOrName, accommodates: ColumnOrName) -> Column:
    """Divide the amount by guest capacity, treating a capacity of 0 as 1."""
    return try_divide(amount, replace_zero(accommodates, 1))


def log_amount(amount: ColumnOrName) -> Column:
    """Return ln(1 + amount), treating null and negative amounts as 0."""
    return log1p(greatest(amount, lit(0.0)))
