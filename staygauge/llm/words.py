"""Column expressions for word tokenization and shingling."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of ASCII letters, digits and non-ASCII characters. The separators are listed individually because Java
# then uses a bitmap lookup per character, whereas it checks ranges sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_all_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def map_windows(words: Column, size: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine(*window)`` to each sliding window of ``size`` words; the result is empty if there are fewer.

    ``words`` is evaluated once per word, so it must be a plain column or a bound variable.
    """
    starts = when(
        F.size(words) >= size, sequence(lit(0), F.size(words) - size)
    ).otherwise(array())
    return transform(
        starts,
        lambda start: combine(*(get(words, start + offset) for offset in range(size))),
    )


def shingles(words: Column, size: int) -> Column:
    """Return all space-joined word n-grams of length ``size``."""
    return map_windows(words, size, lambda *window: concat_ws(" ", *window))


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
