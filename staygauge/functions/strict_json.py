"""Strict JSON parsing on top of ``from_json``. Rejects trailing content and keeps the last value for duplicate keys.

``from_json`` is lenient in two ways that matter for scraped text and model replies.

* It ignores everything after the first value. To detect trailing content, the input is parsed as the first element
  of a two-element array, and accepted only if the second parsed element is the appended sentinel.
* ``4`` and ``"4"`` are indistinguishable when parsed as strings. Where the type matters, every string in the document
  is first prefixed with a one-character tag. Values parsed from a tagged document are called tokens, and are decoded
  with ``token_text``, ``token_number`` and ``token_object``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    rlike,
    size,
    startswith,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from staygauge.functions.expressions import ColumnOrName, let
from staygauge.functions.values import to_number

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end-of-document-5d1c0b7e"
_STRING_TAG = "'"

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_STRING_ARRAY = rf"\A{_SPACE}\[{_SPACE}(?:{_STRING}{_SPACE}(?:,{_SPACE}{_STRING}{_SPACE})*+)?\]{_SPACE}\z"


def _starts_with_bracket(text: ColumnOrName, bracket: str) -> Column:
    return rlike(text, lit(rf"\A{_SPACE}\{bracket}"))


def _parse_with_sentinel(text: ColumnOrName, sentinel: str, value_type: str) -> Column:
    return from_json(
        concat(lit("["), text, lit(f",{sentinel}]")), f"array<{value_type}>", _OPTIONS
    )


def _parse_array(text: ColumnOrName) -> Column:
    parsed = _parse_with_sentinel(text, f'["{_END_SENTINEL}"]', "array<string>")
    validated = let(
        parsed,
        lambda pair: when(array_contains(get(pair, 1), _END_SENTINEL), get(pair, 0)),
    )
    return when(_starts_with_bracket(text, "["), validated)


def _parse_object_with_duplicate_keys(text: ColumnOrName) -> Column:
    parsed = _parse_with_sentinel(
        text, f'{{"{_END_SENTINEL}":0}}', "map<string,string>"
    )
    validated = let(
        parsed,
        lambda pair: when(map_contains_key(get(pair, 1), _END_SENTINEL), get(pair, 0)),
    )
    return when(_starts_with_bracket(text, "{"), validated)


def _deduplicate_keys(members: Column) -> Column:
    keys = map_keys(members)
    last_entries = F.filter(
        map_entries(members),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(members)


def _tag_strings(text: ColumnOrName) -> Column:
    return regexp_replace(text, r'(?s)"((?:[^"\\]++|\\.)*+"?)', f'"{_STRING_TAG}$1')


def items(text: ColumnOrName) -> Column:
    """Return a JSON array's elements as strings, a JSON object's distinct keys, or null for any other input."""
    return coalesce(
        _parse_array(text),
        array_distinct(map_keys(_parse_object_with_duplicate_keys(text))),
    )


def string_items(text: ColumnOrName) -> Column:
    """Like ``items``, but drop non-string array elements."""
    return array_compact(transform(items(_tag_strings(text)), token_text))


def is_string_array(text: ColumnOrName) -> Column:
    """Return whether the text is a JSON array containing only strings."""
    return rlike(text, lit(_STRING_ARRAY))


def parse_object(text: ColumnOrName) -> Column:
    """Parse a JSON object for use with ``member`` or ``members``. Return null for any other input."""
    return let(_tag_strings(text), token_object)


def member(parsed: ColumnOrName, key: str) -> Column:
    """Return the token for ``key``, or null if the key is missing or its value is JSON null."""
    return try_element_at(parsed, lit(_STRING_TAG + key))


def members(parsed: ColumnOrName) -> Column:
    """Return the object's members as an array of ``(name, token)`` structs."""
    return transform(
        map_entries(parsed),
        lambda entry: struct(
            token_text(entry["key"]).alias("name"), entry["value"].alias("token")
        ),
    )


def token_text(token: Column) -> Column:
    """Return the token's value if it is a JSON string, otherwise null."""
    return when(startswith(token, lit(_STRING_TAG)), substr(token, lit(2)))


def token_number(token: Column, allow_quoted: bool = False) -> Column:
    """Return the token's value if it is a JSON number (or a numeric string with ``allow_quoted``), otherwise null."""
    if allow_quoted:
        return to_number(coalesce(token_text(token), token))
    return to_number(token)


def token_object(token: Column) -> Column:
    """Return the token's value as a map if it is a JSON object, otherwise null."""
    return let(_parse_object_with_duplicate_keys(token), _deduplicate_keys)
