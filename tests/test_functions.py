"""Test column functions on hand-written values. All inputs, including the malformed ones, are synthetic."""

import datetime
import json
import math

import pytest
from pyspark.sql.functions import array_size, struct

from staygauge.functions import listing, prompts, ratings, strict_json, values
from staygauge.functions.expressions import constant_array
from tests.support import apply_column_function

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

CASES = {
    "present_text": (
        values.present_text,
        {"N/A": None, "": None, None: None, "none": "none", " ": " ", "NA ": "NA "},
    ),
    "to_number": (
        values.to_number,
        {"1.": 1, ".5": 0.5, "+1e2": 100, f"{NO_BREAK_SPACE}-3\n": -3}
        | dict.fromkeys(
            [
                "1d",
                "0x10",
                "1e999",
                "NaN",
                "inf",
                "1 2",
                ".",
                "\N{ARABIC-INDIC DIGIT ONE}",
                "",
                None,
            ]
        ),
    ),
    "to_whole_number": (
        values.to_whole_number,
        {
            "9007199254740993": 2**53 + 1,
            "12.0": 12,
            "1e3": 1000,
            "1.5": None,
            "1e30": None,
            "draft": None,
        },
    ),
    "to_price": (
        values.to_price,
        {"$1,234.56": 1234.56, "-$20.00": -20, "$": None, "\N{EURO SIGN}5": None},
    ),
    "to_percentage": (
        values.to_percentage,
        {"95%": 95, "150 %": 150, "%": None, "N/A": None},
    ),
    "to_flag": (
        values.to_flag,
        {"t": 1, "TRUE": 1, "0": 0, "False": 0, "T": None, " t": None, "yes": None},
    ),
    "to_date": (
        values.to_date,
        {"2020-02-29": datetime.date(2020, 2, 29)}
        | dict.fromkeys(
            [
                "2019-02-29",
                "2020-2-3",
                "2020-02-03 ",
                "2020-02-03\n",
                "2020",
                "0000-01-01",
                None,
            ]
        ),
    ),
    "text_length": (listing.text_length, {"a\N{OCTOPUS} ": 3, None: 0}),
    "word_count": (
        listing.word_count,
        {f" a{NO_BREAK_SPACE}b\n\nc ": 3, " ": 0, "a\N{ZERO WIDTH SPACE}b": 1, None: 0},
    ),
    "luxury_words": (
        lambda text: listing.keyword_count(text, listing.LUXURY_KEYWORDS),
        {"OVERVIEW, view, Ocean": 2, "x" * 30_000 + "boutique": 1, None: 0},
    ),
    "warning_words": (
        lambda text: listing.keyword_count(text, listing.WARNING_KEYWORDS),
        {"Thin walls, golden": 2, "thin  walls": 0},
    ),
    "verification_count": (
        listing.verification_count,
        {
            "['a', 'b,c']": 2,
            "[]": 0,
            "a, b, c": 3,
            "['a', ": 2,
            "{'a': 1, 'a': 2}": 1,
            " ": 0,
            None: 0,
        },
    ),
    "response_time_score": (
        listing.response_time_score,
        {"within an hour": 1, "a few days or more": 4, "Within an hour": 5, None: 5},
    ),
    "amenity_names": (
        listing.amenity_names,
        {
            '["Wifi", "WIFI", 7, "7", null]': ["wifi", "7"],
            '{"Gym": false}': ["gym"],
            '["a"] x': None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_function(spark, name):
    function, expected = CASES[name]
    assert (
        dict(zip(expected, apply_column_function(spark, function, list(expected))))
        == expected
    )


def test_finite_and_log_amount(spark):
    numbers = [math.e - 1, -4.0, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, values.finite, numbers, "double") == [
        math.e - 1,
        -4.0,
        None,
        None,
        None,
        None,
    ]
    logs = apply_column_function(
        spark,
        lambda number: listing.log_amount(values.finite(number)),
        numbers,
        "double",
    )
    assert logs == pytest.approx([1, 0, 0, 0, 0, 0])


def test_rating_category_lower_bounds_are_inclusive(spark):
    categories = apply_column_function(
        spark, ratings.rating_category, [4.8, 4.79, 4.5, 4.0, 3.99, None], "double"
    )
    assert categories == [
        "Excellent",
        "Very Good",
        "Very Good",
        "Good",
        "Below Average",
        "Below Average",
    ]


def test_constant_array_preserves_special_characters_and_float_precision(spark):
    texts = ["", "it's", '"\\', "\n\N{OCTOPUS}", None]
    numbers = [0.1 + 0.2, 1e-300, -0.0]
    actual = (
        spark.range(1)
        .select(constant_array(texts), constant_array(numbers, "double"))
        .first()
    )
    assert tuple(actual) == (texts, numbers)


def _reject_constant(constant):
    raise ValueError(constant)


def _parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None


def _make_mutated_documents() -> list[str]:
    """Return valid JSON documents plus variants that are truncated or have one character deleted or inserted."""
    texts = []
    for document in (
        '["a", 1, "b\\"c", ["d"]]',
        '{"a": "x", "b": {"c": 1, "c": 2}, "a": -1.5e1}',
    ):
        for position in range(len(document) + 1):
            prefix, suffix = document[:position], document[position:]
            texts += [
                prefix,
                prefix + suffix[1:],
                *(prefix + char + suffix for char in ",]}\"'0 \n\\"),
            ]
    return [*texts, "[NaN]", "[-Infinity]", "[01]", "[1] [2]", "null"]


def test_strict_json_matches_standard_library(spark):
    def parse_fields(text):
        token = strict_json.member(strict_json.parse_object(text), "a")
        return struct(
            array_size(strict_json.items(text)),
            strict_json.string_items(text),
            strict_json.is_string_array(text),
            strict_json.token_number(token),
            strict_json.token_text(token),
        )

    texts = _make_mutated_documents()
    for text, actual in zip(texts, apply_column_function(spark, parse_fields, texts)):
        value = _parse_strict_json(text)
        if not isinstance(value, (list, dict)):
            assert tuple(actual) == (None, None, False, None, None), text
            continue
        strings = [item for item in value if isinstance(item, str)]
        member = value.get("a") if isinstance(value, dict) else None
        number, string = (
            member if isinstance(member, value_type) else None
            for value_type in ((int, float), str)
        )
        assert tuple(actual) == (
            len(value),
            strings,
            strings == value,
            number,
            string,
        ), text


def test_reply_fields_are_configurable(spark):
    mood = prompts.ReplyField("mood", "one word", "string", default="flat")
    replies = {
        '```\n{"mood": "calm"}\n```': "calm",
        '{"mood": 3}': "flat",
        'Sure: {"mood": "calm"}': "flat",
    }
    actual = apply_column_function(
        spark,
        lambda reply: prompts.field_value(prompts.parse_reply(reply), mood),
        list(replies),
    )
    assert actual == list(replies.values())
    with pytest.raises(ValueError, match="double or a string"):
        prompts.ReplyField("when", "a day", "date")
