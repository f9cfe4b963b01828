"""Build LLM prompts from listing text and parse the replies."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    ifnull,
    length,
    lit,
    regexp_extract,
    startswith,
    substring,
    when,
)

from staygauge.functions import strict_json
from staygauge.functions.expressions import ColumnOrName, let
from staygauge.functions.values import present_text, trim_whitespace


@dataclass(frozen=True)
class ReplyField:
    """A field in the JSON reply requested from the model."""

    name: str
    meaning: str
    data_type: str = "double"
    default: float | str | None = None

    def __post_init__(self):
        if self.data_type not in ("double", "string"):
            raise ValueError(
                f"Reply field {self.name!r} must be a double or a string, not {self.data_type!r}"
            )


# The five scores available to rating models, each with a neutral default for missing values.
TEXT_SCORES = (
    ReplyField(
        "sentiment_score",
        "the tone, a number from -1 (gloomy) to 1 (glowing)",
        default=0.0,
    ),
    ReplyField(
        "professionalism_score",
        "the care taken over the writing, a whole number from 1 to 5",
        default=3.0,
    ),
    ReplyField(
        "cleanliness_emphasis",
        "0 or 1; 1 if the text makes a point of cleanliness",
        default=0.0,
    ),
    ReplyField(
        "hospitality_score",
        "the host's friendliness, a whole number from 1 to 5",
        default=3.0,
    ),
    ReplyField(
        "accuracy_risk",
        "how likely the text oversells the place, a whole number from 1 to 5",
        default=3.0,
    ),
)
TEXT_SCORE_NAMES = tuple(field.name for field in TEXT_SCORES)

EXTENDED_ATTRIBUTES = (
    ReplyField(
        "target_audience", "one word for the guests that the text speaks to", "string"
    ),
    ReplyField(
        "unique_selling_points_count", "how many distinctive advantages the text names"
    ),
    ReplyField("location_quality_mentions", "how often the text praises the location"),
    ReplyField(
        "amenities_highlight_score",
        "how well amenities are presented, a whole number from 1 to 5",
    ),
)

# Maps each prompt text column to its label and maximum length in code points (to limit token cost).
PROMPT_TEXTS = {
    "name": ("Listing Name", None),
    "description": ("Description", 2000),
    "host_about": ("Host About", 500),
}

_PROMPT_PREFIX = (
    "You are rating the text of a short-term rental listing. Answer with JSON only.\n\n"
)
_CODE_FENCE_BODY_PATTERN = r"(?s)\A[^\n]*+\n(.*)\n[^\n]*+\z"


def truncate_prompt_texts() -> dict[str, Column]:
    """Return expressions that truncate each prompt text column to its length limit. Missing text becomes null."""
    return {
        name: (
            present_text(name)
            if limit is None
            else substring(present_text(name), 1, limit)
        )
        for name, (_, limit) in PROMPT_TEXTS.items()
    }


def is_truncated() -> Column:
    """Return whether any prompt text column exceeds its length limit."""
    excess_lengths = (
        length(name) - limit
        for name, (_, limit) in PROMPT_TEXTS.items()
        if limit is not None
    )
    return greatest(*excess_lengths, lit(0)) > 0


def listing_block() -> Column:
    """Concatenate the already truncated text columns as newline-separated ``label: text`` entries."""
    lines = (
        concat(lit(f"{label}: "), ifnull(name, lit("N/A")))
        for name, (label, _) in PROMPT_TEXTS.items()
    )
    return concat_ws("\n", *lines)


def prompt(
    listing_text: ColumnOrName, fields: Sequence[ReplyField] = TEXT_SCORES
) -> Column:
    """Build the full prompt by wrapping the listing text in instructions that request ``fields``."""
    field_descriptions = "".join(
        f'- "{field.name}": {field.meaning}\n' for field in fields
    )
    suffix = (
        f"\n\nGive one JSON object with exactly these members:\n{field_descriptions}"
        "Where the text says too little, choose the neutral value. Write JSON only, with no code fence or comment."
    )
    return concat(lit(_PROMPT_PREFIX), listing_text, lit(suffix))


def parse_reply(reply: ColumnOrName) -> Column:
    """Parse a raw reply as a JSON object after stripping any surrounding code fence. Return null if parsing fails."""

    def strip_code_fence(text: Column) -> Column:
        has_fence = startswith(text, lit("```"))
        return when(
            has_fence, regexp_extract(text, _CODE_FENCE_BODY_PATTERN, 1)
        ).otherwise(text)

    return strict_json.parse_object(let(trim_whitespace(reply), strip_code_fence))


def field_default(field: ReplyField) -> Column:
    return lit(field.default).cast(field.data_type)


def field_value(parsed_reply: ColumnOrName, field: ReplyField) -> Column:
    """Extract a field from a ``parse_reply`` result, using its default if it is missing or has the wrong type."""
    token = strict_json.member(parsed_reply, field.name)
    if field.data_type == "string":
        value = strict_json.token_text(token)
    else:
        value = strict_json.token_number(token, allow_quoted=True)
    return ifnull(value, field_default(field))
