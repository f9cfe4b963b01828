"""Detect credentials using known patterns and a compression-based novelty score.

Keys are random, while nearby identifiers reuse common words and each other. Each string that follows a sensitive
keyword is therefore appended to its context and compressed with zstandard, using a dictionary trained on identifiers.
Its novelty is the increase in compressed size per character; strings that remain incompressible are reported.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staygauge.llm.corpus import text_or_empty

KNOWN_KINDS = ("assign", "access", "hex")
NOVEL = "novel"

# Words and placeholder values that are common in identifiers, paths and settings.
IDENTIFIER_WORDS = tuple("""
    access account address admin api application argument array auth authentication authorization backend base bearer
    bucket buffer build cache callback certificate change changeme client cloud config configuration connection
    console context cookie create credential credentials current custom data database debug decode default delete
    deploy description development digest directory domain dummy email enabled encode encrypted endpoint environ
    environment error example expiration expired expires factory false fetch field file filename format from function
    generate get getenv global handler hash header headers here hidden host http https identifier index input insert
    instance invalid item json key label length list load local localhost location login manager maximum message
    method minimum missing model name none null number object optional options output parameter params parse password
    path payload placeholder policy prefix private production profile project properties provider public query random
    read redacted refresh region replace request required reset resource response result sample secret secrets secure
    security self server service session settings shared signature signing source staging storage store string system
    target template temporary test timeout token tokenizer true type undefined update user username validate
    validation value variable vault verify version with write your 0123456789 abcdefghijklmnopqrstuvwxyz
    """.split())

_IGNORE_CASE = re.ASCII | re.IGNORECASE
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    _IGNORE_CASE,
)
_MIN_ASSIGNED_CHARS = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_RUN = re.compile(r"[0-9a-f]{16,}")

_SENSITIVE_WORD = re.compile(
    r"passw(?:or)?d|passphrase|pwd|secret|token|credential|bearer|authorization|signature|key",
    _IGNORE_CASE,
)
_VALUE = re.compile(
    r"(?<![\w+/.~!#$%^&*-])[\w+/~!#$%^&*-]++(?:\.[\w+/~!#$%^&*-]++)*+", re.ASCII
)
# Prose words missing from the dictionary are also incompressible, so they are candidates only when used as values.
_PROSE_WORD = re.compile(r"[A-Z]?[a-z]{1,19}+(?:-[A-Z]?[a-z]{1,19}+)*+!*+")
_VALUE_PREFIX = re.compile(
    r"""(?:["'`]|[:=][\s|>+-]*+(?:(?:bearer|basic|token)\s++)?)\Z""", _IGNORE_CASE
)
_LINE_CONTINUATION = re.compile(
    rf"""(?:[:=|>(\[{{\\][+-]?["'`]*|(?:{_SENSITIVE_WORD.pattern})(?:["'],?)?)\Z""",
    _IGNORE_CASE,
)
_TRAILING_COMMENT = re.compile(r"\s(?:#|//)\s.*")
_LINE = re.compile(r"\S.*")
_STANDALONE_VALUE = re.compile(
    rf"""(?:- ++)?["'`]?{_VALUE.pattern}(?:\\n|[="'`,;)\]}}\\\s])*+""", re.ASCII
)
_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----\s*+((?:[^-]++|-(?!----))++)-----END "
)

# zstandard stores short inputs uncompressed. This preamble ensures that even a single line gets compressed.
_COMPRESSION_PREAMBLE = (
    b"Before you start the program for the first time, open the file that holds its settings and fill in whatever "
    b"your installation needs. Lines that begin with a mark are comments, and everything else is read in order.\n"
)
_DICTIONARY_BYTES = 16_000
_DICTIONARY_LINES = 4000

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)
_SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"


@dataclass(frozen=True)
class SecretOptions:
    """Settings for candidate selection and novelty scoring.

    A string of at least ``min_chars`` characters is a candidate if it starts within ``reach`` characters after a
    sensitive keyword on the same line, or after the next non-blank line's indentation if the keyword's line ends in a
    continuation. Standalone values on the following lines and the full body of a PEM key block are also candidates.
    Lowercase or capitalised words with under 20 lowercase letters are treated as prose unless assigned or quoted.

    A candidate is reported if it adds at least ``min_novelty`` compressed bytes per character to a context of
    ``context_chars`` characters on each side. ``identifiers`` are the words used to train the compression dictionary.
    """

    min_chars: int = 12
    reach: int = 40
    context_chars: int = 300
    min_novelty: float = 0.62
    identifiers: Sequence[str] = IDENTIFIER_WORDS


def build_identifier_dictionary(words: Sequence[str]) -> bytes:
    """Train a zstandard dictionary on identifiers generated from ``words`` in common naming styles."""
    styles = [
        *(separator.join for separator in "_.-/ "),
        lambda parts: "_".join(parts).upper(),
        lambda parts: parts[0] + "".join(map(str.capitalize, parts[1:])),
    ]
    rng = random.Random(0)
    names = (
        rng.choice(styles)(rng.choices(words, k=3))
        for _ in range(2 * _DICTIONARY_LINES)
    )
    lines = [f"{left} = {right}\n".encode() for left, right in batched(names, 2)]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, lines, k=200, d=6, level=19, dict_id=1
    ).as_bytes()


class NoveltyScorer:
    """Scores a substring by how much it increases the compressed size of its context."""

    def __init__(self, dictionary: bytes, context_chars: int) -> None:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compress = zstandard.ZstdCompressor(
            level=19, dict_data=zstd_dict, write_content_size=False
        ).compress
        self._context_chars = context_chars

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed bytes per character.

        Copies of the value are removed from the context so that repeating a secret does not lower its score.
        """
        value = text[start:end]
        nearby_text = (
            text[end : end + self._context_chars]
            + "\n"
            + text[max(0, start - self._context_chars) : start]
        )
        context = _COMPRESSION_PREAMBLE + nearby_text.replace(value, "").encode()
        return max(
            0,
            len(self._compress(context + value.encode()))
            - len(self._compress(context)),
        ) / len(value)


def _match_known_patterns(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield ``(kind, start, value_start, end)`` for each match of a known secret pattern."""
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            yield "assign", match.start(), *match.span(2)
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX_RUN)):
        for match in pattern.finditer(text):
            yield kind, match.start(), *match.span()


def _continuation_ranges(
    text: str, line_end: int, expects_value: bool, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset ranges on subsequent lines where a value belonging to the current line may start."""
    while line := _LINE.search(text, line_end):
        start, line_end = line.span()
        if not (expects_value or _STANDALONE_VALUE.fullmatch(line[0])):
            return
        yield start, min(line_end, start + max_distance)
        # The caller handles the continuation of a line that has its own sensitive keyword.
        if _SENSITIVE_WORD.search(line[0]):
            return
        expects_value = False


def _sensitive_ranges(text: str, max_distance: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive offset ranges where a candidate may start."""
    line_end = 0
    for keyword in _SENSITIVE_WORD.finditer(text):
        if keyword.start() >= line_end:
            line = _LINE.match(text, keyword.start())
            suffixes = (
                variant.rstrip()[-max_distance:]
                for variant in (line[0], _TRAILING_COMMENT.sub("", line[0]))
            )
            line_end = line.end()
            yield from _continuation_ranges(
                text,
                line_end,
                any(map(_LINE_CONTINUATION.search, suffixes)),
                max_distance,
            )
        yield keyword.end(), min(line_end, keyword.end() + max_distance)


def _is_prose(text: str, start: int, end: int, max_distance: int) -> bool:
    if not _PROSE_WORD.fullmatch(text, start, end):
        return False
    whitespace_start = start
    while whitespace_start and text[whitespace_start - 1].isspace():
        whitespace_start -= 1
    return not _VALUE_PREFIX.search(
        text, max(0, whitespace_start - max_distance), start
    )


def _find_candidates(text: str, options: SecretOptions) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each PEM key body and each long string that closely follows a sensitive keyword."""
    for block in _PEM_BLOCK.finditer(text):
        if (
            _SENSITIVE_WORD.search(block[1])
            and len(body := block[2].rstrip()) >= options.min_chars
        ):
            yield block.start(2), block.start(2) + len(body)
    cursor = 0
    for first_start, last_start in sorted(_sensitive_ranges(text, options.reach)):
        while prefix_match := _VALUE.search(
            text, max(cursor, first_start), last_start + 1
        ):
            start, cursor = _VALUE.match(text, prefix_match.start()).span()
            if cursor - start >= options.min_chars and not _is_prose(
                text, start, cursor, options.reach
            ):
                yield start, cursor


def find_secrets(
    text: str, scorer: NoveltyScorer, options: SecretOptions
) -> list[dict]:
    """Return the secret spans in a text, ordered by start offset and then by kind."""
    spans, reported = [], set()
    for kind, start, value_start, end in _match_known_patterns(text):
        spans.append(
            {
                "kind": kind,
                "start": start,
                "end": end,
                "novelty": scorer.novelty(text, value_start, end),
            }
        )
        reported.add((value_start, end))
    last_novel_end = 0
    for start, end in sorted(
        _find_candidates(text, options), key=lambda span: (span[0], -span[1])
    ):
        is_new = end > last_novel_end and (start, end) not in reported
        if (
            is_new
            and (novelty := scorer.novelty(text, start, end)) >= options.min_novelty
        ):
            spans.append(
                {"kind": NOVEL, "start": start, "end": end, "novelty": novelty}
            )
            last_novel_end = end
    return sorted(spans, key=lambda span: span["start"])


def scan_secrets(
    docs: DataFrame, options: SecretOptions = SecretOptions()
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, with fields ``kind``, ``start``, ``end`` and ``novelty``.

    Three patterns are reported regardless of novelty: ``assign`` (a password, secret, token or API key together with
    its assigned value of 12 or more characters), ``access`` (a cloud access key id) and ``hex`` (16 or more hex
    digits). Any other incompressible string in a sensitive context is ``novel``. Offsets are in code points, end
    exclusive; spans with the same start are ordered by kind as listed here. No shuffle is required.

    Null or empty text has no spans, and texts are never truncated. Null ids and duplicate rows are preserved. Empty
    input gives an empty result, and other columns are ignored.
    """
    dictionary = build_identifier_dictionary(options.identifiers)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = NoveltyScorer(dictionary, options.context_chars)
        for batch in batches:
            spans = [
                find_secrets(text.as_py(), scorer, options) for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(scan_batches, _SCHEMA)
