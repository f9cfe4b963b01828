"""Detect personally identifiable information (PII) with weak supervision, using only built-in Spark functions.

A single scan extracts candidates and applies regex, gazetteer and context labelers. Spark counts the vote
combinations across the corpus, and expectation-maximization uses these counts to estimate each labeler's reliability
per PII pattern. The resulting posteriors train a span classifier, which is applied as a native column expression.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    exp,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from staygauge.functions.expressions import constant_array, indicator, let
from staygauge.llm import personal_labelers as labelers
from staygauge.llm.corpus import DOC_KEY, keyed_texts
from staygauge.llm.label_model import estimate_reliabilities, fit_to_soft_labels
from staygauge.llm.personal_labelers import PII_PATTERNS, PiiPattern
from staygauge.llm.words import extract_all_matches
from staygauge.sources.workspace import materialize

_CONTEXT_CHARS = 40
# Enough words to fill the context window, even if each is a single character.
_CONTEXT_WORDS = _CONTEXT_CHARS // 2

# Classifier features in addition to the votes: regexes applied to the candidate or its surrounding text.
_TRAITS = (
    ("value", r"[ .-]"),
    ("before", r"[:=] *\z"),
    ("before", r"(\A|[.!?] |\n)\z"),
    ("before", r"[\p{L}0-9]\z"),
    ("after", r"\A[\p{L}0-9]"),
)


def _find_pattern_matches(text: Column, pattern_no: int, pattern: PiiPattern) -> Column:
    """Return the pattern's matches with their context and end offset relative to the previous match (``advance``).

    A ``run`` match yields one candidate per adjacent word pair. Only pairs that match the pattern are ``eligible``.
    """
    regex = pattern.run or pattern.pattern

    def to_struct(
        match_no: Column,
        pair_no: Column,
        advance: Column,
        value: Column,
        before: Column,
        after: Column,
    ):
        return struct(
            lit(pattern_no).alias("shape_no"),
            match_no.alias("match_no"),
            pair_no.alias("pair_no"),
            advance.alias("advance"),
            (value.rlike(pattern.pattern) if pattern.run else lit(True)).alias(
                "eligible"
            ),
            value.alias("value"),
            substring(before, -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            substring(after, 1, _CONTEXT_CHARS).alias("after"),
        )

    def to_pairs(run: Column, words: Column) -> Column:
        def build_pair(second_word: Column, pair_no: Column) -> Column:
            value = concat_ws(" ", get(words, pair_no), second_word)
            first_advance = run.advance - length(run.value) + length(value)
            advance = when(pair_no == 0, first_advance).otherwise(
                length(second_word) + 1
            )
            n_preceding = least(pair_no, lit(_CONTEXT_WORDS))
            preceding = concat_ws(
                " ", F.slice(words, pair_no - n_preceding + 1, n_preceding), lit("")
            )
            following = concat_ws(
                " ", lit(""), F.slice(words, pair_no + 3, _CONTEXT_WORDS)
            )
            before = concat(run.before, preceding)
            after = concat(following, run.after)
            return to_struct(run.match_no, pair_no, advance, value, before, after)

        return transform(F.slice(words, 2, size(words)), build_pair)

    def build_candidates(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, match_no: Column) -> Column:
            before = get(gaps, match_no)
            after = get(gaps, match_no + 1)
            return to_struct(
                match_no, lit(0), length(before) + length(value), value, before, after
            )

        matches = transform(values, build_match)
        if not pattern.run:
            return matches
        return flatten(
            transform(
                matches,
                lambda run: let(
                    split(run.value, " "), lambda words: to_pairs(run, words)
                ),
            )
        )

    def build_candidates_if_matched(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, regex), lambda gaps: build_candidates(values, gaps)),
        )

    return let(extract_all_matches(text, regex), build_candidates_if_matched)


def _find_all_matches(text: Column, shapes: Sequence[PiiPattern]) -> Column:
    """Return the matches of all PII patterns, evaluating each distinct ``hint`` prefilter once."""

    def concat_arrays(arrays) -> Column:
        return flatten(array_compact(array(*arrays)))

    def find_matches_for_hint(hint: str) -> Column:
        matches = (
            _find_pattern_matches(text, i, pattern)
            for i, pattern in enumerate(shapes)
            if pattern.hint == hint
        )
        return when(text.rlike(hint), concat_arrays(matches))

    return concat_arrays(
        map(find_matches_for_hint, dict.fromkeys(pattern.hint for pattern in shapes))
    )


def _lookup_by_pattern(
    shapes: Sequence[PiiPattern], get_value: Callable[[PiiPattern], object]
) -> Column:
    """Build a CASE expression that selects ``get_value(pattern)`` for each candidate's PII pattern."""
    first, *rest = (
        (col("shape_no") == i, get_value(pattern)) for i, pattern in enumerate(shapes)
    )
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first))


def label_candidates(
    docs: DataFrame, shapes: Sequence[PiiPattern] = PII_PATTERNS
) -> DataFrame:
    """Extract and label PII candidates, returning one row per distinct document and candidate.

    Each row has the pattern index (``shape_no``), offsets, ``votes``, ``traits`` and ``certain``. The matched text is
    dropped before the shuffle, so no PII is written to intermediate tables.
    """
    matches = keyed_texts(docs).select(
        DOC_KEY, inline(_find_all_matches(col("text"), shapes))
    )
    text_cols = ("value", "before", "after")
    tokenized = matches.withColumns(
        {
            "well_formed": _lookup_by_pattern(
                shapes, lambda pattern: pattern.well_formed(col("value"))
            )
        }
        | {
            f"{name}_words": labelers.tokenize_for_labeling(col(name))
            for name in text_cols
        }
    )
    labeler_inputs = [col("well_formed"), *(col(f"{name}_words") for name in text_cols)]
    labeled = tokenized.select(
        DOC_KEY,
        "shape_no",
        "match_no",
        "pair_no",
        "advance",
        "eligible",
        length("value").alias("length"),
        (
            _lookup_by_pattern(shapes, lambda pattern: pattern.certain)
            & col("well_formed").eqNullSafe(True)
        ).alias("certain"),
        _lookup_by_pattern(
            shapes, lambda pattern: labelers.votes(pattern, *labeler_inputs)
        ).alias("votes"),
        array(*(indicator(col(name).rlike(regex)) for name, regex in _TRAITS)).alias(
            "traits"
        ),
    )
    end = F.sum("advance").over(
        Window.partitionBy(DOC_KEY, "shape_no").orderBy("match_no", "pair_no")
    )
    with_offsets = (
        labeled.repartition(DOC_KEY).distinct().withColumn("end", end).where("eligible")
    )
    return with_offsets.selectExpr(
        DOC_KEY,
        "shape_no",
        "end - length AS start",
        "end",
        "certain",
        "votes",
        "traits",
    )


def _features() -> Column:
    """Build the feature vector: intercept, positive and negative vote indicators, and regex features (``traits``)."""
    positive_votes = transform("votes", lambda vote: indicator(vote > 0))
    negative_votes = transform("votes", lambda vote: indicator(vote < 0))
    return concat(array(lit(1)), positive_votes, negative_votes, "traits")


def fit_span_classifier(
    candidates: DataFrame, shapes: Sequence[PiiPattern] = PII_PATTERNS
) -> list[list[float] | None]:
    """Return classifier weights for each PII pattern, fitted on all its candidates, or None if it has none.

    Only one row per combination of votes and traits is collected to the driver: at most 3^5 * 2^5 per pattern.
    """
    group_counts = candidates.groupBy("shape_no", "votes", "traits").agg(
        count("*").alias("n")
    )
    all_rows = sorted(group_counts.withColumn("features", _features()).collect())

    def fit(pattern_no: int, pattern: PiiPattern) -> list[float] | None:
        rows = [row for row in all_rows if row.shape_no == pattern_no]
        if not rows:
            return None
        votes, counts, features = (
            np.array([row[name] for row in rows]) for name in ("votes", "n", "features")
        )
        posteriors = estimate_reliabilities(votes, counts, pattern.prior).posteriors
        return fit_to_soft_labels(features, posteriors, counts).tolist()

    return [fit(pattern_no, pattern) for pattern_no, pattern in enumerate(shapes)]


def _probability(weights: Sequence[Sequence[float] | None]) -> Column:
    pattern_weights = get(constant_array(weights, "array<double>"), col("shape_no"))
    terms = zip_with(
        pattern_weights, _features(), lambda weight, feature: weight * feature
    )
    return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda total, term: total + term)))


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop classifier spans that overlap a ``certain`` span, such as the local part of a full phone number."""
    doc_window = Window.partitionBy(DOC_KEY)
    latest_end = F.max(when(col("certain"), col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(when(col("certain"), col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (latest_end > col("start")) | (next_start < col("end"))
    return spans.withColumn("echo", overlaps).where("certain OR echo IS NOT TRUE")


def scan_personal_data(
    docs: DataFrame,
    shapes: Sequence[PiiPattern] = PII_PATTERNS,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans``, sorted by start offset and then pattern index, for each input row.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``shape_no`` (an index into ``shapes``),
    ``kind``, the classifier's ``probability``, and ``certain``. Well-formed emails, IP addresses, card numbers and
    international phone numbers are marked ``certain`` and always reported. Other candidates are reported only if the
    classifier accepts them.

    Null or empty text yields no spans, and long text is never truncated. Rows with null IDs and duplicate rows are
    preserved, but votes from duplicates are counted once. Empty input yields an empty result, and extra columns are
    ignored.
    """
    candidates = materialize(label_candidates(docs, shapes), "candidates")
    scored = candidates.withColumn(
        "probability", _probability(fit_span_classifier(candidates, shapes))
    )
    accepted = _drop_overlapping_spans(
        scored.where(col("certain") | (col("probability") > min_probability))
    )
    kind = _lookup_by_pattern(shapes, lambda pattern: pattern.kind).alias("kind")
    span = struct("start", "shape_no", "end", kind, "probability", "certain")
    spans = accepted.groupBy(DOC_KEY).agg(sort_array(collect_list(span)).alias("spans"))
    return (
        keyed_texts(docs)
        .join(spans, DOC_KEY, "left")
        .select(f"{DOC_KEY}.doc_id", coalesce("spans", array()).alias("spans"))
    )
