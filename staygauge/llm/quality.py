"""Quality rules: a table of thresholds compiled into a single projection of built-in functions.

The rules need one scan and no shuffle at any scale, and work on both batch and streaming DataFrames.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    get,
    least,
    length,
    lit,
    lower,
    ltrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from staygauge.functions.expressions import with_pushdown_barrier, let
from staygauge.llm.corpus import ROW, text_or_empty
from staygauge.llm.words import (
    WHITESPACE_TOKEN_PATTERN,
    extract_all_matches,
    array_sum,
    map_windows,
    shingles,
)

REPEAT_WINDOW = 5

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    au avec ce dans de des du en est et il la le les ne pas pour que qui sur un une
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())

# Maps each ratio to the text counts used as its (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
COUNTS = frozenset(count for pair in RATIOS.values() for count in pair)


class QualityRule(NamedTuple):
    """Bounds on the count or ratio named by ``measure``, enforced on texts with at least ``from_words`` words."""

    name: str
    measure: str
    minimum: float | None = None
    maximum: float | None = None
    from_words: int = 0


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", minimum=10),
    QualityRule("repeated_words", "repeat_word_ratio", maximum=0.2),
    QualityRule("stuttering", "stutter_ratio", maximum=0.35),
    QualityRule("odd_word_length", "mean_word_length", minimum=2, maximum=12),
    QualityRule("many_symbols", "symbol_ratio", maximum=0.2),
    QualityRule("shouting", "capital_ratio", maximum=0.5),
    QualityRule("mostly_digits", "digit_ratio", maximum=0.5, from_words=25),
    QualityRule("few_stop_words", "stop_word_ratio", minimum=0.03, from_words=50),
    QualityRule("repeated_lines", "dup_line_ratio", maximum=0.5),
    QualityRule("mostly_bullets", "bullet_line_ratio", maximum=0.9, from_words=50),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", maximum=0.5, from_words=50),
    QualityRule("one_word_lines", "words_per_line", minimum=1.5, from_words=50),
)


def rules_from_table(thresholds: DataFrame, max_rules: int = 1000) -> list[QualityRule]:
    """Load rules, ordered by name, from a table with the ``QualityRule`` columns. Null bounds are ignored."""
    rows = (
        thresholds.select(*QualityRule._fields)
        .fillna({"from_words": 0})
        .orderBy("name")
        .limit(max_rules + 1)
        .collect()
    )
    if len(rows) > max_rules:
        raise ValueError(f"A threshold table may hold at most {max_rules} rules")
    return [QualityRule(*row) for row in rows]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a shingle that occurs more than once in the text."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_windows, i - 1).window, get(sorted_windows, i + 1).window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return array_sum(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    windows = transform(
        shingles(words, REPEAT_WINDOW),
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    # Fast path: most texts have no repeated shingles, and checking the hashes first avoids sorting strings.
    all_unique = let(
        map_windows(words, REPEAT_WINDOW, xxhash64),
        lambda hashes: _count_duplicates(hashes) == 0,
    )
    return when(all_unique, 0).otherwise(
        let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of ``COUNTS`` for a non-null text. Words split on ASCII whitespace; blank lines are ignored."""

    def is_stop_word(word: Column) -> Column:
        return lower(word).isin(
            [stop + suffix for stop in sorted(stop_words) for suffix in ("", ",", ".")]
        )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": size(extract_all_matches(text, "[#*$%&|<>]")),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": size(extract_all_matches(text, r"\p{Lu}")),
            "n_digits": size(extract_all_matches(text, "[0-9]")),
            "n_stop_words": size(F.filter(words, is_stop_word)),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
                )
            ),
            "n_ellipsis_lines": size(
                extract_all_matches(text, r"(\.\.\.|…)[ \t\r]*+(\n|\z)")
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )
    return let(
        extract_all_matches(text, WHITESPACE_TOKEN_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _metric_column(counts: Column, name: str) -> Column:
    if name in COUNTS:
        return counts[name]
    if name not in RATIOS:
        raise ValueError(
            f"Unknown measure {name!r}; choose from {', '.join([*sorted(COUNTS), *RATIOS])}"
        )
    return try_divide(*(counts[count] for count in RATIOS[name]))


def compile_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    """Return an array of the failed rule names for a ``text_counts`` struct, in the order of ``rules``."""

    def name_if_failed(rule: QualityRule) -> Column:
        value = _metric_column(counts, rule.measure)
        out_of_bounds = (value < lit(rule.minimum)) | (value > lit(rule.maximum))
        return when(out_of_bounds & (counts.n_words >= rule.from_words), rule.name)

    return array_compact(array(*map(name_if_failed, rules)).cast("array<string>"))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ratios, ``failed_rules`` and ``kept`` (true if no rule failed).

    Null text is treated as empty. A ratio with a zero denominator is null and fails no rule. Bounds are inclusive,
    and texts are never truncated. Rows are evaluated independently, so null ids and duplicate rows are preserved.
    Empty input gives an empty result, and other columns are ignored.
    """
    counts = col("counts")
    failed_rules = compile_rules(counts, rules)
    return docs.select(
        "doc_id", text_counts(text_or_empty(), stop_words).alias("counts")
    ).select(
        "doc_id",
        "counts.*",
        *(_metric_column(counts, name).alias(name) for name in RATIOS),
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns regardless of their names."""
    failed_rules = let(
        text_counts(text_or_empty(), stop_words),
        lambda counts: compile_rules(counts, rules),
    )
    assessed = docs.select(
        struct("*").alias(ROW),
        with_pushdown_barrier(size(failed_rules)).alias("n_failed"),
    )
    return assessed.where("n_failed = 0").select(f"{ROW}.*")
