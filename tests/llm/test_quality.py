from collections import Counter

import pytest

from staygauge.llm import queries
from staygauge.llm.quality import (
    QualityRule,
    assess_quality,
    drop_low_quality,
    rules_from_table,
)
from staygauge.llm.queries_sql import QUALITY_COUNTS_SQL
from staygauge.sources.tables import create_small_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_text,
    count_values,
    make_vocabulary,
)
from tests.support import assert_same_rows, executed_plan, run_sql

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "A b c d e a b c d e",
        "x\n\n \nx\nx \nx\r\n<#>",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts), (9, "one two three " * 4000)]
    expected = Counter((doc_id, *reference_counts(text or "")) for doc_id, text in rows)
    assert (
        count_values(assess_quality(make_corpus(spark, rows)), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_query_matches_sql_and_quality_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_same_rows(
        verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed").toArrow(),
        run_sql(data_dir, QUALITY_COUNTS_SQL),
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    outcomes = count_values(
        verdicts_df.join(labels, "doc_id"), "base_failed", "kept", "quality"
    )
    assert not outcomes[True, True, 0] + outcomes[True, True, 1]
    assert (
        outcomes[False, False, 1] + outcomes[False, True, 0] <= 0.01 * outcomes.total()
    )


def test_each_low_quality_text_fails_only_the_expected_rule(spark):
    # Synthetic texts, each built to violate one rule.
    words = make_text(1, 80).split()
    text_by_rule = {
        "shouting": " ".join(words).upper(),
        "many_symbols": " ".join(
            f"{word}##" if len(word) > 4 else word for word in words
        ),
        "few_stop_words": " ".join(make_vocabulary()[:80]),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "one_word_lines": "\n".join([*make_vocabulary()[:70], "the", "of", "and"]),
        "mostly_bullets": "\n".join(f"- {make_text(line, 8)}" for line in range(10)),
        "cut_off_lines": "\n".join(f"{make_text(line, 8)}..." for line in range(10)),
        "too_short": make_text(2, 9),
    }
    assessed_df = assess_quality(
        make_corpus(
            spark,
            enumerate([*text_by_rule.values(), make_text(3, 10), make_text(4, 500)]),
        )
    )
    assert [row.failed_rules for row in assessed_df.orderBy("doc_id").collect()] == [
        *([name] for name in text_by_rule),
        [],
        [],
    ]


def test_threshold_table_overrides_default_rules_with_inclusive_bounds(spark):
    schema = (
        "name string, measure string, minimum double, maximum double, from_words int"
    )
    rules = rules_from_table(
        create_small_table(spark, [("long", "n_words", None, 3.0, None)], schema)
    )
    docs = make_corpus(spark, [(1, "a b c"), (2, "a b c d"), (3, None)])
    assert set(count_values(drop_low_quality(docs, rules), "doc_id")) == {(1,), (3,)}
    assert drop_low_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="Unknown measure"):
        assess_quality(docs, [QualityRule("odd", "n_pages", 1)])


def test_filter_leaves_retained_rows_unchanged_and_avoids_shuffle(spark, data_dir):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    assert Counter(drop_low_quality(docs).collect()) == Counter(
        docs.where("length(text) > 50").collect()
    )
    plan = executed_plan(
        drop_low_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan
