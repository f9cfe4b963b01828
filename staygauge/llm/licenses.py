"""Detect license names and notices using n-gram matching and diagonal voting.

Document and template word n-grams are joined on their hash. Each match votes for a diagonal, defined as the document
position minus the template position. An exact copy of a template puts all its votes on one diagonal. Each inserted
or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals are merged. A span is reported if
its matches pass an exact string comparison and cover enough of the template.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    inline,
    lag,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from staygauge.llm.corpus import DOC_KEY, constant_table, keyed_texts
from staygauge.llm.license_templates import DEFAULT_TEMPLATES, Template
from staygauge.llm.words import WORD_PATTERN, extract_all_matches, ascii_lower, shingles

MAX_BROADCAST_WORDS = 500_000

_TEMPLATE_FIELDS = "template_no: int, label: string, text: string, min_coverage: double, length: int, k: int"
_TEMPLATE_COLUMNS = ("template_no", "label", "min_coverage", "length", "k")


def _words() -> Column:
    return extract_all_matches(ascii_lower(col("text")), WORD_PATTERN).alias("words")


def _build_template_records(
    templates: Sequence[Template], ngram_size: int
) -> list[dict]:
    """Return a record per template with its index, word count and n-gram size ``k``, capped at the word count."""
    lengths = [len(re.findall(WORD_PATTERN, template.text)) for template in templates]
    if not lengths or not all(lengths):
        raise ValueError("A scan needs templates, and each template at least one word")
    return [
        {
            "template_no": index,
            **template._asdict(),
            "length": length,
            "k": min(ngram_size, length),
        }
        for index, (template, length) in enumerate(zip(templates, lengths))
    ]


def _explode_ngrams(
    tokenized: DataFrame, keep_cols: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Return one row per word n-gram for each of ``sizes``, with its size, position (``place``), text and hash."""
    words = col("words")
    by_size = (
        struct(lit(size).alias("gram_size"), shingles(words, size).alias("grams"))
        for size in sizes
    )
    return (
        tokenized.select(*keep_cols, inline(array(*by_size)))
        .select(*keep_cols, "gram_size", posexplode("grams").alias("place", "gram"))
        .withColumn("gram_hash", xxhash64("gram"))
    )


def _build_template_ngrams(
    spark: SparkSession, records: Sequence[dict], sizes: Sequence[int]
) -> DataFrame:
    tokenized = constant_table(spark, records, _TEMPLATE_FIELDS).select(
        *_TEMPLATE_COLUMNS, _words()
    )
    ngrams = (
        _explode_ngrams(tokenized, _TEMPLATE_COLUMNS, sizes)
        .where("gram_size = k")
        .selectExpr(
            *_TEMPLATE_COLUMNS,
            "gram_hash",
            "place AS template_place",
            "gram AS template_gram",
        )
    )
    return (
        broadcast(ngrams)
        if sum(template["length"] for template in records) <= MAX_BROADCAST_WORDS
        else ngrams
    )


def _aggregate_diagonal_votes(matches: DataFrame) -> DataFrame:
    """Group votes by document, template and diagonal. Each vote set is bounded by the template length."""
    vote = struct(
        "place",
        "template_place",
        (col("gram") == col("template_gram")).alias("same_words"),
    )
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    return matches.groupBy(DOC_KEY, *_TEMPLATE_COLUMNS, diagonal).agg(
        collect_set(vote).alias("votes")
    )


def _merge_nearby_diagonals(diagonals: DataFrame, drift: float) -> DataFrame:
    """Merge consecutive diagonals into a band when their gap is at most ``drift`` times the template length."""
    window = Window.partitionBy(DOC_KEY, "template_no").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    # Templates that require full coverage allow no drift.
    max_gap = when(col("min_coverage") < 1, col("length") * drift).otherwise(0)
    return (
        diagonals.withColumn("opens_band", gap > max_gap)
        .withColumn("band", count_if("opens_band").over(window))
        .groupBy(DOC_KEY, *_TEMPLATE_COLUMNS, "band")
        .agg(flatten(collect_list("votes")).alias("votes"))
    )


def _filter_by_coverage(bands: DataFrame) -> DataFrame:
    """Return a span for each band that meets ``min_coverage`` after excluding hash collisions."""
    votes = F.filter("votes", lambda vote: vote.same_words)
    covered = flatten(
        transform(votes.template_place, lambda pos: sequence(pos, pos + col("k") - 1))
    )
    span = struct(
        array_min(votes.place).cast("bigint").alias("first_word"),
        (array_max(votes.place) + col("k")).cast("bigint").alias("end_word"),
        "template_no",
        "label",
        (F.size(array_distinct(covered)) / col("length")).alias("coverage"),
    )
    return bands.select(DOC_KEY, "min_coverage", span.alias("span")).where(
        "span.coverage >= min_coverage"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    ngram_size: int = 3,
    drift: float = 0.15,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matching license ``spans``, sorted by position, for each input row.

    Each span has ``first_word`` and ``end_word`` (zero-based, end exclusive), ``template_no`` (an index into
    ``templates``), ``label`` and ``coverage``. Matching ignores ASCII case and ASCII punctuation. Templates that match
    at the same position are all reported, in template order. Only matches are shuffled, never full texts.

    Null or empty text yields no words or spans, and long text is never truncated. Rows with null IDs and duplicate
    rows are preserved. Empty input yields an empty result, and extra columns are ignored.
    """
    template_records = _build_template_records(templates, ngram_size)
    sizes = sorted({template["k"] for template in template_records})
    texts = keyed_texts(docs)
    text_ngrams = _explode_ngrams(texts.select(DOC_KEY, _words()), [DOC_KEY], sizes)
    matches = text_ngrams.join(
        _build_template_ngrams(docs.sparkSession, template_records, sizes), "gram_hash"
    )
    verified = _filter_by_coverage(
        _merge_nearby_diagonals(_aggregate_diagonal_votes(matches), drift)
    )
    spans = verified.groupBy(DOC_KEY).agg(
        sort_array(collect_list("span")).alias("spans")
    )
    n_words = F.size(extract_all_matches(col("text"), WORD_PATTERN)).cast("bigint")
    return (
        texts.select(DOC_KEY, n_words.alias("n_words"))
        .join(spans, DOC_KEY, "left")
        .select(
            f"{DOC_KEY}.doc_id", "n_words", coalesce("spans", array()).alias("spans")
        )
    )
