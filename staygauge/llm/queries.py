"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from staygauge.llm import (
    decontamination,
    licenses,
    mixing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
)
from staygauge.llm.context_mixing import ContextMixingModel
from staygauge.llm.corpus import DOC_KEY, use_small_batches, text_or_empty
from staygauge.llm.license_templates import DEFAULT_TEMPLATES
from staygauge.llm.personal_labelers import PII_PATTERNS
from staygauge.llm.unigram import UnigramModel
from staygauge.operators.partitioning import repartition_across_cores
from staygauge.plans.inputs import load_table

BASE_LICENSE_NAMES = ("MIT License", "Apache License", "General Public License")
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
N_SHARDS = 16
# Target token share per domain. Toxic and low-quality text are also domains, with zero weight.
TARGET_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return repartition_across_cores(load_table(spark, data_dir, "documents"), "doc_id")


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _span_report(
    scanned: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the base spans, plus all spans formatted as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(base_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        _format_spans(col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern spans, plus all spans, including novel ones."""
    known_spans = F.filter("spans", lambda span: span.kind != secret_scan.NOVEL)
    return _span_report(
        secret_scan.scan_secrets(documents(spark, data_dir)),
        known_spans,
        secret_scan.KNOWN_KINDS,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of ``certain`` spans, plus all spans, including predicted ones."""
    scanned = personal_data.scan_personal_data(documents(spark, data_dir))
    kinds = [pattern.kind for pattern in PII_PATTERNS if pattern.certain]
    return _span_report(scanned, F.filter("spans", lambda span: span.certain), kinds)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licenses per document: positions of the three most common names, all labels and maximum span coverage."""

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans.label)), ",")

    base_template_ids = [
        i
        for i, template in enumerate(DEFAULT_TEMPLATES)
        if template.text in BASE_LICENSE_NAMES
    ]
    base_spans = F.filter(
        "spans", lambda span: span.template_no.isin(base_template_ids)
    )
    return licenses.scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans.first_word).alias("first_word"),
        array_max(base_spans.first_word).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and ratios, whether it is too short or repetitive, and the full rule results."""
    return quality.assess_quality(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words").alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        *quality.RATIOS,
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shards and slots along a Hilbert curve over language, source and length, balanced by row count.

    Identical texts are adjacent within a cell of the curve.
    """
    metadata = load_table(spark, data_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(
        metadata, SHARD_DIMENSIONS, N_SHARDS, ties=("text_crc32", "doc_id")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and its component's smallest id (Hamming distance <= 4)."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of an earlier document, and hash the remainder."""
    return substring_dedup.remove_repeated_substrings(
        documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on a 90% split.

    A document is held out if the CRC-32 of its id is divisible by 10. Documents with a null id are never held out.
    """
    docs = documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 10).eqNullSafe(0)
    unigram_lm = UnigramModel.fit(docs.where(~held_out))
    context_lm = ContextMixingModel.fit(docs.where(~held_out))
    base_scores = (
        unigram_lm.score(docs)
        .withColumnRenamed("log10_probability", "base_score")
        .dropDuplicates([DOC_KEY])
    )
    return (
        context_lm.score(docs)
        .join(base_scores, DOC_KEY)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            lit(unigram_lm.n_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            col("log10_probability").alias("score"),
            "bits_per_byte",
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document quotes or paraphrases ``benchmark`` items, which ones, and how closely."""
    results = decontamination.find_contamination(
        documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return results.withColumn(
        "item_ids", array_join(col("item_ids").cast("array<string>"), ",")
    )


def assign_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each document in ``labels`` a domain: "toxic", "low_quality" or its language, in order of precedence."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .otherwise(col("lang"))
    )
    labelled = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality", "toxic"), "doc_id"
    )
    return labelled.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and the sampling rate and copy count that meet the target weights."""
    docs = documents(spark, data_dir)
    labelled = assign_domains(docs, load_table(spark, data_dir, "labels"))
    return mixing.plan_mixture(docs, labelled, TARGET_WEIGHTS).plan.drop(DOC_KEY)
