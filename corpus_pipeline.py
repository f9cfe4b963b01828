"""Corpus preparation pipeline: quality filtering, near-deduplication, decontamination, mixing and sharding.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the ``benchmark`` and
``labels`` tables. Every stage returns an empty DataFrame for empty input, processes text of any length without
truncation, and preserves extra input columns regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from staygauge.llm import decontamination, mixing, quality, queries, sharding, simhash
from staygauge.llm.corpus import use_small_batches
from staygauge.plans.inputs import load_table
from staygauge.sources.workspace import output_folder, short_lived_scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rows are evaluated independently."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash group. Exact duplicates are also removed."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item.

    Rows with null text are kept. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the largest mixture that matches the target weights, without replacement to preserve deduplication.

    Documents with no words are dropped. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    labelled_df = queries.assign_domains(docs, load_table(spark, sf_dir, "labels"))
    return mixing.plan_mixture(
        docs, labelled_df, queries.TARGET_WEIGHTS, mixing.MixingOptions(max_rate=1)
    ).apply(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``curve_index``, ``shard`` and ``slot`` to all rows in Hilbert curve order (nulls first, ties by id)."""
    return sharding.assign_shards(docs, queries.SHARD_DIMENSIONS, queries.N_SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    output_dir = output_folder(spark, "corpus_pipeline")
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
