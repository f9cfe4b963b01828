"""Shared helpers for reading ``doc_id`` and ``text`` and joining operator results back to their source rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, lit, pmod, struct, xxhash64

from staygauge.functions.expressions import constant_array
from staygauge.operators.partitioning import estimated_bytes, shuffle_partitions

DOC_KEY = "doc_key"
DOC_KEY_FIELD = f"{DOC_KEY} struct<doc_id: bigint, text_hash: bigint>"
ROW = "row"

_FILE_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, since Python workers hold several copies of each batch."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def doc_key() -> Column:
    """Build a composite key of id and text hash, which identifies a document even if ids are null or duplicated.

    Spark compares struct fields with null-safe equality, so joins on this key don't drop rows with null ids.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_key`` and a non-null ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(doc_key().alias(DOC_KEY), text_or_empty().alias("text"))


def keyed_bytes(docs: DataFrame) -> DataFrame:
    """Like ``keyed_texts``, with the text as UTF-8 bytes."""
    return docs.select(
        doc_key().alias(DOC_KEY), text_or_empty().cast("binary").alias("text")
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and the whole row as a struct, for operators that return the original columns."""
    return docs.select(doc_key().alias(DOC_KEY), struct("*").alias(ROW))


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_source_col: str
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a lookup table of any size that is unique on ``key``.

    A lookup within the broadcast threshold needs no shuffle. Otherwise, rows are salted by hashing
    ``salt_source_col``. The lookup is first joined to the distinct (key, salt) pairs, which replicates each key at
    most once per shuffle partition. The salted rows are then joined to the result on both columns.
    """
    spark = df.sparkSession
    if estimated_bytes(lookup) <= spark._jconf.autoBroadcastJoinThreshold():
        return df.join(lookup, key, "left")
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_source_col), lit(shuffle_partitions(spark)))
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def repartition_by_size(df: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition narrow rows totalling about ``n_bytes`` to avoid writing a small file per shuffle partition."""
    return df.repartition(n_bytes // _FILE_BYTES + 2)


def constant_table(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan. ``schema`` has the form ``"a: int, b: string"``."""
    return spark.range(1, numPartitions=1).select(
        inline(constant_array(records, f"struct<{schema}>"))
    )
