"""Near-duplicate detection with SimHash: group documents whose fingerprints are within a small Hamming distance."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from staygauge.llm.components import connected_components
from staygauge.llm.corpus import (
    DOC_KEY,
    DOC_KEY_FIELD,
    ROW,
    repartition_by_size,
    keyed_bytes,
    keyed_rows,
    salted_join,
)
from staygauge.llm.hamming_balls import hamming_links
from staygauge.operators.partitioning import estimated_bytes
from staygauge.sources.workspace import materialize

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words split on ASCII whitespace. Text under ``shingle_words`` words is one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
    ).reshape(-1, 8)
    bit_counts = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                (fingerprint(text.as_py(), shingle_words) for text in batch["text"]),
                pa.int64(),
            )
            yield pa.record_batch(
                {DOC_KEY: batch[DOC_KEY], "fingerprint": fingerprints}
            )

    return materialize(
        keyed_bytes(docs).mapInArrow(compute, f"{DOC_KEY_FIELD}, fingerprint bigint"),
        "fingerprints",
    )


def _label_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and connected component ``label``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "A shingle needs at least one word, and a distance can't be negative"
        )
    fingerprints = _compute_fingerprints(docs, shingle_words)
    n_bytes = estimated_bytes(fingerprints)
    distinct = materialize(
        repartition_by_size(fingerprints.select("fingerprint").distinct(), n_bytes),
        "distinct-fingerprints",
    )
    labels = connected_components(
        repartition_by_size(hamming_links(distinct, max_distance), n_bytes)
    )
    labelled = salted_join(
        fingerprints, labels.toDF("fingerprint", "label"), "fingerprint", DOC_KEY
    )
    return materialize(
        labelled.withColumn("label", coalesce("label", "fingerprint")), "groups"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` (its group's smallest id) and ``group_size``.

    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``.
    Fingerprints are deduplicated before the search, and no text is shuffled.

    Null, empty and blank texts have fingerprint 0, which is matched like any other; texts are never truncated. The
    minimum ignores null ids, so ``component_id`` is null only if every id in the group is null. Duplicate rows are
    preserved, empty input gives an empty result, and other columns are ignored.
    """
    labelled = _label_components(docs, shingle_words, max_distance)
    doc_id = col(f"{DOC_KEY}.doc_id")
    groups = labelled.groupBy("label").agg(
        F.min(doc_id).alias("component_id"), count("*").alias("group_size")
    )
    return salted_join(labelled, groups, "label", DOC_KEY).select(
        doc_id, "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, preserving all columns regardless of their names.

    The row with the smallest id is kept, with null ids sorting last. Ties are broken by text hash, and exact
    duplicate rows are kept only once.
    """
    sort_key = struct(isnull(f"{DOC_KEY}.doc_id"), DOC_KEY)
    canonical_keys = (
        _label_components(docs, shingle_words, max_distance)
        .groupBy("label")
        .agg(F.min(sort_key)[DOC_KEY].alias(DOC_KEY))
    )
    row_number = F.row_number().over(Window.partitionBy(DOC_KEY).orderBy(DOC_KEY))
    canonical_rows = (
        keyed_rows(docs)
        .join(canonical_keys, DOC_KEY, "semi")
        .withColumn("copy_no", row_number)
    )
    return canonical_rows.where("copy_no = 1").select(f"{ROW}.*")
