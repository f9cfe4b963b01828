"""A unigram model with additive smoothing, used as the baseline for stronger language models.

The vocabulary grows with the corpus, so only the most frequent tokens are broadcast. Rare tokens are joined to their
counts, which avoids skew because no hot keys remain in that join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    size,
)

from staygauge.llm.batches import text_chunks
from staygauge.llm.corpus import DOC_KEY, DOC_KEY_FIELD, keyed_texts
from staygauge.sources.workspace import materialize

MAX_BROADCAST_BYTES = 16 << 20

_BYTES_PER_ENTRY = 24
_CHUNK_BYTES = 5 << 20


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace, and append an empty end-of-text token."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    return pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(terminated))
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        yield pa.record_batch(
            _tokenize(chunk["text"]).flatten().value_counts().flatten(),
            names=["token", "n"],
        )


@dataclass(frozen=True)
class UnigramModel:
    """The count ``n`` of every training ``token``, and the minimum count for a token to be broadcast."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent_from: int
    smoothing: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        smoothing: float = 0.1,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "UnigramModel":
        """Count the tokens of all rows, including duplicates. Null or empty text yields only the end-of-text token."""
        partial_counts = (
            keyed_texts(docs)
            .select("text")
            .mapInArrow(_count_tokens, "token string, n bigint")
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
        )
        by_magnitude = counts.groupBy(length(F.bin("n")).alias("bits")).agg(
            F.sum("n").alias("n_tokens"),
            count("*").alias("n_distinct"),
            F.sum(length("token") + _BYTES_PER_ENTRY).alias("n_bytes"),
        )
        bands = sorted(by_magnitude.collect())
        over_limit = [
            band.bits
            for i, band in enumerate(bands)
            if sum(b.n_bytes for b in bands[i:]) > broadcast_bytes
        ]
        n_tokens, n_distinct = (
            sum(band[name] for band in bands) for name in ("n_tokens", "n_distinct")
        )
        return cls(
            counts, n_tokens, n_distinct, 1 << max(over_limit, default=0), smoothing
        )

    def _score_frequent(self, docs: DataFrame) -> DataFrame:
        """Sum log10(n + smoothing) over each row's frequent tokens, and collect the remaining tokens in ``rare``."""
        sc = docs.sparkSession.sparkContext
        smoothing = self.smoothing
        broadcast_counts = sc.broadcast(
            self.counts.where(col("n") >= self.frequent_from).toArrow()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocab, counts = (
                column.combine_chunks() for column in broadcast_counts.value.columns
            )
            log_counts = np.append(np.log10(counts.to_numpy() + smoothing), 0)
            for chunk in text_chunks(batches, _CHUNK_BYTES):
                tokens = _tokenize(chunk["text"])
                bounds = tokens.offsets.to_numpy()
                indices = pc.index_in(tokens.values, vocab).fill_null(-1).to_numpy()
                rare = np.flatnonzero(indices < 0)
                yield pa.record_batch(
                    {
                        DOC_KEY: chunk[DOC_KEY],
                        "n_tokens": np.diff(bounds).astype(np.int64),
                        "frequent_sum": np.add.reduceat(
                            log_counts[indices], bounds[:-1]
                        ),
                        "rare": pa.ListArray.from_arrays(
                            np.searchsorted(rare, bounds), tokens.values.take(rare)
                        ),
                    }
                )

        schema = (
            f"{DOC_KEY_FIELD}, n_tokens bigint, frequent_sum double, rare array<string>"
        )
        return keyed_texts(docs).mapInArrow(score_batches, schema)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_key``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``log10_probability``.

        A token's probability is (n + smoothing) / (N + smoothing * (V + 1)) for N training tokens, V of them distinct.
        """
        scored = materialize(
            self._score_frequent(docs).withColumn(
                "row_no", monotonically_increasing_id()
            ),
            "scored",
        )
        rare_sums = (
            scored.select("row_no", explode("rare").alias("token"))
            .join(self.counts.where(col("n") < self.frequent_from), "token")
            .groupBy("row_no")
            .agg(
                count("*").alias("n_rare_known"),
                F.sum(log10(col("n") + self.smoothing)).alias("rare_sum"),
            )
        )
        joined = scored.withColumn("n_rare", size("rare")).join(
            rare_sums, "row_no", "left"
        )
        n_unknown = col("n_rare") - col("n_rare_known")
        log_numerator = (
            col("frequent_sum")
            + col("rare_sum")
            + n_unknown * math.log10(self.smoothing)
        )
        log_denominator = math.log10(
            self.n_tokens + self.smoothing * (self.n_distinct + 1)
        )
        return joined.fillna(0, ["n_rare_known", "rare_sum"]).select(
            DOC_KEY,
            "n_tokens",
            (col("n_tokens") - n_unknown).alias("n_known"),
            (log_numerator - col("n_tokens") * log_denominator).alias(
                "log10_probability"
            ),
        )
