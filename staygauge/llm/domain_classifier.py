"""A softmax classifier on hashed word features that learns from a labelled table to predict domain posteriors."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit, pmod, xxhash64

from staygauge.functions.expressions import constant_array
from staygauge.llm import batches as arrays
from staygauge.llm.corpus import DOC_KEY, DOC_KEY_FIELD, keyed_texts
from staygauge.llm.plain_words import plain_words
from staygauge.operators.array_sums import sum_over_partitions
from staygauge.sources.workspace import materialize

MAX_DOMAINS = 100

_FEATURE_TYPE = np.uint16
_N_FEATURES = 1 << 16
_CHUNK_BYTES = 1 << 20
_EXAMPLES_PER_SHARD = 4000
_STEPS_PER_PASS = 32
_PASSES = 4
_LEARNING_RATE = 20.0
# Initial AdaGrad accumulator value. Without it, a word seen once would get as large an update as an informative one.
_INERTIA = 1.0


def word_features(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_key``, ``n_tokens`` (word count) and ``features`` (hashes of its distinct words)."""

    def hash_words(words: list[bytes]) -> np.ndarray:
        # Add an empty token to every text to act as the bias feature.
        return np.fromiter(map(zlib.crc32, {b"", *words}), np.uint32).astype(
            _FEATURE_TYPE
        )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
            rows = [
                (len(words), np.sort(hash_words(words)))
                for words in map(plain_words, chunk["text"].to_pylist())
            ]
            n_tokens, features = map(list, zip(*rows))
            packed = arrays.pack(
                np.concatenate(features),
                arrays.lengths_to_offsets([len(ids) for ids in features]),
            )
            yield pa.record_batch(
                {DOC_KEY: chunk[DOC_KEY], "n_tokens": n_tokens, "features": packed}
            )

    schema = f"{DOC_KEY_FIELD}, n_tokens bigint, features binary"
    return materialize(
        keyed_texts(docs).mapInArrow(extract_features, schema), "features"
    )


def _posteriors(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute softmax probabilities of shape (domains, texts), L2-normalising each text's features."""
    logits = np.add.reduceat(
        weights.take(features, axis=1), offsets[:-1], axis=1
    ) / np.sqrt(np.diff(offsets))
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _fit_weights(examples: pa.RecordBatch, n_domains: int) -> np.ndarray:
    weights = np.zeros((n_domains, _N_FEATURES), np.float32)
    squared_gradient_sums = np.full_like(weights, _INERTIA)
    minibatches = [
        indices
        for indices in np.array_split(np.arange(len(examples)), _STEPS_PER_PASS)
        if len(indices)
    ]
    for indices in minibatches * _PASSES:
        batch = examples.slice(indices[0], len(indices))
        features, offsets = arrays.unpack(batch["features"], _FEATURE_TYPE)
        features = features.astype(np.intp)
        lengths = np.diff(offsets)
        errors = (
            _posteriors(weights, features, offsets)
            - np.eye(n_domains)[:, batch["domain_no"].to_numpy()]
        )
        for domain_idx, error in enumerate(errors / np.sqrt(lengths)):
            gradient = np.bincount(
                features, np.repeat(error, lengths), _N_FEATURES
            ).astype(np.float32)
            squared_gradient_sums[domain_idx] += gradient * gradient
            weights[domain_idx] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[domain_idx])
            )
    return weights


@dataclass(frozen=True)
class DomainClassifier:
    domains: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, features: DataFrame, labelled: DataFrame) -> "DomainClassifier":
        """Train on the ``word_features`` rows that have a label in ``labelled`` (``doc_id``, ``domain``).

        Shards of a few thousand examples are trained in parallel and their weights averaged. Label rows containing
        nulls are dropped, labels are deduplicated, and a document with two labels is an example of both domains.
        """
        labels = (
            labelled.select(col("doc_id").cast("bigint"), col("domain").cast("string"))
            .dropna()
            .distinct()
        )
        examples = features.withColumn("doc_id", col(f"{DOC_KEY}.doc_id")).join(
            labels, "doc_id"
        )
        domain_counts = dict(
            examples.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
        )
        if len(domain_counts) > MAX_DOMAINS:
            raise ValueError(
                f"The labelled table may name at most {MAX_DOMAINS} domains"
            )
        domains = sorted(domain_counts)
        n_shards = sum(domain_counts.values()) // _EXAMPLES_PER_SHARD + 1
        shape = (len(domains), _N_FEATURES)

        def fit_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            weight_sum = np.zeros(shape)
            for batch in arrays.rebatch_by_key(batches, "shard"):
                shard_starts = arrays.run_starts(batch["shard"].to_numpy())
                for start, length in zip(
                    shard_starts, arrays.run_lengths(shard_starts, len(batch))
                ):
                    weight_sum += _fit_weights(batch.slice(start, length), len(domains))
            return weight_sum

        sharded = examples.select(
            "features",
            (array_position(constant_array(domains), col("domain")) - 1).alias(
                "domain_no"
            ),
            xxhash64(DOC_KEY, "domain").alias("draw"),
        ).withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
        shuffled = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
            "shard", "draw"
        )
        return cls(
            domains,
            (sum_over_partitions(shuffled, fit_partition, shape) / n_shards).astype(
                np.float32
            ),
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Replace the ``features`` column of ``word_features`` rows with ``posteriors``, in ``domains`` order."""
        broadcast_weights = features.sparkSession.sparkContext.broadcast(self.weights)
        n_domains = len(self.domains)

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.text_chunks(batches, _CHUNK_BYTES, "features"):
                posteriors = _posteriors(
                    broadcast_weights.value,
                    *arrays.unpack(chunk["features"], _FEATURE_TYPE),
                )
                posterior_lists = pa.ListArray.from_arrays(
                    np.arange(len(chunk) + 1) * n_domains, posteriors.T.ravel()
                )
                yield chunk.drop_columns("features").append_column(
                    "posteriors", posterior_lists
                )

        if not n_domains:
            return features.select(
                DOC_KEY, "n_tokens", array().cast("array<double>").alias("posteriors")
            )
        return features.mapInArrow(
            predict_partition,
            f"{DOC_KEY_FIELD}, n_tokens bigint, posteriors array<double>",
        )
