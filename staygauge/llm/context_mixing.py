"""Text scoring with a bit-level language model based on logistic context mixing (Mahoney, 2005).

Five predictors estimate each bit from exact counts, conditioned on the previous 0 to 4 bytes and the current byte's
bit prefix. A mixer computes a weighted sum of their log-odds, selecting the weight set by bit position and by the
observation counts of the two highest-order contexts. An adaptive probability map then refines the sum. Both are
learned online from the training texts. The weights keep adapting while a text is scored, using only bytes that
have already been scored.

The predictions for a byte depend only on the 5-gram ending at that byte, so Spark counts the 5-grams in the corpus
and tasks evaluate each distinct 5-gram in their texts once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from staygauge.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    text_chunks,
    rebatch_by_key,
)
from staygauge.llm.context_counts import (
    MAX_ORDER,
    CountTable,
    count_contexts,
    map_with_counts,
)
from staygauge.llm.corpus import DOC_KEY, DOC_KEY_FIELD, keyed_bytes
from staygauge.sources.workspace import materialize

N_PREDICTORS = MAX_ORDER + 1

# This byte never occurs in UTF-8, so it serves as both start-of-text padding and the end-of-text symbol.
_BOUNDARY = b"\xff"
_PSEUDO_COUNT = np.float32(0.4)
_CONFIDENCE_STEPS = (0.5, 3.5, 31.5)
_N_GATES = 8 * (len(_CONFIDENCE_STEPS) + 1) ** 2
_MAX_LOG_ODDS = 16
_N_KNOTS = 2 * _MAX_LOG_ODDS + 2
_N_WEIGHTS = _N_GATES * N_PREDICTORS
_N_PARAMETERS = _N_WEIGHTS + 256 * _N_KNOTS

_CHUNK_BYTES = 2 << 20
_GRAMS_PER_BATCH = 4096
_GRAMS_PER_SHARD = 200_000
_STEPS_PER_PASS = 400
_PASSES = 2
_LEARNING_RATE = 0.08


@dataclass(frozen=True)
class MixerOptions:
    """The broadcast is limited to 2^``table_bits`` 8-byte words; the remaining counts are joined, so this limit never
    affects the result. During scoring, each text's weights are updated every ``block_bytes`` bytes with learning
    rate ``adaptation_rate``. ``fold_case`` lowercases ASCII letters.
    """

    table_bits: int = 22
    block_bytes: int = 128
    adaptation_rate: float = 0.2
    fold_case: bool = True


def _extract_grams(texts: pa.Array, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed 5-gram (symbol in the top byte) per byte and end-of-text symbol, and the per-text offsets."""
    joined = (_BOUNDARY * MAX_ORDER).join([b"", *texts.to_pylist(), b""])
    data = joined.lower() if fold_case else joined
    lengths = pc.binary_length(texts).to_numpy() + 1
    windows = np.ndarray(len(data) - 7, "<i8", data, strides=(1,)) & (
        (1 << 8 * N_PREDICTORS) - 1
    )
    return windows[
        concat_ranges(lengths_to_offsets(lengths + MAX_ORDER - 1)[:-1], lengths)
    ], lengths_to_offsets(lengths)


def _factorize_grams(
    texts: pa.Array, fold_case: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode ``_extract_grams`` output into distinct grams, per-position indices and per-text offsets."""
    grams, offsets = _extract_grams(texts, fold_case)
    encoded = pc.dictionary_encode(pa.array(grams))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), offsets


def _split_symbol_bits(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit prefix (with a leading sentinel 1) and the value of all eight bits of each gram's symbol."""
    symbols = grams[:, None] >> 8 * MAX_ORDER | 256
    return symbols >> np.arange(8, 0, -1), symbols >> np.arange(7, -1, -1) & 1


def _predict(
    counts: CountTable, grams: np.ndarray, leave_out: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's log-odds for the observed bits, and the gate (weight set index) for each bit."""
    matches, mismatches = counts.bit_counts(grams)
    matches -= np.float32(leave_out)
    totals = matches[-2:] + mismatches[-2:]
    order3_confidence, order4_confidence = sum(
        totals > threshold for threshold in _CONFIDENCE_STEPS
    )
    gates = (
        order4_confidence * (len(_CONFIDENCE_STEPS) + 1) + order3_confidence
    ) * 8 + np.arange(8)
    return (
        np.moveaxis(
            np.log((matches + _PSEUDO_COUNT) / (mismatches + _PSEUDO_COUNT)), 0, -1
        ),
        gates,
    )


def _odds_against(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))


def _knots(grams: np.ndarray, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the two adjacent probability map knots for each bit, and their signed interpolation weights.

    The map is indexed by the log-odds of a 1, which don't leak the observed bit; only the sign depends on that bit.
    """
    prefixes, bits = _split_symbol_bits(grams)
    sign = (2 * bits - 1).astype(np.float32)
    position = np.clip(sign * log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) + _MAX_LOG_ODDS
    lower = np.floor(position)
    knots = prefixes * _N_KNOTS + lower.astype(np.int64)
    upper_weight = sign * (position - lower)
    return np.stack([knots, knots + 1]), np.stack([sign - upper_weight, upper_weight])


class Mixer(NamedTuple):
    """Mixer parameters. ``weights`` has one row per gate. ``corrections`` is the probability map: adjustments to the
    mixed log-odds, indexed by the current byte's bit prefix and those log-odds. Both are views of one parameter vector.
    """

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> "Mixer":
        return cls(
            parameters[:_N_WEIGHTS].reshape(_N_GATES, N_PREDICTORS),
            parameters[_N_WEIGHTS:],
        )

    def correction(self, knots: np.ndarray, knot_weights: np.ndarray) -> np.ndarray:
        return (self.corrections.take(knots) * knot_weights).sum(axis=0)

    def shares(self, counts: CountTable, grams: np.ndarray) -> np.ndarray:
        """Return each predictor's contribution to each bit's refined log-odds, plus a final zero row for padding."""
        contributions = np.zeros((len(grams) + 1, 8, N_PREDICTORS), np.float32)
        # Sorting groups grams that share lower-order contexts, which avoids repeated lookups.
        sort_indices = np.argsort(grams)
        for start in range(0, len(grams), _GRAMS_PER_BATCH):
            batch_indices = sort_indices[start : start + _GRAMS_PER_BATCH]
            batch_grams = grams[batch_indices]
            inputs, gates = _predict(counts, batch_grams)
            weighted = inputs * self.weights.take(gates, axis=0)
            correction = self.correction(
                *_knots(batch_grams, np.einsum("gbp->gb", weighted))
            )
            contributions[batch_indices] = (
                weighted + correction[:, :, None] / N_PREDICTORS
            )
        return contributions


def _fit_parameters(
    counts: CountTable, grams: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    """Fit the mixer weights and the probability map by minimizing log loss with mini-batch AdaGrad.

    Each bit is predicted from leave-one-out counts to prevent target leakage. Otherwise the highest-order context
    would always include the observed bit, and the mixer would overfit to it.
    """
    parameters = _initial_parameters()
    squared_gradient_sum = np.ones(_N_PARAMETERS)
    mixer = Mixer.of(parameters)
    for step in list(range(_STEPS_PER_PASS)) * _PASSES:
        batch_grams, sample_weights = (
            grams[step::_STEPS_PER_PASS],
            occurrences[step::_STEPS_PER_PASS, None],
        )
        inputs, gates = _predict(counts, batch_grams, leave_out=1)
        mixed = (inputs * mixer.weights[gates]).sum(axis=2)
        knots, knot_weights = _knots(batch_grams, mixed)
        refined = mixed + mixer.correction(knots, knot_weights)
        mixed_error, refined_error = (
            sample_weights / (1 + 1 / _odds_against(log_odds))
            for log_odds in (mixed, refined)
        )
        gradient_terms = (
            (
                gates[:, :, None] * N_PREDICTORS + np.arange(N_PREDICTORS),
                inputs * mixed_error[:, :, None],
            ),
            (_N_WEIGHTS + knots, knot_weights * refined_error),
        )
        gradient = sum(
            np.bincount(indices.ravel(), values.ravel(), _N_PARAMETERS)
            for indices, values in gradient_terms
        )
        squared_gradient_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return parameters


def _initial_parameters() -> np.ndarray:
    """Return a parameter vector with uniform weights and zero corrections."""
    return np.where(np.arange(_N_PARAMETERS) < _N_WEIGHTS, 1 / N_PREDICTORS, 0.0)


def code_lengths(
    texts: pa.Array, counts: CountTable, mixer: Mixer, options: MixerOptions
) -> np.ndarray:
    """Return each text's code length in bits, including end-of-text. Texts are batched but adapt independently."""
    distinct_grams, gram_indices, offsets = _factorize_grams(texts, options.fold_case)
    # Arrow's memory pool would otherwise retain the hash table's memory, which NumPy can't reuse.
    pa.default_memory_pool().release_unused()
    contributions = mixer.shares(counts, distinct_grams)

    nats = np.zeros(len(texts))
    gains = np.ones((len(texts), N_PREDICTORS, 1), np.float32)
    active_rows = np.arange(len(texts))
    block_start = 0
    while len(active_rows):
        for rows in np.array_split(
            active_rows,
            math.ceil(len(active_rows) * options.block_bytes / (2 * _GRAMS_PER_BATCH)),
        ):
            positions = (
                offsets[rows, None] + block_start + np.arange(options.block_bytes)
            )
            in_bounds = positions < offsets[rows + 1, None]
            block = contributions.take(
                np.where(in_bounds, gram_indices.take(positions, mode="clip"), -1),
                axis=0,
            )
            block = block.reshape(len(rows), 8 * options.block_bytes, N_PREDICTORS)
            odds = _odds_against(block @ gains[rows])
            nats[rows] += np.log1p(odds).sum(axis=(1, 2), dtype=float) - 8 * math.log(
                2
            ) * (~in_bounds).sum(axis=1)
            gradient = block.mT @ (odds / (1 + odds)) / block.shape[1]
            gains[rows] += options.adaptation_rate * np.clip(gradient, -1, 1)
        block_start += options.block_bytes
        active_rows = active_rows[
            offsets[active_rows] + block_start < offsets[active_rows + 1]
        ]
    return nats / math.log(2)


def _count_grams(docs: DataFrame, fold_case: bool) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            grams, counts = np.unique(
                _extract_grams(chunk["text"], fold_case)[0], return_counts=True
            )
            yield pa.record_batch({"gram": grams, "n": counts})

    partial_counts = (
        keyed_bytes(docs)
        .select("text")
        .mapInArrow(count_partition, "gram bigint, n bigint")
    )
    return materialize(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts"
    )


def _train_mixer(
    gram_counts: DataFrame, frequent_counts: Broadcast, rare_counts: DataFrame | None
) -> Mixer:
    """Train on each shard of the grams and average the parameters. Sharding depends on the data, not cluster size."""
    n_shards = gram_counts.count() // _GRAMS_PER_SHARD + 1

    def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "shard"):
            for start, end in pairwise(
                [*run_starts(batch["shard"].to_numpy()), len(batch)]
            ):
                yield batch[start:end]

    def get_grams(shard: pa.RecordBatch) -> np.ndarray:
        return shard["gram"].to_numpy()

    def fit_shard(shard: pa.RecordBatch, counts: CountTable) -> pa.RecordBatch:
        delta = (
            _fit_parameters(counts, get_grams(shard), shard["n"].to_numpy())
            - _initial_parameters()
        )
        return pa.record_batch({"parameter": np.arange(_N_PARAMETERS), "change": delta})

    sharded = gram_counts.withColumn(
        "shard", pmod(xxhash64("gram"), lit(n_shards)).cast("int")
    )
    shuffled = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", xxhash64("gram")
    )
    deltas = map_with_counts(
        shuffled,
        frequent_counts,
        rare_counts,
        iter_shards,
        get_grams,
        fit_shard,
        "parameter bigint, change double",
    )
    delta_sums = (
        deltas.groupBy("parameter").agg(F.sum("change").alias("change")).toArrow()
    )
    delta = np.bincount(
        delta_sums["parameter"].to_numpy(),
        delta_sums["change"].to_numpy(),
        _N_PARAMETERS,
    )
    return Mixer.of((_initial_parameters() + delta / n_shards).astype(np.float32))


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted context-mixing model. ``counts`` holds the frequent contexts, and ``rare`` holds the rest, if any."""

    counts: Broadcast
    rare: DataFrame | None
    mixer: Mixer
    options: MixerOptions

    @classmethod
    def fit(
        cls, docs: DataFrame, options: MixerOptions = MixerOptions()
    ) -> "ContextMixingModel":
        """Fit on the full text of every row, including duplicates. With empty input, every bit has probability 0.5."""
        gram_counts = _count_grams(docs, options.fold_case)
        frequent_counts, rare_counts = count_contexts(
            gram_counts, 8 << options.table_bits
        )
        return cls(
            frequent_counts,
            rare_counts,
            _train_mixer(gram_counts, frequent_counts, rare_counts),
            options,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_key``, ``doc_id``, ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability`` per row.

        End-of-text is encoded as an extra byte, so the probabilities of all texts sum to at most 1, and a null or
        empty text is scored on that symbol alone. Long texts are not truncated. Rows are scored independently, so null
        IDs and duplicate rows are preserved. Empty input gives an empty result, and other columns are ignored.
        """
        mixer, options = self.mixer, self.options

        def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return text_chunks(batches, _CHUNK_BYTES)

        def get_grams(chunk: pa.RecordBatch) -> np.ndarray:
            return pc.unique(
                _extract_grams(chunk["text"], options.fold_case)[0]
            ).to_numpy()

        def score_chunk(chunk: pa.RecordBatch, counts: CountTable) -> pa.RecordBatch:
            bits = code_lengths(chunk["text"], counts, mixer, options)
            n_bytes = pc.binary_length(chunk["text"]).cast("int64")
            return pa.record_batch(
                {DOC_KEY: chunk[DOC_KEY], "n_bytes": n_bytes, "bits": bits}
            )

        schema = f"{DOC_KEY_FIELD}, n_bytes bigint, bits double"
        scored = map_with_counts(
            keyed_bytes(docs),
            self.counts,
            self.rare,
            iter_chunks,
            get_grams,
            score_chunk,
            schema,
        )
        return scored.withColumns(
            {
                "doc_id": col(f"{DOC_KEY}.doc_id"),
                "bits_per_byte": col("bits") / (col("n_bytes") + 1),
                "log10_probability": -math.log10(2) * col("bits"),
            }
        )
