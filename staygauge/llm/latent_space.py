"""TF-IDF passage vectors and their latent space, computed by a distributed randomised SVD (Halko et al., 2011).

Input texts are encoded as term ids, with 0 for out-of-vocabulary (OOV) words. The passage matrix is never materialized:
each task recomputes its own rows, and only aggregates that scale with the vocabulary size are collected.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staygauge.llm import batches as arrays
from staygauge.operators.array_sums import sum_over_partitions

TERM_TYPE = np.uint32

# Cap the IDF so rare words get equal weight. Otherwise a passage leaked into many documents would be down-weighted.
MAX_IDF = 6.0

_CHUNK_BYTES = 4 << 20
_ROWS_IN_CACHE = 32
_OVERSAMPLING = 8


class Passages(NamedTuple):
    """Sliding windows over texts, each with its text index, start offset, sorted terms and term counts.

    A term's count is stored at its first position in the sorted window.
    """

    text_no: np.ndarray
    start: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def cut(
        cls, terms: np.ndarray, offsets: np.ndarray, width: int, stride: int
    ) -> "Passages":
        """Split texts into windows of ``width`` words, starting every ``stride`` words.

        The last window is aligned with the end of its text, so only texts shorter than ``width`` give partial windows.
        """
        lengths = np.diff(offsets)
        last_starts = np.maximum(lengths - width, 0)
        n_windows = np.where(lengths > 0, -(-last_starts // stride) + 1, 0)
        text_idx = np.repeat(np.arange(len(lengths)), n_windows)
        start = np.minimum(
            arrays.concat_ranges(np.zeros_like(n_windows), n_windows) * stride,
            last_starts[text_idx],
        )

        padded = np.concatenate([terms, np.zeros(width, terms.dtype)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)[
            offsets[text_idx] + start
        ]
        is_padding = np.arange(width) >= lengths[text_idx, None]
        windows[is_padding] = 0
        windows.sort(axis=1)
        is_run_start = np.ones(windows.shape, bool)
        is_run_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
        counts = np.zeros(windows.shape, np.float32)
        counts[is_run_start] = arrays.run_lengths(
            np.flatnonzero(is_run_start), windows.size
        )
        counts[:, 0] -= is_padding.sum(axis=1)
        return cls(text_idx, start, windows, counts)

    def weighted(self, idf: np.ndarray) -> "TfIdfRows":
        """Return normalised TF-IDF vectors. OOV words have no column, but each adds to the norm like a rare word."""
        weights = (np.log(np.maximum(self.counts, 1)) + (self.counts > 0)) * idf[
            self.terms
        ]
        oov_counts = np.where(self.terms[:, 0] == 0, self.counts[:, 0], 0)
        norms = np.sqrt(
            np.einsum("ij,ij->i", weights, weights) + oov_counts * MAX_IDF**2
        )
        return TfIdfRows(self.terms, weights / norms[:, None], norms)


class TfIdfRows(NamedTuple):
    """A sparse TF-IDF matrix with a fixed number of entries per row, plus each row's norm before normalisation."""

    terms: np.ndarray
    weights: np.ndarray
    norms: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        product = np.empty((len(self.terms), 1, dense.shape[1]), np.float32)
        for start in range(0, len(product), _ROWS_IN_CACHE):
            rows = slice(start, start + _ROWS_IN_CACHE)
            np.matmul(
                self.weights[rows, None, :],
                dense.take(self.terms[rows], axis=0),
                out=product[rows],
            )
        return product[:, 0]

    def add_transposed_times(self, dense: np.ndarray, total: np.ndarray) -> None:
        entries = np.flatnonzero(self.weights)
        entries = entries[np.argsort(self.terms.take(entries))]
        terms = self.terms.take(entries)
        weights = self.weights.take(entries)
        rows = entries // self.terms.shape[1]
        starts = arrays.run_starts(terms).tolist()
        for start, end in zip(starts, [*starts[1:], len(terms)]):
            total[terms[start]] += weights[start:end] @ dense.take(
                rows[start:end], axis=0
            )


def term_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (chunk, unpacked term ids, text offsets) from batches with a packed ``terms`` column."""
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES, "terms"):
        yield chunk, *arrays.unpack(chunk["terms"], TERM_TYPE)


def _split_into_passages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[Passages]:
    return (
        Passages.cut(terms, offsets, width, width)
        for _, terms, offsets in term_chunks(batches)
    )


def passage_frequencies(corpus: DataFrame, n_terms: int, width: int) -> np.ndarray:
    """Count the corpus passages containing each term. Index 0 holds the total number of passages."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        frequencies = np.zeros(n_terms)
        for passages in _split_into_passages(batches, width):
            frequencies[1:] += np.bincount(
                passages.terms[passages.counts > 0], minlength=n_terms
            )[1:]
            frequencies[0] += len(passages.terms)
        return frequencies

    return sum_over_partitions(corpus.select("terms"), count_partition, (n_terms,))


def inverse_frequencies(frequencies: np.ndarray) -> np.ndarray:
    idf = np.minimum(
        1 + np.log((1 + frequencies[0]) / (1 + frequencies)), MAX_IDF
    ).astype(np.float32)
    idf[0] = 0
    return idf


def latent_basis(
    corpus: DataFrame,
    n_passages: float,
    queries: TfIdfRows,
    idf: np.ndarray,
    rank: int,
    seed: int,
) -> np.ndarray:
    """Compute the top right singular vectors of A, the corpus passages stacked on the queries.

    The corpus and the query set get equal total weight. The first pass multiplies a random matrix by A'A to estimate
    the range. The second projects A onto that range, where its Gram matrix is small enough to decompose directly.
    """
    width, n_terms = queries.terms.shape[1], len(idf)
    sc = corpus.sparkSession.sparkContext
    terms = corpus.select("terms")

    def compute_weighted_sum(
        accumulate, dense: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        broadcast_dense = sc.broadcast(dense)

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(shape)
            for passages in _split_into_passages(batches, width):
                accumulate(passages.weighted(idf), broadcast_dense.value, total)
            return total

        query_sum = np.zeros(shape)
        accumulate(queries, dense, query_sum)
        return sum_over_partitions(terms, sum_partition, shape) / max(
            n_passages, 1
        ) + query_sum / len(queries.terms)

    def accumulate_sketch(
        tfidf: TfIdfRows, probes: np.ndarray, total: np.ndarray
    ) -> None:
        tfidf.add_transposed_times(tfidf.times(probes), total)

    def accumulate_gram(
        tfidf: TfIdfRows, range_basis: np.ndarray, total: np.ndarray
    ) -> None:
        projected = tfidf.times(range_basis)
        total += projected.T @ projected

    n_probes = min(rank + _OVERSAMPLING, n_terms)
    probes = np.random.default_rng(seed).standard_normal(
        (n_terms, n_probes), np.float32
    )
    range_basis = np.ascontiguousarray(
        np.linalg.qr(compute_weighted_sum(accumulate_sketch, probes, probes.shape)).Q,
        np.float32,
    )
    eigenvectors = np.linalg.eigh(
        compute_weighted_sum(accumulate_gram, range_basis, (n_probes, n_probes))
    ).eigenvectors
    return (range_basis @ eigenvectors[:, ::-1][:, :rank]).astype(np.float32)
