"""Split texts into segments so that identical byte windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the fixed-length substring whose first four bytes have the smallest hash. It depends
only on the window's content. Adjacent windows usually share an anchor, and each such run forms one segment.
"""

from typing import NamedTuple

import numpy as np

from staygauge.llm.batches import owners, concat_ranges, run_lengths, run_starts

MAX_WINDOWS_PER_PIECE = 27
WORD_BYTES = 8

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_MULTIPLIER = np.uint32(0x9E3779B1)
# Anchors are computed in chunks small enough to fit in the CPU cache and be indexed with 16 bits.
_PLACES = np.arange(1 << 16, dtype=np.uint32)
_PLACE_MASK = _PLACES[-1]
_CORE_STEP = 7
CORES_PER_SEGMENT = -(-MAX_WINDOWS_PER_PIECE // _CORE_STEP)


class Pieces(NamedTuple):
    """Parallel arrays holding each segment's text index, byte offset in the concatenated texts, length, anchor hash
    and anchor offset.
    """

    text_no: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    anchor_start: np.ndarray

    def where(self, selection: np.ndarray) -> "Pieces":
        return Pieces(*(column[selection] for column in self))


def sliding_uint64_view(content: np.ndarray) -> np.ndarray:
    """Return a zero-copy view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(len(content) - WORD_BYTES + 1, np.uint64, content, strides=(1,))


def word_offsets(n_bytes: int) -> list[int]:
    """Return the offsets of the 8-byte words needed to cover ``n_bytes``."""
    return [*range(0, n_bytes - WORD_BYTES, WORD_BYTES), n_bytes - WORD_BYTES]


def _substring_hashes(
    content: np.ndarray, starts: np.ndarray, n_bytes: int
) -> np.ndarray:
    if not len(starts):
        return np.empty(0, np.int64)
    words = sliding_uint64_view(content)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in word_offsets(n_bytes):
        hashes += words[offset:][starts]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 29
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _anchor_length(window_bytes: int) -> int:
    return max(WORD_BYTES, window_bytes - MAX_WINDOWS_PER_PIECE + 1)


def _anchor_positions(content: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return the start offset of each window's anchor, choosing the leftmost on ties."""
    n_windows = len(content) - window_bytes + 1
    n_candidates = window_bytes - _anchor_length(window_bytes) + 1
    prefixes = np.ndarray(
        n_windows + n_candidates - 1, np.uint32, content, strides=(1,)
    )
    positions = np.empty(n_windows, np.int32)
    step = len(_PLACES) - n_candidates + 1
    for chunk_start in range(0, n_windows, step):
        sort_keys = (
            prefixes[chunk_start : chunk_start + len(_PLACES)] * _SHORT_MULTIPLIER
        )
        sort_keys &= ~_PLACE_MASK
        sort_keys |= _PLACES[: len(sort_keys)]
        chunk_offsets = _sliding_minimum(sort_keys, n_candidates) & _PLACE_MASK
        np.add(
            chunk_offsets.view(np.int32),
            chunk_start,
            out=positions[chunk_start : chunk_start + step],
        )
    return positions


def split_segments(
    content: np.ndarray,
    bounds: np.ndarray,
    window_bytes: int,
    start_mask: np.ndarray | None = None,
) -> Pieces:
    """Split the texts delimited by ``bounds`` into segments. Each window within a text belongs to exactly one.

    If ``start_mask`` is given, return only the segments that start at a byte offset where it is true.
    """
    if len(content) < window_bytes:
        return Pieces(*np.empty((5, 0), np.int64))
    anchor_positions = _anchor_positions(content, window_bytes)
    tail_lengths = np.minimum(np.diff(bounds), window_bytes - 1)
    cross_boundary_starts = concat_ranges(bounds[1:] - tail_lengths, tail_lengths)
    anchor_positions[
        cross_boundary_starts[cross_boundary_starts < len(anchor_positions)]
    ] = -1

    starts = run_starts(anchor_positions)
    lengths = run_lengths(starts, len(anchor_positions)) + window_bytes - 1
    selected = np.flatnonzero(
        (anchor_positions[starts] >= 0) & (start_mask is None or start_mask[starts])
    )
    starts = starts[selected]
    lengths = lengths[selected]
    anchor_starts = anchor_positions[starts].astype(np.int64)
    anchor_hashes = _substring_hashes(
        content, anchor_starts, _anchor_length(window_bytes)
    )
    return Pieces(
        owners(np.searchsorted(starts, bounds)),
        starts,
        lengths,
        anchor_hashes,
        anchor_starts,
    )


def concat_segment_bytes(content: np.ndarray, segments: Pieces) -> np.ndarray:
    """Concatenate the bytes of all segments."""
    max_length = int(segments.length.max(initial=1))
    rows = np.lib.stride_tricks.sliding_window_view(
        np.pad(content, (0, max_length)), max_length
    )[segments.start]
    return rows[np.tri(max_length + 1, max_length, -1, bool)[segments.length]]


def hash_segments(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Hash each segment using its first and last windows, which together cover all of its bytes."""
    first, last = (
        _substring_hashes(content, pos, window_bytes)
        for pos in (starts, starts + lengths - window_bytes)
    )
    return (first + lengths) * _MULTIPLIER.view(np.int64) + last


def _hash_cores(
    content: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchor_starts: np.ndarray,
    window_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the candidate cores contained in each segment, and the hashes of those cores.

    Cores are substrings that start at a fixed stride backward from the anchor and are just short enough that every
    window contains one. Identical windows have the same relative anchor offset, so they contain identical cores.
    """
    n_candidates = window_bytes - _anchor_length(window_bytes) + 1
    step = min(_CORE_STEP, n_candidates)
    core_bytes = window_bytes - step + 1
    core_starts = anchor_starts[:, None] - np.arange(0, n_candidates, step)
    in_bounds = (core_starts >= starts[:, None]) & (
        core_starts + core_bytes <= ends[:, None]
    )
    return in_bounds, _substring_hashes(content, core_starts[in_bounds], core_bytes)


def core_fingerprints(
    content: np.ndarray, segments: Pieces, window_bytes: int
) -> np.ndarray:
    """Return a 16-bit fingerprint for each candidate core of each segment, or 0 if the core is out of bounds.

    Segments that share a window have at least one nonzero fingerprint in common.
    """
    in_bounds, hashes = _hash_cores(
        content,
        segments.start,
        segments.start + segments.length,
        segments.anchor_start,
        window_bytes,
    )
    fingerprints = np.zeros((len(in_bounds), CORES_PER_SEGMENT), np.uint16)
    fingerprints[:, : in_bounds.shape[1]][in_bounds] = np.maximum(
        (hashes >> 48).astype(np.uint16), 1
    )
    return fingerprints


def may_share_windows(
    content: np.ndarray, bounds: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Flag the segments delimited by ``bounds`` that may share a window with another, with no false negatives."""
    anchor_starts = _anchor_positions(content, window_bytes)[bounds[:-1]]
    in_bounds, hashes = _hash_cores(
        content, bounds[:-1], bounds[1:], anchor_starts, window_bytes
    )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = np.zeros(in_bounds.shape, bool)
    shared[in_bounds] = counts[inverse] > 1
    return shared.any(axis=1)
