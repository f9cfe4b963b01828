"""Arrow and NumPy helpers for operators that process text in Python workers."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights,
                    cumulative_weights[start] - weights[start] + max_weight,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size so memory use scales with ``max_bytes`` or the longest text, not the row count."""
    for batch in batches:
        for row_slice in weighted_slices(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so no key spans batches. All but the last batch have at least ``min_rows``."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start and sum(map(len, buffered)) + last_group_start >= min_rows:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = [batch[last_group_start:]]
        else:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets, including the end, of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of a numeric array into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    data = np.ascontiguousarray(values).view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def unpack(values: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original numeric array and offsets."""
    data, byte_offsets = flatten_bytes(values)
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the length of each run, given the start indices and the total number of elements."""
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:]
    ends[-1:] = total_length
    return ends - starts
