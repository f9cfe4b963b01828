"""Batching and compression helpers that pack many rows into one value to cut Spark's per-row CPU and size overhead."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_MIN_FRAME_BYTES = 512


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller, but is never empty."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch[: batch_size - n_buffered])
            batch = batch[len(buffer[-1]) :]
            n_buffered = n_buffered + len(buffer[-1])
            if n_buffered == batch_size:
                yield pa.concat_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def compress_array(values: np.ndarray, n_frames: int = 1) -> bytes:
    """Compress an array losslessly with zstd, byte-shuffling it first so that similar bytes are adjacent.

    Use ``n_frames`` to compress equal-length segments of the shuffled bytes separately when their distributions differ.
    """
    byte_planes = (
        np.ravel(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    )
    frame_size = len(byte_planes) // n_frames
    frames = (
        (
            byte_planes[i : i + frame_size]
            for i in range(0, len(byte_planes), frame_size)
        )
        if frame_size >= _MIN_FRAME_BYTES
        else [byte_planes]
    )
    return b"".join(
        [
            len(byte_planes).to_bytes(8),
            *(pa.compress(frame, "zstd", asbytes=True) for frame in frames),
        ]
    )


def decompress_array(compressed: bytes, dtype) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array."""
    byte_planes = pa.decompress(
        memoryview(compressed)[8:], int.from_bytes(compressed[:8]), "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.ravel()
        .view(dtype)
    )
