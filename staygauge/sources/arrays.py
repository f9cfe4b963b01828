"""Read and write a model's NumPy arrays, stored alongside its JSON metadata."""

import io
from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession

from staygauge.sources.sinks import write_table
from staygauge.sources.tables import create_small_table

_SCHEMA = "piece int, content binary"
_CHUNK_BYTES = 8 << 20


def write_arrays(spark: SparkSession, path: str, arrays: Sequence[np.ndarray]) -> None:
    """Write the arrays as a single ``.npz`` archive to a Parquet table, one chunk per row."""
    archive = io.BytesIO()
    np.savez(archive, *arrays)
    content = archive.getvalue()
    chunks = (
        content[start : start + _CHUNK_BYTES]
        for start in range(0, len(content), _CHUNK_BYTES)
    )
    write_table(create_small_table(spark, enumerate(chunks), _SCHEMA), path)


def read_arrays(spark: SparkSession, path: str) -> list[np.ndarray]:
    chunks = spark.read.schema(_SCHEMA).parquet(path).toArrow().sort_by("piece")
    with np.load(io.BytesIO(b"".join(chunks["content"].to_pylist()))) as archive:
        return [archive[name] for name in archive.files]
