"""Exact next-byte counts for each context of 0 to 4 bytes.

The number of contexts grows with the corpus, so only the most frequent are broadcast. The rest stay in a DataFrame
that is joined to each chunk's distinct missing contexts. Contexts are never pruned and their keys never collide.

Bit layout, from most to least significant: a gram packs a symbol and its four preceding bytes; a key packs the
context order, the context bytes and the symbol.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    length,
    shiftleft,
    shiftright,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from staygauge.llm.batches import lengths_to_offsets
from staygauge.sources.workspace import materialize

MAX_ORDER = 4

_BYTES_PER_KEY = 16


def _context_keys(grams: np.ndarray) -> np.ndarray:
    """Return the packed key of each gram for every context order."""
    orders = np.arange(MAX_ORDER + 1)[:, None]
    return (
        orders << 32 | (grams & 0xFFFFFFFF) >> 8 * (MAX_ORDER - orders)
    ) << 8 | grams >> 32


class CountTable(NamedTuple):
    """Sorted ``keys`` and the prefix sums of their counts (``totals``). ``rest`` holds any additional contexts."""

    keys: np.ndarray
    totals: np.ndarray
    rest: "CountTable | None" = None

    @classmethod
    def of(cls, contexts: pa.Table) -> "CountTable":
        entries = pc.list_flatten(contexts["followers"])
        keys, counts = (
            pc.struct_field(entries, name).to_numpy() for name in ("key", "n")
        )
        sort_indices = np.argsort(keys)
        return cls(keys[sort_indices], lengths_to_offsets(counts[sort_indices]))

    def _total_below(self, keys: np.ndarray) -> np.ndarray:
        prefix_sums = self.totals.take(np.searchsorted(self.keys, keys))
        return (
            prefix_sums
            if self.rest is None
            else prefix_sums + self.rest._total_below(keys)
        )

    def lacking(self, grams: np.ndarray) -> np.ndarray:
        """Return the distinct contexts of ``grams`` that are missing from the table."""
        contexts = np.unique(_context_keys(grams) >> 8)
        return contexts[
            self._total_below(contexts << 8) == self._total_below((contexts + 1) << 8)
        ]

    def bit_counts(self, grams: np.ndarray) -> np.ndarray:
        """Return the counts of the observed bit and of its complement, each indexed by order, gram and bit position.

        Symbols that share a bit prefix form a contiguous key range, and each additional bit halves that range.
        """
        keys, inverse_indices = np.unique(
            _context_keys(grams).ravel(), return_inverse=True
        )
        low = self._total_below(keys & ~255)
        high = self._total_below((keys | 255) + 1)
        counts = np.empty((2, len(keys), 8), np.float32)
        for bit_index, shift in enumerate(range(7, -1, -1)):
            middle = self._total_below((keys >> shift | 1) << shift)
            is_one = (keys >> shift & 1) == 1
            total = high - low
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
            counts[0, :, bit_index], counts[1, :, bit_index] = high - low, total - (
                high - low
            )
        return counts.take(inverse_indices.reshape(MAX_ORDER + 1, len(grams)), axis=1)


def count_contexts(
    gram_counts: DataFrame, max_broadcast_bytes: int
) -> tuple[Broadcast, DataFrame | None]:
    """Aggregate (``gram``, ``n``) rows into a broadcast ``CountTable`` of frequent contexts, plus any rare contexts."""
    history = col("gram").bitwiseAND(0xFFFFFFFF)
    symbol = shiftright("gram", 32)
    keys = [
        shiftleft(shiftright(history, 8 * (MAX_ORDER - order)) + (order << 32), 8)
        + symbol
        for order in range(MAX_ORDER + 1)
    ]
    key_counts = (
        gram_counts.select(explode(array(*keys)).alias("key"), "n")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    by_context = key_counts.groupBy(shiftright("key", 8).alias("context")).agg(
        length(F.bin(F.sum("n"))).alias("magnitude"),
        collect_list(struct("key", "n")).alias("followers"),
    )
    contexts = materialize(by_context, "context-counts")
    buckets = sorted(
        contexts.groupBy("magnitude")
        .agg(F.sum(size("followers")).alias("n_keys"))
        .collect()
    )
    max_keys = max_broadcast_bytes // _BYTES_PER_KEY
    excluded_magnitudes = [
        bucket.magnitude
        for i, bucket in enumerate(buckets)
        if sum(b.n_keys for b in buckets[i:]) > max_keys
    ]
    is_rare = col("magnitude") <= max(excluded_magnitudes, default=0)
    frequent_counts = CountTable.of(
        contexts.where(~is_rare).select("followers").toArrow()
    )
    return gram_counts.sparkSession.sparkContext.broadcast(frequent_counts), (
        contexts.where(is_rare) if excluded_magnitudes else None
    )


def map_with_counts(
    df: DataFrame,
    frequent_counts: Broadcast,
    rare_counts: DataFrame | None,
    iter_chunks: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    get_grams: Callable[[pa.RecordBatch], np.ndarray],
    process_chunk: Callable[[pa.RecordBatch, CountTable], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``process_chunk`` to each chunk of ``df``, passing the counts for all contexts of the chunk's grams.

    No shuffle is needed when there are no rare contexts. Context lookups are deduplicated within each chunk.
    """
    if rare_counts is None:
        return df.mapInArrow(
            lambda batches: (
                process_chunk(chunk, frequent_counts.value)
                for chunk in iter_chunks(batches)
            ),
            schema,
        )

    def add_missing_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_no, chunk in enumerate(
            iter_chunks(batches), TaskContext.get().partitionId() << 32
        ):
            missing = frequent_counts.value.lacking(get_grams(chunk))
            row_indices = np.arange(len(chunk))
            missing_column = pa.ListArray.from_arrays(
                lengths_to_offsets((row_indices == 0) * len(missing)), missing
            )
            extra_columns = {
                "chunk_no": np.full(len(chunk), chunk_no),
                "place": row_indices,
                "lacking": missing_column,
            }
            yield pa.record_batch(
                dict(zip(chunk.column_names, chunk.columns)) | extra_columns
            )

    def process_cogroup(chunk_rows: pa.Table, contexts: pa.Table) -> pa.Table:
        chunk = pa.concat_batches(chunk_rows.sort_by("place").to_batches())
        return pa.Table.from_batches(
            [
                process_chunk(
                    chunk, frequent_counts.value._replace(rest=CountTable.of(contexts))
                )
            ]
        )

    chunk_schema = (
        StructType(list(df.schema)).add("chunk_no", LongType()).add("place", LongType())
    )
    chunked_df = materialize(
        df.mapInArrow(
            add_missing_contexts, chunk_schema.add("lacking", ArrayType(LongType()))
        ),
        "chunks",
    )
    lookup_keys = chunked_df.select(
        col("chunk_no").alias("asker"), explode("lacking").alias("context")
    )
    matched_counts = lookup_keys.join(rare_counts, "context").select(
        "asker", "followers"
    )
    return (
        chunked_df.drop("lacking")
        .groupBy("chunk_no")
        .cogroup(matched_counts.groupBy("asker"))
        .applyInArrow(process_cogroup, schema)
    )
