"""An append-only Parquet table of numbered batches, giving exactly-once writes across job restarts."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from staygauge.sources import storage

BATCH_COLUMN = "_batch"
PARTS_PER_COMPACTION = 8


class Part(NamedTuple):
    """A committed directory holding ``span`` consecutive batches, starting at batch ``first``."""

    first: int
    span: int
    path: str


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc(BATCH_COLUMN))
    )
    return df.withColumn("_age", recency_rank).where("_age = 1").drop("_age")


@dataclass(frozen=True)
class BatchedTable:
    """A table of batches with consecutive IDs starting at 0. Each write attempt uses its own directory and is
    committed once Spark writes the ``_SUCCESS`` marker.

    Compaction is tiered: eight batches merge into one part, eight such parts into a larger one, and so on. Both the
    number of directories read and the number of rewrites per row therefore grow logarithmically with the batch count.
    Nothing is deleted, so compaction can safely fail at any point; parts superseded by a larger one can be expired.
    """

    spark: SparkSession
    path: str

    @property
    def checkpoint_path(self) -> str:
        """Checkpoint location for a stream writing to this table. The checkpoint is only valid with this table."""
        return f"{self.path}/_checkpoint"

    def _part(self, first_batch_id: int, span: int) -> Part | None:
        markers = storage.glob(
            self.spark,
            f"{self.path}/span-{span}/from-{first_batch_id}/attempt-*/_SUCCESS",
        )
        return (
            Part(first_batch_id, span, min(markers).removesuffix("/_SUCCESS"))
            if markers
            else None
        )

    def parts(self) -> list[Part]:
        """Return the fewest committed parts that cover every batch exactly once, oldest and largest first."""
        names = storage.list_names(self.spark, self.path)
        spans = sorted(
            (
                int(name.removeprefix("span-"))
                for name in names
                if name.startswith("span-")
            ),
            reverse=True,
        )
        parts, next_batch_id = [], 0
        for span in spans:
            while part := self._part(next_batch_id, span):
                parts.append(part)
                next_batch_id += span
        return parts

    def batch_count(self) -> int:
        return sum(part.span for part in self.parts())

    def has_batch(self, batch_id: int) -> bool:
        return batch_id < self.batch_count()

    def _write(self, df: DataFrame, first_batch_id: int, span: int) -> Part:
        df.write.parquet(
            f"{self.path}/span-{span}/from-{first_batch_id}/attempt-{uuid.uuid4().hex[:12]}"
        )
        if not (part := self._part(first_batch_id, span)):
            raise RuntimeError(
                f"The output committer left no _SUCCESS marker under {self.path}"
            )
        return part

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` as batch ``batch_id``. Idempotent: a batch that is already committed is skipped."""
        n_batches = self.batch_count()
        if batch_id > n_batches:
            raise ValueError(
                f"Batch {batch_id} can't follow the {n_batches} batches at {self.path}"
            )
        if batch_id == n_batches:
            self._write(
                df.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint")), batch_id, 1
            )

    def compact(self, keys: Sequence[str] = ()) -> None:
        """Merge each full group of parts with the same span. With ``keys``, keep only the latest row per key."""
        parts = self.parts()
        while groups := [
            slice(start, start + PARTS_PER_COMPACTION)
            for start, (first_part, last_part) in enumerate(
                zip(parts, parts[PARTS_PER_COMPACTION - 1 :])
            )
            if first_part.span == last_part.span
        ]:
            df, (first_batch_id, span, _) = (
                self._read(parts[groups[0]]),
                parts[groups[0].start],
            )
            compacted_df = (
                _get_latest_records(df, keys) if keys else df.hint("rebalance")
            )
            parts[groups[0]] = [
                self._write(compacted_df, first_batch_id, span * PARTS_PER_COMPACTION)
            ]

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"No batch has been stored at {self.path}")
        return self.spark.read.parquet(*(part.path for part in parts))

    def history(self) -> DataFrame:
        """Return the rows of all batches, with the batch ID in ``_batch``."""
        return self._read(self.parts())

    def rows(self) -> DataFrame:
        """Return the rows of all batches, without the batch ID."""
        return self.history().drop(BATCH_COLUMN)

    def rows_matching(self, incoming_df: DataFrame, join_key: str) -> DataFrame:
        """Return stored rows whose key is in ``incoming_df``. With few keys, the table is scanned but not shuffled."""
        return self.rows().join(
            incoming_df.select(join_key).distinct(), join_key, "left_semi"
        )

    def current(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row per key. Assumes each batch holds upserts, at most one per key."""
        return _get_latest_records(self.history(), keys).drop(BATCH_COLUMN)
