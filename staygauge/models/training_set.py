"""Training data and its cached representations for learners."""

import threading
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id

from staygauge.columns import ROW_ID
from staygauge.models.binning import Binning, pack_bins, unpack_bins
from staygauge.models.design import DesignMatrix
from staygauge.models.shipments import pack_blocks
from staygauge.models.tree_nodes import LABEL_STEPS
from staygauge.operators.array_sums import as_matrix, sum_over_partitions
from staygauge.operators.encoder_fitting import summarise_label
from staygauge.operators.encoding import Encoding, LabelSummary
from staygauge.operators.partitioning import repartition_for_iteration
from staygauge.operators.target_transforms import TargetTransform, fit_transform
from staygauge.sources.workspace import truncate_lineage

LABEL = "label"
FEATURES = "features"

_BINNED_SCHEMA = "key bigint, label bigint, cells binary"


def _materialize(rows: DataFrame, label: str) -> DataFrame:
    # Import locally: pickling a learner by value captures this module's globals, and the scratch context isn't picklable.
    from staygauge.sources.workspace import materialize

    return materialize(rows, label)


def _materialize_binned(rows: DataFrame, map_func: Callable) -> DataFrame:
    return _materialize(rows.mapInArrow(map_func, _BINNED_SCHEMA), "binned")


class TrainingSet:
    """Labelled rows with their encoding and the derived representations that learners need.

    Each representation is built on first use, cached, and shared by all trials that train on these rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        encoding: Encoding,
        label: str,
        target_transform: str = "none",
    ):
        self.rows = rows
        self.encoding = encoding
        self.label = label
        self.target_transform = target_transform
        self._wider: TrainingSet | None = None
        self._forms = {}
        self._lock = threading.RLock()

    def _form(self, name: str, build: Callable[[], object]):
        with self._lock:
            if name not in self._forms:
                self._forms[name] = build()
            return self._forms[name]

    def restricted_to(self, columns: Iterable[str]) -> "TrainingSet":
        """Return the same rows with a subset of the features, reusing this set's representations where possible."""
        subset = TrainingSet(
            self.rows,
            self.encoding.restricted_to(columns),
            self.label,
            self.target_transform,
        )
        subset._wider = self
        return subset

    @property
    def is_learnable(self) -> bool:
        """Whether the data has at least one feature and two distinct label values."""
        return (
            bool(self.encoding.feature_names)
            and self.encoding.label.low != self.encoding.label.high
        )

    @property
    def transform(self) -> TargetTransform:
        return self._form(
            "transform",
            lambda: fit_transform(self.target_transform, self.rows, self.label),
        )

    @property
    def encoded(self) -> DataFrame:
        """A DataFrame of ``row_id``, the transformed ``label`` and the encoded feature columns."""

        def build() -> DataFrame:
            label_col = self.transform.forward(self.label).cast("double").alias(LABEL)
            return self.encoding.encode(self.rows).select(
                ROW_ID, label_col, *self.encoding.code_columns
            )

        return self._form("encoded", build)

    @property
    def label_summary(self) -> LabelSummary:
        """Summary statistics of the transformed label."""
        if self.target_transform == "none":
            return self.encoding.label
        return self._form("label_summary", lambda: summarise_label(self.encoded, LABEL))

    @property
    def shards(self) -> DataFrame:
        """The encoded rows, deterministically partitioned for iterative learners."""
        return repartition_for_iteration(
            self.encoded, ROW_ID, self.encoding.label.n_rows
        )

    @property
    def vectors(self) -> DataFrame:
        """A DataFrame of ``label`` and the ``features`` vector for MLlib."""

        def build() -> DataFrame:
            return truncate_lineage(
                self.encoding.with_vector(self.shards, FEATURES).select(LABEL, FEATURES)
            )

        return self._form("vectors", build)

    def binned(self, bins: int) -> DataFrame:
        """Return forest training rows: ``key``, ``label`` quantised from its minimum, and bin indices (``cells``)."""
        binning = Binning.of(self.encoding, bins)
        label_summary = self.label_summary
        label_min = label_summary.low
        steps_per_unit = LABEL_STEPS / (label_summary.high - label_summary.low)

        def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, labels, *codes = batch.columns
                quantised_labels = np.rint(
                    (labels.to_numpy() - label_min) * steps_per_unit
                ).astype(np.int64)
                packed_bins = pack_bins(binning.cells(as_matrix(codes)))
                yield pa.record_batch(
                    {
                        "key": keys.cast(pa.int64()),
                        "label": quantised_labels,
                        "cells": packed_bins,
                    }
                )

        def build() -> DataFrame:
            if self._wider:
                return self._wider._binned_columns(bins, self.encoding.used_columns)
            return _materialize_binned(self.encoded, bin_rows)

        return self._form(f"binned into {bins}", build)

    def _binned_columns(self, bins: int, columns: list[str]) -> DataFrame:
        feature_mask = np.isin(self.encoding.used_columns, columns)[
            Binning.of(self.encoding, bins).code_places
        ]

        def select_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield batch.set_column(
                    2, "cells", pack_bins(unpack_bins(batch["cells"])[:, feature_mask])
                )

        binned_df = self.binned(bins)
        return (
            binned_df
            if feature_mask.all()
            else _materialize_binned(binned_df, select_features)
        )

    def blocks(self, bins: int) -> DataFrame:
        """Return the ``binned`` rows packed into compressed blocks."""

        def build() -> DataFrame:
            return _materialize(
                pack_blocks(self.binned(bins), self.label_summary.n_rows), "blocks"
            )

        return self._form(f"blocks binned into {bins}", build)

    def to_predict(self, bins: int) -> DataFrame:
        """Return forest evaluation rows: a unique ``key``, the untransformed ``label``, and bin indices (``cells``)."""
        binning = Binning.of(self.encoding, bins)

        @arrow_udf("binary")
        def bin_features(*codes: pa.Array) -> pa.Array:
            return pack_bins(binning.cells(as_matrix(codes)))

        def build() -> DataFrame:
            packed_bins = bin_features(*self.encoding.code_columns).alias("cells")
            binned_df = self.encoding.encode(self.rows).select(
                col(self.label).alias(LABEL), packed_bins
            )
            return _materialize(
                binned_df.withColumn("key", monotonically_increasing_id()), "to-predict"
            )

        return self._form(f"to predict from {bins} bins", build)

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix of (1, features..., label), sufficient to compute a least-squares fit and its error."""
        indicator_counts = self.encoding.indicator_counts
        size = len(self.encoding.feature_names) + 2
        # Slice the parent set's Gram matrix, unless it is so much larger that computing this one directly is cheaper.
        if (
            self._wider
            and len(feature_sources := self._wider.encoding.feature_sources) < 2 * size
        ):
            indices = np.flatnonzero(
                [True, *np.isin(feature_sources, self.encoding.columns), True]
            )
            return self._wider.gram[np.ix_(indices, indices)]

        def compute_partition_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros((size, size))
            for batch in batches:
                labels = batch[LABEL].to_numpy()
                design = DesignMatrix(as_matrix(batch.columns[1:]), indicator_counts)
                sums[:-1, :-1] += design.products(np.ones(len(labels)))
                sums[-1] += [*design.column_sums(labels), labels @ labels]
            sums[:, -1] = sums[-1]
            return sums

        return self._form(
            "gram",
            lambda: sum_over_partitions(
                self.encoded.drop(ROW_ID), compute_partition_gram, (size, size)
            ),
        )
