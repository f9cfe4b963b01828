"""Gradient-boosted trees trained on histograms aggregated across partitions.

MLlib's boosting does not initialise from the mean, apply shrinkage to the first tree, or regularise leaf values. Here
each tree level takes one pass in which every partition builds local residual histograms for the open nodes, without
shuffling rows. Residuals are quantised to integers, so the trees don't depend on the partitioning. Models trained
together share all passes. Only the smaller sibling's histogram is built; the other is derived by histogram subtraction.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from staygauge.concurrency import map_concurrently
from staygauge.models.base import Learner, Predictor
from staygauge.models.binning import Binning, normalise_gains
from staygauge.models.search import Choice, Interval, integer_range
from staygauge.models.training_set import TrainingSet
from staygauge.models.tree_nodes import (
    LABEL_STEPS,
    NODE,
    traverse_to_leaves,
    splitmix64,
    uniform,
)
from staygauge.operators.array_blocks import rebatch
from staygauge.operators.array_sums import as_matrix, sum_counts
from staygauge.operators.encoding import Encoding
from staygauge.operators.partitioning import iteration_partitions
from staygauge.sources.arrays import read_arrays, write_arrays
from staygauge.sources.workspace import truncate_lineage

# A block is a batch of one model's rows, serialised in columnar layout.
_BLOCK_SCHEMA = "model bigint, keys binary, labels binary, scores binary, cells binary"
_TREES_PER_CHECKPOINT = 10
_HISTOGRAM_CELLS_PER_PASS = 1 << 23
_ROWS, _RESIDUALS, _CURVATURE = range(3)
# Within a block, a bin's row count is packed into the low bits of its residual sum, so one addition updates both.
_ROWS_PER_BLOCK = 1 << 14
_COUNT_BITS = _ROWS_PER_BLOCK.bit_length()
_MAX_NODES_TESTED_WHOLE = 127


def _leaf_indices(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf index from feature-major bin indices. Small trees evaluate every split on all rows."""
    n_rows = columns.shape[1]
    if len(tree) > _MAX_NODES_TESTED_WHOLE:
        return traverse_to_leaves(
            tree,
            np.zeros(n_rows, np.int64),
            lambda feature, row: columns[feature, row],
            np.arange(n_rows),
        )
    node_ids = np.zeros(n_rows, np.uint8)
    for node, (left, feature, low, high, *_) in enumerate(tree.tolist()):
        if left:
            goes_right = (
                columns[feature] - low if low else columns[feature]
            ) > high - low
            node_ids += (node_ids == node).view(np.uint8) * (
                goes_right.view(np.uint8) + (left - node)
            )
    return node_ids


def _add_tree_scores(
    scores: np.ndarray, trees: Sequence[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    return sum(
        (
            tree["value"].astype(float).take(_leaf_indices(tree, columns))
            for tree in trees
        ),
        scores,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class BoostedPredictor(Predictor):
    """Fitted boosted trees. The raw score, a rating or class log-odds, is ``start`` plus the sum of leaf values."""

    trees: Sequence[np.ndarray]
    start: float
    bins: int
    classifies: bool

    kind = "boosted"

    def apply(self, encoded: DataFrame, encoding: Encoding, output: str) -> DataFrame:
        binning = Binning.of(encoding, self.bins)

        @arrow_udf("double")
        def predict(*codes: pa.Array) -> pa.Array:
            columns = binning.cells(as_matrix(codes)).T.copy()
            scores = _add_tree_scores(
                np.full(len(codes[0]), self.start), self.trees, columns
            )
            return pa.array(_sigmoid(scores) if self.classifies else scores)

        return encoded.withColumn(output, predict(*encoding.code_columns))

    def importances(self, encoding: Encoding) -> list[float]:
        return normalise_gains(
            Binning.of(encoding, self.bins).gains(np.concatenate(self.trees))
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        write_arrays(spark, f"{folder}/trees", self.trees)
        return {"start": self.start, "bins": self.bins, "classifies": self.classifies}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, document: dict
    ) -> "BoostedPredictor":
        return cls(read_arrays(spark, f"{folder}/trees"), **document)


@dataclass(frozen=True)
class _BoostingStage:
    """Per-model state for building histograms: the current ``tree`` and the ``recent`` trees not yet included in the
    stored scores. ``steps`` is the residual quantisation scale, and ``first_bins`` holds each feature's bin offset.
    """

    first_bins: np.ndarray
    steps: float
    classifies: bool
    row_share: float
    tree_key: np.ndarray | None = None
    recent: Sequence[np.ndarray] = ()
    tree: np.ndarray | None = None

    def shape(self, nodes: np.ndarray) -> tuple[int, int, int]:
        """Return the histogram shape: row count, residual sum and (for classifiers) Hessian sum, by node and bin."""
        return 2 + self.classifies, len(nodes), int(self.first_bins[-1])

    def add_block(self, histograms: np.ndarray, block: dict, nodes: np.ndarray) -> None:
        keys, labels, scores, columns = _unpack_block(block)
        slot_by_node = np.full(len(self.tree), -1)
        slot_by_node[nodes] = np.arange(len(nodes))
        slots = slot_by_node.take(_leaf_indices(self.tree, columns))
        is_sampled = (
            self.row_share >= 1
            or uniform(splitmix64(self.tree_key, keys)) < self.row_share
        )
        rows = np.flatnonzero((slots >= 0) & is_sampled)
        if len(rows) < len(keys):
            slots, labels, scores, columns = (
                array.take(rows, axis=-1) for array in (slots, labels, scores, columns)
            )
        predictions = _add_tree_scores(scores, self.recent, columns)
        predictions = _sigmoid(predictions) if self.classifies else predictions
        slot_offsets = slots * self.first_bins[-1]

        def quantise(values: np.ndarray) -> np.ndarray:
            return np.rint(values * self.steps).astype(np.int64)

        def sum_by_bin(values: np.ndarray) -> np.ndarray:
            sums = np.zeros(histograms[_ROWS].size, np.int64)
            for bin_offset, column in zip(self.first_bins.tolist(), columns):
                np.add.at(sums[bin_offset:], slot_offsets + column, values)
            return sums.reshape(len(nodes), -1)

        packed_stats = sum_by_bin(quantise(labels - predictions) << _COUNT_BITS | 1)
        histograms[_ROWS] += packed_stats & ((1 << _COUNT_BITS) - 1)
        histograms[_RESIDUALS] += packed_stats >> _COUNT_BITS
        if self.classifies:
            histograms[_CURVATURE] += sum_by_bin(
                quantise(predictions * (1 - predictions))
            )


def _unpack_block(block: dict) -> tuple[np.ndarray, ...]:
    keys = np.frombuffer(block["keys"], np.int64)
    columns = np.frombuffer(block["cells"], np.uint8).reshape(-1, len(keys))
    return keys, np.frombuffer(block["labels"]), np.frombuffer(block["scores"]), columns


def _blocks(
    training: TrainingSet, model: int, binning: Binning, start: float
) -> DataFrame:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _ROWS_PER_BLOCK):
            keys, labels, *codes = batch.columns
            arrays = {
                "keys": keys.to_numpy().astype(np.int64),
                "labels": labels.to_numpy(),
                "scores": np.full(len(batch), start),
                "cells": binning.cells(as_matrix(codes)).T,
            }
            yield pa.record_batch(
                {"model": [model]}
                | {name: [array.tobytes()] for name, array in arrays.items()}
            )

    return training.encoded.mapInArrow(pack_blocks, _BLOCK_SCHEMA)


def _update_scores(blocks: DataFrame, stages: Sequence[_BoostingStage]) -> DataFrame:
    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            *_, scores, columns = _unpack_block(block)
            block["scores"] = _add_tree_scores(
                scores, stages[block["model"]].recent, columns
            ).tobytes()
            yield pa.RecordBatch.from_pylist([block])

    return truncate_lineage(blocks.mapInArrow(rescore, _BLOCK_SCHEMA))


def _count(
    blocks: DataFrame,
    n_tasks: int,
    stages: Sequence[_BoostingStage],
    nodes: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Compute histograms for the given nodes of every model in a single pass."""
    shapes = [stage.shape(model_nodes) for stage, model_nodes in zip(stages, nodes)]
    *offsets, size = accumulate(map(math.prod, shapes))

    def split_by_model(buffer: np.ndarray) -> list[np.ndarray]:
        return [
            chunk.reshape(shape)
            for chunk, shape in zip(np.split(buffer, offsets), shapes)
        ]

    def build_partition_histograms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        buffer = np.zeros(size, np.int64)
        histograms = split_by_model(buffer)
        for block in (block for batch in batches for block in batch.to_pylist()):
            if len(nodes[model := block["model"]]):
                stages[model].add_block(histograms[model], block, nodes[model])
        return buffer

    return split_by_model(sum_counts(blocks, build_partition_histograms, size, n_tasks))


class _OpenNodes(NamedTuple):
    """Nodes to aggregate (``counted``), their ``siblings`` and ``parents``' histograms. Roots only set ``counted``."""

    counted: np.ndarray
    siblings: np.ndarray | None = None
    parents: np.ndarray | None = None

    def part(self, node_slice: slice) -> "_OpenNodes":
        return _OpenNodes(
            self.counted[node_slice],
            self.siblings[node_slice],
            self.parents[:, node_slice],
        )

    def with_siblings(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all nodes and their histograms, deriving each sibling's by subtraction from its parent's."""
        if self.siblings is None:
            return self.counted, histograms
        return np.append(self.counted, self.siblings), np.concatenate(
            [histograms, self.parents - histograms], axis=1
        )


@dataclass(frozen=True)
class GradientBoosting(Learner):
    """Gradient-boosted regression trees with squared error loss, initialised from the mean label.

    Each tree is fitted on a random ``row_share`` fraction of the rows, with at most ``max_bins`` bins per feature.
    A leaf's value is ``learning_rate * sum(residuals) / (n_rows + leaf_penalty)``.
    """

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    leaf_penalty: float = 0.0
    row_share: float = 1.0
    max_bins: int = 255

    search_space = {
        "n_trees": integer_range(100, 500),
        "max_depth": integer_range(3, 10),
        "learning_rate": Interval(0.001, 0.3, logarithmic=True),
        "min_split_rows": integer_range(2, 20),
        "row_share": Interval(0.6, 1.0),
    }
    standardise = False
    classifies: ClassVar[bool] = False

    @property
    def bins(self) -> int:
        return self.max_bins

    def _leaf_values(self, sums: np.ndarray, steps: float) -> np.ndarray:
        """Compute leaf values with a Newton step. For squared error, each row's Hessian is 1."""
        hessian = (
            np.maximum(sums[_CURVATURE], 1) / steps
            if self.classifies
            else np.maximum(sums[_ROWS], 1)
        )
        return (
            self.learning_rate
            * sums[_RESIDUALS]
            / steps
            / (hessian + self.leaf_penalty)
        )

    def _split(
        self,
        stage: _BoostingStage,
        binning: Binning,
        frontier: _OpenNodes,
        counts: np.ndarray,
    ) -> tuple[_BoostingStage, _OpenNodes]:
        """Set each node's value and best valid split. Return the updated stage and the children to try splitting."""
        nodes, histograms = frontier.with_siblings(counts)
        feature = np.repeat(np.arange(len(binning.sizes)), binning.sizes)
        bin_offset = stage.first_bins[feature]
        is_category = binning.is_category[feature]
        bin_index = np.arange(len(feature)) - bin_offset
        cumulative = histograms.cumsum(axis=2)
        left = np.where(
            is_category,
            histograms,
            cumulative - (cumulative - histograms)[:, :, bin_offset],
        )
        total = cumulative[:, :, stage.first_bins[1] - 1, None]
        right = total - left

        def loss_reduction(sums: np.ndarray) -> np.ndarray:
            return (sums[_RESIDUALS] / stage.steps) ** 2 / (
                np.maximum(sums[_ROWS], 1) + self.leaf_penalty
            )

        is_valid = (np.minimum(left[_ROWS], right[_ROWS]) >= self.min_leaf_rows) & (
            total[_ROWS] >= self.min_split_rows
        )
        gains = loss_reduction(left) + loss_reduction(right) - loss_reduction(total)
        gains[~is_valid | (is_category & (bin_index == 0))] = 0
        slots = np.flatnonzero(gains.max(axis=1) > 0)
        best = gains[slots].argmax(axis=1)
        child_sums = np.stack(
            [left[:, slots, best], right[:, slots, best]], axis=2
        ).reshape(len(histograms), -1)

        tree = np.concatenate([stage.tree, np.zeros(2 * len(slots), NODE)])
        children = np.arange(len(stage.tree), len(tree))
        tree["value"][nodes] = self._leaf_values(total[:, :, 0], stage.steps)
        tree["value"][children] = self._leaf_values(child_sums, stage.steps)
        split_fields = {
            "left": children[::2],
            "feature": feature[best],
            "low": np.where(is_category[best], bin_index[best], 0),
            "high": bin_index[best],
            "gain": gains[slots, best],
        }
        for field, values in split_fields.items():
            tree[field][nodes[slots]] = values
        pairs = children.reshape(-1, 2)
        row_counts = child_sums[_ROWS].reshape(-1, 2)
        splittable = np.flatnonzero(
            row_counts.max(axis=1) >= max(self.min_split_rows, 2 * self.min_leaf_rows)
        )
        smaller = row_counts[splittable].argmin(axis=1)
        next_frontier = _OpenNodes(
            pairs[splittable, smaller],
            pairs[splittable, 1 - smaller],
            histograms[:, slots[splittable]],
        )
        return replace(stage, tree=tree), next_frontier

    def _grow(
        self,
        blocks: DataFrame,
        n_tasks: int,
        stages: Sequence[_BoostingStage],
        binnings: Sequence[Binning],
    ) -> list:
        """Grow one tree per model, level by level, processing as many nodes per pass as memory allows."""
        nodes_per_pass = max(
            1,
            _HISTOGRAM_CELLS_PER_PASS
            // sum(6 * stage.first_bins[-1] for stage in stages),
        )
        stages = [replace(stage, tree=np.zeros(1, NODE)) for stage in stages]
        pending = [(0, [_OpenNodes(np.zeros(1, np.int64)) for _ in stages])]
        while pending:
            depth, frontiers = pending.pop()
            if depth < self.max_depth:
                histograms = _count(
                    blocks,
                    n_tasks,
                    stages,
                    [frontier.counted for frontier in frontiers],
                )
                stages, next_frontiers = zip(
                    *map(self._split, stages, binnings, frontiers, histograms)
                )
                for offset in range(
                    0,
                    max(len(frontier.counted) for frontier in next_frontiers),
                    nodes_per_pass,
                ):
                    pending.append(
                        (
                            depth + 1,
                            [
                                frontier.part(slice(offset, offset + nodes_per_pass))
                                for frontier in next_frontiers
                            ],
                        )
                    )
        return [stage.tree for stage in stages]

    def fit_together(
        self, training_sets: Sequence[TrainingSet], seed: int
    ) -> list[BoostedPredictor]:
        spark = training_sets[0].rows.sparkSession
        label_stats = map_concurrently(
            spark, lambda training: training.label_summary, training_sets
        )
        base_scores = [
            math.log(stats.mean / (1 - stats.mean)) if self.classifies else stats.mean
            for stats in label_stats
        ]
        # Round off floating-point noise from summation order, which would otherwise propagate to every residual.
        base_scores = [round(score, 9) for score in base_scores]
        binnings = [
            Binning.of(training.encoding, self.max_bins) for training in training_sets
        ]
        stages = [
            _BoostingStage(
                np.cumsum([0, *binning.sizes]),
                LABEL_STEPS / (stats.high - stats.low),
                self.classifies,
                self.row_share,
            )
            for binning, stats in zip(binnings, label_stats)
        ]
        packed_df = reduce(
            DataFrame.unionByName,
            map(
                _blocks, training_sets, range(len(training_sets)), binnings, base_scores
            ),
        )
        n_tasks = iteration_partitions(
            sum(stats.n_rows for stats in label_stats),
            spark.sparkContext.defaultParallelism,
        )
        blocks = truncate_lineage(packed_df.repartition(n_tasks))

        trees_by_round = []
        for tree_key in splitmix64(np.array([seed]), np.arange(self.n_trees))[:, None]:
            if len(stages[0].recent) == _TREES_PER_CHECKPOINT:
                blocks, stages = _update_scores(blocks, stages), [
                    replace(stage, recent=()) for stage in stages
                ]
            trees_by_round.append(
                self._grow(
                    blocks,
                    n_tasks,
                    [replace(stage, tree_key=tree_key) for stage in stages],
                    binnings,
                )
            )
            stages = [
                replace(stage, recent=(*stage.recent, tree))
                for stage, tree in zip(stages, trees_by_round[-1])
            ]
        return [
            BoostedPredictor(trees, score, self.max_bins, self.classifies)
            for *trees, score in zip(*trees_by_round, base_scores)
        ]

    def fit(self, training: TrainingSet, seed: int) -> BoostedPredictor:
        return self.fit_together([training], seed)[0]


@dataclass(frozen=True)
class BoostedClassifier(GradientBoosting):
    """Gradient-boosted trees with logistic loss, initialised from the prior log-odds."""

    search_space = {
        "n_trees": Choice((100, 200)),
        "max_depth": Choice((3, 5, 7)),
        "learning_rate": Choice((0.01, 0.05, 0.1)),
        "min_split_rows": Choice((2, 5, 10)),
    }
    classifies = True


@dataclass(frozen=True)
class HistogramBoosting(GradientBoosting):
    """Boosted regression trees with a larger minimum leaf size. Tuning covers the L2 leaf penalty and bin count."""

    min_leaf_rows: int = 20

    search_space = {
        "n_trees": integer_range(100, 500),
        "max_depth": integer_range(3, 15),
        "learning_rate": Interval(0.001, 0.3, logarithmic=True),
        "leaf_penalty": Interval(0.0, 10.0),
        "max_bins": integer_range(128, 255),
    }
