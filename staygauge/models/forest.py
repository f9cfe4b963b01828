"""Random forests and extremely randomised trees, for predicting ratings and the "excellent" class.

MLlib's forest does not support a minimum split size, random split thresholds or depths over 30, and it shuffles a
histogram for every node regardless of its row count. This implementation follows PLANET (Panda et al., VLDB 2009):

1. While a node exceeds the per-task row limit or holds over half the table, every partition builds local histograms
   for it, Spark aggregates them, and the best split is chosen from the totals. All trees are grown in the
   same passes.
2. Rows of the smaller nodes are then shuffled to tasks in compressed blocks, and each task grows complete subtrees
   for its nodes, using a Java UDF if the workload justifies the compilation cost. Unless the forest is guaranteed to
   be small, tasks write these subtrees to shared storage.

Cross-validation needs only predictions rather than the fitted forests, and gets them from ``forest_validation``.

Every tree is trained on the whole table. For binary labels, squared error is equivalent to Gini impurity, and the
mean prediction across trees is the probability of the positive class.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, struct

from staygauge.models import tree_nodes
from staygauge.models.base import Learner
from staygauge.models.binning import Binning
from staygauge.models.forest_scoring import (
    PACK_SCHEMA,
    ForestPredictor,
    attach_subtrees,
    mean_of_leaves,
)
from staygauge.models.forest_validation import FoldForest
from staygauge.models.search import Choice, Interval, integer_range
from staygauge.models.shipments import (
    WEIGHT_BITS,
    call_grower_udf,
    read_blocks_for_shuffle,
    read_blocks,
)
from staygauge.models.training_set import TrainingSet
from staygauge.models.tree_nodes import (
    LABEL_STEPS,
    MAX_TALLIED_ROWS,
    NODE,
    OPEN_NODE,
    VISITS_AT_A_TIME,
    TreeParams,
)
from staygauge.operators.array_blocks import compress_array, decompress_array
from staygauge.operators.array_sums import sum_counts
from staygauge.sources.workspace import materialize

# Forests up to this size are sent to the scoring tasks. Larger ones stay in a table, and rows are shuffled to them.
MAX_GATHERED_BYTES = 96 << 20

_HISTOGRAM_CELLS_PER_PASS = 1 << 24
_MIN_VISITS_PER_TASK = 100_000
_MIN_VISITS_TO_COMPILE = 25_000
_TASKS_PER_CORE_AND_SHUFFLE = 32
_SHIPMENTS_PER_BATCH = 16
# A shuffle record holds one block's rows for one open node: feature-major bin indices, and packed labels and weights.
_SHIPMENT_SCHEMA = (
    "task int, slot bigint, node bigint, tree bigint, key bigint, depth bigint, roots binary, "
    "cells binary, draws binary"
)


@dataclass(frozen=True)
class _GrowthState:
    """A partially grown forest: its ``nodes``, roots first, and the ``frontier`` of open nodes sorted by tree."""

    nodes: np.ndarray
    frontier: np.ndarray
    tree_keys: np.ndarray
    rules: TreeParams
    bootstrap: bool

    @cached_property
    def _on_the_way(self) -> np.ndarray:
        """Boolean mask of the open nodes and their ancestors."""
        mask = np.zeros(len(self.nodes), bool)
        internal_nodes = np.flatnonzero(self.nodes["left"])
        mask[self.frontier["node"]] = True
        left = self.nodes["left"][internal_nodes]
        while len(
            parents := internal_nodes[
                (mask[left] | mask[left + 1]) & ~mask[internal_nodes]
            ]
        ):
            mask[parents] = True
        return mask

    def visits(
        self, keys: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the frontier index, row indices and sample weights for each open node that the rows reach."""
        slot_by_node = {
            node: slot for slot, node in enumerate(self.frontier["node"].tolist())
        }
        weights = np.ones(len(keys), np.int8)
        for tree in np.unique(self.frontier["tree"]).tolist():
            if self.bootstrap:
                (weights,) = tree_nodes.bootstrap_weights(self.tree_keys[[tree]], keys)
            sampled_rows = np.flatnonzero(weights > 0)
            for node, rows in tree_nodes.iter_leaf_rows(
                self.nodes, self._on_the_way, tree, columns, sampled_rows
            ):
                yield slot_by_node[node], rows, weights.take(rows)


def _compute_histograms(binned: DataFrame, growth: _GrowthState) -> np.ndarray:
    """Return row counts followed by label sums per open node, candidate feature and bin, summed across partitions."""
    candidates = tree_nodes.candidate_features(growth.frontier, growth.rules)
    shape = (2, *candidates.shape, growth.rules.bins)

    def build_partition_histograms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        histograms = np.zeros(shape, np.int64)
        for keys, labels, columns in read_blocks(batches):
            row_stats = tree_nodes.pack_label_stats(labels)
            for slot, rows, weights in growth.visits(keys, columns):
                weighted_stats = row_stats.take(rows) * weights
                sums = np.zeros(shape[2:], np.int64)
                for bin_sums, feature in zip(sums, candidates[slot]):
                    np.add.at(
                        bin_sums,
                        columns[feature].take(rows).astype(np.intp),
                        weighted_stats,
                    )
                histograms[:, slot] += tree_nodes.unpack_label_stats(sums)
        return histograms

    return sum_counts(binned, build_partition_histograms, math.prod(shape))


def _grow_one_level(growth: _GrowthState, histograms: np.ndarray) -> _GrowthState:
    candidates, (counts, sums) = tree_nodes.candidate_features(
        growth.frontier, growth.rules
    ), histograms.reshape(2, -1)
    sparse = tree_nodes.SparseHistograms(
        np.flatnonzero(counts), counts[counts > 0], sums[counts > 0]
    )
    nodes = np.concatenate([growth.nodes, np.zeros(2 * len(growth.frontier), NODE)])
    n_nodes = len(growth.nodes)
    n_nodes, children = tree_nodes.split_frontier(
        nodes, n_nodes, growth.frontier, candidates, sparse, growth.rules
    )
    return replace(growth, nodes=nodes[:n_nodes], frontier=children)


def _split_large_nodes(
    histogram_fn: Callable[[_GrowthState], np.ndarray],
    growth: _GrowthState,
    task_rows: int,
) -> _GrowthState:
    """Split until no open node exceeds ``task_rows`` rows, processing as many nodes per pass as memory allows."""
    nodes_per_pass = max(
        1,
        _HISTOGRAM_CELLS_PER_PASS
        // (2 * growth.rules.n_candidates * growth.rules.bins),
    )
    while len(
        large_slots := np.flatnonzero(growth.frontier["rows"] > task_rows)[
            :nodes_per_pass
        ]
    ):
        batch_state = replace(growth, frontier=growth.frontier[large_slots])
        split_state = _grow_one_level(batch_state, histogram_fn(batch_state))
        frontier = np.concatenate(
            [np.delete(growth.frontier, large_slots), split_state.frontier]
        )
        growth = replace(
            split_state, frontier=frontier[np.argsort(frontier["tree"], kind="stable")]
        )
    return growth


def _open_shipments(records: list[dict], n_features: int) -> tuple[np.ndarray, ...]:
    """Decode slot-sorted shuffle records into unique slots, row counts per slot, bin indices and packed label stats."""
    blocks = [
        decompress_array(record["cells"], np.uint8).reshape(n_features, -1).T
        for record in records
    ]
    slots, slot_offsets = np.unique(
        [record["slot"] for record in records], return_index=True
    )
    packed_labels = np.concatenate(
        [decompress_array(record["draws"], np.int32) for record in records]
    )
    bin_indices = np.concatenate(
        blocks, out=np.empty((len(packed_labels), n_features), np.uint8)
    )
    weighted_stats = tree_nodes.pack_label_stats(packed_labels >> WEIGHT_BITS) * (
        packed_labels & ((1 << WEIGHT_BITS) - 1)
    )
    return (
        slots,
        np.add.reduceat([len(block) for block in blocks], slot_offsets),
        bin_indices,
        weighted_stats,
    )


def _grow_subtrees_in_jvm(shuffled_df: DataFrame, params: TreeParams) -> DataFrame:
    """Grow each open node's subtree from its shuffle records in a Java UDF, returning one row per subtree."""
    by_node = shuffled_df.groupBy(
        "task", "slot", "node", "tree", "key", "depth", "roots"
    )
    nodes_df = by_node.agg(collect_list(struct("cells", "draws")).alias("shipments"))
    udf_input = struct("key", "depth", "shipments")
    subtrees_df = nodes_df.withColumn(
        "nodes",
        call_grower_udf(
            nodes_df.sparkSession, "SubtreeGrower", "binary", udf_input, params
        ),
    )
    return subtrees_df.selectExpr(
        "node AS pack", "tree AS first_tree", "tree AS last_tree", "roots", "nodes"
    )


def _grow_packs(rows: DataFrame, growth: _GrowthState, task_rows: int) -> DataFrame:
    """Assign open nodes to tasks, repartition their rows by task, and return the resulting serialised subtrees."""
    row_counts = growth.frontier["rows"]
    rows_per_core = math.ceil(
        row_counts.sum() / rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_task = min(task_rows, max(rows_per_core, _MIN_VISITS_PER_TASK))
    task_ids = np.unique(
        (np.cumsum(row_counts) - row_counts) // rows_per_task, return_inverse=True
    )[1].astype(np.int32)

    def build_shuffle_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, shifted_labels, columns in read_blocks_for_shuffle(batches):
            for chunk in batched(growth.visits(keys, columns), _SHIPMENTS_PER_BATCH):
                slots = np.array([slot for slot, _, _ in chunk])
                features = [
                    compress_array(columns.take(indices, axis=1), len(columns))
                    for _, indices, _ in chunk
                ]
                packed_labels = [
                    compress_array(
                        shifted_labels.take(indices) | weights, shifted_labels.itemsize
                    )
                    for _, indices, weights in chunk
                ]
                nodes = {
                    name: growth.frontier[name][slots].view(np.int64)
                    for name in ("node", "tree", "key", "depth")
                }
                nodes["roots"] = [node.tobytes() for node in nodes["node"]]
                yield pa.record_batch(
                    {
                        "task": task_ids[slots],
                        "slot": slots,
                        **nodes,
                        "cells": features,
                        "draws": packed_labels,
                    }
                )

    def grow_partition_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = sorted(
            (record for batch in batches for record in batch.to_pylist()),
            key=itemgetter("slot"),
        )
        pack_ids = (np.cumsum(row_counts) - row_counts) // VISITS_AT_A_TIME
        n_features = len(growth.rules.is_category)
        for _, pack_records in groupby(
            records, lambda record: pack_ids[record["slot"]]
        ):
            slots, *training_arrays = _open_shipments(list(pack_records), n_features)
            roots = growth.frontier[slots]
            subtrees = tree_nodes.grow_subtrees(
                growth.nodes[roots["node"]], roots, *training_arrays, growth.rules
            )
            pack = {
                "pack": roots["node"][0],
                "first_tree": roots["tree"][0],
                "last_tree": roots["tree"][-1],
            }
            yield pa.RecordBatch.from_pylist(
                [pack | {"roots": roots["node"].tobytes(), "nodes": subtrees.tobytes()}]
            )

    shuffled_df = rows.mapInArrow(
        build_shuffle_records, _SHIPMENT_SCHEMA
    ).repartitionById(int(task_ids[-1]) + 1, "task")
    if row_counts.sum() >= _MIN_VISITS_TO_COMPILE:
        return _grow_subtrees_in_jvm(shuffled_df, growth.rules)
    return shuffled_df.mapInArrow(grow_partition_subtrees, PACK_SCHEMA)


def _collect_trees(top_nodes: np.ndarray, tables: Iterable[DataFrame]) -> np.ndarray:
    return attach_subtrees(
        top_nodes,
        pa.concat_tables(df.toArrow() for df in tables).sort_by("pack").to_pylist(),
    )


def _finish_small_nodes(
    rows: DataFrame, growth: _GrowthState, task_rows: int
) -> tuple[np.ndarray, DataFrame | None]:
    """Finish the forest. Return complete trees if small enough, else their top levels and a materialised subtree table.

    Nodes are processed in batches large enough to keep the cluster busy, to avoid shuffling the rows for all trees
    at once.
    """
    top_nodes = growth.nodes
    frontier = growth.frontier
    if not len(frontier):
        return top_nodes, None
    rows_per_shuffle = (
        _TASKS_PER_CORE_AND_SHUFFLE
        * rows.sparkSession.sparkContext.defaultParallelism
        * task_rows
    )
    node_batches = np.split(
        frontier,
        1 + np.flatnonzero(np.diff(np.cumsum(frontier["rows"]) // rows_per_shuffle)),
    )
    subtree_dfs = (
        _grow_packs(rows, replace(growth, frontier=batch), task_rows)
        for batch in node_batches
    )

    max_leaves = np.minimum(
        frontier["rows"] / growth.rules.min_leaf_rows,
        2.0 ** min(growth.rules.max_depth, 62),
    )
    if 2 * max_leaves.sum() * NODE.itemsize <= MAX_GATHERED_BYTES:
        return _collect_trees(top_nodes, subtree_dfs), None
    stored_df = reduce(
        DataFrame.unionByName, (materialize(df, "subtrees") for df in subtree_dfs)
    )
    if stored_df.agg(F.sum(length("nodes"))).first()[0] <= MAX_GATHERED_BYTES:
        return _collect_trees(top_nodes, [stored_df]), None
    top_nodes["value"][frontier["node"]] = 0
    return top_nodes, stored_df


@dataclass(frozen=True)
class RandomForest(Learner):
    """Trees fitted on bootstrap samples, with each split chosen from a random ``feature_share`` of the features.

    Each feature is discretised into at most ``max_bins`` quantile bins (up to 256). ``task_rows`` is the row limit for
    growing a node's subtree in a single task. It is capped at half the table and does not affect the result.
    """

    n_trees: int = 100
    max_depth: int | None = None
    min_split_rows: int = 2
    min_leaf_rows: int = 5
    feature_share: float = 1 / 3
    max_bins: int = 32
    task_rows: int = 500_000

    search_space = {
        "n_trees": integer_range(100, 500),
        "max_depth": integer_range(5, 50),
        "min_split_rows": integer_range(2, 20),
        "min_leaf_rows": integer_range(1, 10),
        "feature_share": Interval(0.3, 1.0),
    }
    standardise = False
    bootstrap: ClassVar[bool] = True
    random_cuts: ClassVar[bool] = False

    @property
    def bins(self) -> int:
        return self.max_bins

    def _seedlings(
        self, binning: Binning, n_rows: int, mean_label: float, seed: int
    ) -> _GrowthState:
        tree_ids = np.arange(self.n_trees)
        tree_keys = tree_nodes.splitmix64(np.array([seed]), tree_ids)
        roots = np.zeros(self.n_trees, NODE)
        frontier = np.zeros(self.n_trees, OPEN_NODE)
        roots["value"] = mean_label
        frontier["node"], frontier["tree"], frontier["rows"] = (
            tree_ids,
            tree_ids,
            n_rows,
        )
        frontier["key"] = tree_nodes.splitmix64(~tree_keys, tree_ids)
        params = TreeParams(
            max_depth=self.max_depth or math.inf,
            min_split_rows=self.min_split_rows,
            min_leaf_rows=self.min_leaf_rows,
            n_candidates=math.ceil(self.feature_share * len(binning.widths)),
            bins=self.max_bins,
            random_cuts=self.random_cuts,
            is_category=binning.is_category,
        )
        return _GrowthState(
            roots,
            frontier[frontier["rows"] >= self.min_split_rows],
            tree_keys,
            params,
            self.bootstrap,
        )

    def _trunks(
        self,
        training: TrainingSet,
        seed: int,
        histogram_fn: Callable[[_GrowthState], np.ndarray],
    ) -> _GrowthState:
        binning = Binning.of(training.encoding, self.max_bins)
        label_stats = training.label_summary
        min_label = label_stats.low
        label_scale = LABEL_STEPS / (label_stats.high - label_stats.low)
        growth = self._seedlings(
            binning,
            label_stats.n_rows,
            (label_stats.mean - min_label) * label_scale,
            seed,
        )
        return _split_large_nodes(
            histogram_fn,
            growth,
            min(self.task_rows, MAX_TALLIED_ROWS, label_stats.n_rows // 2),
        )

    def fit(self, training: TrainingSet, seed: int) -> ForestPredictor:
        binned = training.binned(self.max_bins)
        label_stats = training.label_summary
        trees = _finish_small_nodes(
            binned,
            self._trunks(training, seed, partial(_compute_histograms, binned)),
            self.task_rows,
        )
        return ForestPredictor(
            *trees, self.n_trees, self.max_bins, label_stats.low, label_stats.high
        )

    def predict_held_out(
        self, training: TrainingSet, held_out: TrainingSet, seed: int, output: str
    ) -> DataFrame:
        """Return held-out labels with predictions from the forest ``fit`` would build, without retaining its trees."""
        fold = FoldForest(training, held_out, self.max_bins)
        label_stats = training.label_summary
        growth = self._trunks(training, seed, fold.count)
        leaf_sums_df = fold.leaf_sums(growth, self.task_rows, output)
        return leaf_sums_df.withColumn(
            output,
            mean_of_leaves(
                col(output), self.n_trees, label_stats.low, label_stats.high
            ),
        )


@dataclass(frozen=True)
class ExtraTrees(RandomForest):
    """Extremely randomised trees: no bootstrap sampling, and a random split threshold for each candidate feature."""

    bootstrap = False
    random_cuts = True


@dataclass(frozen=True)
class ForestClassifier(RandomForest):
    search_space = {
        "n_trees": Choice((100, 200, 300)),
        "max_depth": Choice((10, 20, 30, None)),
        "min_split_rows": Choice((2, 5, 10)),
        "min_leaf_rows": Choice((1, 2, 4)),
    }
