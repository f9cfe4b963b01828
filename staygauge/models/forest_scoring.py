"""Forest scoring, for models that fit in a single task and for larger ones stored as a table."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from staygauge.models import tree_nodes
from staygauge.models.base import Predictor
from staygauge.models.binning import Binning, normalise_gains, pack_bins, unpack_bins
from staygauge.models.tree_nodes import LABEL_STEPS, NODE, VISITS_AT_A_TIME
from staygauge.operators.array_blocks import rebatch, compress_array, decompress_array
from staygauge.operators.array_sums import as_matrix, sum_over_partitions
from staygauge.operators.encoding import Encoding
from staygauge.operators.partitioning import shuffle_partitions
from staygauge.sources.arrays import read_arrays, write_arrays
from staygauge.sources.sinks import write_table
from staygauge.sources.workspace import materialize

# A pack is a serialised group of subtrees. ``roots`` holds the indices of their roots in the top levels of the
# forest, and ``nodes`` holds their nodes, roots first.
PACK_SCHEMA = (
    "pack bigint, first_tree bigint, last_tree bigint, roots binary, nodes binary"
)

_ROW_NO = "_forest_row"
_CELLS = "_forest_cells"
_SUMS = "_forest_sums"
# Consecutive packs that are traversed together form a shard ("shelf"). Each task keeps a group of consecutive shards
# ("rack") compressed in memory, so a row is shuffled once per group. Forest size grows with the training data, but
# the number of groups only exceeds ``_RACKS`` once they are full.
_SHELF_BYTES = 96 << 20
_RACKS = 6
_MAX_SHELVES_PER_RACK = 16
_BLOCKS_AT_A_TIME = 64
_SUMS_AT_A_TIME = 1 << 23
_MAX_ROWS_PER_SCORING_TASK = 8_000_000
_ROWS_PER_BLOCK = 1 << 14


def attach_subtrees(top_nodes: np.ndarray, packs: Iterable[dict]) -> np.ndarray:
    """Replace frontier nodes in place with their subtree roots, and append the remaining subtree nodes."""
    node_arrays, n_nodes = [top_nodes], len(top_nodes)
    for pack in packs:
        roots = np.frombuffer(pack["roots"], np.int64)
        subtree_nodes = np.frombuffer(pack["nodes"], NODE).copy()
        subtree_nodes["left"][subtree_nodes["left"] > 0] += n_nodes - len(roots)
        top_nodes[roots] = subtree_nodes[: len(roots)]
        node_arrays.append(subtree_nodes[len(roots) :])
        n_nodes += len(node_arrays[-1])
    return np.concatenate(node_arrays)


def _iter_leaf_indices(
    nodes: np.ndarray, trees: np.ndarray, cells: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the leaf index of every row, one tree at a time."""
    batch_size = max(1, VISITS_AT_A_TIME // max(len(cells), 1))
    for batch in np.split(trees, range(batch_size, len(trees), batch_size)):
        rows = np.tile(np.arange(len(cells)), len(batch))
        yield from tree_nodes.find_leaves(
            nodes, cells, rows, np.repeat(batch, len(cells))
        ).reshape(len(batch), len(cells))


class _TreeTraversal:
    """Traverses the trees to compute ``width`` sums per row. The base class only sums the row's leaf values."""

    width = 1

    def stops(
        self, nodes: np.ndarray, trees: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and the indices of the leaves those rows reach."""
        return (
            (np.arange(len(cells)), leaves)
            for leaves in _iter_leaf_indices(nodes, trees, cells)
        )

    def sums(
        self, nodes: np.ndarray, trees: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        # Accumulate one tree at a time so that predictions don't depend on batch size.
        return sum(
            nodes["value"][leaves].astype(float)
            for leaves in _iter_leaf_indices(nodes, trees, cells)
        )[:, None]


class _PermutationTraversal(_TreeTraversal):
    """Also computes the change in a row's leaf sum when each column in turn is replaced with a donor row's value.

    Each input row holds its original binned features followed by the donor's. A permuted row follows the original
    path until a split on the replaced column diverges, so only the rest of the path is traversed again.
    """

    def __init__(self, feature_to_column: np.ndarray):
        self.width = feature_to_column.max() + 2
        self._n_features = len(feature_to_column)
        self._sum_of_feature = feature_to_column + 1
        is_permuted = self._sum_of_feature == np.arange(self.width)[:, None]
        self._sources = (
            np.arange(self._n_features) + self._n_features * is_permuted
        ).ravel()

    def _walk(
        self, nodes: np.ndarray, tree: int, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's baseline leaf, plus the flat sum index and the leaf of every diverging path."""
        flat_cells = cells.ravel()
        rows = np.arange(len(cells))
        baseline_leaves = np.full(len(cells), tree)
        current_nodes = baseline_leaves
        has_diverged = np.zeros(len(cells) * self.width, bool)
        sum_indices = []
        start_nodes = []
        while len(rows):
            parents = nodes.take(current_nodes)
            internal = np.flatnonzero(parents["left"] > 0)
            rows, parents = rows.take(internal), parents.take(internal)
            offsets = rows * cells.shape[1] + parents["feature"]
            original_right, donor_right = (
                tree_nodes.goes_right(parents, flat_cells[shift:].take(offsets))
                for shift in (0, self._n_features)
            )
            baseline_leaves[rows] = current_nodes = parents["left"] + original_right
            diverging = np.flatnonzero(original_right != donor_right)
            sum_index = rows.take(diverging) * self.width + self._sum_of_feature.take(
                parents["feature"][diverging]
            )
            is_new = ~has_diverged.take(sum_index)
            has_diverged[sum_index], diverging = True, diverging.compress(is_new)
            sum_indices.append(sum_index.compress(is_new))
            start_nodes.append(parents["left"][diverging] + donor_right.take(diverging))

        def read_bins(
            feature: np.ndarray, row_offset: np.ndarray, source_offset: np.ndarray
        ) -> np.ndarray:
            return flat_cells.take(
                row_offset + self._sources.take(source_offset + feature)
            )

        sum_indices = np.concatenate(sum_indices)
        start_nodes = np.concatenate(start_nodes, dtype=np.int64)
        rows = sum_indices // self.width
        read_offsets = (
            rows * cells.shape[1],
            (sum_indices - rows * self.width) * self._n_features,
        )
        return (
            baseline_leaves,
            sum_indices,
            tree_nodes.traverse_to_leaves(nodes, start_nodes, read_bins, *read_offsets),
        )

    def stops(
        self, nodes: np.ndarray, trees: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tree in trees:
            baseline_leaves, sum_indices, permuted_leaves = self._walk(
                nodes, tree, cells
            )
            yield from (
                (np.arange(len(cells)), baseline_leaves),
                (sum_indices // self.width, permuted_leaves),
            )

    def sums(
        self, nodes: np.ndarray, trees: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        sums = np.zeros((len(cells), self.width))
        for tree in trees:
            baseline_leaves, sum_indices, permuted_leaves = self._walk(
                nodes, tree, cells
            )
            baseline_values = nodes["value"][baseline_leaves].astype(float)
            sums[:, 0] += baseline_values
            np.add.at(
                sums.reshape(-1),
                sum_indices,
                nodes["value"][permuted_leaves]
                - baseline_values.take(sum_indices // self.width),
            )
        return sums


def _to_list_array(sums: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32), sums.ravel()
    )


@dataclass(frozen=True)
class _Shelves:
    """Shard layout: maps each leaf of the forest's top levels to a shard, and records the trees each shard covers."""

    shelf_of_leaf: np.ndarray
    n_packs: np.ndarray
    has_tree: np.ndarray

    @classmethod
    def of(cls, top_nodes: np.ndarray, packs: DataFrame, n_trees: int) -> "_Shelves":
        node_to_tree = np.arange(len(top_nodes))
        for node in np.flatnonzero(top_nodes["left"]):
            node_to_tree[top_nodes["left"][node] :][:2] = node_to_tree[node]
        pack_metadata = sorted(
            packs.select(
                "first_tree", "last_tree", "pack", "roots", length("nodes")
            ).collect()
        )
        sizes = np.array([size for *_, size in pack_metadata])
        target_bytes = math.ceil(sizes.sum() / math.ceil(sizes.sum() / _SHELF_BYTES))
        pack_to_shard = np.unique(
            (np.cumsum(sizes) - sizes) // target_bytes, return_inverse=True
        )[1]
        roots = [np.frombuffer(pack.roots, np.int64) for pack in pack_metadata]
        roots, root_to_shard = np.concatenate(roots), np.repeat(
            pack_to_shard, [len(pack_roots) for pack_roots in roots]
        )
        # Assign leaves without a subtree to the shard that holds their tree's last pack.
        last_shard = np.zeros(n_trees, np.int64)
        np.maximum.at(last_shard, node_to_tree[roots], root_to_shard)
        leaf_to_shard = last_shard[node_to_tree]
        has_tree = np.zeros((pack_to_shard[-1] + 1, n_trees), bool)
        leaf_to_shard[roots] = root_to_shard
        has_tree[leaf_to_shard, node_to_tree] = True
        return cls(leaf_to_shard, np.bincount(pack_to_shard), has_tree)

    @property
    def rack_of_shelf(self) -> np.ndarray:
        n_shards = len(self.n_packs)
        n_groups = max(
            min(n_shards, _RACKS), math.ceil(n_shards / _MAX_SHELVES_PER_RACK)
        )
        return np.arange(n_shards) * n_groups // n_shards

    def needed(
        self, top_nodes: np.ndarray, cells: np.ndarray, traversal: _TreeTraversal
    ) -> np.ndarray:
        """Return a mask per shard group of the rows that reach a leaf in that group."""
        shard_to_group = self.rack_of_shelf
        has_tree = np.logical_or.reduceat(
            self.has_tree, np.unique(shard_to_group, return_index=True)[1]
        )
        spans_groups = has_tree.sum(axis=0) > 1
        row_masks = np.repeat(
            has_tree[:, ~spans_groups].any(axis=1, keepdims=True), len(cells), axis=1
        )
        if not row_masks.all():
            for rows, leaves in traversal.stops(
                top_nodes, np.flatnonzero(spans_groups), cells
            ):
                row_masks[shard_to_group[self.shelf_of_leaf[leaves]], rows] = True
        return row_masks

    def walk_rack(
        self,
        group_id: int,
        records: Iterator[dict],
        top_nodes: np.ndarray,
        traversal: _TreeTraversal,
    ) -> Iterator[dict]:
        """Yield each row block's partial sums for one shard group, decompressing one shard at a time.

        ``records`` must contain the group's packs first, followed by the row blocks.
        """
        shards = np.flatnonzero(self.rack_of_shelf == group_id)
        packs_by_shard = {
            shard: list(islice(records, self.n_packs[shard])) for shard in shards
        }

        @lru_cache(maxsize=1)
        def load_shard(shard: int) -> np.ndarray:
            nodes = top_nodes.copy()
            nodes["value"][self.shelf_of_leaf != shard] = 0
            return attach_subtrees(
                nodes,
                (
                    pack | {"nodes": decompress_array(pack["nodes"], NODE)}
                    for pack in packs_by_shard[shard]
                ),
            )

        blocks_per_batch = min(
            _BLOCKS_AT_A_TIME,
            math.ceil(_SUMS_AT_A_TIME / (_ROWS_PER_BLOCK * traversal.width)),
        )
        for blocks in batched(records, blocks_per_batch):
            totals = [
                np.zeros(
                    (len(decompress_array(block["rows"], np.int64)), traversal.width)
                )
                for block in blocks
            ]
            for shard in shards:
                for block, sums in zip(blocks, totals):
                    cells = (
                        decompress_array(block["cells"], np.uint8)
                        .reshape(-1, len(sums))
                        .T.copy()
                    )
                    sums += traversal.sums(
                        load_shard(shard), np.flatnonzero(self.has_tree[shard]), cells
                    )
            for block, sums in zip(blocks, totals):
                yield {
                    "block": block["block"],
                    "rows": block["rows"],
                    "sums": compress_array(sums.T),
                }


def _compress_for_scoring(node_bytes: bytes) -> bytes:
    """Compress a pack's nodes after zeroing the gains and internal node values, which scoring never reads."""
    nodes = np.frombuffer(node_bytes, NODE).copy()
    nodes["gain"], nodes["value"] = 0, np.where(nodes["left"], 0, nodes["value"])
    return compress_array(nodes)


def _distributed_leaf_sums(
    rows: DataFrame,
    top_nodes: np.ndarray,
    packs: DataFrame,
    n_trees: int,
    traversal: _TreeTraversal,
) -> DataFrame:
    """Compute the traversal's sums per row ID by co-partitioning row blocks with replicas of the shard groups."""
    spark = rows.sparkSession
    layout = _Shelves.of(top_nodes, packs, n_trees)
    n_rows = rows.count()
    n_groups = int(layout.rack_of_shelf[-1]) + 1
    replicas_for_parallelism = min(
        math.ceil(spark.sparkContext.defaultParallelism / n_groups),
        n_rows // VISITS_AT_A_TIME,
    )
    n_replicas = max(
        1,
        replicas_for_parallelism,
        math.ceil(n_rows * min(1, n_trees / n_groups) / _MAX_ROWS_PER_SCORING_TASK),
    )

    def replicate_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = layout.shelf_of_leaf[batch["pack"].to_numpy()]
            nodes = pa.array(
                (_compress_for_scoring(blob.as_py()) for blob in batch["nodes"]),
                pa.binary(),
            )
            for replica in range(n_replicas):
                task_ids = layout.rack_of_shelf[shard_ids] * n_replicas + replica
                yield pa.record_batch(
                    {
                        "task": task_ids,
                        "shelf": shard_ids,
                        "roots": batch["roots"],
                        "nodes": nodes,
                    }
                )

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(
            rebatch(batches, _ROWS_PER_BLOCK), TaskContext.get().partitionId()
        ):
            row_ids = block[_ROW_NO].to_numpy()
            cells = unpack_bins(block[_CELLS])
            for group_id, mask in enumerate(layout.needed(top_nodes, cells, traversal)):
                if mask.any():
                    routing_keys = {
                        "task": [group_id * n_replicas + block_index % n_replicas],
                        "block": row_ids[:1],
                    }
                    yield pa.record_batch(
                        routing_keys
                        | {
                            "rows": [compress_array(row_ids[mask])],
                            "cells": [compress_array(cells[mask].T)],
                        }
                    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for task_id, task_records in groupby(records, itemgetter("task")):
            for partial_sums in layout.walk_rack(
                task_id // n_replicas, task_records, top_nodes, traversal
            ):
                yield pa.RecordBatch.from_pylist([partial_sums])

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        row_id_arrays = [
            decompress_array(blob.as_py(), np.int64) for blob in partial_sums["rows"]
        ]
        distinct_ids = np.unique(np.concatenate(row_id_arrays))
        totals = np.zeros((len(distinct_ids), traversal.width))
        for row_ids, sums in zip(row_id_arrays, partial_sums["sums"]):
            totals[np.searchsorted(distinct_ids, row_ids)] += (
                decompress_array(sums.as_py(), float).reshape(traversal.width, -1).T
            )
        return pa.table({_ROW_NO: distinct_ids, _SUMS: _to_list_array(totals)})

    blocks_df = rows.select(_ROW_NO, _CELLS).mapInArrow(
        route_rows, "task bigint, block bigint, rows binary, cells binary"
    )
    replicated_packs_df = packs.mapInArrow(
        replicate_packs, "task bigint, shelf bigint, roots binary, nodes binary"
    )
    combined_df = blocks_df.unionByName(replicated_packs_df, allowMissingColumns=True)
    partitioned_df = combined_df.repartitionById(
        n_groups * n_replicas, col("task").cast("int")
    )
    # Packs have a null block ID, so they sort before the row blocks.
    sorted_df = partitioned_df.sortWithinPartitions("task", "block", "shelf")
    partial_sums_df = sorted_df.mapInArrow(
        score_partition, "block bigint, rows binary, sums binary"
    )
    grouped_by_block = partial_sums_df.repartition(
        shuffle_partitions(spark), "block"
    ).groupBy("block")
    return grouped_by_block.applyInArrow(
        merge_partial_sums, f"{_ROW_NO} bigint, {_SUMS} array<double>"
    )


def sum_of_leaves(nodes: np.ndarray, trees: np.ndarray, cells: str) -> Column:
    """Sum each row's leaf values over the given trees. ``cells`` names the column of packed feature bins."""

    @arrow_udf("double")
    def sum_leaf_values(packed_bins: pa.Array) -> pa.Array:
        return pa.array(
            _TreeTraversal().sums(nodes, trees, unpack_bins(packed_bins)).ravel()
        )

    return sum_leaf_values(cells) if len(trees) else lit(0.0)


def mean_of_leaves(
    total: Column, n_trees: int, label_min: float, label_max: float
) -> Column:
    """Convert a sum of leaf values, one per tree, to their mean on the label scale."""
    offset = (label_max - label_min) * (total / (n_trees * LABEL_STEPS))
    return least(label_min + offset, lit(label_max))


@dataclass(frozen=True)
class ForestPredictor(Predictor):
    """Predicts the mean leaf value across trees, which always lies within the range of the training labels.

    ``nodes`` holds the complete trees. If the forest is too large for that, it holds only their top levels and
    ``packs`` holds the subtrees.
    """

    nodes: np.ndarray
    packs: DataFrame | None
    n_trees: int
    bins: int
    label_low: float
    label_high: float

    kind = "forest"

    def cells(self, encoding: Encoding) -> Column:
        """Bin each encoded row's features and pack them into one binary value."""
        binning = Binning.of(encoding, self.bins)

        @arrow_udf("binary")
        def bin_and_pack(*codes: pa.Array) -> pa.Array:
            return pack_bins(binning.cells(as_matrix(codes)))

        return bin_and_pack(*encoding.code_columns)

    def _with_sums(
        self, rows: DataFrame, cells: Column, traversal: _TreeTraversal, *drop_cols: str
    ) -> DataFrame:
        """Add a column with the traversal's sums and drop ``drop_cols``."""
        nodes, trees = self.nodes, np.arange(self.n_trees)

        @arrow_udf("array<double>")
        def sum_leaf_values(packed_bins: pa.Array) -> pa.Array:
            return _to_list_array(
                traversal.sums(nodes, trees, unpack_bins(packed_bins))
            )

        if self.packs is None:
            return rows.withColumn(_SUMS, sum_leaf_values(cells)).drop(*drop_cols)
        if rows.isStreaming:
            raise ValueError(
                "This forest is too large to apply to a stream; score its batches with foreachBatch"
            )
        indexed_df = (
            rows.withColumn(_CELLS, cells)
            .drop(*drop_cols)
            .withColumn(_ROW_NO, monotonically_increasing_id())
        )
        indexed_df = materialize(indexed_df, "numbered")
        sums_df = materialize(
            _distributed_leaf_sums(
                indexed_df, nodes, self.packs, self.n_trees, traversal
            ),
            "leaf-sums",
        )
        return indexed_df.join(sums_df, _ROW_NO).drop(_ROW_NO, _CELLS)

    def _mean_label(self, total: Column) -> Column:
        return mean_of_leaves(total, self.n_trees, self.label_low, self.label_high)

    def apply(
        self, encoded_df: DataFrame, encoding: Encoding, output: str
    ) -> DataFrame:
        return self.apply_and_drop(encoded_df, encoding, output)

    def apply_and_drop(
        self, encoded_df: DataFrame, encoding: Encoding, output: str, *drop_cols: str
    ) -> DataFrame:
        sums_df = self._with_sums(
            encoded_df, self.cells(encoding), _TreeTraversal(), *drop_cols
        )
        return sums_df.withColumn(output, self._mean_label(col(_SUMS)[0])).drop(_SUMS)

    def apply_with_swaps(
        self,
        pairs_df: DataFrame,
        encoding: Encoding,
        original_col: str,
        donor_col: str,
        output: str,
    ) -> DataFrame:
        """Score each row with one encoded column at a time replaced by the donor row's value.

        ``original_col`` and ``donor_col`` name columns of packed feature bins. Returns one row per swap that changes
        the prediction, with the index of the swapped column in ``place``.
        """
        traversal = _PermutationTraversal(Binning.of(encoding, self.bins).code_places)
        sums_df = self._with_sums(
            pairs_df,
            concat(original_col, donor_col),
            traversal,
            original_col,
            donor_col,
        )
        deltas = posexplode(F.slice(_SUMS, 2, int(traversal.width))).alias(
            "place", "_change"
        )
        swapped_df = (
            sums_df.withColumn(output, col(_SUMS)[0])
            .select("*", deltas)
            .where("_change != 0")
        )
        return swapped_df.withColumn(
            output, self._mean_label(col(output) + col("_change"))
        ).drop(_SUMS, "_change")

    def importances(self, encoding: Encoding) -> list[float]:
        binning = Binning.of(encoding, self.bins)
        gains = binning.gains(self.nodes)

        def sum_subtree_gains(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            packs = (
                np.frombuffer(nodes.as_py(), NODE)
                for batch in batches
                for nodes in batch["nodes"]
            )
            return sum(map(binning.gains, packs), np.zeros(gains.shape))

        subtree_gains = (
            0
            if self.packs is None
            else sum_over_partitions(self.packs, sum_subtree_gains, gains.shape)
        )
        return normalise_gains(gains + subtree_gains)

    def save(self, spark: SparkSession, folder: str) -> dict:
        write_arrays(spark, f"{folder}/nodes", [self.nodes])
        if self.packs is not None:
            write_table(self.packs, f"{folder}/packs")
        settings = {
            name: getattr(self, name)
            for name in ("n_trees", "bins", "label_low", "label_high")
        }
        return settings | {"packs": self.packs is not None}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, document: dict
    ) -> "ForestPredictor":
        packs = (
            spark.read.schema(PACK_SCHEMA).parquet(f"{folder}/packs")
            if document["packs"]
            else None
        )
        return cls(
            *read_arrays(spark, f"{folder}/nodes"), **document | {"packs": packs}
        )
