"""Forest predictions for held-out rows that are known before training, as in cross-validation.

Held-out rows are shuffled with the training rows to the tasks that grow the subtrees. Only their leaf sums are
returned, so subtrees are never stored or transferred. Many trees start with the same splits, so frontier nodes that
share a decision path prefix are grouped (the ``bunch`` column). A row is shuffled once per group, and the receiving
task computes its bootstrap weight for each tree.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, lit, struct

from staygauge.models.forest_scoring import sum_of_leaves
from staygauge.models.shipments import (
    BLOCK_SCHEMA,
    pack_blocks,
    call_grower_udf,
    compress_block,
)
from staygauge.models.training_set import LABEL, TrainingSet
from staygauge.models.tree_nodes import (
    WHOLE_POISSON_LEVELS,
    TreeParams,
    bootstrap_weights,
    unpack_label_stats,
)
from staygauge.operators.array_blocks import decompress_array
from staygauge.operators.array_sums import sum_counts
from staygauge.sources.workspace import materialize

_MIN_VISITS_PER_TASK = 1_000_000
_MAX_VISITS_PER_TASK = 8_000_000
_TASKS_PER_CORE_AND_SHUFFLE = 4
# With more trees than this, nearly every row is in at least one bootstrap sample.
_SMALL_TREE_COUNT = 3

# The decisions from a tree's root to a node. Each is (feature, low bin, high bin, side), where side 1 means right.
DecisionPath = tuple[tuple[int, int, int, int], ...]


class PartialForest(Protocol):
    """A partially grown forest and its frontier nodes. The tree roots come first in ``nodes``."""

    nodes: np.ndarray
    frontier: np.ndarray
    tree_keys: np.ndarray
    rules: TreeParams
    bootstrap: bool


class _SubtreeRoot(NamedTuple):
    """A frontier node from which a subtree is grown."""

    way: DecisionPath
    tree_key: int
    key: int
    rows: int


def _node_paths(forest: PartialForest) -> dict[int, tuple[int, DecisionPath]]:
    """Map each node index to its tree and decision path."""
    node_paths = {tree: (tree, ()) for tree in range(len(forest.tree_keys))}
    for node, (left, feature, low, high, *_) in enumerate(forest.nodes.tolist()):
        if left:
            tree, path = node_paths[node]
            node_paths |= {
                left + side: (tree, (*path, (feature, low, high, side)))
                for side in (0, 1)
            }
    return node_paths


def _subtree_roots(forest: PartialForest) -> list[_SubtreeRoot]:
    node_paths = _node_paths(forest)
    tree_keys = forest.tree_keys.tolist()
    return [
        _SubtreeRoot(node_paths[node][1], tree_keys[tree], key, n_rows)
        for node, tree, key, _, n_rows in forest.frontier.tolist()
    ]


def _serialise_roots(roots: Sequence[_SubtreeRoot]) -> bytes:
    """Serialise each root for the Java UDFs as its tree key, node key, depth and one packed integer per decision."""
    values = []
    for root in roots:
        values += [root.tree_key, root.key, len(root.way)]
        values += [
            feature << 24 | low << 16 | high << 8 | side
            for feature, low, high, side in root.way
        ]
    return np.array(values, np.uint64).tobytes()


def _rows_matching_paths(
    path_sets: Sequence[set[DecisionPath]], columns: np.ndarray
) -> Iterator[np.ndarray]:
    """For each set of paths, yield the indices of the rows that match any of them.

    A prefix shared by consecutive paths is evaluated only once.
    """
    prefix = []
    rows_by_depth = [np.arange(columns.shape[1])]
    for paths in path_sets:
        is_match = np.zeros(columns.shape[1], bool)
        for path in sorted(paths):
            while tuple(prefix) != path[: len(prefix)]:
                del prefix[-1], rows_by_depth[-1]
            for feature, low, high, side in path[len(prefix) :]:
                goes_right = columns[feature].take(rows_by_depth[-1]) - low > high - low
                prefix.append((feature, low, high, side))
                rows_by_depth.append(
                    rows_by_depth[-1].compress(goes_right if side else ~goes_right)
                )
            is_match[rows_by_depth[-1]] = True
        yield np.flatnonzero(is_match)


def _shuffle_blocks(
    blocks_df: DataFrame,
    root_groups: Sequence[list[_SubtreeRoot]],
    task_ids: np.ndarray,
    bootstrap: bool,
) -> DataFrame:
    """Filter every block to the rows each root group needs and shuffle them to that group's task."""
    path_sets = [{root.way for root in group} for group in root_groups]
    serialised_roots = [_serialise_roots(group) for group in root_groups]
    tree_keys = [
        np.array(list({root.tree_key for root in group}), np.uint64)
        for group in root_groups
    ]

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            keys = decompress_array(block["keys"], np.int64)
            label_stats = decompress_array(block["draws"], np.int32)
            columns = decompress_array(block["cells"], np.uint8).reshape(-1, len(keys))
            for group_id, rows in enumerate(_rows_matching_paths(path_sets, columns)):
                if bootstrap and len(tree_keys[group_id]) <= _SMALL_TREE_COUNT:
                    is_sampled = bootstrap_weights(
                        tree_keys[group_id], keys.take(rows)
                    ).any(axis=0)
                    rows = rows.compress(is_sampled | (label_stats.take(rows) == 0))
                if len(rows):
                    routing_keys = {
                        "task": task_ids[[group_id]],
                        "bunch": [group_id],
                        "roots": [serialised_roots[group_id]],
                    }
                    yield pa.record_batch(
                        routing_keys
                        | compress_block(
                            keys[rows], label_stats[rows], columns.take(rows, axis=1)
                        )
                    )

    routed_df = blocks_df.mapInArrow(
        route_rows, f"task int, bunch bigint, roots binary, {BLOCK_SCHEMA}"
    )
    return routed_df.repartitionById(int(task_ids[-1]) + 1, "task")


def _partial_leaf_sum(forest: PartialForest) -> Column:
    """Sum the values of the finalised leaves that each row's ``cells`` reach, ignoring frontier nodes."""
    nodes = forest.nodes.copy()
    node_paths = _node_paths(forest)
    nodes["value"][forest.frontier["node"]] = 0
    final_leaves = np.flatnonzero((nodes["left"] == 0) & (nodes["value"] != 0))
    return sum_of_leaves(
        nodes,
        np.unique([node_paths[leaf][0] for leaf in final_leaves.tolist()]),
        "cells",
    )


class FoldForest:
    """Trains and scores one forest on one fold.

    ``count`` builds the histograms for splitting large nodes. ``leaf_sums`` grows the remaining subtrees and scores
    the held-out rows.
    """

    def __init__(
        self, training_set: TrainingSet, validation_set: TrainingSet, bins: int
    ):
        self._blocks = training_set.blocks(bins)
        self._held_out = validation_set.to_predict(bins)
        self._spark = training_set.rows.sparkSession
        self._label = validation_set.label
        self._rows_behind: dict[DecisionPath, int] = {}

    def _call(
        self,
        udf_name: str,
        return_type: str,
        forest: PartialForest,
        roots: Column,
        blocks: Column,
    ) -> Column:
        udf_input = struct(roots.alias("roots"), blocks.alias("shipments"))
        sampling_params = {
            "bootstrap": forest.bootstrap,
            "poisson_levels": WHOLE_POISSON_LEVELS.tobytes(),
        }
        return call_grower_udf(
            self._spark,
            f"SubtreeGrower.{udf_name}",
            return_type,
            udf_input,
            forest.rules,
            **sampling_params,
        )

    def count(self, forest: PartialForest) -> np.ndarray:
        """Return row counts, then label sums, by frontier node, candidate feature and bin, summed over all blocks."""
        roots = _subtree_roots(forest)
        params = forest.rules
        self._rows_behind |= {root.way: root.rows for root in roots}
        order = sorted(range(len(roots)), key=roots.__getitem__)
        shape = (
            2,
            len(roots),
            min(params.n_candidates, len(params.is_category)) * params.bins,
        )

        def sum_histograms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            histograms = np.zeros(shape, np.int64)
            for packed_stats in (
                blob.as_buffer() for batch in batches for blob in batch["tallies"]
            ):
                histograms += unpack_label_stats(
                    np.frombuffer(packed_stats, np.int64).reshape(shape[1:])
                )
            return histograms

        serialised_roots = lit(_serialise_roots([roots[i] for i in order]))
        block = array(struct(*self._blocks.columns))
        histograms_df = self._blocks.select(
            self._call("Counting", "binary", forest, serialised_roots, block).alias(
                "tallies"
            )
        )
        return sum_counts(histograms_df, sum_histograms, math.prod(shape)).reshape(
            shape
        )[:, np.argsort(order)]

    def _bunches(
        self,
        roots: Sequence[_SubtreeRoot],
        max_task_rows: int,
        target_visits: int,
        depth: int = 1,
    ) -> Iterator[list[_SubtreeRoot]]:
        """Split sorted roots into groups of about ``target_visits`` row visits.

        The roots in a group share a path prefix that matches at most ``max_task_rows`` rows.
        """
        for prefix, group in groupby(roots, lambda root: root.way[:depth]):
            group = list(group)
            if (
                len(prefix) == depth
                and self._rows_behind.get(prefix, 0) > max_task_rows
            ):
                yield from self._bunches(group, max_task_rows, target_visits, depth + 1)
            else:
                bucket_ids = (
                    np.cumsum([0] + [root.rows for root in group]) // target_visits
                )
                for _, indices in groupby(range(len(group)), bucket_ids.__getitem__):
                    yield [group[i] for i in indices]

    def _sums_in_subtrees(
        self, forest: PartialForest, max_task_rows: int
    ) -> Iterator[DataFrame]:
        """Yield DataFrames with a partial ``total`` per ``key``, each from a shuffle sized to keep the cluster busy."""
        if not len(forest.frontier):
            return
        n_cores = self._spark.sparkContext.defaultParallelism
        target_visits = int(
            np.clip(
                forest.frontier["rows"].sum() // n_cores + 1,
                _MIN_VISITS_PER_TASK,
                _MAX_VISITS_PER_TASK,
            )
        )
        root_groups = list(
            self._bunches(sorted(_subtree_roots(forest)), max_task_rows, target_visits)
        )
        sizes = np.array([sum(root.rows for root in group) for group in root_groups])
        task_ids = np.unique(
            (np.cumsum(sizes) - sizes) // target_visits, return_inverse=True
        )[1].astype(np.int32)
        shuffle_ids, task_ids = np.divmod(
            task_ids, _TASKS_PER_CORE_AND_SHUFFLE * n_cores
        )
        unlabelled_df = self._held_out.withColumn(LABEL, lit(0))
        blocks_df = self._blocks.unionByName(
            pack_blocks(unlabelled_df, unlabelled_df.count(), weight=0)
        )
        scoring_expr = self._call(
            "Scoring", "map<bigint, double>", forest, col("roots"), col("shipments")
        )
        for shuffle_id in range(shuffle_ids[-1] + 1):
            group_ids = np.flatnonzero(shuffle_ids == shuffle_id)
            shuffled_df = _shuffle_blocks(
                blocks_df,
                [root_groups[i] for i in group_ids],
                task_ids[group_ids],
                forest.bootstrap,
            )
            block_list = collect_list(struct(*blocks_df.columns)).alias("shipments")
            grouped_df = shuffled_df.groupBy("task", "bunch", "roots").agg(block_list)
            partial_sums_df = grouped_df.select(
                explode(scoring_expr).alias("key", "total")
            )
            yield materialize(
                partial_sums_df.groupBy("key").agg(F.sum("total").alias("total")),
                "leaf-sums",
            )

    def leaf_sums(
        self, forest: PartialForest, max_task_rows: int, output: str
    ) -> DataFrame:
        """Return each held-out row's label and the sum of its leaf values across the fully grown trees."""
        partial_sums_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            self._sums_in_subtrees(forest, max_task_rows),
            self._held_out.select(
                "key", LABEL, _partial_leaf_sum(forest).alias("total")
            ),
        )
        return (
            partial_sums_df.groupBy("key")
            .agg(F.max(LABEL).alias(self._label), F.sum("total").alias(output))
            .drop("key")
        )
