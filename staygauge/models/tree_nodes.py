"""NumPy kernels for level-wise tree growth, which ``forest`` distributes across Spark tasks.

Rows are stored as ``cells``: one bin index per feature. Every random choice is a hash of the row or node key, and
labels are integers, so their sums are order-independent. Trees are therefore identical regardless of where they
are grown or how the work is partitioned, and task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Labels are quantised to integers from 0 to this value.
LABEL_STEPS = 1 << 20
VISITS_AT_A_TIME = 1 << 15

# Packed label stats hold the row count in the high bits and the label sum in the low bits, so that one addition
# updates both. The layout has capacity for twice this many rows.
MAX_TALLIED_ROWS = 1 << 20
_SUM_BITS = 42
_HISTOGRAM_CELLS_AT_A_TIME = 1 << 18

# A row goes to node ``left`` if its bin for ``feature`` is between ``low`` and ``high``, else to ``left + 1``.
# A leaf has ``left`` 0. ``value`` is the node's mean label, ``gain`` its split's reduction in squared error.
NODE = np.dtype(
    [
        ("left", "i4"),
        ("feature", "i2"),
        ("low", "u1"),
        ("high", "u1"),
        ("value", "f4"),
        ("gain", "f4"),
    ]
)

# A frontier node, which may still be split.
OPEN_NODE = np.dtype(
    [("node", "i8"), ("tree", "i8"), ("key", "u8"), ("depth", "i8"), ("rows", "i8")]
)

_POISSON_LEVELS = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(12)]
)
# The Poisson CDF thresholds scaled to integers, for comparison with a hash's top 53 bits.
WHOLE_POISSON_LEVELS = (_POISSON_LEVELS * 2.0**53).astype(np.int64)
# Poisson count lookup by a hash's top 16 bits; -1 where a CDF threshold falls within that prefix's range.
_POISSON_AT_EDGES = np.searchsorted(
    _POISSON_LEVELS, np.arange((1 << 16) + 1) / (1 << 16)
).astype(np.int8)
_POISSON_BY_PREFIX = np.where(np.diff(_POISSON_AT_EDGES), -1, _POISSON_AT_EDGES[:-1])


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. ``is_category`` marks features that are split by equality instead of by threshold."""

    max_depth: float
    min_split_rows: int
    min_leaf_rows: int
    n_candidates: int
    bins: int
    random_cuts: bool
    is_category: np.ndarray


class SparseHistograms(NamedTuple):
    """Non-empty histogram bins: the flat (node, candidate, bin) index, row count and label sum of each."""

    place: np.ndarray
    rows: np.ndarray
    label_sum: np.ndarray


def splitmix64(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Compute a well-distributed 64-bit hash of each key and salt using the SplitMix64 finaliser."""
    state = keys.astype(np.uint64) + (
        salts.astype(np.uint64) + np.uint64(1)
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state ^ (state >> np.uint64(31))


def uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) / 2.0**53


def bootstrap_weights(tree_keys: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
    """Return each row's sample count per tree. The Poisson bootstrap samples each row independently."""
    hashes = splitmix64(tree_keys[:, None], row_keys[None, :])
    weights = _POISSON_BY_PREFIX.take((hashes >> np.uint64(48)).view(np.int64))
    ambiguous = weights < 0
    weights[ambiguous] = np.searchsorted(_POISSON_LEVELS, uniform(hashes[ambiguous]))
    return weights


def pack_label_stats(labels: np.ndarray) -> np.ndarray:
    """Pack each label and a row count of 1 into a single int64."""
    return labels.astype(np.int64) + (1 << _SUM_BITS)


def unpack_label_stats(packed_stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack label stats into row counts and label sums."""
    return packed_stats >> _SUM_BITS, packed_stats & ((1 << _SUM_BITS) - 1)


def goes_right(parents: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (cell < parents["low"]) | (cell > parents["high"])


def traverse_to_leaves(
    nodes: np.ndarray,
    start: np.ndarray,
    get_bins: Callable[..., np.ndarray],
    *row_args: np.ndarray
) -> np.ndarray:
    """Return the leaf reached from each start node. ``get_bins(feature, *row_args)`` returns the active rows' bins."""
    leaves, current, active = start.copy(), start, np.arange(len(start))
    while len(current):
        parents = nodes.take(current)
        is_internal = parents["left"] > 0
        # Filtering out finished rows costs more than a traversal step, so defer it until enough have reached a leaf.
        if 4 * np.count_nonzero(is_internal) < 3 * len(current):
            leaves[active], remaining = current, np.flatnonzero(is_internal)
            current, active, parents, is_internal, *row_args = (
                arr.take(remaining)
                for arr in (current, active, parents, is_internal, *row_args)
            )
        # Children have higher indices than their parents, so the maximum advances every row that isn't at a leaf.
        current = np.maximum(
            current,
            parents["left"]
            + (
                goes_right(parents, get_bins(parents["feature"], *row_args))
                & is_internal
            ),
        )
    return leaves


def find_leaves(
    nodes: np.ndarray, cells: np.ndarray, row_idx: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the leaf that each row reaches from its start node."""
    flat_cells = cells.ravel()
    return traverse_to_leaves(
        nodes,
        start,
        lambda feature, offset: flat_cells.take(offset + feature),
        row_idx * cells.shape[1],
    )


def iter_leaf_rows(
    nodes: np.ndarray,
    node_mask: np.ndarray,
    root: int,
    columns: np.ndarray,
    rows: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty leaf reachable within ``node_mask`` and its rows. ``columns`` holds the bins by feature."""
    stack = [(root, rows)]
    while stack:
        node, rows = stack.pop()
        left, feature, low, high, *_ = nodes[node].item()
        if len(rows) and left:
            is_right = columns[feature].take(rows) - low > high - low
            branches = ((left, ~is_right), (left + 1, is_right))
            stack += [
                (child, rows.compress(row_mask))
                for child, row_mask in branches
                if node_mask[child]
            ]
        elif len(rows):
            yield node, rows


def candidate_features(frontier: np.ndarray, params: TreeParams) -> np.ndarray:
    """Sample the candidate split features for each frontier node."""
    hashes = splitmix64(
        frontier["key"][:, None], 2 + np.arange(len(params.is_category))
    )
    return np.argsort(hashes, axis=1)[:, : params.n_candidates]


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values) - values


def split_frontier(
    nodes: np.ndarray,
    n_nodes: int,
    frontier: np.ndarray,
    candidates: np.ndarray,
    histograms: SparseHistograms,
    params: TreeParams,
) -> tuple[int, np.ndarray]:
    """Apply each frontier node's best valid split in place, appending children after the first ``n_nodes`` nodes.

    Returns the new node count and the children that may be split further.
    """
    n_candidates = candidates.shape[1]
    flat_idx = histograms.place
    hist_idx = flat_idx // params.bins
    hist_is_category = params.is_category.take(candidates.ravel())
    node_bounds = np.searchsorted(hist_idx, np.arange(len(frontier) + 1) * n_candidates)
    category_idx = np.flatnonzero(hist_is_category.take(hist_idx))

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.cumulative_sum(values, include_initial=True)
        totals = np.diff(prefix_sums.take(node_bounds)) // n_candidates
        left = prefix_sums[1:] - _exclusive_cumsum(
            np.repeat(totals, n_candidates)
        ).take(hist_idx)
        left[category_idx] = values.take(category_idx)
        return totals, left

    (total_rows, left_rows), (total_sum, left_sum) = compute_split_sums(
        histograms.rows
    ), compute_split_sums(histograms.label_sum)
    node_rows = np.repeat(total_rows, np.diff(node_bounds))
    min_rows = max(params.min_leaf_rows, 1)
    is_valid = (left_rows >= min_rows) & (node_rows - left_rows >= min_rows)
    if params.random_cuts and len(flat_idx):
        n_nonempty = np.bincount(hist_idx, minlength=candidates.size)
        lowest, highest = (
            flat_idx.take(idx, mode="clip")
            for idx in (_exclusive_cumsum(n_nonempty), np.cumsum(n_nonempty) - 1)
        )
        fractions = uniform(splitmix64(~frontier["key"][:, None], candidates)).ravel()
        thresholds = (lowest + ((highest - lowest) * fractions).astype(np.int64)).take(
            hist_idx
        )
        at_threshold = (flat_idx <= thresholds) & (thresholds < np.roll(flat_idx, -1))
        at_threshold[category_idx] = True
        is_valid &= at_threshold
    else:
        thresholds = None
    is_valid[category_idx] &= flat_idx.take(category_idx) % params.bins > 0

    valid_splits = np.flatnonzero(is_valid)
    n_valid = np.diff(np.searchsorted(valid_splits, node_bounds))
    n_left = left_rows.take(valid_splits).astype(float)
    sums = left_sum.take(valid_splits)
    node_rows = node_rows.take(valid_splits)
    n_right = node_rows - n_left
    left_means = sums / n_left
    right_means = (np.repeat(total_sum, n_valid) - sums) / n_right
    gain = (left_means - right_means) ** 2 * n_left * n_right / node_rows
    splittable = np.flatnonzero(n_valid)
    offsets = _exclusive_cumsum(n_valid[splittable])
    best_gain = np.maximum.reduceat(gain, offsets)
    best = np.flatnonzero(gain == np.repeat(best_gain, n_valid[splittable]))
    best = best[np.searchsorted(best, offsets[best_gain > 0])]
    selected = valid_splits[best]
    parents = frontier.take(splittable[best_gain > 0])

    has_rows = total_rows > 0
    nodes["value"][frontier["node"][has_rows]] = (
        total_sum[has_rows] / total_rows[has_rows]
    )
    child_ids = n_nodes + np.arange(2 * len(best))
    is_category = hist_is_category[hist_idx[selected]]
    bin_idx = flat_idx[selected] % params.bins
    threshold = (
        (flat_idx[selected] + flat_idx.take(selected + 1, mode="clip") - 1) // 2
        if thresholds is None
        else thresholds[selected]
    )
    split = {
        "left": child_ids[::2],
        "feature": candidates.ravel()[hist_idx[selected]],
        "low": np.where(is_category, bin_idx, 0),
        "high": np.where(is_category, bin_idx, threshold % params.bins),
        "gain": gain[best],
    }
    for field, values in split.items():
        nodes[field][parents["node"]] = values
    nodes["value"][child_ids] = np.column_stack(
        [left_means[best], right_means[best]]
    ).ravel()

    children = np.repeat(parents, 2)
    children["node"], children["rows"] = (
        child_ids,
        np.column_stack([n_left[best], n_right[best]]).ravel(),
    )
    children["key"] = splitmix64(children["key"], np.arange(len(children)) & 1)
    children["depth"] += 1
    large_enough = children["rows"] >= max(
        params.min_split_rows, 2 * params.min_leaf_rows
    )
    return n_nodes + len(children), children.compress(
        large_enough & (children["depth"] < params.max_depth)
    )


class _Level(NamedTuple):
    """Frontier nodes with their sample counts, plus each sample's offset into ``cells`` and packed stats, grouped by node."""

    frontier: np.ndarray
    n_visits: np.ndarray
    offsets: np.ndarray
    tallies: np.ndarray

    def halves(self) -> list["_Level"]:
        mid = len(self.frontier) // 2
        split_points = (mid, mid, *[self.n_visits[:mid].sum()] * 2)
        return [
            _Level(*parts)
            for parts in zip(
                *((arr[:idx], arr[idx:]) for arr, idx in zip(self, split_points))
            )
        ]

    def filled_bins(
        self, cells: np.ndarray, candidates: np.ndarray, n_bins: int
    ) -> SparseHistograms:
        histograms = np.zeros(candidates.size * n_bins, np.int64)
        node_offsets = np.repeat(
            np.arange(0, len(histograms), candidates.shape[1] * n_bins), self.n_visits
        )
        for i, features in enumerate(candidates.T):
            indices = features.repeat(self.n_visits)
            indices += self.offsets
            np.add(node_offsets, cells.take(indices), out=indices)
            np.add.at(histograms[i * n_bins :], indices, self.tallies)
        nonempty = np.flatnonzero(histograms > 0)
        return SparseHistograms(
            nonempty, *unpack_label_stats(histograms.take(nonempty))
        )

    def below(
        self, nodes: np.ndarray, children: np.ndarray, cells: np.ndarray
    ) -> "_Level":
        """Build the next level from the splittable children, placing all left children first to avoid a sort."""
        parents = nodes.take(self.frontier["node"])
        n_samples = self.n_visits
        feature, low, high = (
            parents[field].repeat(n_samples) for field in ("feature", "low", "high")
        )
        is_right = cells.take(self.offsets + feature) - low > high - low
        n_right = np.add.reduceat(
            is_right, _exclusive_cumsum(n_samples), dtype=np.int64
        )
        child_ids = parents["left"] + np.arange(2)[:, None]
        positions = np.searchsorted(children["node"], child_ids)
        is_open = (children["node"].take(positions, mode="clip") == child_ids) & (
            parents["left"] > 0
        )
        branch_masks = (
            mask & open_mask.repeat(n_samples)
            for mask, open_mask in zip((~is_right, is_right), is_open)
        )
        sample_idx = np.concatenate([np.flatnonzero(mask) for mask in branch_masks])
        child_counts = np.stack([n_samples - n_right, n_right])[is_open]
        return _Level(
            children.take(positions[is_open]),
            child_counts,
            self.offsets.take(sample_idx),
            self.tallies.take(sample_idx),
        )


def grow_subtrees(
    roots: np.ndarray,
    frontier: np.ndarray,
    n_samples: np.ndarray,
    cells: np.ndarray,
    packed_stats: np.ndarray,
    params: TreeParams,
) -> np.ndarray:
    """Grow each frontier node's full subtree from all its rows, grouped by node. The result starts with ``roots``.

    Levels are processed in chunks that fit in the CPU cache.
    """
    nodes = np.zeros(len(roots) + 2 * len(cells), NODE)
    n_nodes = len(roots)
    frontier = frontier.copy()
    nodes[:n_nodes], frontier["node"] = roots, np.arange(n_nodes)
    flat_cells = cells.ravel()
    max_nodes = _HISTOGRAM_CELLS_AT_A_TIME // (params.n_candidates * params.bins)
    stack = [
        _Level(
            frontier, n_samples, np.arange(len(cells)) * cells.shape[1], packed_stats
        )
    ]
    while stack:
        level = stack.pop()
        if len(level.frontier) > 1 and (
            len(level.frontier) > max_nodes or len(level.offsets) > VISITS_AT_A_TIME
        ):
            stack += level.halves()
            continue
        candidates = candidate_features(level.frontier, params)
        histograms = level.filled_bins(flat_cells, candidates, params.bins)
        n_nodes, children = split_frontier(
            nodes, n_nodes, level.frontier, candidates, histograms, params
        )
        if len(children):
            stack.append(level.below(nodes, children, flat_cells))
    return nodes[:n_nodes]
