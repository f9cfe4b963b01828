"""Lloyd's k-means algorithm for 2D points, with all runs sharing each pass over the data.

Each partition groups nearby points into *tiles*. A tile that falls entirely within one cluster is aggregated from
its summary statistics, so per-point distances are only computed near cluster boundaries, and only to candidate
centres. The resulting clusters match a brute-force comparison of every point with every centre.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staygauge.operators.array_blocks import rebatch
from staygauge.operators.array_sums import as_matrix
from staygauge.sources.workspace import truncate_lineage

_POINTS_PER_TILE = 64
_POINTS_PER_BLOCK = 1 << 20
# Safety margin so that rounding error never prunes the nearest centre of a point on a tile's edge.
_SLACK = 1 + 1e-9


def _split_into_tiles(points: np.ndarray) -> np.ndarray:
    """Return x, y and weight, indexed by tile and point. Tiles are padded to equal size with zero-weight duplicates."""
    depth = ((len(points) - 1) // _POINTS_PER_TILE).bit_length()
    indices = np.arange(math.ceil(len(points) / 2**depth) << depth)
    tiles = np.vstack([points[indices % len(points)].T, indices < len(points)])[:, None]
    for _ in range(depth):
        split_coords = tiles[
            np.ptp(tiles[:2], axis=2).argmax(axis=0), np.arange(tiles.shape[1])
        ]
        half = tiles.shape[2] // 2
        tiles = np.take_along_axis(
            tiles, np.argpartition(split_coords, half)[None], axis=2
        ).reshape(3, -1, half)
    return tiles


def _summarise_tiles(tiles: np.ndarray) -> np.ndarray:
    """Return each tile's centroid, total weight, sum of squared distances to the centroid, and radius."""
    x, y, weight = tiles
    total_weight = weight.sum(axis=1)
    mean_x, mean_y = (
        (coords * weight).sum(axis=1) / np.maximum(total_weight, 1) for coords in (x, y)
    )
    sq_dists = weight * ((x - mean_x[:, None]) ** 2 + (y - mean_y[:, None]) ** 2)
    return np.array(
        [
            mean_x,
            mean_y,
            total_weight,
            sq_dists.sum(axis=1),
            np.sqrt(sq_dists.max(axis=1)),
        ]
    )


def _tile_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch(batches, _POINTS_PER_BLOCK):
        tiles = _split_into_tiles(as_matrix(block.columns))
        yield pa.record_batch(
            {
                "tiles": [tiles.tobytes()],
                "summaries": [_summarise_tiles(tiles).tobytes()],
            }
        )


def _cluster_sums(
    tiles: np.ndarray, summaries: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Assign points to the nearest centre and return each cluster's x and y sums, count and sum of squared distances."""

    def sum_by_centre(assignments: np.ndarray, *arrays: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(assignments.ravel(), array.ravel(), len(centres))
                for array in arrays
            ]
        )

    sq_dists = (summaries[0] - centres[:, :1]) ** 2 + (
        summaries[1] - centres[:, 1:]
    ) ** 2
    min_sq_dists = sq_dists.min(axis=0)
    is_candidate = ~(
        sq_dists > _SLACK * (np.sqrt(min_sq_dists) + 2 * summaries[4]) ** 2
    )
    is_single_cluster = is_candidate.sum(axis=0) == 1
    x, y, weight, tile_sse, _ = summaries[:, is_single_cluster]
    costs = tile_sse + weight * min_sq_dists[is_single_cluster]
    sums = sum_by_centre(
        is_candidate[:, is_single_cluster].argmax(axis=0),
        x * weight,
        y * weight,
        weight,
        costs,
    )

    x, y, weight = tiles.compress(~is_single_cluster, axis=1)
    assignments = np.zeros(x.shape, np.intp)
    min_sq_dists = np.full(x.shape, np.inf)
    for i, tile_indices in enumerate(
        map(np.flatnonzero, is_candidate[:, ~is_single_cluster])
    ):
        sq_dists = (x[tile_indices] - centres[i, 0]) ** 2 + (
            y[tile_indices] - centres[i, 1]
        ) ** 2
        current_min = min_sq_dists[tile_indices]
        assignments[tile_indices] = np.where(
            sq_dists < current_min, i, assignments[tile_indices]
        )
        min_sq_dists[tile_indices] = np.minimum(sq_dists, current_min)
    return sums + sum_by_centre(
        assignments, x * weight, y * weight, weight, min_sq_dists * weight
    )


def _sums_of_runs(blocks: DataFrame, runs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Compute ``_cluster_sums`` over all points for each run's centres in a single pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((sum(map(len, runs)), 4))
        for tiles, summaries in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            summaries = np.frombuffer(summaries.as_buffer()).reshape(5, -1)
            tiles = np.frombuffer(tiles.as_buffer()).reshape(3, summaries.shape[1], -1)
            sums += np.concatenate(
                [_cluster_sums(tiles, summaries, centres) for centres in runs]
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    total = sum(
        np.frombuffer(row.sums)
        for row in blocks.mapInArrow(sum_partition, "sums binary").collect()
    )
    return np.split(
        total.reshape(-1, 4),
        np.cumsum([len(centres) for centres in runs[:-1]], dtype=int),
    )


def run_kmeans(
    points: DataFrame,
    starts: Sequence[np.ndarray],
    tolerance: float,
    max_iterations: int,
) -> list[tuple[float, np.ndarray]]:
    """Run k-means from each set of initial centres, returning the last iteration's inertia and the final centres.

    ``points`` must have two columns. A run converges when no centre moves further than ``tolerance``. Equidistant
    points are assigned to the lowest-indexed centre, and empty clusters keep their previous centre.
    """
    blocks = truncate_lineage(
        points.mapInArrow(_tile_blocks, "tiles binary, summaries binary")
    )
    results = [(0.0, centres) for centres in starts]
    active_runs = dict(enumerate(starts))
    for _ in range(max_iterations):
        if not active_runs:
            break
        for (i, centres), sums in zip(
            list(active_runs.items()), _sums_of_runs(blocks, list(active_runs.values()))
        ):
            active_runs[i] = np.divide(
                sums[:, :2], sums[:, 2:3], out=centres.copy(), where=sums[:, 2:3] > 0
            )
            results[i] = float(sums[:, 3].sum()), active_runs[i]
            if not (((active_runs[i] - centres) ** 2).sum(axis=1) > tolerance**2).any():
                del active_runs[i]
    return results
