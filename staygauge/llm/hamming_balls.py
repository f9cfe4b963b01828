"""Link 64-bit fingerprints within a small Hamming distance, using a meet-in-the-middle search.

Two fingerprints at most d bits apart share a variant that is at most ceil(d/2) bit flips from each. Every fingerprint
therefore emits all variants within that radius (2,081 for d = 4), and fingerprints are grouped by variant.

Variants are partitioned by their leading bits. Only one row per fingerprint and prefix is shuffled, and the receiving
task enumerates the remaining bits, which makes the shuffle about 25 times smaller. Skewed prefixes that would overload
a task are extended first, if necessary to all 64 bits, which at most 2,081 fingerprints can share.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, get, shiftrightunsigned

from staygauge.functions.expressions import constant_array
from staygauge.llm.batches import (
    run_lengths,
    run_starts,
    weighted_slices,
    rebatch_by_key,
)
from staygauge.operators.lookup import materialize_lookup
from staygauge.operators.partitioning import shuffle_partitions

BITS = 64
MAX_VARIANTS_PER_PREFIX = 1 << 21

_PREFIX_STEP = 12
_PREFIXES_PER_TASK = 16
_SKEW_HEADROOM = 16
_SORT_BATCH_SIZE = 1 << 18
_ODD_MULTIPLIER = 0x2545F4914F6CDD1D


def _flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all signed 64-bit masks that flip at most ``max_flips`` of the given bits."""
    bit_subsets = (
        subset for size in range(max_flips + 1) for subset in combinations(bits, size)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in bit_subsets], np.uint64
    ).view(np.int64)


def _ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, flips) for flips in range(radius + 1))


def _count_flipped_bits() -> Column:
    return bit_count(col("variant").bitwiseXOR(col("fingerprint")))


def _expand_variants(
    variants: DataFrame, depth: int, new_depth: int, radius: int
) -> DataFrame:
    """Extend variant prefixes from ``depth`` to ``new_depth`` bits, enumerating all bit flips within ``radius``."""
    masks = [
        _flip_masks(range(BITS - new_depth, BITS - depth), radius - flips).tolist()
        for flips in range(radius + 1)
    ]
    exploded = variants.withColumn(
        "mask",
        explode(get(constant_array(masks, "array<bigint>"), _count_flipped_bits())),
    )
    variant = col("variant").bitwiseXOR(col("mask"))
    prefix = shiftrightunsigned(variant, BITS - new_depth)
    return exploded.select(
        "fingerprint", variant.alias("variant"), prefix.alias("prefix")
    )


def _find_collision_candidates(variants: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated variants, possibly with a few false positives.

    Indices are packed into the low bits of the sort keys because sorting values is faster than an argsort.
    """
    index_bits = len(variants).bit_length()
    keys = np.sort(
        variants * _ODD_MULTIPLIER >> index_bits << index_bits
        | np.arange(len(variants))
    )
    hashes = keys >> index_bits
    collisions = np.flatnonzero(hashes[1:] == hashes[:-1])
    is_candidate = np.zeros(len(keys), bool)
    is_candidate[collisions] = is_candidate[collisions + 1] = True
    return keys[is_candidate] & ((1 << index_bits) - 1)


def _star_links(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link fingerprints that share a variant to one central member, connecting them without generating all pairs."""
    candidate_indices = _find_collision_candidates(variants)
    variants = variants[candidate_indices]
    fingerprints = fingerprints[candidate_indices]
    exceeds_half_distance = (
        np.bitwise_count((variants ^ fingerprints).view(np.uint64)) > max_distance // 2
    )
    nodes, members = np.unique(fingerprints, return_inverse=True)
    order = np.lexsort((members, exceeds_half_distance, variants))
    starts = run_starts(variants[order])
    members = members[order]
    centres = np.repeat(members[starts], run_lengths(starts, len(order)))
    left, right = np.divmod(
        np.unique((centres * len(nodes) + members)[centres != members]),
        max(1, len(nodes)),
    )
    return pa.record_batch({"left": nodes[left], "right": nodes[right]})


def _link_colliding_variants(
    variants: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Partition by the leading ``depth`` bits, enumerate the suffixes, and link fingerprints that share a variant."""
    radius = math.ceil(max_distance / 2)
    suffix_bits = BITS - depth
    mask_sets = [
        _flip_masks(range(suffix_bits), radius - flips) for flips in range(radius + 1)
    ]
    ball_sizes = np.array([len(masks) for masks in mask_sets])

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "prefix"):
            prefixes = batch["prefix"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            base_variants = prefixes << suffix_bits | fingerprints & (
                (1 << suffix_bits) - 1
            )
            flips = np.bitwise_count((base_variants ^ fingerprints).view(np.uint64))
            offsets = np.append(run_starts(prefixes), len(batch))
            for groups in weighted_slices(
                np.add.reduceat(ball_sizes[flips], offsets[:-1]), _SORT_BATCH_SIZE
            ):
                rows = np.arange(offsets[groups.start], offsets[groups.stop])
                rows = rows[np.argsort(flips[rows], kind="stable")]
                expanded = [
                    (base_variants[rows[flips[rows] == n], None] ^ masks).ravel()
                    for n, masks in enumerate(mask_sets)
                ]
                source_fingerprints = np.repeat(
                    fingerprints[rows], ball_sizes[flips[rows]]
                )
                yield _star_links(
                    np.concatenate(expanded), source_fingerprints, max_distance
                )

    # These rows are small but expensive to process, so their partitions must not be coalesced by size.
    shuffled = variants.select("prefix", "fingerprint").repartition(
        shuffle_partitions(variants.sparkSession), "prefix"
    )
    return shuffled.sortWithinPartitions("prefix").mapInArrow(
        link_partition, "left bigint, right bigint"
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_load: int = MAX_VARIANTS_PER_PREFIX
) -> DataFrame:
    """Return verified edges (``left``, ``right``) between the given distinct fingerprints.

    Any two fingerprints within ``max_distance`` end up in the same connected component. ``max_load`` limits the
    number of variants a task holds for one prefix and does not affect connectivity.
    """
    radius = math.ceil(max_distance / 2)
    n_variants = fingerprints.count() * _ball_size(BITS, radius)
    n_tasks = shuffle_partitions(fingerprints.sparkSession)
    n_prefixes = max(
        _PREFIXES_PER_TASK * n_tasks, _SKEW_HEADROOM * n_variants // max_load
    )
    depths = [*range(n_prefixes.bit_length(), BITS, _PREFIX_STEP), BITS]

    # Fingerprints are small and get read into few partitions, so repartition before exploding them into many rows.
    link_dfs = []
    pending = fingerprints.repartition(n_tasks, "fingerprint").withColumn(
        "variant", col("fingerprint")
    )
    for prev_depth, depth in zip([0, *depths], depths):
        pending = _expand_variants(pending, prev_depth, depth, radius)
        ball_sizes = constant_array(
            (_ball_size(BITS - depth, radius - flips) for flips in range(radius + 1)),
            "bigint",
        )
        loads = pending.groupBy("prefix").agg(
            F.sum(get(ball_sizes, _count_flipped_bits())).alias("load")
        )
        if (
            depth == BITS
            or (
                skewed := materialize_lookup(
                    loads.where(col("load") > max_load).select("prefix")
                )
            ).isEmpty()
        ):
            link_dfs.append(_link_colliding_variants(pending, depth, max_distance))
            break
        link_dfs.append(
            _link_colliding_variants(
                pending.join(skewed, "prefix", "anti"), depth, max_distance
            )
        )
        pending = pending.join(skewed, "prefix", "semi")

    distance = bit_count(col("left").bitwiseXOR(col("right")))
    return (
        reduce(DataFrame.unionByName, link_dfs)
        .distinct()
        .where(distance <= max_distance)
    )
