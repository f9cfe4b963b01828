"""Linear-time, non-recursive suffix array construction by grouping (Baier, 2016).

The first phase sorts suffixes into groups by their longest Lyndon prefix. It visits groups in descending order; each
member's previous-smaller pointer identifies a suffix whose prefix it extends, and those suffixes move up into a new
group. The second phase scans the array from the smallest suffix and follows the same pointers to fill each group in
order. Both phases are sequential, so they are vectorised across blocks, one group or suffix of each block per step.
"""

import numpy as np

from staygauge.llm.batches import owners, concat_ranges, run_lengths, run_starts


class _SuffixGroups:
    """Suffixes stored contiguously by group. A group's id is its first slot, so higher groups have higher ids."""

    def __init__(self, first_symbols: np.ndarray) -> None:
        n = len(first_symbols)
        self.suffix_at = np.argsort(first_symbols)
        self.slot_of = np.empty(n, np.int64)
        self.slot_of[self.suffix_at] = np.arange(n)
        group_ids = run_starts(first_symbols[self.suffix_at])
        self.size = np.zeros(n, np.int64)
        self.size[group_ids] = run_lengths(group_ids, n)
        # The extra entry is the sentinel that a pointer reaches at its block's start; it sorts below every group.
        self.group_of = np.full(n + 1, -1)
        self.group_of[self.suffix_at] = np.repeat(group_ids, self.size[group_ids])

    def promote(self, suffixes: np.ndarray, extension_counts: np.ndarray) -> None:
        """Move suffixes into new groups directly above their old ones, in ascending order of extension count."""
        keys = self.group_of[suffixes] << 32 | extension_counts
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        old_groups = keys >> 32
        starts = run_starts(old_groups)
        n_promoted = run_lengths(starts, len(old_groups))
        self.size[old_groups[starts]] -= n_promoted
        group_ends = old_groups + self.size[old_groups]
        targets = concat_ranges(group_ends[starts], n_promoted)

        slots = self.slot_of[suffixes]
        target_suffixes = self.suffix_at[targets]
        self.slot_of[suffixes] = -1
        free_slots = slots[slots < group_ends]
        displaced = target_suffixes[self.slot_of[target_suffixes] >= 0]
        self.suffix_at[free_slots], self.slot_of[displaced] = displaced, free_slots
        self.suffix_at[targets], self.slot_of[suffixes] = suffixes, targets

        starts = run_starts(keys)
        group_ids = targets[starts]
        sizes = run_lengths(starts, len(keys))
        self.size[group_ids] = sizes
        self.group_of[suffixes] = np.repeat(group_ids, sizes)


def _group_by_lyndon_prefix(
    content: np.ndarray, bounds: np.ndarray, predecessors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group and its pointer to the nearest preceding suffix in a lower group."""
    groups = _SuffixGroups(owners(bounds) << 8 | content)
    group_of = groups.group_of
    prev_smaller = predecessors.copy()
    starts, ends = bounds[:-1], bounds[1:]
    while len(ends):
        current_groups = group_of[groups.suffix_at[ends - 1]]
        members = np.sort(
            groups.suffix_at[concat_ranges(current_groups, ends - current_groups)]
        )
        group_ids = group_of[members]
        pointers = prev_smaller[members]
        unresolved = np.flatnonzero(group_of[pointers] > group_ids)
        while len(unresolved):
            pointers[unresolved] = next_pointers = prev_smaller[pointers[unresolved]]
            unresolved = unresolved[group_of[next_pointers] > group_ids[unresolved]]

        # A member that points into its own group continues the same run of repeats and shares that run's pointer.
        run_heads = np.flatnonzero(group_of[pointers] != group_ids)
        parents = pointers[run_heads]
        repeats = run_lengths(run_heads, len(members))
        prev_smaller[members] = np.repeat(parents, repeats)
        has_parent = parents < len(content)
        groups.promote(parents[has_parent], repeats[has_parent])

        unfinished = current_groups > starts
        starts = starts[unfinished]
        ends = current_groups[unfinished]
    return group_of, prev_smaller


def _induce_suffix_order(
    group_of: np.ndarray,
    prev_smaller: np.ndarray,
    bounds: np.ndarray,
    predecessors: np.ndarray,
) -> np.ndarray:
    """Sort the members of each group by the suffixes that follow their common Lyndon prefix."""
    n = len(prev_smaller)
    suffix_array = np.empty(n, np.int64)
    next_free = np.arange(n)
    is_pending = np.append(np.ones(n, bool), False)
    cursors, ends = bounds[:-1], bounds[1:]
    chain = ends - 1
    while len(cursors):
        while len(chain := chain[is_pending[chain]]):
            group_ids = group_of[chain]
            slots = next_free[group_ids]
            suffix_array[slots], next_free[group_ids], is_pending[chain] = (
                chain,
                slots + 1,
                False,
            )
            chain = prev_smaller[chain]
        unfinished = cursors + 1 < ends
        cursors = cursors[unfinished]
        ends = ends[unfinished]
        chain = predecessors[suffix_array[cursors]]
        cursors = cursors + 1
    return suffix_array


def build_suffix_arrays(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build a suffix array for each block of bytes delimited by ``bounds``, stored in that block's slice of the result.

    Entries are offsets into ``content``. A suffix ends with its block and sorts before any longer one it prefixes.
    """
    bounds = np.unique(bounds)
    predecessors = np.arange(-1, len(content) - 1)
    predecessors[bounds[:-1]] = len(content)
    return _induce_suffix_order(
        *_group_by_lyndon_prefix(content, bounds, predecessors), bounds, predecessors
    )
