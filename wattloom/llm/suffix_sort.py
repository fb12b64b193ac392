"""Sorting and longest common prefix (LCP) helpers for fixed-length byte strings stored as matrix rows."""

import numpy as np

from wattloom.llm.arrays import lengths_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the strings, using Bentley and Sedgewick's three-way radix quicksort.

    A key is eight bytes. Each partition is split around a random pivot key; strings equal to the pivot advance
    to their next key. Each step is vectorized over all unsorted partitions, so it takes only a few array operations.
    """
    keys = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    n_strings, n_keys = keys.shape
    keys = keys.T.ravel()
    order = np.arange(n_strings)
    rng = np.random.default_rng(0)
    partitions = np.array([[0], [n_strings], [0]])
    while (
        partitions := partitions[:, (partitions[1] > 1) & (partitions[2] < n_keys)]
    ).size:
        starts, sizes, depths = partitions
        rows = order[concat_ranges(starts, sizes)]
        offsets = lengths_to_offsets(sizes)[:-1]
        values = keys[np.repeat(depths * n_strings, sizes) + rows]
        pivots = np.repeat(values[offsets + rng.integers(sizes)], sizes)
        subpartitions = []
        for mask, depth_increment in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            selected = np.flatnonzero(mask)
            counts = np.diff(np.searchsorted(selected, offsets), append=len(selected))
            order[concat_ranges(starts, counts)] = rows[selected]
            subpartitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        partitions = np.hstack(subpartitions)
    return order


def common_prefix_lengths(strings: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the row-wise common prefix lengths of `strings` and `others`, which may also be a single string."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings, others, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)


def lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of adjacent strings, with a -1 sentinel at both ends."""
    lengths = np.full(len(strings) + 1, -1)
    lengths[1:-1] = common_prefix_lengths(strings[1:], strings[:-1])
    return lengths
