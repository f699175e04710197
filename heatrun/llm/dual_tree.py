"""Assign a block of integer points to their nearest codebook entries using a dual k-d tree search."""

from typing import NamedTuple

import numpy as np

from heatrun.llm.batches import changes, sizes_to_offsets, concat_ranges

LEAF_SIZE = 4

_MAX_DISTANCE = np.iinfo(np.int64).max


class KDTree:
    """A k-d tree stored in flat arrays and built level by level.

    A node covers ``order[start : start + size]`` and caches those points' bounding box (``low``, ``high``) and sum
    (``total``). Its children are ``left`` and ``left + 1``; ``left`` is -1 for a leaf. Identical points are not split.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.order = np.arange(len(points))
        start = np.array([0])
        size = np.array([len(points)])
        n_nodes = 0
        levels = []
        while len(start):
            members, offsets = (
                points[self.order[concat_ranges(start, size)]],
                sizes_to_offsets(size)[:-1],
            )
            low, high, total = (
                ufunc.reduceat(members, offsets)
                for ufunc in (np.minimum, np.maximum, np.add)
            )
            is_split = (size > leaf_size) & (high > low).any(axis=1)
            n_nodes += len(start)
            levels.append(
                (
                    start,
                    size,
                    low,
                    high,
                    total,
                    np.where(is_split, n_nodes + 2 * is_split.cumsum() - 2, -1),
                )
            )

            start = start[is_split]
            size = size[is_split]
            split_axis = (high - low)[is_split].argmax(axis=1)
            positions = concat_ranges(start, size)
            node_idx = np.repeat(np.arange(len(size)), size)
            rows = self.order[positions]
            self.order[positions] = rows[
                np.lexsort((points[rows, split_axis[node_idx]], node_idx))
            ]
            start = np.column_stack((start, start + size // 2)).ravel()
            size = np.column_stack((size // 2, size - size // 2)).ravel()
        self.start, self.size, self.low, self.high, self.total, self.left = map(
            np.concatenate, zip(*levels)
        )

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated indices of the points under each node."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def descend(
        self, nodes: np.ndarray, paired_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each internal node with its two children, repeating its paired node. Leaves are unchanged."""
        is_leaf = self.left[nodes] < 0
        return concat_ranges(
            np.where(is_leaf, nodes, self.left[nodes]), 2 - is_leaf
        ), np.repeat(paired_nodes, 2 - is_leaf)


class Assignment(NamedTuple):
    """The ``nearest`` entry for each point, plus the ``sums`` and ``counts`` of the points assigned to each entry.

    ``n_distances`` is the number of point-to-entry distances computed.
    """

    nearest: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    n_distances: int


def assign(
    points: np.ndarray, entries: np.ndarray, leaf_size: int = LEAF_SIZE
) -> Assignment:
    """Assign each point to its nearest entry by squared distance, breaking ties by lower index.

    ``points`` must not be empty.
    """
    unique_entries, original_idx = np.unique(entries, axis=0, return_index=True)
    point_tree = KDTree(points, leaf_size)
    entry_tree = KDTree(unique_entries, 1)
    nodes, entry_idx = _find_candidate_pairs(point_tree, entry_tree)
    entry_idx = original_idx[entry_tree.rows(entry_idx)]
    nearest = np.empty(len(points), np.int64)
    sums = np.zeros_like(entries)

    is_resolved = np.bincount(nodes)[nodes] == 1
    resolved_nodes = nodes[is_resolved]
    resolved_entries = entry_idx[is_resolved]
    nearest[point_tree.rows(resolved_nodes)] = np.repeat(
        resolved_entries, point_tree.size[resolved_nodes]
    )
    np.add.at(sums, resolved_entries, point_tree.total[resolved_nodes])

    rows = point_tree.rows(nodes[~is_resolved])
    candidates = np.repeat(
        entry_idx[~is_resolved], point_tree.size[nodes[~is_resolved]]
    )
    distances = squared_norms(points[rows] - entries[candidates])
    is_nearest = distances == _min_per_group(distances, rows, len(points))
    rows, candidates = np.divmod(
        np.sort(rows[is_nearest] * len(entries) + candidates[is_nearest]), len(entries)
    )
    rows, nearest_entries = rows[changes(rows)], candidates[changes(rows)]
    nearest[rows] = nearest_entries
    np.add.at(sums, nearest_entries, points[rows])
    return Assignment(
        nearest, sums, np.bincount(nearest, minlength=len(entries)), len(distances)
    )


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", rows, rows)


def _find_candidate_pairs(
    point_tree: KDTree, entry_tree: KDTree
) -> tuple[np.ndarray, np.ndarray]:
    """Return nodes covering all points, each paired with the entry leaves that may be nearest to one of its points.

    Both trees are traversed together. A pair is pruned when the minimum distance between its bounding boxes exceeds
    the maximum distance for another pair with the same point node. A node is finished when it has one candidate entry
    left or neither side can be split.
    """
    nodes = np.zeros(1, np.int64)
    entry_nodes = np.zeros(1, np.int64)
    finished = []
    while len(nodes):
        below = point_tree.low[nodes] - entry_tree.high[entry_nodes]
        above = entry_tree.low[entry_nodes] - point_tree.high[nodes]
        min_dist = squared_norms(np.maximum(below, above).clip(0))
        max_dist = squared_norms(np.minimum(below, above))
        is_candidate = min_dist <= _min_per_group(max_dist, nodes, len(point_tree.left))
        nodes = nodes[is_candidate]
        entry_nodes = entry_nodes[is_candidate]

        has_internal_entry = (
            np.bincount(nodes, entry_tree.left[entry_nodes] >= 0)[nodes] > 0
        )
        is_finished = ~has_internal_entry & (
            (np.bincount(nodes)[nodes] == 1) | (point_tree.left[nodes] < 0)
        )
        finished.append((nodes[is_finished], entry_nodes[is_finished]))
        nodes, entry_nodes = point_tree.descend(
            nodes[~is_finished], entry_nodes[~is_finished]
        )
        entry_nodes, nodes = entry_tree.descend(entry_nodes, nodes)
    return tuple(map(np.concatenate, zip(*finished)))


def _min_per_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the minimum of each value's group, aligned with ``values``."""
    group_min = np.full(n_groups, _MAX_DISTANCE)
    np.minimum.at(group_min, groups, values)
    return group_min[groups]
