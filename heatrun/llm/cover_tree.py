"""Top-k inner product search within a score range, using a cover tree over one block of integer vectors.

Each candidate is augmented with an extra coordinate so that its norm equals the largest norm; queries get a zero there.
For a given query, the inner product then depends only on the angle. Angular distance is a metric, so a node's covering
radius gives upper and lower bounds on the scores of all its points.
"""

import heapq
import math
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import numpy as np

from heatrun.llm.batches import concat_ranges

LEAF_SIZE = 32

# The covering radius shrinks by this factor at each level.
_LEVEL_RATIO = 1.3
# Angles come from floating-point cosines, so radii are padded by more than the rounding error.
_ANGLE_TOLERANCE = 1e-5
_CENTRE_BATCH_SIZE = 128
_SCORE_BATCH_SIZE = 1 << 18
_NO_ROW = np.iinfo(np.int64).max


class SearchBatch(NamedTuple):
    """A batch of searches, each with a query vector, label, inclusive score range and row to exclude (-1 for none)."""

    vectors: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    own_rows: np.ndarray


class SearchResults(NamedTuple):
    """The search index, row and score of each match, plus the total number of exact scores computed."""

    searches: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    n_verified: int


@dataclass
class Node:
    """A subtree whose points lie within ``radius`` of ``centre``. ``leaves`` are the points stored on this node."""

    centre: int
    leaves: np.ndarray
    radius: float = 0.0
    children: list["Node"] = field(default_factory=list)


class CoverTree:
    """A cover tree over a non-empty set of labelled vectors.

    A node's children cover its points within their level's radius, and their centres are more than that radius apart.
    The first child shares its parent's centre. Children too small to be worth pruning are merged into the parent.
    """

    def __init__(
        self, vectors: np.ndarray, labels: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        self._vectors, self._labels = vectors, labels
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        max_sq_norm = max(int(sq_norms.max()), 1)
        self._norm = math.sqrt(max_sq_norm)
        self.directions = (
            np.column_stack((vectors, np.sqrt(max_sq_norm - sq_norms))) / self._norm
        )
        self.root = Node(0, np.arange(len(vectors)))
        stack = [self.root]
        while stack:
            stack += self._split(stack.pop(), leaf_size)

    def search(self, searches: SearchBatch, k: int, same_label: bool) -> SearchResults:
        """Return the top ``k`` rows within each search's score range, breaking ties by lower row index.

        All searches share one best-first traversal. The node with the highest upper bound is expanded next, for the
        searches whose range overlaps its bounds. Once a search has ``k`` matches, its k-th score becomes its minimum.
        """
        top_k = _TopKRows(searches, k)
        norms = np.linalg.norm(searches.vectors, axis=1)
        unit_queries = searches.vectors / np.maximum(norms, 1)[:, None]
        max_scores = norms * self._norm
        # Matrix multiplication is much faster in float64 than in int64, and is exact for integers below 2 ** 53.
        dtype = np.float64 if max_scores.max() < 2**52 else np.int64
        queries = searches.vectors.astype(dtype)
        candidates = self._vectors.astype(dtype)

        counter, n_verified = count(), 0
        heap = [
            (
                0.0,
                next(counter),
                self.root,
                np.arange(len(unit_queries)),
                max_scores + 1,
            )
        ]
        while heap:
            *_, node, active, upper = heapq.heappop(heap)
            if not len(active := active[upper >= top_k.floor(active)]):
                continue
            n_verified += len(active) * len(node.leaves)
            batch_size = max(1, _SCORE_BATCH_SIZE // len(active))
            active_queries = queries[active]
            for start in range(0, len(node.leaves), batch_size):
                rows = node.leaves[start : start + batch_size]
                label_mask = (
                    searches.labels[active, None] == self._labels[rows]
                ) == same_label
                top_k.offer(
                    active,
                    rows,
                    (active_queries @ candidates[rows].T).astype(np.int64),
                    label_mask,
                )

            units = unit_queries[active]
            low = top_k.floor(active)
            high = searches.high[active]
            scale = max_scores[active]
            for child in node.children:
                min_cos, max_cos = _cosine_bounds(
                    units @ self.directions[child.centre, :-1], child.radius
                )
                upper = max_cos * scale + 1
                if (overlaps := (upper >= low) & (min_cos * scale - 1 <= high)).any():
                    heapq.heappush(
                        heap,
                        (
                            -max_cos[overlaps].max(),
                            next(counter),
                            child,
                            active[overlaps],
                            upper[overlaps],
                        ),
                    )
        is_match = top_k.rows != _NO_ROW
        return SearchResults(
            np.nonzero(is_match)[0],
            top_k.rows[is_match],
            top_k.scores[is_match],
            n_verified,
        )

    def _split(self, node: Node, leaf_size: int) -> list[Node]:
        """Set the node's radius and split it at the first level whose radius does not cover all its points."""
        points = node.leaves
        max_angle = math.acos(
            np.clip(
                (self.directions[points] @ self.directions[node.centre]).min(), -1, 1
            )
        )
        node.radius = min(max_angle + _ANGLE_TOLERANCE, math.pi)
        if len(points) <= leaf_size or max_angle < _ANGLE_TOLERANCE:
            return []
        level = (
            math.floor(
                math.log(math.pi / (max_angle - _ANGLE_TOLERANCE / 2), _LEVEL_RATIO)
            )
            + 1
        )
        assignments = points[
            _assign_greedy_centres(
                self.directions[points], math.cos(math.pi / _LEVEL_RATIO**level)
            )
        ]
        centres, child_idx, sizes = np.unique(
            assignments, return_inverse=True, return_counts=True
        )
        members = np.split(points[np.argsort(child_idx, kind="stable")], sizes.cumsum())
        is_large = sizes > leaf_size // 4
        node.children = [
            Node(centres[child], members[child]) for child in np.flatnonzero(is_large)
        ]
        node.leaves = points[~is_large[child_idx]]
        return node.children


class _TopKRows:
    """The running top ``k`` rows of each search, best first. Empty slots hold the score range's lower bound."""

    def __init__(self, searches: SearchBatch, k: int):
        self._searches, self._k = searches, k
        self.scores = np.repeat(searches.low[:, None], k, axis=1)
        self.rows = np.full((len(searches.low), k), _NO_ROW)

    def floor(self, active: np.ndarray) -> np.ndarray:
        """Return the minimum score that can still enter the top ``k`` of each active search."""
        return self.scores[active, -1]

    def offer(
        self, active: np.ndarray, rows: np.ndarray, scores: np.ndarray, mask: np.ndarray
    ) -> None:
        """Update the top ``k`` from a search-by-row matrix of exact scores, using only entries selected by ``mask``."""
        min_scores = self.floor(active)[:, None]
        qualifies = (scores > min_scores) | (scores == min_scores) & (
            rows < self.rows[active, -1:]
        )
        search_idx, row_idx = np.nonzero(
            mask & qualifies & (scores <= self._searches.high[active, None])
        )
        is_not_self = rows[row_idx] != self._searches.own_rows[active[search_idx]]
        search_idx = search_idx[is_not_self]
        row_idx = row_idx[is_not_self]
        updated = np.unique(active[search_idx])
        search_ids = np.concatenate((np.repeat(updated, self._k), active[search_idx]))
        all_scores = np.concatenate(
            (self.scores[updated].ravel(), scores[search_idx, row_idx])
        )
        all_rows = np.concatenate((self.rows[updated].ravel(), rows[row_idx]))
        order = np.lexsort((all_rows, -all_scores, search_ids))
        top_idx = order[
            concat_ranges(
                np.searchsorted(search_ids[order], updated),
                np.full(len(updated), self._k),
            )
        ]
        self.scores[updated] = all_scores[top_idx].reshape(-1, self._k)
        self.rows[updated] = all_rows[top_idx].reshape(-1, self._k)


def _assign_greedy_centres(directions: np.ndarray, min_cosine: float) -> np.ndarray:
    """Assign each point to the first centre with cosine at least ``min_cosine``. Uncovered points become centres."""
    assignments = np.empty(len(directions), np.int64)
    uncovered = np.arange(len(directions))
    while len(uncovered):
        batch = uncovered[:_CENTRE_BATCH_SIZE]
        is_near = directions[batch] @ directions[batch].T >= min_cosine
        is_centre = np.ones(len(batch), bool)
        for i in range(len(batch)):
            if is_centre[i]:
                is_centre[i + 1 :] &= ~is_near[i, i + 1 :]
        centres = batch[is_centre]
        covers = directions[uncovered] @ directions[centres].T >= min_cosine
        is_covered = covers.any(axis=1)
        assignments[uncovered[is_covered]] = centres[covers[is_covered].argmax(axis=1)]
        uncovered = uncovered[~is_covered]
    return assignments


def _cosine_bounds(cosines: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max cosine to any point within ``radius`` of a centre, given the cosine to that centre."""
    cos_term = cosines * math.cos(radius)
    sin_term = np.sqrt((1 - cosines**2).clip(0)) * math.sin(radius)
    min_cos = np.where(-cosines >= math.cos(radius), -1, cos_term - sin_term)
    max_cos = np.where(cosines >= math.cos(radius), 1, cos_term + sin_term)
    return min_cos - _ANGLE_TOLERANCE, max_cos + _ANGLE_TOLERANCE
