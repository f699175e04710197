"""Parity sketches of shingle sets: each shingle flips the bit selected by its hash.

Shingles common to two sets flip the same bits, so the Hamming distance between their sketches is at most the size
``d`` of their symmetric difference, which is small for similar sets. When the sketches are split into blocks, at most
``d`` blocks differ, so any ``d + 1`` blocks include at least one match.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from heatrun.llm.batches import mixed, sizes_to_offsets, concat_ranges
from heatrun.llm.shingles import HashLists

_BAND_GROWTH = 1.5
_HALF_WORD_BITS = np.uint64(32)


class SketchBlocks(NamedTuple):
    """Sketch block join keys. A similar set shares at least ``needed`` of a ``row``'s keys within a ``band``."""

    key: np.ndarray
    row: np.ndarray
    band: np.ndarray
    needed: np.ndarray


@dataclass(frozen=True)
class Sketcher:
    """Uses parity sketches to find sets with a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction

    def blocks(self, sets: HashLists, slack: float) -> SketchBlocks:
        """Compute join keys for the sets, using ``slack`` times as many blocks as the pigeonhole principle requires.

        Two sets are joined in the size band of the smaller one, so each set is also sketched for every lower band
        that could contain a match. The extra blocks let the join skip the most frequent keys.
        """
        band_limits = [1]
        while band_limits[-1] < sets.sizes.max(initial=1):
            band_limits.append(math.ceil(band_limits[-1] * _BAND_GROWTH))
        band_limits = np.array(band_limits)
        nonempty_rows = np.flatnonzero(sets.sizes)
        min_match_size = -(
            -sets.sizes[nonempty_rows]
            * self.threshold.numerator
            // self.threshold.denominator
        )
        min_band = np.searchsorted(band_limits, min_match_size)
        n_bands = np.searchsorted(band_limits, sets.sizes[nonempty_rows]) - min_band + 1
        rows = np.repeat(nonempty_rows, n_bands)
        bands = concat_ranges(min_band, n_bands)
        sizes = sets.sizes[rows]
        n_blocks = np.ceil(slack * (self._difference(band_limits[bands]) + 1)).astype(
            np.int64
        )
        block_offsets = sizes_to_offsets(n_blocks)

        # The sketch has one bit per possible hash, and a block is a range of bits. Each block is reduced to the XOR
        # of the mixed positions of its set bits, so blocks of unrelated sets do not collide even at scale.
        hashes = sets.values[concat_ranges(sets.offsets[rows], sizes)]
        block_idx = (hashes >> _HALF_WORD_BITS).view(np.int64) * np.repeat(
            n_blocks, sizes
        ) >> 32
        counts = np.bincount(
            block_idx + np.repeat(block_offsets[:-1], sizes),
            minlength=block_offsets[-1],
        )
        prefix_xor = np.concatenate(
            (np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mixed(hashes)))
        )[sizes_to_offsets(counts)]
        keys = (
            prefix_xor[1:]
            ^ prefix_xor[:-1]
            ^ mixed(concat_ranges(bands << 32, n_blocks))
        )

        # Empty blocks match across many sets, so emit them only for sets with too few non-empty blocks.
        min_matches = np.diff(
            sizes_to_offsets(counts > 0)[block_offsets]
        ) - self._difference(np.minimum(sizes, band_limits[bands]))
        sketch_idx = np.repeat(np.arange(len(rows)), n_blocks)
        is_emitted = (counts > 0) | (min_matches < 1)[sketch_idx]
        sketch_idx = sketch_idx[is_emitted]
        min_matches = np.maximum(min_matches, 1).astype(np.int32)
        return SketchBlocks(
            keys[is_emitted],
            rows[sketch_idx],
            bands.astype(np.int32)[sketch_idx],
            min_matches[sketch_idx],
        )

    def connect(
        self, sets: HashLists, labels: np.ndarray, n_left: int | None = None
    ) -> np.ndarray:
        """Merge the clusters of similar sets, keeping the smaller label. Sets that share a label are not compared.

        If ``n_left`` is given, the first ``n_left`` sets are compared only with the remaining ones. Set sizes and the
        Hamming distance between dense sketches prune most pairs; the rest are verified against their shingles.
        """
        labels = labels.copy()
        sizes = sets.sizes
        sketches = _build_dense_sketches(sets)
        for row in range(len(labels) if n_left is None else n_left):
            start = row + 1 if n_left is None else n_left
            candidates = start + np.flatnonzero(labels[start:] != labels[row])
            candidates = candidates[
                self._allows(
                    abs(sizes[candidates] - sizes[row]), sizes[candidates] + sizes[row]
                )
            ]
            if not len(candidates):
                continue
            distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                axis=1, dtype=np.int64
            )
            for candidate in candidates[
                self._allows(distances, sizes[candidates] + sizes[row])
            ].tolist():
                if labels[candidate] != labels[row] and self._similar(
                    sets.of(row), sets.of(candidate)
                ):
                    min_label, max_label = sorted((labels[row], labels[candidate]))
                    labels[labels == max_label] = min_label
        return labels

    def _difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between similar sets, given the size of the smaller set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _allows(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        intersection = total_size - difference
        union = total_size + difference
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate((left, right)), kind="stable")
        return self._allows(
            len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1]), len(merged)
        )


def _build_dense_sketches(sets: HashLists) -> np.ndarray:
    """Build dense sketches as rows of 64-bit words, with about four bits per shingle for an average-sized set."""
    n_sets = len(sets.sizes)
    sketches = np.empty((n_sets, len(sets.values) // (16 * n_sets) + 1), np.uint64)
    n_bits = 64 * sketches.shape[1]
    for row in range(n_sets):
        flip_counts = np.bincount(
            (sets.of(row) % np.uint64(n_bits)).view(np.int64), minlength=n_bits
        )
        sketches[row] = np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)
    return sketches
