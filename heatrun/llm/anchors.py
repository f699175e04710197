"""Anchor hashes for grouping identical byte sequences without shuffling every sequence.

A window is the ``length`` bytes at a given position. Its anchor is its minimizer, the k-gram with the smallest hash
(winnowing; Schleimer et al., 2003), so identical windows have the same anchor. Consecutive windows usually
share the same k-gram occurrence and are processed together as one segment.
"""

from typing import NamedTuple

import numpy as np

from heatrun.llm.batches import changes, hash_spans

_MAX_ANCHOR_LENGTH = 32
# Windows per chunk, sized so that the hashes fit in the CPU cache and a hash and position pack into 32 bits.
_CHUNK_SIZE = 1 << 15
MAX_WINDOW_LENGTH = 1 << 15


class Segments(NamedTuple):
    """Segments as parallel arrays: the windows in ``[start, stop)`` of text ``row`` share the same ``anchor``."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def segment_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> Segments:
    """Group all windows of the texts into ordered segments. Positions are relative to the start of each text."""
    anchor_length = min(_MAX_ANCHOR_LENGTH, 1 << max(length // 3, 1).bit_length() - 1)
    n_windows = len(data) - length + 1
    starts, positions = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        minimizers = _compute_minimizers(
            data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1],
            length,
            anchor_length,
        )
        boundaries = np.flatnonzero(changes(minimizers))
        starts.append(chunk_start + boundaries)
        positions.append(
            chunk_start + (minimizers[boundaries] & 0xFFFF).astype(np.int64)
        )
    starts, positions = np.concatenate(starts), np.concatenate(positions)
    starts, positions = starts[changes(positions)], positions[changes(positions)]

    rows = np.searchsorted(offsets, positions, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], n_windows)[: len(starts)], offsets[rows + 1] - length + 1
    )
    starts = np.maximum(starts, offsets[rows])
    rows, starts, stops, positions = (
        values[starts < stops] for values in (rows, starts, stops, positions)
    )
    anchors = hash_spans(data, positions, np.full(len(positions), anchor_length))
    return Segments(anchors, rows, starts - offsets[rows], stops - offsets[rows])


def _compute_minimizers(
    data: np.ndarray, length: int, anchor_length: int
) -> np.ndarray:
    """Return each window's leftmost minimizer, packed as its hash (high 16 bits) and position (low 16 bits)."""
    hashes, span = data.astype(np.uint32), 1
    while span < anchor_length:
        hashes = (
            hashes[:-span] * np.uint32(pow(0x01000193, span, 1 << 32)) + hashes[span:]
        )
        span *= 2
    minimizers = (hashes + np.uint32(1)) * np.uint32(0x9E3779B1) & np.uint32(0xFFFF0000)
    minimizers |= np.arange(len(minimizers), dtype=np.uint32)

    n_covered = 1
    n_candidates = length - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    return minimizers
