"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some offset below ``COVER_PERIOD`` shifts both into the difference cover sample. Once the sampled
suffixes are ranked, two suffixes sharing a ``COVER_PERIOD``-byte prefix can be ordered by comparing two ranks, however
long their common prefix is. Suffixes can therefore be sorted one bucket at a time, with sort keys for that bucket only.
"""

import math
from collections.abc import Iterator

import numpy as np

from heatrun.llm.batches import changes

# Every residue modulo the period is the difference of two elements of the cover.
COVER_PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

SUFFIXES_PER_BUCKET = 1 << 14

_IS_SAMPLED = np.isin(np.arange(COVER_PERIOD), DIFFERENCE_COVER)
_IS_SAMPLED_AT_OFFSET = _IS_SAMPLED[
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD
]
_COMMON_SAMPLE_OFFSET = (
    (_IS_SAMPLED_AT_OFFSET[:, None, :] & _IS_SAMPLED_AT_OFFSET[None, :, :])
    .argmax(axis=2)
    .ravel()
)


def iter_suffix_array_buckets(
    data: np.ndarray, positions: np.ndarray, size: int = SUFFIXES_PER_BUCKET
) -> Iterator[np.ndarray]:
    """Yield the suffix array for the given positions of a byte string, in consecutive buckets of about ``size``."""
    padded = np.concatenate((data, np.zeros(COVER_PERIOD, np.uint8)))
    prefixes = sliding_byte_windows(padded, COVER_PERIOD)
    uint64_prefixes = np.ndarray(len(data), ">u8", padded, strides=(1,))
    ranks = _rank_sampled_suffixes(prefixes, uint64_prefixes)

    bucket_keys = uint64_prefixes[positions].astype(np.uint64)
    order = np.argsort(bucket_keys)
    bucket_keys = bucket_keys[order]
    for bucket in np.split(
        positions[order],
        np.unique(np.searchsorted(bucket_keys, bucket_keys[size::size])),
    ):
        if len(bucket):
            yield _resolve_ties(*_sort_by_prefix(bucket, prefixes), ranks)


def sliding_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a sliding-window view of ``length`` bytes at each position, as strings that compare bytewise."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))


def find_string_changes(strings: np.ndarray) -> np.ndarray:
    """Compute :func:`changes` for fixed-length byte strings, comparing several bytes at a time."""
    word_size = math.gcd(strings.itemsize, 8)
    words = strings.view(f"u{word_size}").reshape(
        len(strings), strings.itemsize // word_size
    )
    changed = np.ones(len(strings), bool)
    changed[1:] = (words[1:] != words[:-1]).any(axis=1)
    return changed


def _sort_by_prefix(
    suffixes: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by prefix and a mask of group starts. Fast if presorted by the first eight bytes."""
    keys = prefixes[suffixes]
    order = np.argsort(keys, kind="stable")
    return suffixes[order], find_string_changes(keys.take(order))


def _find_tied_positions(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices of elements in groups of two or more."""
    is_singleton = is_group_start.copy()
    is_singleton[:-1] &= is_group_start[1:]
    return np.flatnonzero(~is_singleton)


def _rank_sampled_suffixes(
    prefixes: np.ndarray, uint64_prefixes: np.ndarray
) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling. Positions past the end get decreasing negative ranks."""
    n, step = len(uint64_prefixes), COVER_PERIOD
    ranks = np.zeros(n + COVER_PERIOD, np.int32)
    ranks[n:] = -1 - np.arange(COVER_PERIOD)
    sample = np.add.outer(np.arange(0, n, COVER_PERIOD), DIFFERENCE_COVER).ravel()
    sample = sample[sample < n]
    sample, is_group_start = _sort_by_prefix(
        sample[np.argsort(uint64_prefixes[sample].astype(np.uint64))], prefixes
    )
    indices = np.arange(len(sample))
    while True:
        ranks[sample] = group_ranks = np.maximum.accumulate(indices * is_group_start)
        if not len(tied := _find_tied_positions(is_group_start)):
            return ranks
        sample, indices, next_positions = (
            sample[tied],
            indices[tied],
            sample[tied] + step,
        )
        keys = (group_ranks[tied] << 32) + np.where(
            next_positions < n,
            ranks[np.minimum(next_positions, n)],
            n - 1 - next_positions,
        )
        order = np.argsort(keys)
        sample = sample[order]
        is_group_start = changes(keys[order])
        step = 2 * step


def _resolve_ties(
    suffixes: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sort all groups of suffixes with equal prefixes using a vectorized three-way quicksort on sample ranks."""
    indices = np.arange(len(suffixes))
    members = suffixes
    while len(tied := _find_tied_positions(is_group_start)):
        indices = indices[tied]
        members = members[tied]
        starts = np.flatnonzero(is_group_start[tied])
        sizes = np.diff(starts, append=len(indices))
        pivots = members[starts + sizes // 2].repeat(sizes)
        shift = _COMMON_SAMPLE_OFFSET[
            (members & COVER_PERIOD - 1) * COVER_PERIOD + (pivots & COVER_PERIOD - 1)
        ]
        member_ranks = ranks[members + shift]
        pivot_ranks = ranks[pivots + shift]
        # Use the smallest dtype, because NumPy radix-sorts integers of up to 16 bits.
        partition_ids = np.arange(
            0, 3 * len(starts), 3, np.min_scalar_type(3 * len(starts))
        ).repeat(sizes)
        partition_ids += member_ranks >= pivot_ranks
        partition_ids += member_ranks > pivot_ranks
        order = np.argsort(partition_ids, kind="stable")
        suffixes[indices] = members = members[order]
        is_group_start = changes(partition_ids[order])
    return suffixes
