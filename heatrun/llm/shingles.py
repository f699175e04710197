"""Vectorized word shingling for batches of texts, with each shingle represented by a 64-bit hash."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from heatrun.llm.batches import (
    changes,
    flatten_bytes,
    mixed,
    sizes_to_offsets,
    concat_ranges,
    hash_spans,
)

_WORD_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class HashLists(NamedTuple):
    """One list of hashes per text, stored as a flat values array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array) -> Self:
        """Deserialize a binary column that holds one hash list per value."""
        data, offsets = flatten_bytes(column)
        return cls(data.view(np.uint64), offsets // 8)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def of(self, row: int) -> np.ndarray:
        """Return a view of the hashes for the given row."""
        return self.values[self.offsets[row] : self.offsets[row + 1]]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> HashLists:
    """Split each text on ASCII whitespace and hash its words in order."""
    is_word_byte = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte)
    return HashLists(
        hash_spans(data, starts, ends - starts + 1), np.searchsorted(starts, offsets)
    )


def build_shingle_sets(words: HashLists, width: int) -> HashLists:
    """Return each text's distinct ``width``-word shingles, sorted by hash. A shorter text yields one, unless it has no words."""
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_offsets = words.offsets + (width - 1) * np.arange(len(words.offsets))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.sizes)] = words.values
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(width):
        rolling_hashes *= _WORD_HASH_MULTIPLIER
        rolling_hashes += padded[i : i + len(rolling_hashes)]

    shingles = HashLists(
        mixed(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]),
        sizes_to_offsets(counts),
    )
    for row in range(len(counts)):
        shingles.of(row).sort()
    is_distinct = changes(shingles.values)
    is_distinct[shingles.offsets[:-1][counts > 0]] = True
    return HashLists(
        shingles.values[is_distinct], sizes_to_offsets(is_distinct)[shingles.offsets]
    )
