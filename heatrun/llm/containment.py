"""Size-partitioned MinHash signatures for finding short items inside long documents.

The Jaccard similarity of a short item and a long document is tiny, so their signatures are not compared
directly. Instead, an item's signature (its smallest shingle hashes) is looked up among the document's hashes
in the same range (containment MinHash; Koslicki and Zabeti, 2019). Items are partitioned by size (Zhu et al.,
2016), and each partition's signature length exceeds the number of shingles its largest item is allowed to miss.
An item that reaches the threshold therefore always becomes a candidate, regardless of document length.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heatrun.llm.batches import changes, flatten_bytes, concat_ranges
from heatrun.llm.shingles import HashLists, build_shingle_sets, hash_words

# Extra signature values beyond the allowed misses; a candidate must match at least this many.
_MIN_GUARANTEED_HITS = 2
_WORD_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class ItemIndex:
    """Index of item signatures, grouped by shingle width and size partition."""

    def __init__(self, texts: pa.Array, width: int, threshold: Fraction):
        self._threshold = threshold
        self._data, self._offsets = _normalise_texts(texts)
        words = hash_words(self._data, self._offsets)
        widths = np.minimum(words.sizes, width)
        self._partitions: dict[int, list[_SizePartition]] = {}
        for item_width in np.unique(widths[widths > 0]).tolist():
            shingle_sets, item_indices = build_shingle_sets(
                words, item_width
            ), np.flatnonzero(widths == item_width)
            size_buckets = np.frexp(shingle_sets.sizes[item_indices])[1]
            self._partitions[item_width] = [
                _SizePartition(shingle_sets, item_indices[size_buckets == n], threshold)
                for n in np.unique(size_buckets)
            ]

    def signatures(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each partition's shingle width followed by its :meth:`_SizePartition.entries`."""
        for width, partitions in self._partitions.items():
            for partition in partitions:
                yield width, *partition.entries()

    def search(
        self, texts: pa.Array, least_words: int = 1
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the row, item index, item shingle count and shared shingle count for each verified match."""
        data, offsets = _normalise_texts(texts)
        words = hash_words(data, offsets)
        for width, partitions in self._partitions.items():
            if width < least_words:
                continue
            shingle_sets = build_shingle_sets(words, width)
            for partition in partitions:
                for row, item_indices in partition.candidates(shingle_sets):
                    doc_shingles = _build_exact_shingles(data, offsets, row, width)
                    for item_index in item_indices:
                        item_shingles = _build_exact_shingles(
                            self._data, self._offsets, item_index, width
                        )
                        if (
                            n_shared := len(item_shingles & doc_shingles)
                        ) >= self._threshold * len(item_shingles):
                            yield row, item_index, len(item_shingles), n_shared


class _SizePartition:
    """Bottom-k signatures of items whose sizes differ by less than a factor of two."""

    def __init__(
        self, shingle_sets: HashLists, numbers: np.ndarray, threshold: Fraction
    ):
        sizes = shingle_sets.sizes[numbers]
        allowed_misses = (
            sizes * (1 - threshold).numerator // (1 - threshold).denominator
        )
        lengths = np.minimum(sizes, allowed_misses.max() + _MIN_GUARANTEED_HITS)
        values = shingle_sets.values[
            concat_ranges(shingle_sets.offsets[numbers], lengths)
        ]
        order = np.argsort(values)
        self._numbers = numbers
        self._needed = lengths - allowed_misses
        self._values = values[order]
        self._owners = np.repeat(np.arange(len(numbers)), lengths)[order]
        self._occupied = np.zeros(1 << (16 * len(values)).bit_length(), bool)
        self._occupied[self._slots(values)] = True

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every signature value with its item index and the number of hits a candidate needs."""
        return self._values, self._numbers[self._owners], self._needed[self._owners]

    def candidates(self, shingle_sets: HashLists) -> Iterator[tuple[int, list[int]]]:
        """Yield each document row that has enough signature hits, with the indices of its candidate items."""
        sketch = np.flatnonzero(shingle_sets.values <= self._values[-1])
        sketch = sketch[self._occupied[self._slots(shingle_sets.values[sketch])]]
        match_starts = np.searchsorted(self._values, shingle_sets.values[sketch])
        counts = (
            np.searchsorted(self._values, shingle_sets.values[sketch], "right")
            - match_starts
        )
        sketch = sketch[counts > 0]
        match_starts = match_starts[counts > 0]
        counts = counts[counts > 0]
        rows = np.searchsorted(shingle_sets.offsets, sketch, "right") - 1
        row_starts = np.flatnonzero(changes(rows)).tolist()
        for start, stop in zip(row_starts, [*row_starts[1:], len(rows)]):
            owners, hits = np.unique(
                self._owners[
                    concat_ranges(match_starts[start:stop], counts[start:stop])
                ],
                return_counts=True,
            )
            if item_indices := self._numbers[
                owners[hits >= self._needed[owners]]
            ].tolist():
                yield int(rows[start]), item_indices

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return values.view(np.int64) & (len(self._occupied) - 1)


def hash_normalised_words(texts: pa.Array) -> HashLists:
    """Hash the words of each text, ignoring case and punctuation."""
    return hash_words(*_normalise_texts(texts))


def shared_shingles(
    items: pa.Array, texts: pa.Array, width: int
) -> Iterator[tuple[int, int]]:
    """Yield each item's shingle count and how many of those shingles occur in the corresponding text."""
    item_buffers = _normalise_texts(items)
    doc_buffers = _normalise_texts(texts)
    for row, item_width in enumerate(
        np.minimum(hash_words(*item_buffers).sizes, width).tolist()
    ):
        item_shingles = _build_exact_shingles(*item_buffers, row, item_width)
        yield len(item_shingles), len(
            item_shingles & _build_exact_shingles(*doc_buffers, row, item_width)
        )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and replace ASCII, Latin-1 (U+0080-00BF) and general (U+2000-203F) punctuation with spaces."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _WORD_BYTE_TABLE.take(data)
    latin_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    data[
        np.concatenate(
            (
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            )
        )
    ] = 32
    return data, offsets


def _build_exact_shingles(
    data: np.ndarray, offsets: np.ndarray, row: int, width: int
) -> set[tuple[bytes, ...]]:
    words = data[offsets[row] : offsets[row + 1]].tobytes().split()
    return set(zip(*(words[shift:] for shift in range(width))))
