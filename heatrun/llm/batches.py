"""Helpers for vectorized text processing on Arrow batches using flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes of ``column``. An oversized value gets its own slice."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per slice of ``values``, as delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans with the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte span. Spans must be non-empty."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mixed(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    if len(long_spans := np.flatnonzero(lengths > 8)):
        tail_counts = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        remaining_bytes = np.repeat(lengths[long_spans], tail_counts) - block_offsets
        tail_blocks = (
            blocks[np.repeat(starts[long_spans], tail_counts) + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mixed(tail_blocks ^ mixed(block_offsets)),
            sizes_to_offsets(tail_counts)[:-1],
        )
    return mixed(hashes)
