"""Vectorised timeline steps over flat arrays of consecutive sorted blocks.

Spark's window operator buffers and copies every row once per step, whereas here a step is a few array operations.
Columns remain Arrow arrays between steps to preserve the SQL distinction between null and NaN.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class BlockArrays:
    """The ``columns`` of complete blocks, with each row's count of preceding and following rows in its block."""

    def __init__(self, rows: pa.RecordBatch, block_starts: np.ndarray):
        block_sizes = np.diff(block_starts, append=len(rows))
        self.columns = dict(zip(rows.schema.names, rows.columns))
        self.row = np.arange(len(rows))
        self.n_before = self.row - block_starts.repeat(block_sizes)
        self.n_after = block_sizes.repeat(block_sizes) - 1 - self.n_before

    @classmethod
    def gathered(
        cls, batches: Iterator[pa.RecordBatch], block_key: Sequence[str]
    ) -> Iterator[Self]:
        """Realign sorted batches to block boundaries, buffering at most one block and one batch."""
        remainder = None
        for batch in filter(len, batches):
            rows = (
                batch
                if remainder is None
                else pa.Table.from_batches([remainder, batch])
                .combine_chunks()
                .to_batches()[0]
            )
            block_starts = np.flatnonzero(
                np.append(
                    True,
                    np.any(
                        [_find_key_changes(rows[name]) for name in block_key], axis=0
                    ),
                )
            )
            if len(block_starts) > 1:
                yield cls(rows.slice(0, block_starts[-1]), block_starts[:-1])
            remainder = rows.slice(block_starts[-1])
        if remainder is not None:
            yield cls(remainder, np.zeros(1, np.int64))

    def numbers(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array with nulls replaced by 0."""
        return self.columns[name].fill_null(0).to_numpy()

    def present(self, name: str) -> np.ndarray:
        """Return a boolean mask of a column's non-null values."""
        return self.columns[name].is_valid().to_numpy(zero_copy_only=False)

    def reaches(self, offset: int) -> np.ndarray:
        """Return whether the row ``offset`` positions ahead (behind if negative) is in the same block."""
        return self.n_after >= offset if offset > 0 else self.n_before >= -offset

    def shifted(self, name: str, offset: int) -> pa.Array:
        """Return a column's ``lead``, or its ``lag`` for a negative offset."""
        return self.columns[name].take(
            pa.array(self.row + offset, mask=~self.reaches(offset))
        )

    def added(self, terms: Sequence[tuple[int, np.ndarray]]) -> np.ndarray:
        """Sum the ``(offset, values)`` terms in the given order, skipping offsets outside the row's block."""
        total = np.zeros(len(self.row))
        for offset, values in terms:
            np.add(
                total, np.roll(values, -offset), out=total, where=self.reaches(offset)
            )
        return total

    def counted(self, name: str, preceding: int, following: int) -> np.ndarray:
        """Count the non-null values in each row's window frame."""
        prefix_counts = np.append(0, self.present(name).cumsum())
        first = self.row - np.minimum(self.n_before, preceding)
        last = self.row + np.minimum(self.n_after, following)
        return prefix_counts[last + 1] - prefix_counts[first]

    def rows_since(self, mask: np.ndarray) -> np.ndarray:
        """Count the rows since ``mask`` was last true. Exceeds ``n_before`` if not yet true in the block."""
        return self.row - np.maximum.accumulate(np.where(mask, self.row, -1))


# Computes the output columns of one step, matching the step's SQL implementation.
ArrayStep = Callable[[BlockArrays], Mapping[str, pa.Array]]


def _find_key_changes(keys: pa.Array) -> np.ndarray:
    return (
        np.diff(pc.dictionary_encode(keys, null_encoding="encode").indices.to_numpy())
        != 0
    )
