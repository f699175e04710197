"""Bounded-space online bin packing of token ids into training sequences."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from heatrun.functions.sql import aggregate
from heatrun.llm.batches import slice_batches
from heatrun.llm.encoding import ENCODE_BYTES, TOKEN_ID_DTYPE, BroadcastEncoder
from heatrun.llm.staging import materialize

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)

# A sequence id has the partition id in its high bits and a counter in its low bits. Merged sequences set the top counter bit.
_COUNTER_BITS = 32
_WINDOWS_PER_BATCH = 128


@dataclass(frozen=True)
class Packing:
    """Settings for sequence packing.

    Each task keeps up to ``open_windows`` sequences of ``window`` tokens open. If a window is evicted with more
    than ``max_padding`` free slots, a piece is split to fill it first. Windows still open at the end of a partition
    are repacked together, in groups of ``merged_partitions`` partitions.
    """

    window: int = 4096
    end_id: int = 2
    open_windows: int = 64
    max_padding: int = 32
    merged_partitions: int = 4

    def __post_init__(self):
        if (
            min(self.window, self.open_windows, self.merged_partitions) < 1
            or self.max_padding < 0
        ):
            raise ValueError(f"sizes must be positive: {self}")


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of token ids."""
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        """Return the slice of this piece from token ``start`` up to, but not including, ``stop``."""
        return self._replace(
            start=self.start + start,
            ids=self.ids[
                start * TOKEN_ID_DTYPE.itemsize : stop * TOKEN_ID_DTYPE.itemsize
            ],
        )


@dataclass
class Window:
    """A sequence being filled, with ``room`` tokens of capacity remaining."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece | None:
        """Append as much of the piece as fits and return the remainder, if any."""
        remainder = None
        if piece.length > self.room:
            piece, remainder = piece.part(0, self.room), piece.part(
                self.room, piece.length
            )
        self.pieces.append(piece)
        self.room -= piece.length
        return remainder


class Packer:
    """Best-fit bin packer over a bounded number of ``open`` windows, sorted by remaining capacity."""

    def __init__(self, packing: Packing):
        self._packing = packing
        self.open: list[Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack the pieces, yielding each window as it is closed."""
        window_size = self._packing.window
        for piece in pieces:
            for start in range(0, piece.length, window_size):
                yield from self._place(piece.part(start, start + window_size))

    def close(self) -> Iterator[Window]:
        """Flush all windows, filling the fullest from the emptiest so only the last can exceed ``max_padding``."""
        while self.open:
            window = self.open.pop(0)
            while self.open and window.room > self._packing.max_padding:
                donor = self.open[-1]
                piece = donor.pieces.pop()
                donor.room += piece.length
                if remainder := window.take(piece):
                    donor.take(remainder)
                elif not donor.pieces:
                    self.open.pop()
            yield window

    def _place(self, piece: Piece) -> Iterator[Window]:
        by_capacity = attrgetter("room")
        if (
            len(self.open) == self._packing.open_windows
            and self.open[-1].room < piece.length
        ):
            fullest = self.open.pop(0)
            if fullest.room > self._packing.max_padding:
                piece = fullest.take(piece)
            yield fullest
        best_fit_index = bisect_left(self.open, piece.length, key=by_capacity)
        window = (
            self.open.pop(best_fit_index)
            if best_fit_index < len(self.open)
            else Window(self._packing.window)
        )
        window.take(piece)
        if window.room:
            insort(self.open, window, key=by_capacity)
        else:
            yield window


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: Packing = Packing()
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack every token into exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``doc_tokens``, the ``ids`` as
    little-endian uint32 values, their ``length``, and the ``sequence_id`` and ``offset`` that locate the piece.
    Sequence ids are unique but not consecutive. Each partition is packed in a single streaming pass; only the
    windows still open at the end are shuffled. Sequences need at most ``max_padding`` padding tokens, except for
    one per group of merged partitions. Which pieces share a sequence depends on the partitioning.

    A null or empty text yields only ``end_id``, and a long text spans several sequences. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)
    eos_bytes = np.array([packing.end_id], TOKEN_ID_DTYPE).tobytes()

    def encode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            ids, offsets = encoder.get().encode(batch["text"])
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                yield Piece(
                    doc_id, 0, stop - start + 1, ids[start:stop].tobytes() + eos_bytes
                )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(packing)
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        yield from _windows_to_batches(
            packer.pack(encode_documents(batches)), sequence_ids
        )
        yield from _windows_to_batches(packer.open, sequence_ids, leftover=True)

    def merge_leftovers(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        packer = Packer(packing)
        sequence_ids = count((2 * key[0].as_py() + 1) << (_COUNTER_BITS - 1))
        rows = rows.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        pieces = (Piece(**row) for row in rows.select(Piece._fields).to_pylist())
        return pa.Table.from_batches(
            _windows_to_batches([*packer.pack(pieces), *packer.close()], sequence_ids),
            _PIECE_SCHEMA,
        )

    schema = from_arrow_schema(_PIECE_SCHEMA)
    pieces = materialize(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text AS text").mapInArrow(
            pack_partition, schema
        )
    )
    merge_group_expr = f"shiftright(sequence_id, {_COUNTER_BITS}) div {packing.merged_partitions} AS merge_group"
    leftovers = pieces.where("leftover").selectExpr("*", merge_group_expr)
    merged = leftovers.groupBy("merge_group").applyInArrow(merge_leftovers, schema)
    return pieces.where("NOT leftover").unionByName(merged).drop("leftover")


def assemble_sequences(pieces: DataFrame, window: int = Packing.window) -> DataFrame:
    """Return one row per ``sequence_id`` with its zero-padded ``ids`` and the ``piece_lengths`` for attention masks."""
    sorted_pieces_agg = {
        "pieces": "sort_array(collect_list(struct(offset, length, ids)))"
    }
    concatenated_ids = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    return aggregate(pieces, ["sequence_id"], sorted_pieces_agg).selectExpr(
        "sequence_id",
        f"rpad({concatenated_ids}, {window * TOKEN_ID_DTYPE.itemsize}, X'00') AS ids",
        "pieces.length AS piece_lengths",
    )


def _windows_to_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], leftover: bool = False
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(windows, _WINDOWS_PER_BATCH):
        rows = []
        for window, sequence_id in zip(window_batch, sequence_ids):
            offset = 0
            for piece in window.pieces:
                rows.append((*piece, piece.length, sequence_id, offset, leftover))
                offset += piece.length
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_PIECE_SCHEMA
        )
