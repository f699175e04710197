"""Exact substring deduplication (Lee et al., 2022) using blockwise suffix arrays.

A suffix array of the whole corpus would be many times its size. However, suffixes only need to be compared when their
first ``length`` bytes (their window) are equal, and equal windows share an anchor. The algorithm is:

1. Skip suffixes whose anchor occurs only once in the corpus. They are unique and never need sorting.
2. Shuffle the rest as segments with their bytes, partitioned by anchor into blocks of bounded size.
3. Sort each block's suffixes one bucket at a time. Equal windows become adjacent, and the first occurrence
   of each is emitted.
4. Salt hot anchors that exceed one block across several blocks. Sort their per-block first occurrences again until
   all equal windows have been compared.
5. Mark as duplicates the windows that were shuffled but not emitted.

Sets of windows are encoded as range bounds. Bounds common to two sets cancel out, giving their symmetric difference.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatrun.functions.sql import aggregate, with_columns
from heatrun.llm.anchors import MAX_WINDOW_LENGTH, segment_windows
from heatrun.llm.batches import (
    to_binary_array,
    changes,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
)
from heatrun.llm.recurring import KEY_FIELDS, build_keyed_batch, filter_duplicate_keys
from heatrun.llm.staging import materialize_with_metrics, materialize
from heatrun.llm.suffix_sort import (
    sliding_byte_windows,
    iter_suffix_array_buckets,
    find_string_changes,
)
from heatrun.llm.texts import DistinctTexts, row_key
from heatrun.operators.sizing import skew_safe_join, hash_salt

BLOCK_BYTES = 1 << 20

_SHORTEST_WINDOW = 8
_RANGE_FIELDS = "text_no bigint, start bigint, stop bigint"
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset. Substrings may overlap, never cross documents, and are
    matched against the original input. For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte
    ranges ``(start, end)``, the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD replacing any
    truncated character. Comparison is bytewise, and ``block_bytes`` does not affect the result.

    A null text is treated as empty. Rows with the same id and text count as one document and get the same result.
    Null ids sort last, and different texts with the same id are ordered by SHA-256. Other columns are ignored.
    Empty input returns no rows. Each text must fit in task memory.
    """
    if not _SHORTEST_WINDOW <= length <= MAX_WINDOW_LENGTH:
        raise ValueError(
            f"length must be from {_SHORTEST_WINDOW} to {MAX_WINDOW_LENGTH}, not {length}"
        )
    texts = DistinctTexts.of(docs)
    shared_bounds = materialize(
        _collect_range_bounds(_find_shared_anchor_windows(texts, length), "shared")
    )
    first_occurrences = _find_first_occurrences(
        _find_segments(texts.fetch(shared_bounds), length),
        length,
        max(block_bytes, 2 * length),
    )
    earliest_bounds = materialize(
        _collect_range_bounds(
            reduce(lambda a, b: a.union(b), first_occurrences), "earliest"
        )
    )

    duplicate_bounds = texts.catalog.join(shared_bounds, "text_no", "left").join(
        earliest_bounds, "text_no", "left"
    )
    duplicate_bounds = duplicate_bounds.selectExpr(
        "row_key",
        "concat(coalesce(shared, array()), coalesce(earliest, array())) AS bounds",
    )
    rows = docs.selectExpr(
        "doc_id AS doc_id",
        "binary(coalesce(text, '')) AS body",
        f"{row_key()} AS row_key",
    )
    # A row missing from the catalog is an exact duplicate of an earlier text, so all its windows are removed.
    full_range = f"array(0L, greatest(length(body) - {length - 1}L, 0L))"
    rows = rows.join(duplicate_bounds.hint("merge"), "row_key", "left")
    rows = rows.selectExpr(
        "doc_id",
        "bigint(length(body)) AS n_bytes",
        "body",
        f"nvl(bounds, {full_range}) AS bounds",
    )
    return with_columns(_cut(rows, length), {"text": "make_valid_utf8(string(kept))"})


def _collect_range_bounds(windows: DataFrame, column_name: str) -> DataFrame:
    return aggregate(
        windows,
        ["text_no"],
        {column_name: "concat(collect_list(start), collect_list(stop))"},
    )


def _bounds_to_ranges(bounds: pa.ListScalar) -> np.ndarray:
    """Cancel pairs of equal bounds and return the remaining ``(start, stop)`` ranges."""
    values, counts = np.unique(bounds.values.to_numpy(), return_counts=True)
    return values[counts % 2 == 1].reshape(-1, 2)


def _find_shared_anchor_windows(texts: DistinctTexts, length: int) -> DataFrame:
    """Return the ranges of windows whose anchor occurs more than once."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            anchor, row, start, stop = segment_windows(
                *flatten_bytes(batch["text"]), length
            )
            yield build_keyed_batch(
                anchor, text_no=batch["text_no"].to_numpy()[row], start=start, stop=stop
            )

    return filter_duplicate_keys(
        texts.fetch().mapInArrow(extract_anchors, f"{KEY_FIELDS}, {_RANGE_FIELDS}")
    )


def _find_segments(rows: DataFrame, length: int) -> DataFrame:
    """Return the ``anchor``, ``bytes`` and position of each segment of the ``shared`` windows."""

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            data, offsets = flatten_bytes(batch["text"])
            ranges_per_text = [_bounds_to_ranges(bounds) for bounds in batch["shared"]]
            text_idx = np.repeat(
                np.arange(len(batch)), [len(ranges) for ranges in ranges_per_text]
            )
            starts, stops = np.concatenate(ranges_per_text).T
            sizes = stops - starts + length - 1
            data = data[concat_ranges(offsets[text_idx] + starts, sizes)]
            offsets = sizes_to_offsets(sizes)

            anchor, row, start, stop = segment_windows(data, offsets, length)
            segment_bytes = _gather_byte_ranges(
                data, offsets[row] + start, stop - start + length - 1
            )
            columns = [
                anchor.view(np.int64),
                segment_bytes,
                batch["text_no"].to_numpy()[text_idx[row]],
                starts[row] + start,
            ]
            yield pa.record_batch(
                columns, names=["anchor", "bytes", "text_no", "start"]
            )

    return rows.mapInArrow(
        extract_segments, "anchor bigint, bytes binary, text_no bigint, start bigint"
    )


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return to_binary_array(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def _find_first_occurrences(
    pieces: DataFrame, length: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield the ranges of first-occurrence windows resolved by each pass of block sorting."""

    def sort_block(block: pa.Table) -> pa.Table:
        return _earliest_in_block(block, length)

    for pass_no in count():
        pieces, input_metrics = materialize_with_metrics(
            pieces, n_bytes="sum(length(bytes))"
        )
        anchor_splits = aggregate(
            pieces, ["anchor"], {"n_parts": f"ceil(sum(length(bytes)) / {block_bytes})"}
        )
        joined_df = skew_safe_join(
            pieces,
            anchor_splits.where("n_parts > 1"),
            ["anchor"],
            hash_salt("text_no, start"),
            "left",
        )
        n_blocks = math.ceil((input_metrics["n_bytes"] or 1) / block_bytes)
        block_expr = f"pmod(xxhash64(anchor, pmod(xxhash64(text_no, start, {pass_no}), n_parts)), {n_blocks})"
        blocks_df = joined_df.selectExpr(
            *pieces.columns, "n_parts IS NOT NULL AS crowded", f"{block_expr} AS block"
        )
        earliest_df = blocks_df.groupBy("block").applyInArrow(
            sort_block, f"{_RANGE_FIELDS}, crowded boolean, bytes binary"
        )
        earliest_df, output_metrics = materialize_with_metrics(
            earliest_df, crowded="count_if(crowded)"
        )
        yield earliest_df.where("NOT crowded").select("text_no", "start", "stop")
        if not output_metrics["crowded"]:
            return
        # An anchor can have any number of distinct windows, so later passes use each window's hash as its anchor.
        exploded_df = earliest_df.where("crowded").selectExpr(
            "*", "explode(sequence(0, int(stop - start) - 1)) AS skip"
        )
        windows_df = exploded_df.selectExpr(
            f"substr(bytes, skip + 1, {length}) AS bytes",
            "text_no",
            "start + skip AS start",
        )
        pieces = with_columns(windows_df, {"anchor": f"xxhash64({pass_no}, bytes)"})


def _earliest_in_block(block: pa.Table, length: int) -> pa.Table:
    """Return the block's first-occurrence window ranges, including their bytes for hot (``crowded``) anchors."""
    block = block.sort_by([("text_no", "ascending"), ("start", "ascending")])
    segment_bytes = block["bytes"].combine_chunks()
    n_windows = np.diff(flatten_bytes(segment_bytes)[1]) - length + 1
    window_offsets = sizes_to_offsets(n_windows)
    is_earliest = np.ones(window_offsets[-1], bool)

    _, anchor_idx, n_segments = np.unique(
        block["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(candidates := np.flatnonzero(n_segments[anchor_idx] > 1)):
        # Segments are in corpus order, so a window's first occurrence is the one with the lowest position.
        data, offsets = flatten_bytes(segment_bytes.take(candidates))
        positions = concat_ranges(offsets[:-1], n_windows[candidates])
        windows = sliding_byte_windows(data, length)
        is_min_position = np.zeros(len(data), bool)
        for suffixes in iter_suffix_array_buckets(data, positions):
            is_min_position[
                np.minimum.reduceat(
                    suffixes, np.flatnonzero(find_string_changes(windows[suffixes]))
                )
            ] = True
        is_earliest[
            concat_ranges(window_offsets[candidates], n_windows[candidates])
        ] = is_min_position[positions]

    is_run_start = changes(is_earliest)
    is_run_start[window_offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_starts, sizes = (
        run_starts[is_earliest[run_starts]],
        np.diff(run_starts, append=len(is_earliest))[is_earliest[run_starts]],
    )
    segment_idx = np.searchsorted(window_offsets, run_starts, "right") - 1
    local_offsets = run_starts - window_offsets[segment_idx]
    is_hot_anchor = block["crowded"].to_numpy()[segment_idx]
    text_no = block["text_no"].to_numpy()[segment_idx]
    starts = block["start"].to_numpy()[segment_idx] + local_offsets
    data, offsets = flatten_bytes(segment_bytes)
    payload = _gather_byte_ranges(
        data,
        offsets[segment_idx] + local_offsets,
        np.where(is_hot_anchor, sizes + length - 1, 0),
    )
    return pa.table(
        {
            "text_no": text_no,
            "start": starts,
            "stop": starts + sizes,
            "crowded": is_hot_anchor,
            "bytes": payload,
        }
    )


def _cut(rows: DataFrame, length: int) -> DataFrame:
    """Remove the windows within ``bounds`` from each ``body``."""

    def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "body"):
            removed_spans, kept_bytes = [], []
            for body, bounds in zip(batch["body"].to_pylist(), batch["bounds"]):
                spans = []
                for start, stop in (
                    _bounds_to_ranges(bounds).tolist() if len(bounds) else ()
                ):
                    if spans and start <= spans[-1][1]:
                        start = spans.pop()[0]
                    spans.append((start, stop + length - 1))
                boundaries = [
                    0,
                    *(offset for span in spans for offset in span),
                    len(body),
                ]
                removed_spans.append(spans)
                kept_bytes.append(
                    b"".join(
                        body[left:right]
                        for left, right in zip(boundaries[::2], boundaries[1::2])
                    )
                )
            columns = [
                batch["doc_id"],
                batch["n_bytes"],
                pa.array(removed_spans, _SPANS),
                pa.array(kept_bytes, pa.binary()),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_bytes", "removed", "kept"]
            )

    doc_id_type = rows.schema["doc_id"].dataType.simpleString()
    spans_type = "array<struct<start: bigint, end: bigint>>"
    return rows.mapInArrow(
        remove_spans,
        f"doc_id {doc_id_type}, n_bytes bigint, removed {spans_type}, kept binary",
    )
