"""Detect benchmark items in documents using signature-based containment search with exact word-level verification.

A small benchmark is broadcast and searched in a single scan of the documents, without a shuffle. A larger one stays
distributed: its signatures are joined with the documents' hashes, and a second scan fetches the candidates' texts.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from heatrun.functions.sql import aggregate
from heatrun.llm.batches import slice_batches
from heatrun.llm.columns import pack_original_row, row_hash, unpack_original_row
from heatrun.llm.containment import ItemIndex, hash_normalised_words, shared_shingles
from heatrun.llm.shingles import build_shingle_sets
from heatrun.llm.staging import materialize_with_metrics, materialize
from heatrun.llm.texts import DIGEST_EXPR
from heatrun.operators.sizing import (
    skew_safe_join,
    broadcast_if_small,
    hash_salt,
    salted_join,
)

BROADCAST_BYTES = 16 << 20

_ROW_OVERHEAD_BYTES = 32
_MATCH_COUNTS_SCHEMA = (
    "item_shingles bigint, shared_shingles bigint, containment double"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each ``(doc_id, item_id)`` where the document contains at least ``threshold`` of the item's shingles.

    Also returns ``item_shingles``, ``shared_shingles`` and their ratio ``containment``, computed from the words rather
    than their hashes. Shingles are distinct n-grams of ``width`` words, ignoring case and punctuation. An item with
    fewer words must appear in full. If the items exceed ``broadcast_bytes`` in total, they are joined instead of
    broadcast, with a Bloom filter of at most that size as a prefilter; the result is the same.

    Null texts and texts without words match nothing. Ids are passed through, including nulls, and duplicate rows in
    either input produce duplicate matches. Other columns are ignored. An empty input returns no rows. Text length is
    limited only by task memory.
    """
    min_ratio = _validate_threshold(width, threshold)
    texts = docs.selectExpr("doc_id AS doc_id", "text AS text")
    items = items.selectExpr("item_id AS item_id", "text AS text")
    if _estimate_size_bytes(items) > broadcast_bytes:
        keyed = texts.selectExpr("*", f"{row_hash(texts)} AS row_key")
        return _find_matches_by_join(
            keyed, items, range(1, width + 1), min_ratio, broadcast_bytes
        ).drop("row_key")

    benchmark = _BroadcastItems(items, width, min_ratio)
    schema = _build_match_schema(texts, items)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            if matches := list(benchmark.index().search(batch["text"])):
                doc_idx, item_idx, sizes, shared = np.array(matches, np.int64).T.copy()
                columns = [
                    batch["doc_id"].take(doc_idx),
                    benchmark.ids().take(item_idx),
                    sizes,
                    shared,
                    shared / sizes,
                ]
                yield pa.record_batch(columns, names=schema.names)

    return texts.mapInArrow(search_batches, schema)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents that match an item of at least ``width`` words, preserving all columns.

    Shorter items, such as the answer "A.", occur in clean text by chance. :func:`find_contamination` reports them, but
    they do not cause a document to be dropped.
    """
    min_ratio = _validate_threshold(width, threshold)
    items = items.selectExpr("item_id AS item_id", "text AS text")
    if _estimate_size_bytes(items) > broadcast_bytes:
        keyed = pack_original_row(
            docs, {"text": "text", "row_key": row_hash(docs), "digest": DIGEST_EXPR}
        )
        matches = _find_matches_by_join(
            keyed.drop("original"),
            items,
            range(width, width + 1),
            min_ratio,
            broadcast_bytes,
        )
        contaminated, metrics = materialize_with_metrics(
            matches.select("row_key", "digest").distinct()
        )
        return unpack_original_row(
            keyed.join(
                broadcast_if_small(contaminated, metrics["n"]),
                contaminated.columns,
                "anti",
            )
        )

    benchmark = _BroadcastItems(items, width, min_ratio)

    def filter_clean_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            is_clean = np.ones(len(batch), bool)
            is_clean[
                [
                    row
                    for row, *_ in benchmark.index().search(
                        batch["text"], least_words=width
                    )
                ]
            ] = False
            yield batch.select(["original"]).filter(is_clean)

    packed = pack_original_row(docs, {"text": "text"})
    return unpack_original_row(
        packed.mapInArrow(filter_clean_rows, packed.select("original").schema)
    )


class _BroadcastItems:
    """Broadcast benchmark items, indexed lazily once per Python worker."""

    def __init__(self, items: DataFrame, width: int, threshold: Fraction):
        table = items.toArrow()
        columns = {name: table[name].combine_chunks() for name in table.column_names}
        self._shared = items.sparkSession.sparkContext.broadcast(columns)
        self._width, self._threshold = width, threshold

    def ids(self) -> pa.Array:
        return self._shared.value["item_id"]

    def index(self) -> ItemIndex:
        state = self._shared.value
        if "index" not in state:
            state["index"] = ItemIndex(state["text"], self._width, self._threshold)
        return state["index"]


def _find_matches_by_join(
    texts: DataFrame,
    items: DataFrame,
    widths: range,
    threshold: Fraction,
    filter_bytes: int,
) -> DataFrame:
    """Match ``texts``, keyed by ``row_key``, to items of the given shingle widths, keeping all columns but ``text``."""
    items = items.selectExpr("item_id", "text AS item", "xxhash64(text) AS item_key")
    signatures, metrics = materialize_with_metrics(
        _build_signatures(items, widths, threshold), widths="collect_set(width)"
    )
    probes = materialize(
        _build_probe_rows(
            texts, metrics["widths"], _build_bloom_filter(signatures, filter_bytes)
        )
    )
    hits = skew_safe_join(
        probes, signatures.drop("width"), ["value"], hash_salt("row_key")
    )
    pairs = aggregate(
        hits, ["row_key", "item_key"], {"is_candidate": "count(1) >= min(needed)"}
    )
    pairs = salted_join(
        materialize(pairs.where("is_candidate")),
        items.hint("merge"),
        ["item_key"],
        hash_salt("row_key"),
    )
    schema = _build_match_schema(texts, items)

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sizes, shared = np.array(
                list(shared_shingles(batch["item"], batch["text"], widths[-1])),
                np.int64,
            ).T
            is_match = (shared > 0) & (
                shared * threshold.denominator >= sizes * threshold.numerator
            )
            matches = batch.select(schema.names[:-3]).filter(is_match)
            sizes = sizes[is_match]
            shared = shared[is_match]
            yield pa.record_batch(
                [*matches.columns, sizes, shared, shared / sizes], names=schema.names
            )

    return texts.join(pairs.hint("merge"), "row_key").mapInArrow(
        verify_candidates, schema
    )


def _build_signatures(
    items: DataFrame, widths: range, threshold: Fraction
) -> DataFrame:
    """Return one row per signature ``value`` of each distinct item, with the minimum hit count in ``needed``."""

    def generate_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "item"):
            for width, values, item_idx, min_hits in ItemIndex(
                batch["item"], widths[-1], threshold
            ).signatures():
                if width in widths:
                    keys = batch["item_key"].take(item_idx)
                    columns = [
                        values.view(np.int64),
                        keys,
                        min_hits,
                        np.full(len(values), width),
                    ]
                    yield pa.record_batch(
                        columns, names=["value", "item_key", "needed", "width"]
                    )

    distinct_items = items.select("item", "item_key").distinct()
    return distinct_items.mapInArrow(
        generate_signatures,
        "value bigint, item_key bigint, needed bigint, width bigint",
    )


def _build_bloom_filter(signatures: DataFrame, n_bytes: int) -> np.ndarray:
    """Build a Bloom filter of at most ``n_bytes``, stored as 64-bit words, setting one bit per signature value."""
    bitmap = np.zeros(1 << max(n_bytes // 8, 1).bit_length() - 1, np.int64)
    bits = signatures.selectExpr(
        f"shiftright(value, 6) & {len(bitmap) - 1} AS word", "int(value & 63) AS bit"
    )
    nonzero_words = aggregate(
        bits, ["word"], {"bits": "bit_or(shiftleft(1L, bit))"}
    ).toArrow()
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _build_probe_rows(
    texts: DataFrame, widths: list[int], bloom_filter: np.ndarray
) -> DataFrame:
    """Return ``(row_key, value)`` for each shingle hash in ``texts`` that passes the Bloom filter."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words, bitmap = hash_normalised_words(batch["text"]), broadcast_filter.value
            for sets in (build_shingle_sets(words, width) for width in widths):
                values = sets.values.view(np.int64)
                row_keys = np.repeat(batch["row_key"].to_numpy(), sets.sizes)
                in_filter = (
                    bitmap[(values >> 6) & (len(bitmap) - 1)] >> (values & 63)
                ) & 1 == 1
                yield pa.record_batch(
                    {"row_key": row_keys[in_filter], "value": values[in_filter]}
                )

    return texts.select("row_key", "text").mapInArrow(
        generate_probes, "row_key bigint, value bigint"
    )


def _build_match_schema(texts: DataFrame, items: DataFrame) -> StructType:
    passthrough_schema = StructType(
        [*texts.drop("text").schema, items.schema["item_id"]]
    ).toNullable()
    return StructType([*passthrough_schema, *StructType.fromDDL(_MATCH_COUNTS_SCHEMA)])


def _estimate_size_bytes(items: DataFrame) -> int:
    return (
        items.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {_ROW_OVERHEAD_BYTES}L)"
        ).first()[0]
        or 0
    )


def _validate_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"width must be positive and threshold in (0, 1], not {width} and {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)
