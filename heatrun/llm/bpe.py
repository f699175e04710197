"""Byte-level BPE encoding through a distinct-word lookup table, and decoding through a token lookup table.

Each task splits its texts into words and counts them, so every distinct word in the corpus is encoded only once. The
most frequent words, which would be hot keys in a join, are broadcast within a fixed byte budget. The remaining words
leave gaps in a document, which are filled by position through a join with the word table. Token ids are packed as
little-endian uint32 values, because one row per token costs several times as much as the rest of the job.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatrun.functions.sql import aggregate
from heatrun.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slice_batches,
    hash_spans,
)
from heatrun.llm.byte_pieces import ByteVocabulary, split_words
from heatrun.llm.encoding import TOKEN_ID_DTYPE, BroadcastEncoder
from heatrun.llm.staging import materialize
from heatrun.settings import overridden

FREQUENT_WORD_BYTES = 16 << 20

# Maps an array of packed token ids to one string per row.
FromIds = Callable[[pa.Array], pa.Array]

# Both the JVM and the Python worker hold several copies of a batch, and Spark allows batches of up to 64 MB.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}
_ENCODE_BYTES = 64 << 10
_FILL_BYTES = 256 << 10
_MISSING_RANK = 0
# Including doc_id spreads duplicate texts across partitions. The struct makes the join key null-safe.
_ROW_KEY = "struct(doc_id, text_hash) AS key"
# Words are bucketed by count on a log scale, four buckets per doubling, so there are at most 256 buckets.
_FREQUENCY_BUCKET = "int(4 * log2(n))"
_MAX_FREQUENCY_BUCKETS = 256
_WORD_BYTES_EXPR = "length(word) + length(ids) + 20"


def build_word_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return each distinct UTF-8 ``word`` with its count ``n`` and its token ``ids`` packed in the narrowest dtype."""
    spark = docs.sparkSession
    vocabulary = ByteVocabulary(tokenizer)
    cuts = vocabulary.cuts()
    id_type = vocabulary.id_type
    encoder = BroadcastEncoder(spark, tokenizer)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words, _ = split_words(batch["text"], cuts)
            yield pa.record_batch(words.value_counts().flatten(), names=["word", "n"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word", _ENCODE_BYTES):
            words = pa.array(
                [word.decode(errors="replace") for word in batch["word"].to_pylist()]
            )
            ids, offsets = encoder.get().encode(words)
            yield batch.append_column(
                "ids", to_binary_array(ids.astype(id_type), offsets)
            )

    counts = docs.select("text").mapInArrow(count_words, "word binary, n bigint")
    return aggregate(counts, ["word"], {"n": "sum(n)"}).mapInArrow(
        encode_words, "word binary, n bigint, ids binary"
    )


def encode_documents(
    docs: DataFrame,
    tokenizer: str,
    frequent_bytes: int = FREQUENT_WORD_BYTES,
    **derived: FromIds,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its ``text``, without added special tokens or truncation.

    The ids match ``Tokenizer.encode``, so a special token's string in a text is encoded as that token. A null or empty
    text has no ids. Duplicate rows and rows with null or duplicate ``doc_id`` are preserved; other columns are ignored.
    Text length is limited only by task memory. ``frequent_bytes`` affects the query plan, never the result.

    Each function in ``derived``, such as a :func:`decoder`, adds a string column without a second Python worker.
    """
    vocabulary = ByteVocabulary(tokenizer)
    words = stage_in_small_batches(build_word_table(docs, tokenizer))
    frequent = words.where(
        f"{_FREQUENCY_BUCKET} >= {_find_min_frequency_bucket(words, frequent_bytes)}"
    )
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        _RankedWords(frequent.toArrow())
    )
    id_type = vocabulary.id_type
    map_ranks = partial(_map_word_ranks, docs, frequent_bc, vocabulary.cuts())

    gaps = map_ranks(
        _collect_unranked_words, "gaps array<struct<position: int, word: binary>>"
    )
    gaps = gaps.selectExpr("doc_id", "text_hash", "inline(gaps)").join(
        words.hint("merge"), "word"
    )
    fills = aggregate(
        gaps,
        ["doc_id", "text_hash"],
        {"fills": "sort_array(collect_list(struct(position, ids)))"},
    )
    # Duplicate rows produce identical gaps, so deduplicate by position.
    distinct_fills = (
        "filter(fills, (fill, i) -> NOT fill.position <=> get(fills, i - 1).position)"
    )
    fills = stage_in_small_batches(
        fills.selectExpr(_ROW_KEY, f"{distinct_fills}.ids AS fills")
    )

    def assemble_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ranks", _FILL_BYTES):
            ranks, row_offsets = _unpack_ranks(batch["ranks"])
            lookup = pa.concat_arrays([frequent_bc.value.ids, batch["fills"].flatten()])
            indices = ranks - 1
            indices[ranks == _MISSING_RANK] = np.arange(
                len(frequent_bc.value.ids), len(lookup)
            )
            ids, offsets = flatten_bytes(lookup.take(indices))
            ids = to_binary_array(
                ids.view(id_type).astype(TOKEN_ID_DTYPE),
                offsets[row_offsets] // id_type.itemsize,
            )
            columns = [batch["key"], ids, *(derive(ids) for derive in derived.values())]
            yield pa.record_batch(columns, names=schema.names)

    ranked = map_ranks(_pack_ranks, "ranks binary").selectExpr(_ROW_KEY, "ranks")
    joined = ranked.join(fills.hint("merge"), "key", "left")
    output_ddl = ", ".join(["ids binary", *(f"{name} string" for name in derived)])
    schema = StructType([joined.schema["key"], *StructType.fromDDL(output_ddl)])
    return joined.mapInArrow(assemble_ids, schema).select("key.doc_id", "ids", *derived)


def decode_documents(df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's packed ``ids``, including special tokens, into a ``text`` column, replacing any existing one.

    As with ``Tokenizer.decode``, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null or empty ids decode to
    an empty string. All rows are preserved, including duplicates, and row size is limited only by task memory. The
    token lookup table is no larger than the vocabulary, so it is broadcast and each task looks up its ids locally.
    """
    return df.withColumn(
        "text", F.arrow_udf(decoder(df.sparkSession, tokenizer), "string")("ids")
    )


def decoder(spark: SparkSession, tokenizer: str) -> FromIds:
    """Return a function that decodes packed ids inside a task using a broadcast token lookup table."""
    pieces_bc = spark.sparkContext.broadcast(ByteVocabulary(tokenizer).pieces())

    def decode(packed: pa.Array) -> pa.Array:
        texts = []
        for ids, row_offsets in unpack_ids(packed):
            data, offsets = flatten_bytes(
                pieces_bc.value.take(np.minimum(ids, len(pieces_bc.value) - 1))
            )
            texts += (
                text.decode(errors="replace")
                for text in to_binary_array(data, offsets[row_offsets]).to_pylist()
            )
        return pa.array(texts, pa.string())

    return decode


def unpack_ids(packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened token ids and the row offsets for each slice of rows."""
    for batch in slice_batches([pa.record_batch({"ids": packed})], "ids"):
        data, offsets = flatten_bytes(batch["ids"])
        yield data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def stage_in_small_batches(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame with small Arrow batches to limit the memory used for JVM-Python transfers."""
    with overridden(frame.sparkSession, _SMALL_BATCH_CONF):
        return materialize(frame)


def _find_min_frequency_bucket(words: DataFrame, max_bytes: int) -> int:
    """Return the lowest frequency bucket that fits in ``max_bytes`` together with all higher buckets."""
    sizes = (
        words.selectExpr(f"{_FREQUENCY_BUCKET} AS class", f"{_WORD_BYTES_EXPR} AS size")
        .groupBy("class")
        .sum("size")
    )
    min_bucket = _MAX_FREQUENCY_BUCKETS
    for bucket, size in sorted(sizes.collect(), reverse=True):
        if (max_bytes := max_bytes - size) < 0:
            break
        min_bucket = bucket
    return min_bucket


class _RankedWords:
    """Words and their ``ids`` by descending frequency, with a prebuilt hash index so tasks need not build their own."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by([("n", "descending")])
        self._words = entries["word"].combine_chunks()
        self.ids = entries["ids"].combine_chunks()
        self._hashes, indices = np.unique(self._hashed(self._words), return_index=True)
        self._places = pa.array([*indices.tolist(), None], pa.int32())

    def ranks_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's 1-based rank, or ``_MISSING_RANK`` if it is not in the table."""
        hashes = self._hashed(words)
        positions = np.empty(len(words), np.int64)
        # Search in sorted order for CPU cache locality.
        order = hashes.argsort()
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        indices = self._places.take(positions)
        return (
            pc.if_else(
                pc.equal(self._words.take(indices), words), pc.add(indices, 1), None
            )
            .fill_null(_MISSING_RANK)
            .to_numpy()
        )

    @staticmethod
    def _hashed(words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        return hash_spans(data, offsets[:-1], np.diff(offsets))


def _map_word_ranks(
    docs: DataFrame, frequent: Broadcast, cuts: np.ndarray, form: Callable, column: str
) -> DataFrame:
    """Compute ``column`` for each row by applying ``form`` to the words, their ranks and each text's word offset."""

    def rank_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words, row_offsets = split_words(batch["text"], cuts)
            dict_encoded = words.dictionary_encode()
            ranks = frequent.value.ranks_of(dict_encoded.dictionary).take(
                dict_encoded.indices.to_numpy()
            )
            yield pa.record_batch(
                [*batch.columns[:-1], form(words, ranks, row_offsets)],
                names=schema.names,
            )

    keyed = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    schema = StructType([*keyed.drop("text").schema, *StructType.fromDDL(column)])
    return keyed.mapInArrow(rank_words, schema)


def _collect_unranked_words(
    words: pa.Array, ranks: np.ndarray, firsts: np.ndarray
) -> pa.Array:
    """Return each text's unranked words with their positions."""
    missing = np.flatnonzero(ranks == _MISSING_RANK)
    list_offsets = np.searchsorted(missing, firsts).astype(np.int32)
    positions = (missing - np.repeat(firsts[:-1], np.diff(list_offsets))).astype(
        np.int32
    )
    gaps = pa.StructArray.from_arrays(
        [positions, words.take(missing)], ["position", "word"]
    )
    return pa.ListArray.from_arrays(list_offsets, gaps)


def _pack_ranks(words: pa.Array, ranks: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """Encode each text's ranks as varints: seven bits per byte, with the high bit set on each rank's first byte."""
    sizes = np.ones(len(words), np.uint8)
    for bits in range(7, int(ranks.max(initial=0)).bit_length(), 7):
        sizes += ranks >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    start_flag = 0x80
    while len(positions):
        data[positions] = ranks & 0x7F | start_flag
        remaining = np.flatnonzero(ranks > 0x7F)
        ranks = ranks[remaining] >> 7
        positions = positions[remaining] + 1
        start_flag = 0
    return to_binary_array(data, offsets[firsts])


def _unpack_ranks(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    starts = np.flatnonzero(data >= 0x80)
    sizes = np.diff(starts, append=len(data))
    ranks = (data[starts] & 0x7F).astype(np.int32)
    for byte_index in range(1, sizes.max(initial=1)):
        remaining = np.flatnonzero(sizes > byte_index)
        ranks[remaining] |= (
            data[starts[remaining] + byte_index].astype(np.int32) << 7 * byte_index
        )
    return ranks, np.searchsorted(starts, offsets)
