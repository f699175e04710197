"""Queries that run the corpus operators with production parameters on a directory of Parquet tables."""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import aggregate, with_columns
from heatrun.llm.articles import extract_articles
from heatrun.llm.bpe import (
    decoder,
    encode_documents,
    stage_in_small_batches,
    unpack_ids,
)
from heatrun.llm.chat import render_perspectives
from heatrun.llm.decontamination import find_contamination
from heatrun.llm.encoding import TOKEN_ID_DTYPE, resolve_tokenizer_path
from heatrun.llm.jaccard import Similarity, cluster_near_duplicates
from heatrun.llm.lengths import compute_length_histogram
from heatrun.llm.packing import pack_documents
from heatrun.llm.quality import evaluate_quality
from heatrun.llm.sharding import assign_shards
from heatrun.llm.staging import materialize
from heatrun.llm.substrings import remove_repeated_substrings
from heatrun.llm.vector_codes import compress_vectors
from heatrun.operators.sizing import skew_safe_join, hash_salt
from heatrun.sources.tables import get_table_path

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
N_SHARDS = 8
IS_ANCHOR = "vec_id % 50 = 0"

_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``conversations``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` for CPU-heavy work, repartitioning if the table is too small for Spark to split across cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = docs._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return docs.repartition(n_cores) if n_bytes < n_cores * _MIN_SPLIT_BYTES else docs


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight contiguous shards of nearly equal byte size."""
    return assign_shards(_texts(spark, data_dir), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line counts, and whether it passes the quality filter."""
    docs = read_documents_repartitioned(spark, data_dir).select("doc_id", "text")
    return evaluate_quality(docs).drop("text", "clean_text")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with the ranges to train on."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles.selectExpr("*", "bigint(length(text)) AS n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated by a benchmark item, with the matching item and its containment score."""
    return find_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of document token counts, with the quantile and truncated total at each length."""
    return compute_length_histogram(
        _texts(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        _texts(spark, data_dir), Similarity(width=4, threshold=0.85)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each document chunk."""
    return pack_documents(
        _texts(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-part code, its quantization error, its label's total error and a codebook digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    compressed = compress_vectors(embeddings.select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    # Wrap the label in a struct to make the join null-safe.
    df = materialize(with_columns(compressed.rows, {"label": "struct(label)"}))
    df = skew_safe_join(
        df,
        aggregate(df, ["label"], {"label_error": "sum(error)"}),
        ["label"],
        hash_salt("vec_id"),
    )
    return df.selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded text."""

    def hash_token_ids(packed_ids: pa.Array) -> pa.Array:
        digests = []
        for ids, offsets in unpack_ids(packed_ids):
            joined_ids = pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, pc.cast(ids, pa.string())), ","
            )
            digests += (
                hashlib.sha256(text.as_buffer()).hexdigest() for text in joined_ids
            )
        return pa.array(digests, pa.string())

    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    docs = read_documents_repartitioned(spark, data_dir)
    digests = encode_documents(
        docs,
        tokenizer_path,
        ids_sha256=hash_token_ids,
        text=decoder(spark, tokenizer_path),
    ).selectExpr(
        "doc_id",
        f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )
    return stage_in_small_batches(digests)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
