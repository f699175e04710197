"""The corpus operators as commands: ``python -m heatrun.llm <command> <input> <output>``.

Inputs are Parquet tables, and the output is a new one. A location that exists already is refused.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from heatrun.llm.articles import extract_articles
from heatrun.llm.bpe import decode_documents, encode_documents
from heatrun.llm.chat import render_perspectives
from heatrun.llm.decontamination import drop_contaminated, find_contamination
from heatrun.llm.encoding import resolve_tokenizer_path
from heatrun.llm.hard_negatives import Mining, mine_hard_negatives
from heatrun.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from heatrun.llm.lengths import compute_length_histogram
from heatrun.llm.packing import Packing, assemble_sequences, pack_documents
from heatrun.llm.quality import evaluate_quality
from heatrun.llm.queries import BYTE_TOKENIZER, IS_ANCHOR, N_SHARDS, TOKENIZER
from heatrun.llm.secret_scan import scan_secrets
from heatrun.llm.sharding import assign_shards
from heatrun.llm.substrings import remove_repeated_substrings
from heatrun.llm.vector_codes import Quantizer, compress_vectors
from heatrun.session import build_session
from heatrun.sources.shared import exists

_SHINGLE_DEFAULTS = {"width": Similarity.width, "threshold": Similarity.threshold}
_OPTION_HELP = {
    "width": "words per shingle",
    "threshold": "the share of shingles that makes a match",
    "shards": "the number of shards",
    "speaker": "the column that names who speaks",
    "length": "the bytes that a repeat must have",
    "tokenizer": "a vocabulary file; if empty, the usual one in the folder that TOKENIZER_DIR names",
    "window": "tokens per sequence",
    "end_id": "the id that ends a document",
    "anchors": "the SQL condition that makes a row an anchor",
    "positives": "positives per anchor",
    "negatives": "negatives per positive",
    "codebooks": "a new location for the codebooks; if empty, they are not kept",
    "parts": "parts per vector",
    "entries": "entries per codebook",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one operator over whole tables and write its result."""
    options = vars(_build_parser().parse_args(arguments))
    command, tables, output, folders = (
        options.pop(name) for name in ("command", "tables", "output", "folders")
    )
    spark = build_session()
    # Most operators do their work before the final write, which would notice this only then.
    if exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    inputs = [spark.read.parquet(options.pop(name)) for name in tables]
    command(*inputs, **options).write.parquet(output, partitionBy=folders)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="heatrun.llm", description="Prepare text corpora for training."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[..., DataFrame],
        *tables: str,
        folders: str | None = None,
        **defaults,
    ) -> None:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command, tables=tables, folders=folders)
        for name in (*tables, "output"):
            added.add_argument(name)
        for name, default in defaults.items():
            hint = f"{_OPTION_HELP[name]} (default: %(default)r)"
            added.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(default),
                default=default,
                help=hint,
            )

    add(_articles, "pages")
    add(_quality, "documents")
    add(_classes, "documents", **_SHINGLE_DEFAULTS)
    add(_deduplicate, "documents", **_SHINGLE_DEFAULTS)
    add(_substrings, "documents", length=100)
    add(_leaks, "documents", "benchmark", **_SHINGLE_DEFAULTS)
    add(_decontaminate, "documents", "benchmark", **_SHINGLE_DEFAULTS)
    add(_redact, "documents")
    add(_chat, "conversations", speaker="role")
    add(_lengths, "documents", tokenizer="")
    add(_pack, "documents", tokenizer="", window=Packing.window, end_id=Packing.end_id)
    add(_shard, "documents", folders="shard", shards=N_SHARDS)
    add(_encode, "documents", tokenizer="")
    add(_decode, "encoded", tokenizer="")
    add(
        _negatives,
        "embeddings",
        anchors=IS_ANCHOR,
        positives=Mining.positives,
        negatives=Mining.negatives,
    )
    add(
        _compress,
        "embeddings",
        codebooks="",
        parts=Quantizer.parts,
        entries=Quantizer.entries,
    )
    return parser


def _articles(pages: DataFrame) -> DataFrame:
    """Extract the main text of web pages."""
    return extract_articles(pages)


def _quality(docs: DataFrame) -> DataFrame:
    """Add each document's counts, its verdict and its text without the failing lines."""
    return evaluate_quality(docs)


def _classes(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Name each document's class of near duplicates."""
    return cluster_near_duplicates(docs, Similarity(width, threshold))


def _deduplicate(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs, Similarity(width, threshold))


def _substrings(docs: DataFrame, length: int) -> DataFrame:
    """Remove every later copy of a repeated passage."""
    return remove_repeated_substrings(docs, length).drop("kept")


def _leaks(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    """List the benchmark items that each document holds."""
    return find_contamination(docs, items, width, threshold)


def _decontaminate(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return drop_contaminated(docs, items, width, threshold)


def _redact(docs: DataFrame) -> DataFrame:
    """Replace the secrets in each text, and list where the original had them."""
    return scan_secrets(docs).drop("text").withColumnRenamed("redacted", "text")


def _chat(turns: DataFrame, speaker: str) -> DataFrame:
    """Render each conversation once per participant, with loss masks."""
    return render_perspectives(turns, speaker)


def _lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the documents of each encoded length."""
    return compute_length_histogram(
        docs, tokenizer or resolve_tokenizer_path(TOKENIZER)
    )


def _pack(docs: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Pack the documents into padded training sequences."""
    pieces = pack_documents(
        docs, tokenizer or resolve_tokenizer_path(TOKENIZER), Packing(window, end_id)
    )
    return assemble_sequences(pieces, window)


def _shard(docs: DataFrame, shards: int) -> DataFrame:
    """Write the documents into one folder per shard, all of nearly equal bytes."""
    return assign_shards(docs, shards)


def _encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Turn each text into byte-level BPE ids."""
    return encode_documents(docs, tokenizer or resolve_tokenizer_path(BYTE_TOKENIZER))


def _decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Turn byte-level BPE ids back into text."""
    return decode_documents(
        encoded, tokenizer or resolve_tokenizer_path(BYTE_TOKENIZER)
    )


def _negatives(
    embeddings: DataFrame, anchors: str, positives: int, negatives: int
) -> DataFrame:
    """Mine triples of an anchor, a positive and a hard negative."""
    return mine_hard_negatives(embeddings, anchors, Mining(positives, negatives))


def _compress(
    embeddings: DataFrame, codebooks: str, parts: int, entries: int
) -> DataFrame:
    """Replace each embedding by a code of one byte per part."""
    compressed = compress_vectors(embeddings, Quantizer(parts, entries))
    if codebooks:
        books = list(enumerate(compressed.codebooks.tolist()))
        schema = "part int, entries array<array<bigint>>"
        embeddings.sparkSession.createDataFrame(books, schema).write.parquet(codebooks)
    return compressed.rows
