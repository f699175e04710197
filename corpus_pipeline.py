"""Turn raw documents into packed training sequences: clean, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but the last
preserve the input schema and update ``n_chars`` whenever ``text`` changes. The first stage drops null and empty
texts, and the second drops duplicate rows. If such rows are passed directly to a later stage, they are handled as
its operator documents. Empty input gives empty output. A text may have any length that fits in task memory, the
smallest id is kept among exact or near duplicates, and extra columns pass through regardless of their names.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatrun.functions.sql import quote_identifier
from heatrun.llm.columns import pack_original_row
from heatrun.llm.decontamination import drop_contaminated
from heatrun.llm.encoding import resolve_tokenizer_path
from heatrun.llm.jaccard import drop_near_duplicates
from heatrun.llm.packing import pack_documents
from heatrun.llm.quality import evaluate_quality
from heatrun.llm.queries import (
    TOKENIZER,
    read_corpus_table,
    read_documents_repartitioned,
)
from heatrun.llm.secret_scan import scan_secrets
from heatrun.llm.staging import materialize_steps


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and remove failing lines from the remaining documents."""
    quality_df = evaluate_quality(
        pack_original_row(docs, {"doc_id": "doc_id", "text": "text"})
    )
    return _replace_text_column(quality_df.where("kept"), "clean_text")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` table item of at least five words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No document is dropped."""
    return _replace_text_column(
        scan_secrets(pack_original_row(docs, {"text": "text"})), "redacted"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into sequences of 4096 tokens."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet on shared storage until the next is written."""
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return materialize_steps(read_documents_repartitioned(spark, sf_dir), steps)


def _replace_text_column(df: DataFrame, text_col: str) -> DataFrame:
    """Unpack the original rows, replacing ``text`` with ``text_col`` and recomputing ``n_chars``."""
    columns = []
    for field in df.schema["original"].dataType:
        overrides = {
            "text": F.col(text_col),
            "n_chars": F.length(text_col).cast(field.dataType),
        }
        columns.append(
            overrides.get(
                field.name.lower(), F.col(f"original.{quote_identifier(field.name)}")
            ).alias(field.name)
        )
    return df.select(*columns)
