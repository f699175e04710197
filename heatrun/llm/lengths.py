"""Exact token-length histogram, with suffix sums for computing quantiles and truncation at any context limit."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatrun.functions.sql import aggregate, with_columns
from heatrun.llm.batches import slice_batches
from heatrun.llm.encoding import ENCODE_BYTES, BroadcastEncoder
from heatrun.llm.staging import materialize_with_metrics
from heatrun.operators.ordered import OrderedTable, scan_following, scan_group


def compute_length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each ``text`` in full and return one row per distinct token count ``n_tokens``.

    ``n_docs`` counts the documents of that length. ``longer_docs`` and ``longer_tokens`` are totals over longer
    documents; ``total_docs`` and ``total_tokens`` are totals over the corpus. ``quantile`` is the fraction of
    documents at or below this length, and ``truncated_tokens`` is the number of tokens retained if every document
    is truncated to it. Only each task's partial histogram is shuffled.

    Null and empty texts have 0 tokens. Every row is counted, including duplicates. Other columns are ignored.
    Empty input gives empty output.
    """
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            yield pa.record_batch(
                {"n_tokens": np.diff(encoder.get().encode(batch["text"])[1])}
            )

    lengths = docs.selectExpr("text AS text").mapInArrow(
        count_tokens, "n_tokens bigint"
    )
    bins, metrics = materialize_with_metrics(
        aggregate(lengths, ["n_tokens"], {"n_docs": "count(1)"})
    )
    suffix_sums = OrderedTable(bins, [], ["n_tokens"], metrics["n"]).scan(
        longer_docs=scan_following("sum", "n_docs"),
        longer_tokens=scan_following("sum", "n_docs * n_tokens"),
        total_docs=scan_group("sum", "n_docs"),
        total_tokens=scan_group("sum", "n_docs * n_tokens"),
    )
    return suffix_sums.with_columns(
        quantile="(total_docs - longer_docs) / total_docs",
        truncated_tokens="total_tokens - longer_tokens + n_tokens * longer_docs",
    ).frame


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Iterable[float]
) -> DataFrame:
    """For each quantile ``share``, return the smallest ``n_tokens`` covering at least that fraction of documents."""
    quantile_literals = ", ".join(
        f"cast('{float(quantile)!r}' AS decimal(13, 12))" for quantile in quantiles
    )
    bins = histogram.selectExpr("*", f"explode(array({quantile_literals})) AS share")
    bins = bins.where("total_docs - longer_docs >= share * total_docs")
    return with_columns(
        aggregate(bins, ["share"], {"n_tokens": "min(n_tokens)"}),
        {"share": "double(share)"},
    )


def build_truncation_report(histogram: DataFrame, limits: Iterable[int]) -> DataFrame:
    """Return ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` for each ``context_limit``."""
    limit_literals = ", ".join(f"{int(limit)}L" for limit in limits)
    bins = histogram.selectExpr(
        "*", f"explode(array({limit_literals})) AS context_limit"
    )
    # Suffix sums decrease with length, so max() picks the first bin above the limit.
    truncated_docs = "max(if(n_tokens > context_limit, longer_docs + n_docs, 0))"
    lost_tokens = f"max(if(n_tokens > context_limit, longer_tokens + n_docs * n_tokens, 0)) - context_limit * {truncated_docs}"
    report_aggs = {
        "truncated_docs": truncated_docs,
        "kept_tokens": f"max(total_tokens) - ({lost_tokens})",
        "lost_tokens": lost_tokens,
    }
    return aggregate(bins, ["context_limit"], report_aggs)
