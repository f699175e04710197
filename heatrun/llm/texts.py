"""Numbering a corpus's distinct texts, so that any number of exact copies costs the work of one."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatrun.functions.sql import aggregate
from heatrun.llm.staging import materialize_with_metrics

DIGEST_EXPR = "unhex(sha2(coalesce(text, ''), 256))"


def row_key(doc_id: str = "doc_id", digest: str = DIGEST_EXPR) -> str:
    """SQL for a join key made of a row's id and text. Unlike the text alone, it spreads copies over all tasks."""
    return f"concat({digest}, cast(coalesce(cast({doc_id} AS string), '') AS binary))"


@dataclass(frozen=True)
class DistinctTexts:
    """The documents, and a narrow ``catalog`` with one row per distinct text. A null text counts as empty.

    The catalog holds the text's ``digest``, the smallest id that has it (``first_id``), that row's ``row_key``,
    and a unique ``text_no`` that rises with ``first_id``. Null ids come last, and the digest orders texts that
    share an id.
    """

    docs: DataFrame
    catalog: DataFrame
    has_repeated_rows: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Catalogue a table with the columns ``doc_id`` and ``text``."""
        rows = (
            docs.selectExpr("doc_id", f"{DIGEST_EXPR} AS digest")
            .groupBy("doc_id", "digest")
            .count()
        )
        texts = aggregate(
            rows, ["digest"], {"first_id": "min(doc_id)", "repeated": "max(count) > 1"}
        )
        numbered = texts.orderBy(F.asc_nulls_last("first_id"), "digest").withColumn(
            "text_no", F.monotonically_increasing_id()
        )
        catalog, found = materialize_with_metrics(
            numbered, repeated="bool_or(repeated)"
        )
        catalog = catalog.selectExpr(
            "text_no",
            "first_id",
            "digest",
            f"{row_key('first_id', 'digest')} AS row_key",
        )
        return cls(docs, catalog, bool(found["repeated"]))

    def fetch(self, wanted: DataFrame | None = None, value: str = "text") -> DataFrame:
        """Add an expression over the text's first row to a table with one row per ``text_no``; by default, to all."""
        keys = self.catalog.select("text_no", "row_key")
        if wanted is not None:
            keys = keys.join(wanted, "text_no")
        rows = self.docs.selectExpr(f"{row_key()} AS row_key", value)
        if self.has_repeated_rows:
            rows = rows.dropDuplicates(["row_key"])
        # An outer join spares the scan a null filter that would compute every digest twice.
        return keys.join(rows.hint("merge"), "row_key", "left").drop("row_key")
