"""Quantize embeddings to an integer grid so that sums are exact and independent of aggregation order."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heatrun.functions.readings import is_finite
from heatrun.llm.staging import materialize_with_metrics

GRID_SCALE = 256


def quantize_embeddings(embeddings: DataFrame, scale: int = GRID_SCALE) -> DataFrame:
    """Replace ``embedding`` with a ``vector`` of floor(scale * x), dropping rows with a null or non-finite component."""
    valid_embeddings = embeddings.where(
        f"forall(embedding, x -> coalesce({is_finite('double(x)')}, false))"
    )
    return valid_embeddings.selectExpr(
        "* EXCEPT (embedding)",
        f"transform(embedding, x -> floor({scale}D * x)) AS vector",
    )


@dataclass(frozen=True)
class GridVectors:
    """A materialized DataFrame with an integer ``vector`` column. ``width`` is the maximum vector length."""

    rows: DataFrame
    n_rows: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize ``df`` and record its dimensions. Raise ``ValueError`` if a squared distance could overflow."""
        max_abs_expr = (
            "max(greatest(double(array_max(vector)), -double(array_min(vector))))"
        )
        materialized, metrics = materialize_with_metrics(
            df,
            width="coalesce(max(size(vector)), 0)",
            largest=f"coalesce({max_abs_expr}, 0D)",
        )
        if (2 * metrics["largest"]) ** 2 * metrics["width"] >= 2**63:
            raise ValueError(
                f"Components of up to {metrics['largest']:g} grid steps overflow 64 bits; use a lower scale"
            )
        return cls(materialized, metrics["n"], metrics["width"])


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
