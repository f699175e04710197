"""Product quantization: each subvector is replaced by the index of its nearest codebook entry.

Codebooks are trained on all rows with Lloyd's algorithm. In each iteration, tasks assign vectors block by block using
dual-tree search, and Spark aggregates their partial sums per entry. Only codebook-sized data is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatrun.functions.sql import aggregate
from heatrun.llm.batches import to_binary_array
from heatrun.llm.columns import pack_original_row, unpack_original_row
from heatrun.llm.dual_tree import assign, squared_norms
from heatrun.llm.vectors import (
    GRID_SCALE,
    GridVectors,
    to_padded_matrix,
    quantize_embeddings,
)

# Larger blocks improve tree pruning; this limit on vector components per block bounds memory use.
_BLOCK_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class Quantizer:
    """Quantizer settings: ``parts`` subvectors, up to ``entries`` codes each, and ``rounds`` of Lloyd's algorithm."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = GRID_SCALE

    def __post_init__(self):
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "A code needs at least one part, and 1 to 256 entries for each"
            )


@dataclass(frozen=True)
class QuantizedVectors:
    """The compressed ``rows`` and their ``codebooks`` in grid units, indexed by subvector, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray

    def restored(self) -> DataFrame:
        """Return the rows with each code decoded into a ``vector`` in grid units."""
        codebooks_col = F.from_json(
            F.lit(str(self.codebooks.tolist())), "array<array<array<bigint>>>"
        )
        centroids = F.transform(
            codebooks_col,
            lambda codebook, i: codebook[
                F.conv(F.hex(F.substring("code", i + 1, 1)), 16, 10).cast("int")
            ],
        )
        return self.rows.withColumn("vector", F.flatten(centroids))


def compress_vectors(
    embeddings: DataFrame, quantizer: Quantizer = Quantizer()
) -> QuantizedVectors:
    """Replace each ``embedding`` with a ``code`` (one byte per subvector) and ``error`` (squared distance in grid units).

    Rows whose vector is null or has a null or non-finite component are dropped. Empty and short vectors are zero-padded
    to the maximum length, rounded up to a multiple of the subvector count.

    Codebooks are initialized from the rows with the smallest ``vec_id`` (nulls last, ties broken by vector), so an input
    with too few rows gets fewer entries. A subvector equidistant from two entries is assigned the lower index. Each
    entry is updated to the floor of the mean of its assigned subvectors, or left unchanged if it has none.

    Duplicate rows all count in training and are all encoded. Other columns are preserved unless their names collide
    with the output columns.
    """
    rows = pack_original_row(embeddings, {"vec_id": "vec_id", "embedding": "embedding"})
    rows = rows.withColumn("original", F.col("original").dropFields("embedding"))
    vectors = GridVectors.of(quantize_embeddings(rows, quantizer.scale))
    subvector_dim = max(1, math.ceil(vectors.width / quantizer.parts))

    seeds = (
        vectors.rows.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(quantizer.entries)
        .select("vector")
    )
    seeds = to_padded_matrix(seeds.toArrow()["vector"], quantizer.parts * subvector_dim)
    codebooks = np.stack(np.hsplit(seeds, quantizer.parts))
    for _ in range(quantizer.rounds):
        codebooks = _refine_codebooks(vectors.rows, codebooks)
    return QuantizedVectors(
        unpack_original_row(
            _encode_vectors(vectors.rows, codebooks), ["code", "error"]
        ),
        codebooks,
    )


def _refine_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated codebooks."""
    n_subvectors, n_entries, subvector_dim = codebooks.shape
    shape = (n_subvectors, n_entries, subvector_dim + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for _, subvectors in _iter_vector_blocks(batches, codebooks):
            for total, points, codebook in zip(totals, subvectors, codebooks):
                assignment = assign(points, codebook)
                total += np.column_stack((assignment.sums, assignment.counts))
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "cell bigint, total bigint"
    )
    merged_sums = aggregate(partial_sums, ["cell"], {"total": "sum(total)"}).toArrow()
    totals = np.zeros(shape, np.int64)
    totals.flat[merged_sums["cell"].to_numpy()] = merged_sums["total"].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, subvectors in _iter_vector_blocks(batches, codebooks):
            nearest = [
                assign(points, codebook).nearest
                for points, codebook in zip(subvectors, codebooks)
            ]
            errors = sum(
                squared_norms(points - codebook[indices])
                for points, codebook, indices in zip(subvectors, codebooks, nearest)
            )
            codes = to_binary_array(
                np.column_stack(nearest).astype(np.uint8).ravel(),
                np.arange(len(block) + 1) * len(subvectors),
            )
            yield from pa.table(
                {"original": block["original"], "code": codes, "error": errors}
            ).to_batches()

    schema = (
        StructType([vectors.schema["original"]])
        .add("code", "binary")
        .add("error", "long")
    )
    return vectors.select("original", "vector").mapInArrow(encode_batches, schema)


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Buffer batches into bounded blocks and yield each with its vectors indexed by subvector, row and component."""
    n_subvectors, _, subvector_dim = codebooks.shape
    width = n_subvectors * subvector_dim
    batches = filter(len, batches)
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) * width < _BLOCK_COMPONENTS
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
        block = pa.Table.from_batches(buffer)
        yield block, np.stack(
            np.hsplit(to_padded_matrix(block["vector"], width), n_subvectors)
        )
