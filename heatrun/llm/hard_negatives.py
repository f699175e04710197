"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

Candidates are hash-partitioned into blocks and searches into groups, both of bounded size regardless of label or vector
skew. Each (block, group) tile is searched with a cover tree, and Spark merges the per-block top-k matches.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heatrun.functions.sql import with_columns
from heatrun.llm.cover_tree import CoverTree, SearchBatch
from heatrun.llm.staging import materialize_with_metrics
from heatrun.llm.vectors import (
    GRID_SCALE,
    GridVectors,
    to_padded_matrix,
    quantize_embeddings,
)

BLOCK_ROWS = 16_384

_MIN_BLOCK_ROWS = 1024
_MAX_TASKS = 100_000
_UNBOUNDED_SCORE_RANGE = {"low": f"{1 - 2**63}L", "high": f"{2**63 - 1}L"}
_MATCH_SCHEMA = "anchor_id bigint, positive_id bigint, match_id bigint, score bigint"


@dataclass(frozen=True)
class Mining:
    """Positives per anchor, negatives per positive, and the negative score range as a percentage of the positive's."""

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = GRID_SCALE


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_condition: str,
    config: Mining = Mining(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Mine exact triplets for the ``(vec_id, embedding, label)`` rows that satisfy ``anchor_condition``.

    Scores are inner products of the quantized vectors, ranked in descending order with ties broken by smaller id. An
    anchor's positives are the top-ranked other rows with the same label. The result has ``anchor_id``, ``positive_id``,
    a 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Positives with no negative in the
    score range are omitted.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded, and a null condition is
    treated as false. Empty and short vectors are zero-padded. Rows are deduplicated by id, keeping the first when
    ordered by label and vector. Other columns are ignored, and an empty input returns no rows.
    """
    df = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL").selectExpr(
        "bigint(vec_id) AS id",
        "string(label) AS label",
        "embedding",
        f"coalesce({anchor_condition}, false) AS is_anchor",
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY id ORDER BY label, vector, is_anchor DESC)"
    )
    df = with_columns(quantize_embeddings(df, config.scale), {"place": row_number_expr})
    vectors = GridVectors.of(df.where("place = 1").drop("place"))
    anchors = vectors.rows.where("is_anchor").drop("is_anchor")

    positive_searches = with_columns(
        anchors, {"positive_id": "id", **_UNBOUNDED_SCORE_RANGE}
    )
    positives = _find_top_k_matches(
        vectors, positive_searches, anchors.count(), config.positives, True, block_rows
    )
    positives, metrics = materialize_with_metrics(
        positives.selectExpr(
            "anchor_id", "match_id AS positive_id", "score AS positive_score"
        )
    )

    bound_template = "cast(positive_score AS decimal(20, 0)) * {} / 100"
    negative_searches = positives.selectExpr(
        "anchor_id AS id",
        "positive_id",
        f"bigint(ceil({bound_template.format(config.low_percent)})) AS low",
        f"bigint(floor({bound_template.format(config.high_percent)})) AS high",
    )
    negative_searches = negative_searches.where("low <= high").join(
        anchors.hint("merge"), "id"
    )
    negatives = _find_top_k_matches(
        vectors, negative_searches, metrics["n"], config.negatives, False, block_rows
    )
    return negatives.join(
        positives.hint("merge"), ["anchor_id", "positive_id"]
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "match_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _find_top_k_matches(
    vectors: GridVectors,
    searches: DataFrame,
    n_searches: int,
    k: int,
    same_label: bool,
    block_rows: int,
) -> DataFrame:
    """Return the top ``k`` matches for each search across all blocks, with their ``rank``."""
    parallelism = searches.sparkSession.sparkContext.defaultParallelism
    width = vectors.width
    n_blocks = max(
        1,
        math.ceil(vectors.n_rows / block_rows),
        min(parallelism, vectors.n_rows // _MIN_BLOCK_ROWS),
    )
    n_groups = max(1, math.ceil(n_searches / block_rows))

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.append_column(
            "label_no", pc.dictionary_encode(tile["label"].combine_chunks()).indices
        )
        block = tile.filter(tile["low"].is_null()).sort_by("id")
        queries = tile.filter(tile["low"].is_valid())
        query_idx = rows = scores = pa.array([], pa.int64())
        if len(block) and len(queries):
            tree = CoverTree(
                to_padded_matrix(block["vector"], width), block["label_no"].to_numpy()
            )
            own_rows = pc.index_in(queries["id"], block["id"]).fill_null(-1)
            filters = (
                column.to_numpy()
                for column in (
                    queries["label_no"],
                    queries["low"],
                    queries["high"],
                    own_rows,
                )
            )
            query_idx, rows, scores, _ = tree.search(
                SearchBatch(to_padded_matrix(queries["vector"], width), *filters),
                k,
                same_label,
            )
        result = (
            queries.select(["id", "positive_id"])
            .take(query_idx)
            .rename_columns({"id": "anchor_id"})
        )
        return result.append_column("match_id", block["id"].take(rows)).append_column(
            "score", pa.array(scores)
        )

    candidates = vectors.rows.drop("is_anchor").selectExpr(
        "*",
        f"pmod(xxhash64(id), {n_blocks}) AS block",
        f"explode(sequence(0L, {n_groups - 1})) AS group",
    )
    searches = searches.selectExpr(
        "*",
        f"pmod(xxhash64(id, positive_id), {n_groups}) AS group",
        f"explode(sequence(0L, {n_blocks - 1})) AS block",
    )
    # Set the partition count explicitly: tiles are far more CPU-intensive than their size in bytes suggests to Spark.
    tiles = candidates.unionByName(searches, allowMissingColumns=True)
    tiles = tiles.repartition(
        min(2 * n_blocks * n_groups, _MAX_TASKS), "block", "group"
    )
    matches = tiles.groupBy("block", "group").applyInArrow(search_tile, _MATCH_SCHEMA)
    rank_expr = "row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, match_id)"
    return with_columns(matches, {"rank": rank_expr}).where(f"rank <= {k}")
