import math

import numpy as np
import pytest

from heatrun.llm.cover_tree import CoverTree, SearchBatch
from heatrun.llm.hard_negatives import mine_hard_negatives
from tests.llm.corpora import embeddings, quantise_vector, read_stored_rows
from tests.support import collect_rows


def brute_force_triples(rows, dim, anchor_stride):
    """Yield the expected triples by scoring every anchor against every row."""
    valid_rows = {
        vec_id: (quantise_vector(vector, dim), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, label)
    }
    valid_rows = {vec_id: row for vec_id, row in valid_rows.items() if row[0]}
    for anchor_id, (anchor_vector, anchor_label) in valid_rows.items():
        if anchor_id % anchor_stride == 0:
            ranked = sorted(
                (-int(np.dot(anchor_vector, v)), vec_id, label)
                for vec_id, (v, label) in valid_rows.items()
                if vec_id != anchor_id
            )
            for positive_score, positive_id in [
                (-score, vec_id)
                for score, vec_id, label in ranked
                if label == anchor_label
            ][:5]:
                negatives = (
                    (vec_id, -score)
                    for score, vec_id, label in ranked
                    if label != anchor_label
                )
                candidates = [
                    (vec_id, score)
                    for vec_id, score in negatives
                    if 50 * positive_score <= 100 * score <= 95 * positive_score
                ]
                for rank, (negative_id, score) in enumerate(candidates[:3], 1):
                    yield anchor_id, positive_id, rank, negative_id, positive_score, score


def generate_clustered_vectors(rng, n_rows, dim, scale):
    centres = rng.integers(-scale, scale + 1, (30, dim))
    return centres[rng.integers(0, 30, n_rows)] + rng.integers(
        -(scale // 20), scale // 20 + 1, (n_rows, dim)
    )


@pytest.mark.parametrize("seed", range(30))
def test_cover_tree_search_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    same_label = seed % 2 == 0
    vectors = generate_clustered_vectors(
        rng,
        rng.integers(1, 1500),
        rng.choice([1, 2, 5, 30]),
        rng.choice([0, 2, 100, 10**8]),
    )
    labels = rng.integers(0, 3, len(vectors))
    query_rows = rng.integers(0, len(vectors), 25)
    scores = vectors[query_rows] @ vectors.T
    min_scores, max_scores = np.sort(
        np.take_along_axis(scores, rng.integers(0, len(vectors), (25, 2)), axis=1)
    ).T
    tree = CoverTree(vectors, labels, rng.choice([1, 32]))
    result = tree.search(
        SearchBatch(
            vectors[query_rows], labels[query_rows], min_scores, max_scores, query_rows
        ),
        4,
        same_label,
    )
    for query_idx, query_row in enumerate(query_rows):
        eligible = (scores[query_idx] >= min_scores[query_idx]) & (
            scores[query_idx] <= max_scores[query_idx]
        )
        eligible &= (labels == labels[query_row]) == same_label
        top_rows = sorted(
            set(np.flatnonzero(eligible)) - {query_row},
            key=lambda row: (-scores[query_idx, row], row),
        )[:4]
        assert result.rows[result.searches == query_idx].tolist() == top_rows
        assert (
            result.scores[result.searches == query_idx].tolist()
            == scores[query_idx, top_rows].tolist()
        )


def test_node_radii_cover_descendants_and_prune_search_on_clustered_vectors():
    vectors = generate_clustered_vectors(np.random.default_rng(1), 6000, 32, 100)
    tree = CoverTree(vectors, np.arange(6000))

    def validate_and_collect_points(node):
        points = np.concatenate(
            [node.leaves, *map(validate_and_collect_points, node.children)]
        )
        assert (
            tree.directions[points] @ tree.directions[node.centre]
        ).min() >= math.cos(node.radius)
        assert all(child.radius < node.radius for child in node.children)
        return points

    assert sorted(validate_and_collect_points(tree.root)) == list(range(6000))
    self_scores = (vectors[:50] ** 2).sum(axis=1)
    result = tree.search(
        SearchBatch(
            vectors[:50], np.arange(50), self_scores // 2, self_scores, np.arange(50)
        ),
        3,
        False,
    )
    assert len(result.rows) > 100 and result.n_verified < 50 * 6000 / 10


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_handles_edge_cases_ties_and_duplicate_vectors_at_any_block_size(
    spark, block_rows
):
    rng = np.random.default_rng(2)
    vectors = (
        rng.integers(-4, 5, (200, 3)) * rng.choice([1, 3], (200, 1)) / 256
    ).tolist()
    rows = [(n - 20, vectors[n if n % 3 else 0], n % 4) for n in range(200)]
    edge_case_vectors = [
        None,
        [],
        [0.02],
        [math.nan] * 3,
        [0.0, None, 0.0],
        [math.inf] * 3,
        [0.0] * 3,
    ]
    rows += [(1000 + 10 * n, vector, 1) for n, vector in enumerate(edge_case_vectors)]
    rows += [
        rows[0],
        rows[1],
        (None, vectors[1], 1),
        (2000, vectors[1], None),
        (2010, vectors[1], 77),
    ]
    rows += [(3000, [1.0], 88), (3001, [-1.0], 88)]
    triples_df = mine_hard_negatives(
        embeddings(spark, rows), "vec_id % 10 = 0", block_rows=block_rows
    )
    assert (
        sorted(collect_rows(triples_df))
        == sorted(brute_force_triples(rows, 3, 10))
        != []
    )


def test_corpus_triples_match_brute_force(spark, corpus_dir):
    triples_df = mine_hard_negatives(
        spark.read.parquet(f"{corpus_dir}/embeddings.parquet"), "vec_id % 25 = 0"
    )
    expected = brute_force_triples(
        read_stored_rows(corpus_dir, "embeddings", "vec_id", "embedding", "label"),
        64,
        25,
    )
    assert sorted(collect_rows(triples_df)) == sorted(expected) != []


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1), (2, [1.0], 1)]])
def test_returns_no_triples_without_anchors(spark, rows):
    assert mine_hard_negatives(embeddings(spark, rows), "vec_id = 0").count() == 0
