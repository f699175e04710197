import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from heatrun.llm.dual_tree import assign
from heatrun.llm.queries import embedding_codes
from heatrun.llm.vector_codes import Quantizer, compress_vectors
from heatrun.settings import BROADCAST_ROWS_KEY
from tests.llm.corpora import embeddings, quantise_vector, read_stored_rows
from tests.support import collect_rows, session_settings


def compute_squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def brute_force_kmeans(rows, n_dims):
    """Return the expected `embedding_codes` rows by comparing every subvector with every centroid."""
    quantised = [
        (vec_id, quantise_vector(vector, n_dims), label)
        for vec_id, vector, label in rows
    ]
    quantised = sorted(
        (row for row in quantised if row[1]),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    codebooks, codes, errors = [], [], 0
    for points in np.hsplit(np.array([vector for _, vector, _ in quantised]), 16):
        centroids = points[:64].copy()
        for _ in range(2):
            nearest = compute_squared_distances(points, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codebooks += centroids.ravel().tolist()
        codes.append(
            compute_squared_distances(points, centroids).argmin(axis=1).tolist()
        )
        errors += compute_squared_distances(points, centroids).min(axis=1)
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    for (_, _, label), error in zip(quantised, errors.tolist()):
        error_by_label[label] += error
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(
            quantised, zip(*codes), errors.tolist()
        )
    ]


@pytest.mark.parametrize("seed", range(40))
def test_dual_tree_assignment_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    bound = rng.choice([1, 3, 100, 10**8])
    n_dims = rng.integers(1, 7)
    points, centroids = (
        rng.integers(-bound, bound, (rng.integers(1, max_rows), n_dims))
        for max_rows in (900, 70)
    )
    actual = assign(points, centroids, rng.choice([1, 8]))
    nearest = compute_squared_distances(points, centroids).argmin(axis=1)
    assert actual.nearest.tolist() == nearest.tolist()
    assert actual.sums.tolist() == [
        points[nearest == cluster].sum(axis=0).tolist()
        for cluster in range(len(centroids))
    ]
    assert actual.counts.tolist() == [
        (nearest == cluster).sum() for cluster in range(len(centroids))
    ]


def test_dual_tree_pruning_skips_distance_computations():
    rng = np.random.default_rng(1)
    points = rng.normal(0, 32, (30_000, 4)).astype(np.int64)
    assert assign(points, points[:64]).n_distances < len(points) * 64 / 6
    assert assign(np.repeat(points[:64], 512, axis=0), points[:64]).n_distances == 0


def test_embedding_codes_match_brute_force_kmeans(spark, corpus_dir):
    expected = brute_force_kmeans(
        read_stored_rows(corpus_dir, "embeddings", "vec_id", "embedding", "label"), 64
    )
    assert sorted(collect_rows(embedding_codes(spark, corpus_dir))) == expected


@pytest.mark.parametrize("n_rows", [3, 300])
def test_embedding_codes_handle_invalid_vectors_and_ties_without_broadcast(
    spark, tmp_path, n_rows
):
    rng = np.random.default_rng(2)
    rows = [
        (n - 5, (rng.integers(-2, 2, 32) / 256).tolist(), n % 3 or None)
        for n in range(n_rows)
    ]
    edge_cases = [
        None,
        [],
        [0.5],
        [math.nan] * 32,
        [0.0] * 31 + [None],
        [-math.inf] * 32,
        [-0.001] * 32,
    ]
    rows += [
        *((-100 - n, vector, 1) for n, vector in enumerate(edge_cases)),
        rows[0],
        (None, rows[1][1], None),
    ]
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    with session_settings(spark, {BROADCAST_ROWS_KEY: 0}):
        actual = collect_rows(embedding_codes(spark, str(tmp_path)))
    assert sorted(actual, key=repr) == sorted(brute_force_kmeans(rows, 32), key=repr)


def test_reported_error_equals_reconstruction_error(spark):
    vectors = np.random.default_rng(3).integers(-200, 200, (400, 6))
    embeddings_df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate((vectors / 256).tolist())]
    )
    restored_df = compress_vectors(
        embeddings_df, Quantizer(parts=2, entries=200, rounds=3)
    ).restored()
    actual = collect_rows(restored_df.select("vec_id", "vector", "error", "`odd.name`"))
    assert len(actual) == 400
    assert all(
        ((vectors[n] - vector) ** 2).sum() == error and name == "odd.name"
        for n, vector, error, name in actual
    )


def test_compress_vectors_handles_empty_input_and_raises_on_overflow(spark):
    assert compress_vectors(embeddings(spark, [(1, None, 1)])).rows.count() == 0
    assert compress_vectors(embeddings(spark, [])).codebooks.size == 0
    with pytest.raises(ValueError, match="overflow"):
        compress_vectors(embeddings(spark, [(1, [1e9], 1)]))
