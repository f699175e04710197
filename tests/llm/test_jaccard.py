import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatrun.llm import jaccard
from heatrun.llm.components import find_connected_components
from heatrun.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from heatrun.llm.queries import similar_documents
from heatrun.llm.queries_sql import SIMILAR_DOCUMENTS
from heatrun.llm.shingles import HashLists
from heatrun.llm.sketches import Sketcher
from tests.llm.corpora import (
    run_duckdb_query,
    documents,
    apply_random_edits,
    prose,
    table,
)
from tests.support import (
    SMALL_LIMIT_SETTINGS,
    assert_same_rows,
    collect_rows,
    session_settings,
)


def brute_force_clusters(rows, width, threshold):
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in word_lists
    ]
    clusters, min_similarity = [{i} for i in range(len(rows))], Fraction(str(threshold))
    for a, b in combinations(range(len(rows)), 2):
        if (
            clusters[a] is not clusters[b]
            and shingle_sets[a]
            and len(shingle_sets[a] & shingle_sets[b])
            >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
        ):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if i in merged else cluster for i, cluster in enumerate(clusters)
            ]
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters):
        yield doc_id, len(shingles), min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        )


def make_edge_case_corpus():
    rng = random.Random(10)
    texts = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "a\tb",
        "a b a b a b a b a b",
        "b a b a b a b",
    ]
    base_text, passage, chained_text, long_text = (
        prose(rng, 200),
        prose(rng, 80),
        prose(rng, 150),
        prose(rng, 8000),
    )
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 7)) for _ in range(120)]
    texts += [f"{passage} {prose(rng, rng.randint(3, 20))}" for _ in range(60)]
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 2) for _ in range(40)
    ]
    texts += [" ".join(long_text.split()[:n]) for n in range(1, 120, 3)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        apply_random_edits(rng, long_text, 500),
        *[prose(rng, 30)] * 30,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, base_text),
        (None, "only a null id"),
        (7, texts[7]),
        (8, "another text under one id"),
    ]


def test_corpus_clusters_match_reference_sql(spark, corpus_dir):
    clusters_df = similar_documents(spark, corpus_dir)
    assert (
        clusters_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint>"
    )
    assert_same_rows(
        collect_rows(clusters_df), run_duckdb_query(corpus_dir, SIMILAR_DOCUMENTS)
    )


@pytest.mark.parametrize(
    "similarity",
    [Similarity(4, 0.85, tile_texts=3), Similarity(2, 0.6)],
    ids=["tiled", "loose"],
)
def test_edge_case_clusters_match_brute_force(spark, similarity):
    rows = make_edge_case_corpus()
    expected = brute_force_clusters(rows, similarity.width, similarity.threshold)
    assert_same_rows(
        collect_rows(cluster_near_duplicates(documents(spark, rows), similarity)),
        expected,
    )


def make_templated_docs(unique_word_counts):
    template = " ".join(f"fixed{n}" for n in range(60))
    return [
        (i, " ".join([template, *(f"own{i}.{n}" for n in range(n_unique))]))
        for i, n_unique in enumerate(unique_word_counts)
    ]


def test_templated_docs_below_threshold_are_not_compared_across_tiles(
    spark, monkeypatch
):
    original_connected = jaccard._connected
    tile_row_counts = []

    def connected_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_connected(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_connected", connected_spy)
    rows = make_templated_docs([6] * 4000)
    clusters_df = cluster_near_duplicates(documents(spark, rows), Similarity(4, 0.85))
    assert_same_rows(
        collect_rows(clusters_df), [(doc_id, 63, doc_id) for doc_id, _ in rows]
    )
    assert sum(tile_row_counts) < 1.1 * len(rows)


def test_templated_docs_at_threshold_are_clustered_across_tiles(spark):
    # With 57 shared shingles, a matching pair can have up to 10 unshared ones. Near-duplicates have almost no
    # unique shingles, which makes them misleading hub candidates.
    rows = make_templated_docs([12] * 6 + [4, 5, 6, 7, 8] * 12)
    rows += [(100 + doc_id, f"{text} more") for doc_id, text in rows[:9]]
    with session_settings(spark, SMALL_LIMIT_SETTINGS):
        clusters = collect_rows(
            cluster_near_duplicates(
                documents(spark, rows), Similarity(4, 0.85, tile_texts=1)
            )
        )
    assert_same_rows(clusters, brute_force_clusters(rows, 4, 0.85))


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_corpus()
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, Similarity(tile_texts=8))
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(
            rows, brute_force_clusters(rows, 5, 0.8)
        )
        if doc_id == component_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id", "text")), expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 300),
    st.sampled_from(["1/2", "4/5", "17/20", "1"]),
    st.sampled_from([1.25, 2]),
    st.randoms(),
)
def test_sets_at_threshold_share_required_block_keys(n_shared, threshold, slack, rng):
    sketcher = Sketcher(Fraction(threshold))
    n_unique = int(n_shared / sketcher.threshold) - n_shared
    hashes = np.random.default_rng(rng.getrandbits(32)).integers(
        0, 1 << 64, n_shared + n_unique, np.uint64
    )
    split_idx = rng.randint(0, n_unique)
    left = np.sort(hashes[: split_idx + n_shared])
    right = np.sort(hashes[split_idx:])
    hash_sets = HashLists(
        np.concatenate((left, right)), np.array([0, len(left), len(left) + len(right)])
    )

    blocks = sketcher.blocks(hash_sets, slack)
    in_band = blocks.band == min(blocks.band[blocks.row == row].max() for row in (0, 1))
    shared_keys = np.intersect1d(
        *(blocks.key[in_band & (blocks.row == row)] for row in (0, 1))
    )
    assert len(shared_keys) >= blocks.needed[in_band].max()
    assert sketcher.connect(hash_sets, np.array([5, 3])).tolist() == [3, 3]


def test_connected_components_on_long_path(spark):
    nodes = random.Random(11).sample(range(1, 200), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (501, 500)
    ] * 2
    roots_df = find_connected_components(
        table(spark, edges, node="int64", root="int64")
    )
    assert_same_rows(
        collect_rows(roots_df),
        [(501, 500), *((node, min(nodes)) for node in nodes if node > min(nodes))],
    )
