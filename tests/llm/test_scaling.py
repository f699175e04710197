"""Test that hot keys are spread across tasks without changing results and that obsolete staging tables are deleted."""

import random
from collections import Counter

from heatrun.llm.components import find_connected_components
from heatrun.llm.hot_keys import salted_join
from heatrun.llm.jaccard import cluster_near_duplicates
from heatrun.llm.staging import materialize, materialize_steps
from heatrun.settings import TASK_ROWS_KEY
from heatrun.sources.shared import glob_paths, get_shared_dir
from tests.llm.corpora import documents, apply_random_edits, prose, table
from tests.support import collect_rows, session_settings

STATIC_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
}


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id = 0 THEN NULL WHEN id < 2500 THEN -1 ELSE id END AS key"
    )
    lookup_df = spark.range(-1, 2900).selectExpr("id AS key", "2 * id AS detail")
    with session_settings(spark, {**STATIC_SHUFFLE_SETTINGS, TASK_ROWS_KEY: 50}):
        joined_df = salted_join(skewed_df, lookup_df, "key", salt="id", at_most=3000)
        actual = collect_rows(joined_df.selectExpr("*", "spark_partition_id()"))
    assert Counter(row[:-1] for row in actual) == Counter(
        collect_rows(skewed_df.join(lookup_df, "key", "left"))
    )
    assert max(Counter(row[-1] for row in actual).values()) < 600


def test_connected_components_with_high_degree_roots_and_nodes(spark):
    edges = (
        [(node, 50) for node in range(51, 80)]
        + [(99, root) for root in range(10, 51)]
        + [(201, 200)]
    )
    with session_settings(spark, {TASK_ROWS_KEY: 5}):
        roots = dict(
            collect_rows(
                find_connected_components(
                    table(spark, edges, node="int64", root="int64")
                )
            )
        )
    assert roots == {**dict.fromkeys([*range(11, 80), 99], 10), 201: 200}


def test_large_duplicate_clusters_are_preserved_when_split_across_tasks(spark):
    rng = random.Random(21)
    duplicated_text = prose(rng, 40)
    base_text = prose(rng, 300)
    texts = [
        *[duplicated_text] * 30,
        base_text,
        *(apply_random_edits(rng, base_text, 1) for _ in range(29)),
        prose(rng, 40),
        *[None] * 9,
    ]
    with session_settings(spark, {TASK_ROWS_KEY: 4}):
        clusters_df = cluster_near_duplicates(documents(spark, list(enumerate(texts))))
        actual = sorted(collect_rows(clusters_df.select("doc_id", "component_id")))
    assert actual == list(enumerate([0] * 30 + [30] * 30 + list(range(60, 70))))


def test_materialize_steps_deletes_intermediate_tables_and_preserves_input(spark):
    def count_staging_tables():
        return len(glob_paths(spark, get_shared_dir(spark), "stage-*"))

    def step(df):
        table_counts.append(count_staging_tables() - initial_count)
        return materialize(df.selectExpr("id + 1 AS id")).selectExpr("2 * id AS id")

    input_df = materialize(spark.range(2))
    table_counts = []
    initial_count = count_staging_tables()
    assert sorted(collect_rows(materialize_steps(input_df, [step] * 3))) == [
        (14,),
        (22,),
    ]
    assert (table_counts, count_staging_tables() - initial_count, input_df.count()) == (
        [0, 1, 1],
        1,
        2,
    )
