import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import documents, apply_random_edits, prose, table
from tests.support import collect_rows

RNG = random.Random(14)
ITEM = prose(RNG, 30)
ORIGINAL = prose(RNG, 300)
FRAMED = prose(RNG, 80)
CARELESS = prose(RNG, 50)
ROWS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, apply_random_edits(RNG, ORIGINAL, 2)),
    (3, f"Home | News | Sport\n{FRAMED}"),
    (4, FRAMED),
    (5, " | ".join(prose(RNG, 60).split())),
    (6, f"{prose(RNG, 5000)} {ITEM}"),
    # The password is synthetic test data.
    (7, f"password=made-up-123 {CARELESS}"),
    (8, None),
    (None, ""),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, ROWS).selectExpr(
        "*", "cast(NULL AS string) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{base_dir}/documents.parquet")
    table(spark, [(0, ITEM)], item_id="int64", text="string").write.parquet(
        f"{base_dir}/benchmark.parquet"
    )
    return str(base_dir)


def test_packed_output_reflects_all_stages(spark, data_dir, encode):
    tokens_by_doc = defaultdict(list)
    for doc_id, ids in collect_rows(
        corpus_pipeline.run(spark, data_dir).orderBy("start").select("doc_id", "ids")
    ):
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    expected = {1: ORIGINAL, 3: FRAMED, 7: f"password=[REDACTED] {CARELESS}"}
    assert tokens_by_doc == {
        doc_id: [*encode(text), 2] for doc_id, text in expected.items()
    }


def test_packing_handles_edge_cases_and_pipeline_handles_empty_corpus(
    spark, data_dir, tmp_path, encode
):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces_df = dict(corpus_pipeline.STAGES)["packing"](spark, docs_df, data_dir)
    assert collect_rows(pieces_df.selectExpr("sum(length)")) == [
        (sum(len(encode(text)) + 1 for _, text in ROWS),)
    ]
    docs_df.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/benchmark.parquet").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("quality_rules", 7),
        ("near_duplicates", 7),
        ("decontamination", 9),
        ("secret_scans", 10),
    ],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, data_dir, name, n_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    rows = collect_rows(
        result_df.selectExpr("n_chars <=> length(text)", "kept", "secrets")
    )
    assert rows == [(True, "kept", "secrets")] * n_kept
    assert stage(spark, docs_df.limit(0), data_dir).count() == 0
