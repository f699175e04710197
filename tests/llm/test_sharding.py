import random
import zlib
from collections import Counter

import pytest

from heatrun.llm.queries import document_shards
from heatrun.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, is_native_plan, prose, read_stored_rows
from tests.support import assert_same_rows, collect_rows, session_settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_expected_shards(rows, n_shards):
    sizes = [len((text or "").encode()) + 1 for _, text in rows]
    offset = 0
    rows_per_shard = Counter()
    total_size = sum(sizes)
    for (doc_id, text), size in zip(rows, sizes):
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield doc_id, text, size, shard, rows_per_shard[shard]
        rows_per_shard[shard] += 1
        offset += size


def test_corpus_shards_match_prefix_sum_reference(spark, corpus_dir):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        shards_df = document_shards(spark, corpus_dir)
    expected = compute_expected_shards(
        sorted(read_stored_rows(corpus_dir, "documents", "doc_id", "text")), 8
    )
    assert shards_df.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    assert is_native_plan(shards_df)
    assert_same_rows(
        collect_rows(shards_df),
        [
            (i, size, zlib.crc32(text.encode()), "bytes", shard, slot, None)
            for i, text, size, shard, slot in expected
        ],
    )


@pytest.mark.parametrize("n_shards", [1, 50])
def test_assigns_slot_to_every_edge_case_row(spark, n_shards):
    rng = random.Random(1)
    rows = [
        (None, "no id"),
        (0, None),
        (1, ""),
        (2, "é" * 5000),
        *[(3, "repeated row")] * 30,
    ]
    rows += [(4 + n, prose(rng, 30)) for n in range(60)]
    with session_settings(spark, NO_COALESCE_SETTINGS):
        shards_df = assign_shards(documents(spark, rows), n_shards)
    assert_same_rows(
        collect_rows(shards_df.select("doc_id", "text", "size", "shard", "slot")),
        compute_expected_shards(rows, n_shards),
    )
    assert set(collect_rows(shards_df.select("original", "`odd.name`"))) == {
        ("original", "odd.name")
    }


def test_writes_shards_as_partition_directories(spark, tmp_path):
    write_shards(
        documents(spark, [(n, "same") for n in range(12)]), str(tmp_path / "shards"), 3
    )
    middle_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert sorted(collect_rows(middle_shard_df.select("slot", "doc_id"))) == [
        (0, 4),
        (1, 5),
        (2, 6),
        (3, 7),
    ]


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
