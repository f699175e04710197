import random
import re

import pytest

from heatrun.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from heatrun.llm.queries import benchmark_leaks
from heatrun.llm.queries_sql import BENCHMARK_LEAKS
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


def brute_force_containment(docs, items):
    def get_shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    for item_id, item in items:
        width = max(
            (width for width in range(1, 6) if get_shingles(item, width)), default=0
        )
        item_shingles = get_shingles(item, width)
        for doc_id, text in docs if width else ():
            if 5 * (
                n_shared := len(item_shingles & get_shingles(text, width))
            ) >= 4 * len(item_shingles):
                yield doc_id, item_id, len(item_shingles), n_shared, n_shared / len(
                    item_shingles
                )


def make_items_df(spark, rows):
    return table(spark, rows, item_id="int64", text="string").selectExpr(
        "*", "0 AS doc_id"
    )


def test_corpus_contamination_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(corpus_dir, BENCHMARK_LEAKS)
    assert expected
    assert_same_rows(collect_rows(benchmark_leaks(spark, corpus_dir)), expected)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 3000])
def test_detects_embedded_items_of_any_length(spark, broadcast_bytes):
    rng = random.Random(7)
    items = list(
        enumerate(prose(rng, n) for n in (3, 5, 9, 14, 30, 31, 54, 54, 130, 400))
    )
    docs = [
        (None, items[2][1]),
        (1, None),
        (2, ""),
        (3, f"{prose(rng, 9000)} “{items[1][1]}” {prose(rng, 9000)}"),
    ]
    for _, item in items:
        words = item.split()
        middle = len(words) // 2
        split_item = " ".join([*words[middle:], prose(rng, 300), *words[:middle]])
        for text in (
            item.replace(" ", ",\n").replace("a", "A"),
            split_item,
            *(apply_random_edits(rng, item, n) for n in (1, 2, 3)),
        ):
            docs.append((len(docs), f"{prose(rng, 50)} {text} {prose(rng, 50)}"))
    docs, items = [*docs, docs[4]], [
        *items,
        items[3],
        (None, items[4][1]),
        (20, None),
        (21, " ... "),
    ]

    expected = list(brute_force_containment(docs, items))
    assert any(row[-1] < 1 for row in expected)
    args = (documents(spark, docs), make_items_df(spark, items))
    assert_same_rows(
        collect_rows(find_contamination(*args, broadcast_bytes=broadcast_bytes)),
        expected,
    )
    clean_df = drop_contaminated(*args, broadcast_bytes=broadcast_bytes)
    assert clean_df.columns == args[0].columns
    contaminated_ids = {
        doc_id
        for doc_id, item_id, *_ in expected
        if len(dict(items)[item_id].split()) >= 5
    }
    assert_same_rows(
        collect_rows(clean_df.select("doc_id", "text")),
        [row for row in docs if row[0] not in contaminated_ids],
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 8])
def test_short_item_is_reported_without_dropping_documents(spark, broadcast_bytes):
    args = (
        documents(spark, [(1, "A clean text.")]),
        make_items_df(spark, [(1, "A.")]),
        5,
        0.8,
        broadcast_bytes,
    )
    assert find_contamination(*args).count() == drop_contaminated(*args).count() == 1


def test_large_benchmark_uses_two_scans_and_bounded_broadcast(spark, monkeypatch):
    rng = random.Random(8)
    original_broadcast = spark.sparkContext.broadcast
    broadcast_sizes = []
    item = prose(rng, 40)
    rows_read = spark.sparkContext.accumulator(0)

    def broadcast_spy(bitmap):
        broadcast_sizes.append(bitmap.nbytes)
        return original_broadcast(bitmap)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    docs_df = (
        documents(spark, [(1, item)])
        .select("doc_id", "text")
        .mapInArrow(count_rows, "doc_id bigint, text string")
    )
    items_df = make_items_df(
        spark, [(7, item)] * 30 + [(n, prose(rng, 40)) for n in range(8, 300)]
    )
    with session_settings(spark, SMALL_LIMIT_SETTINGS):
        matches = collect_rows(
            find_contamination(docs_df, items_df, broadcast_bytes=3000)
        )
    assert matches == [(1, 7, 36, 36, 1.0)] * 30
    assert sum(broadcast_sizes) <= 3000 and rows_read.value == 2


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 8])
def test_empty_input_returns_no_contamination(spark, broadcast_bytes):
    docs_df = documents(spark, [(1, "some text")])
    params = (5, 0.8, broadcast_bytes)
    assert find_contamination(docs_df, make_items_df(spark, []), *params).count() == 0
    assert drop_contaminated(docs_df, make_items_df(spark, []), *params).count() == 1
    assert (
        find_contamination(
            documents(spark, []), make_items_df(spark, [(1, "some text")]), *params
        ).count()
        == 0
    )
