import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatrun.llm import substrings
from heatrun.llm.queries import repeated_substrings
from heatrun.llm.substrings import BLOCK_BYTES, remove_repeated_substrings
from heatrun.llm.suffix_sort import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    iter_suffix_array_buckets,
)
from tests.llm.corpora import documents, apply_random_edits, prose, read_stored_rows
from tests.support import (
    SMALL_LIMIT_SETTINGS,
    assert_same_rows,
    collect_rows,
    session_settings,
)


def brute_force_substring_dedup(rows, length):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (window := data[offset : offset + length]) in seen:
                duplicate_mask[offset : offset + length] = b"\1" * length
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def test_corpus_deduplication_matches_brute_force(spark, corpus_dir):
    result_df = repeated_substrings(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + ["string"]
    expected = brute_force_substring_dedup(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text"), 100
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            (i, n, n - len(deduped), len(spans), hashlib.sha256(deduped).hexdigest())
            for i, n, spans, deduped in expected
        ],
    )


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(100, BLOCK_BYTES), (100, 2000), (9, 3000)]
)
def test_edge_case_deduplication_matches_brute_force(spark, length, block_bytes):
    rng = random.Random(12)
    passage = prose(rng, 60)
    line = prose(rng, 12)
    long_text = prose(rng, 12_000)
    texts = [
        None,
        "",
        "short",
        "short",
        *("x" * n for n in (99, 100, 101, 5000)),
        "ab\0" * 300,
        "\0" * 150,
        "😀" * 60,
    ]
    texts += [
        f"{prose(rng, 20)} {rng.choice([passage, line])} {prose(rng, 20)}"
        for _ in range(80)
    ]
    texts += [f"{n}{passage[:n]}{n}" for n in range(80, 105)] + [passage] * 5
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        "".join(rng.choices("ab", weights=[30, 1], k=6000)),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, start=-20), (None, f"{passage} no id")]
    result_df = remove_repeated_substrings(documents(spark, rows), length, block_bytes)
    assert_same_rows(
        collect_rows(result_df.drop("text")), brute_force_substring_dedup(rows, length)
    )


def test_block_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    rng = random.Random(13)
    block_bytes = 4000
    original_earliest_in_block = substrings._earliest_in_block

    def enforce_block_limit(block, length):
        if sum(map(len, block["bytes"].to_pylist())) > 10 * block_bytes:
            raise MemoryError("A block is too large")
        return original_earliest_in_block(block, length)

    monkeypatch.setattr(substrings, "_earliest_in_block", enforce_block_limit)
    passage = prose(rng, 30)
    rows = [(n, f"{n} {passage}") for n in range(2000)]
    with session_settings(spark, SMALL_LIMIT_SETTINGS):
        result = collect_rows(
            remove_repeated_substrings(
                documents(spark, rows), block_bytes=block_bytes
            ).drop("text")
        )
    assert_same_rows(result, brute_force_substring_dedup(rows, 100))


def test_treats_duplicate_rows_as_one_document_and_replaces_split_characters(spark):
    first = "0123456789é and more"
    second = "0123456789è!"
    result_df = remove_repeated_substrings(
        documents(spark, [(1, first), (1, first), (2, second)]), length=10
    )
    assert sorted(collect_rows(result_df.select("doc_id", "text"))) == [
        (1, first),
        (1, first),
        (2, "�!"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xffa\0"]), st.integers(1, 200)
        ),
        max_size=6,
    ),
    st.integers(1, 99),
)
def test_concatenated_buckets_equal_suffix_array(runs, bucket_size):
    data = b"".join(pattern * n for pattern, n in runs)
    buckets = iter_suffix_array_buckets(
        np.frombuffer(data, np.uint8), np.arange(len(data)), bucket_size
    )
    assert [i for bucket in buckets for i in bucket] == sorted(
        range(len(data)), key=lambda i: data[i:]
    )
