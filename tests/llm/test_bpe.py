import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heatrun.llm.bpe import decode_documents, encode_documents, build_word_table
from heatrun.llm.byte_pieces import ByteVocabulary, split_words
from heatrun.llm.encoding import resolve_tokenizer_path
from heatrun.llm.queries import BYTE_TOKENIZER, token_round_trips
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    prose,
    read_stored_rows,
    table,
)
from tests.support import collect_rows, session_settings

END = "<|endoftext|>"
TEXT_FRAGMENTS = [
    *"ab sd'\n\t\r\x0b\x1c\0.,<|>19é²中😀\x85\xa0 —　 \U0001e4d0",
    " ",
    "\n",
    "'ll",
    END,
]


def pack_token_ids(ids):
    return None if ids is None else np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def cuts(path):
    return ByteVocabulary(path).cuts()


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=4,
    )
)
def test_splits_text_only_at_pre_tokenizer_boundaries(tokenizer, cuts, texts):
    def pre_tokenize(text):
        segments = (
            [token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(chunk)]
            for chunk in text.split(END)
        )
        return [token for segment in segments for token in (END, *segment)][1:]

    words, offsets = split_words(pa.array(texts, pa.string()), cuts)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert [
            token
            for word in words[start:end].to_pylist()
            for token in pre_tokenize(word.decode())
        ] == pre_tokenize(text)


@pytest.mark.parametrize("frequent_bytes", [0, 2_000, 10**8])
def test_token_ids_match_tokenizer_regardless_of_broadcast_size(
    spark, path, tokenizer, frequent_bytes
):
    rng = random.Random(13)
    texts = [None, "", " ", END, f"a\n\n{END}b", "x" * 50_000, prose(rng, 100_000)]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=40)) + prose(rng, 20) for _ in range(60)
    ]
    rows = [
        *enumerate(texts),
        *[(9, texts[9])] * 3,
        (9, texts[10]),
        (None, texts[11]),
        (None, None),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        encoded_df = encode_documents(documents(spark, rows), path, frequent_bytes)
        actual = collect_rows(decode_documents(encoded_df, path))
    expected = [
        (
            n,
            pack_token_ids(tokenizer.encode(text or "", add_special_tokens=False).ids),
            text or "",
        )
        for n, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_word_table_has_one_row_per_distinct_word(spark, path):
    words_df = build_word_table(
        documents(spark, [(n, "the cat, the hat") for n in range(6)]), path
    ).select("word", "n")
    assert sorted(collect_rows(words_df)) == [
        (word, 6) for word in (b" cat", b" hat", b" the", b",", b"the")
    ]


def test_decoding_arbitrary_ids_matches_tokenizer(spark, path, tokenizer):
    rng = random.Random(14)
    id_lists = [
        None,
        [],
        [50256],
        [60_000, 65],
        *(rng.choices(range(300), k=30) for _ in range(200)),
    ]
    encoded_df = table(
        spark,
        [(pack_token_ids(ids), "x", "old") for ids in id_lists],
        ids="binary",
        piece="string",
        text="string",
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        decoded_df = decode_documents(encoded_df, path)
        expected = [
            (
                pack_token_ids(ids),
                "x",
                tokenizer.decode(ids or [], skip_special_tokens=False),
            )
            for ids in id_lists
        ]
        assert sorted(collect_rows(decoded_df), key=repr) == sorted(expected, key=repr)
    assert "hashpartitioning" not in get_executed_plan(decoded_df)


def test_empty_input_returns_no_rows(spark, path):
    assert (
        decode_documents(encode_documents(documents(spark, []), path), path).count()
        == 0
    )


def test_rejects_tokenizer_that_normalises_input(vocabulary):
    with pytest.raises(ValueError, match="no plain byte-level"):
        ByteVocabulary(vocabulary)


def test_round_trip_query_hashes_every_document(spark, corpus_dir, tokenizer):
    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        values = (
            ",".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in values),
        )

    expected = [
        build_expected_row(*row)
        for row in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert sorted(collect_rows(token_round_trips(spark, corpus_dir))) == sorted(
        expected
    )
