import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heatrun.llm.encoding import Encoder, resolve_tokenizer_path
from heatrun.llm.lengths import (
    compute_length_histogram,
    compute_length_quantiles,
    build_truncation_report,
)
from heatrun.llm.packing import (
    Packer,
    Packing,
    Piece,
    assemble_sequences,
    pack_documents,
)
from heatrun.llm.queries import TOKENIZER, packed_pieces, token_lengths
from tests.llm.corpora import documents, prose, read_stored_rows
from tests.support import (
    SMALL_LIMIT_SETTINGS,
    assert_same_rows,
    collect_rows,
    session_settings,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ.,'s9 \n\t\x00\x1c ́İΣß😀字<|>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'LL",
    "word",
]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def both_encoders(request):
    path = resolve_tokenizer_path(request.param)
    return Encoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def corpus_ids(corpus_dir, encode):
    return {
        doc_id: encode(text)
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_encoder_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def histogram_of(lengths):
    for length, n_docs in Counter(lengths).items():
        longer = [other for other in lengths if other > length]
        totals = len(longer), sum(longer), len(lengths), sum(lengths)
        yield length, n_docs, *totals, 1 - len(longer) / len(lengths), sum(
            min(length, other) for other in lengths
        )


def test_corpus_length_histogram_matches_reference(spark, corpus_dir, corpus_ids):
    assert_same_rows(
        collect_rows(token_lengths(spark, corpus_dir)),
        histogram_of(list(map(len, corpus_ids.values()))),
    )


def test_computes_quantiles_and_truncation_report_from_histogram(
    spark, vocabulary, encode
):
    rng = random.Random(8)
    rows = [(None, None), (1, ""), (2, "tie"), (2, "tie"), (3, prose(rng, 30_000))]
    rows += [(n, prose(rng, n)) for n in range(5, 50)]
    lengths = sorted(len(encode(text)) for _, text in rows)
    quantiles = [0.0, 0.04, 0.14, 0.5, 1.0]
    limits = [0, 1, 37, 10**6]
    with session_settings(spark, SMALL_LIMIT_SETTINGS):
        histogram_df = compute_length_histogram(documents(spark, rows), vocabulary)
    assert_same_rows(collect_rows(histogram_df), histogram_of(lengths))
    assert_same_rows(
        collect_rows(compute_length_quantiles(histogram_df, quantiles)),
        [
            (q, lengths[max(math.ceil(Fraction(str(q)) * len(lengths)) - 1, 0)])
            for q in quantiles
        ],
    )
    assert_same_rows(
        collect_rows(build_truncation_report(histogram_df, limits)),
        [
            (
                limit,
                sum(n > limit for n in lengths),
                n_retained := sum(min(n, limit) for n in lengths),
                sum(lengths) - n_retained,
            )
            for limit in limits
        ],
    )


def fills(pieces):
    """Return sorted per-sequence token counts, asserting ``(sequence_id, offset, length)`` pieces are contiguous."""
    token_counts = Counter()
    for sequence_id, offset, length in sorted(pieces):
        assert offset == token_counts[sequence_id] and length > 0
        token_counts[sequence_id] += length
    return sorted(token_counts.values())


def test_packed_corpus_contains_each_token_once_with_little_padding(
    spark, corpus_dir, corpus_ids
):
    pieces_df = packed_pieces(spark, corpus_dir)
    assert {dtype for _, dtype in pieces_df.dtypes} == {"bigint"}
    pieces = sorted(collect_rows(pieces_df))
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        ids = np.array([*corpus_ids[doc_id], 2], "<u4")
        assert (start, doc_tokens, checksum) == (
            packed_counts[doc_id],
            len(ids),
            zlib.crc32(ids[start : start + length]),
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) + 1 for doc_id, ids in corpus_ids.items()}
    sequence_lengths = fills(
        (sequence_id, offset, length)
        for _, _, length, _, _, sequence_id, offset in pieces
    )
    assert sequence_lengths[-1] <= 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )


def test_packing_round_trips_edge_case_rows(spark, vocabulary, encode):
    rng = random.Random(9)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, prose(rng, 2000)),
    ]
    rows += [(n, prose(rng, rng.randint(1, 30))) for n in range(5, 120)]
    config = Packing(window=64, open_windows=3, max_padding=2, merged_partitions=3)
    pieces_df = pack_documents(
        documents(spark, rows, n_partitions=6), vocabulary, config
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids, _ in collect_rows(assemble_sequences(pieces_df, 64))
    }
    assert {len(ids) for ids in sequences.values()} == {64}

    unpacked = defaultdict(list)
    placements = collect_rows(
        pieces_df.orderBy("start").select("doc_id", "sequence_id", "offset", "length")
    )
    for doc_id, sequence_id, offset, length in placements:
        unpacked[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert sorted(unpacked.pop(3)) == sorted([*encode("twice"), 2] * 2)
    assert unpacked == {
        doc_id: [*encode(text), 2] for doc_id, text in rows if doc_id != 3
    }
    assert fills(placement[1:] for placement in placements)[2] >= 62


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(Packing(window=10, open_windows=2, max_padding=10))
    closed = list(packer.pack(Piece(n, 0, n, bytes(4 * n)) for n in (5, 7, 2, 6)))
    assert [
        [piece.doc_id for piece in window.pieces] for window in [*closed, *packer.open]
    ] == [[7, 2], [6], [5]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40)), st.integers(1, 4), st.integers(0, 3))
def test_packer_respects_open_window_and_padding_limits(
    lengths, open_windows, max_padding
):
    packer, closed = (
        Packer(Packing(window=16, open_windows=open_windows, max_padding=max_padding)),
        [],
    )
    for doc_id, length in enumerate(lengths):
        closed += packer.pack([Piece(doc_id, 0, length, bytes(4 * length))])
        assert len(packer.open) <= open_windows
    token_counts = [
        sum(piece.length for piece in window.pieces)
        for window in [*closed, *packer.close()]
    ]
    assert sum(token_counts) == sum(lengths) and all(
        16 - max_padding <= n <= 16 for n in token_counts[:-1]
    )


def brute_force_packing(lengths, size, max_open, max_padding):
    """Return the expected closed windows followed by the open ones, each a list of ``(doc_id, start, length)``."""

    def free_space(window):
        return size - sum(length for *_, length in window)

    closed, open_windows = [], []
    for doc_id, doc_length in enumerate(lengths):
        for start in range(0, doc_length, size):
            length = min(size, doc_length - start)
            if len(open_windows) == max_open and all(
                free_space(window) < length for window in open_windows
            ):
                open_windows.remove(fullest := min(open_windows, key=free_space))
                if (split_length := free_space(fullest)) > max_padding:
                    fullest.append((doc_id, start, split_length))
                    start, length = start + split_length, length - split_length
                closed.append(fullest)
            best_fit = min(
                (window for window in open_windows if free_space(window) >= length),
                key=free_space,
                default=[],
            )
            open_windows = [window for window in open_windows if window is not best_fit]
            best_fit.append((doc_id, start, length))
            (open_windows if free_space(best_fit) else closed).append(best_fit)
    return closed + sorted(open_windows, key=free_space)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 40)), st.integers(1, 4), st.integers(0, 16))
def test_packer_matches_brute_force(lengths, open_windows, max_padding):
    packer = Packer(
        Packing(window=16, open_windows=open_windows, max_padding=max_padding)
    )
    closed = list(
        packer.pack(
            Piece(doc_id, 0, length, bytes(4 * length))
            for doc_id, length in enumerate(lengths)
        )
    )
    actual = [
        [(piece.doc_id, piece.start, piece.length) for piece in window.pieces]
        for window in closed + packer.open
    ]
    assert actual == brute_force_packing(lengths, 16, open_windows, max_padding)


def test_empty_input_returns_empty_histogram_and_no_pieces(spark, vocabulary):
    assert compute_length_histogram(documents(spark, []), vocabulary).count() == 0
    assert pack_documents(documents(spark, []), vocabulary).count() == 0
