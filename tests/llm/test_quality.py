import random
import re
from collections import Counter, defaultdict

import pytest

from heatrun.llm.quality import (
    MENU_LABELS,
    NOTICE_PHRASES,
    QualityRules,
    evaluate_quality,
)
from heatrun.llm.queries import quality_verdicts
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    is_native_plan,
    get_executed_plan,
    prose,
    read_stored_rows,
)
from tests.support import (
    SMALL_LIMIT_SETTINGS,
    assert_same_rows,
    collect_rows,
    session_settings,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEANED_COLUMNS = ("doc_id", "kept", "lost_chars", "clean_text")
LICENCE_LINE = "Licensed under the Apache License, Version 2.0."


def counted(doc_id, text, width=8):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(width)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def find_boilerplate_lines(texts):
    fingerprints_by_line = defaultdict(Counter)
    for text in set(texts):
        start = text.rfind("\n", 0, len(text) // 2) + 1
        for line in {line.strip(" \t\r") for line in text.split("\n")}:
            fingerprints_by_line[line][text[start : start + 24]] += 1
    return {
        line
        for line, counts in fingerprints_by_line.items()
        if 20 <= len(line) <= 200
        and len(counts) >= 10
        and 4 * max(counts.values()) <= counts.total()
    }


def compute_expected_cleaned_rows(rows):
    boilerplate_lines = find_boilerplate_lines(text or "" for _, text in rows)

    def should_drop(line):
        def count_matches(pattern):
            return len(re.findall(pattern, line.lower(), re.ASCII))

        return (
            30 * count_matches(r"[|•·]| [>/»›] ") >= max(60, len(line))
            or (
                len(line) <= 30
                and any(count_matches(rf"^\W*{label}\W*$") for label in MENU_LABELS)
            )
            or line.strip(" \t\r") in boilerplate_lines
            or (len(line) <= 200 and any(map(count_matches, NOTICE_PHRASES)))
            or not count_matches(r"""[.!?…:]["'”’»)\]]*(?:\s|$)|[。！？؟।]""")
            or 100 * count_matches(r"[#*$%&|<>]") >= max(300, 15 * len(line))
            or 30 * count_matches(r"[!?]{2,}") >= max(90, len(line))
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        non_blank_lines = [line for line in lines if line.encode().strip()]
        dropped_lines = set(filter(should_drop, non_blank_lines))
        lost_chars = sum(len(line) for line in non_blank_lines if line in dropped_lines)
        is_kept = not counted(doc_id, text)[-1] and 2 * lost_chars <= sum(
            map(len, non_blank_lines)
        )
        yield doc_id, is_kept, lost_chars, "\n".join(
            line for line in lines if line not in dropped_lines
        )


def test_corpus_cleaning_matches_line_by_line_reference(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    result = collect_rows(
        evaluate_quality(documents(spark, rows)).select(*CLEANED_COLUMNS)
    )
    assert_same_rows(result, compute_expected_cleaned_rows(rows))
    assert any(LICENCE_LINE in text.split("\n") for _, text in rows)
    assert not any(LICENCE_LINE in text.split("\n") for *_, text in result)


@pytest.mark.parametrize("limits", [{}, SMALL_LIMIT_SETTINGS], ids=["inline", "joined"])
def test_removes_boilerplate_but_keeps_lines_shared_by_duplicates(spark, limits):
    rng = random.Random(4)
    # The report and footer are synthetic test data.
    ruling = "The court held that the firm's privacy policy broke the law."
    footer = "Sent from a pocket telephone."
    duplicated_text = "\n".join(prose(rng, 12) for _ in range(20))
    rare_line = prose(rng, 8)
    texts = [
        f"{prose(rng, 40)}\n{ruling}",
        duplicated_text,
        f"{prose(rng, 40)}\nYes.\n {footer}\r",
        None,
        "",
    ]
    texts += [f"{prose(rng, 40)}\nYes.\n{footer}" for _ in range(9)]
    texts += [f"{prose(rng, 40)}\n{rare_line}" for _ in range(9)] * 3
    texts += [apply_random_edits(rng, duplicated_text, 3) for _ in range(400)]
    texts += ["\n".join([footer, prose(rng, 3)] * 4), f"{prose(rng, 30_000)}\n{footer}"]
    rows = [*enumerate(texts), (None, texts[2]), (2, texts[2])]
    with session_settings(spark, limits):
        result = evaluate_quality(documents(spark, rows))
        assert is_native_plan(result) and ("Join" in get_executed_plan(result)) == bool(
            limits
        )
        assert result.where("row_key != 'row_key'").isEmpty()
        result = collect_rows(result.select(*CLEANED_COLUMNS))
    assert_same_rows(result, compute_expected_cleaned_rows(rows))
    cleaned = {doc_id: text for doc_id, *_, text in result}
    assert [cleaned[0], cleaned[1], cleaned[2], cleaned[14]] == [
        texts[0],
        duplicated_text,
        texts[2].rpartition("\n")[0],
        texts[14],
    ]


def test_corpus_metrics_match_reference_and_filter_agrees_with_labels(
    spark, corpus_dir
):
    quality_df = quality_verdicts(spark, corpus_dir)
    assert is_native_plan(quality_df)
    assert [dtype for _, dtype in quality_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    rows = collect_rows(quality_df.select(*BASE_COLUMNS, "kept"))
    expected = [
        counted(*row)
        for row in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:-1] for row in rows], expected)

    kept_by_id = {row[0]: row[-1] for row in rows if row[1] >= 20}
    label_matches = [
        kept_by_id[i] == bool(label)
        for i, label in read_stored_rows(corpus_dir, "labels", "doc_id", "quality")
        if i in kept_by_id
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)


def test_edge_case_metrics_match_reference(spark):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \t\n\x0b\r\n",
        "a b 😀 <c>",
        "x " * 8,
        "x " * 9,
        "same\nsame\r\n\n\nsame",
        prose(rng, 60_000),
    ]
    texts += [
        " ".join(rng.choices(["a", "b", "a\n"], k=rng.randint(5, 90)))
        for _ in range(40)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    quality_df = evaluate_quality(documents(spark, rows))
    assert_same_rows(
        collect_rows(quality_df.select(*BASE_COLUMNS)), [counted(*row) for row in rows]
    )
    assert collect_rows(
        quality_df.where("doc_id = 0").select("kept", "clean_text", "body")
    ) == [(False, "", "body")]


@pytest.mark.parametrize("width", [1, 3, 12])
def test_counts_repeated_words_for_any_window_size(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 150))) for _ in range(20)]
    for n_repeated in (width - 1, width, width + 1):
        phrase = " ".join(f"w{n}" for n in range(n_repeated))
        texts.append(f"{phrase} once only {phrase}")
    quality_df = evaluate_quality(
        documents(spark, enumerate(texts)), QualityRules(repeat_window=width)
    )
    assert_same_rows(
        collect_rows(quality_df.select(*BASE_COLUMNS)),
        [counted(*row, width) for row in enumerate(texts)],
    )


def test_drops_line_at_symbol_threshold_in_single_line_document(spark):
    cases = [(f"A {symbol} B {symbol} C.", f"A {symbol} B C.") for symbol in "|•·>/»›"]
    cases += [
        (f"a{symbol}b{symbol}c{symbol}d.", f"a{symbol}b{symbol}cd.")
        for symbol in ("!!", "?!", *"#*$%&<>")
    ]
    quality_df = evaluate_quality(
        documents(spark, enumerate(line for case in cases for line in case))
    ).orderBy("doc_id")
    assert collect_rows(quality_df.select("clean_text")) == [
        (text,) for _, passing in cases for text in ("", passing)
    ]


def test_drops_low_quality_lines_and_rejects_documents_with_most_text_removed(spark):
    rng = random.Random(3)
    # Synthetic web page boilerplate and spam.
    bad_lines = [
        "Home | News | Sport | Weather",
        "Read more »",
        "We use cookies to improve this site.",
        "BUY!! NOW!! CHEAP!! DEALS!!",
        "win### big$$$ now&&& today.",
        "a heading without a stop",
    ]
    good_lines = [
        prose(rng, 60),
        "",
        "Yes.",
        f"{prose(rng, 20)} and a loose end",
        'She said: "It costs $5 & more."',
    ]
    rows = enumerate(
        map(
            "\n".join,
            (
                [*bad_lines[:3], *good_lines, *bad_lines[3:]],
                [*bad_lines, prose(rng, 12)],
                good_lines,
            ),
        )
    )
    quality_df = evaluate_quality(documents(spark, rows)).orderBy("doc_id")
    line_count_columns = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
    )
    lost_chars = sum(map(len, bad_lines))
    assert collect_rows(
        quality_df.select("base_failed", "kept", *line_count_columns, "lost_chars")
    ) == [
        (False, True, 2, 1, 3, lost_chars),
        (False, False, 2, 1, 3, lost_chars),
        (False, True, 0, 0, 0, 0),
    ]
    assert (
        collect_rows(quality_df.where("kept").select("clean_text"))
        == [("\n".join(good_lines),)] * 2
    )


def test_filtering_on_kept_column_splits_text_once(spark):
    filtered_df = evaluate_quality(documents(spark, [(1, "text")])).where("kept")
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": 1000}):
        assert get_executed_plan(filtered_df).count("split(") == 1


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
