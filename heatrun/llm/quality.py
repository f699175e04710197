"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

The first pass counts short lines across the corpus and the second evaluates each row. Both use only built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from heatrun.functions.sql import (
    with_columns_evaluated_once,
    struct,
    text,
    with_columns,
)
from heatrun.llm.boilerplate import BoilerplateRule, mark_boilerplate
from heatrun.llm.columns import let, pack_original_row, row_hash, unpack_original_row

_WORD_PATTERN = text(r"[^\x20\x09-\x0D]+")
_SYMBOL_PATTERN = text(r"[#*$%&|<>]")
_REPEATED_PUNCTUATION_PATTERN = text(r"[!?]{2,}")
_SENTENCE_END_PATTERN = text(r"""[.!?…:]["'”’»)\]]*(?:\s|$)|[。！？؟।]""")
_SEPARATOR_PATTERN = text(r"[|•·]| [>/»›] ")

# Link and button labels, matched against the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "share",
    "about us",
    "contact us",
    "log ?(?:in|out)",
    "sign (?:in|up)",
    "(?:read|learn|show) more",
    "back to top",
    "skip to (?:main )?content",
)

# Phrases that mark a short line as boilerplate even if it is rare. Chosen not to match ordinary prose on these topics.
NOTICE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    r"(?:^|\bour )(?:privacy policy|cookie policy|terms of use|terms of service)",
    r"\b(?:we use|this (?:web)?site uses|our use of) cookies",
    "(?:please enable|this (?:website|site|page) requires) javascript",
    "subscribe to our",
    "click here",
    "lorem ipsum",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    *(f"n_{rule}_lines" for rule in LINE_RULES),
    "lost_chars",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document-level and line-level quality rules."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_loss_percent: int = 50
    max_symbol_percent: int = 15
    menu_item_chars: int = 30
    notice_chars: int = 200
    shared_lines: BoilerplateRule = BoilerplateRule()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``RESULT_COLUMNS`` to a DataFrame with a ``text`` column.

    Words are split on ASCII whitespace and lines on ``\\n``. A non-blank line is removed by the first matching rule:

    - **navigation**: short items between separators such as ``|``, or a standalone menu label;
    - **boilerplate**: a short line found in many unrelated texts in ``docs``, or containing a typical notice phrase;
    - **punctuation**: no sentence-ending punctuation, or a high density of symbols or ``!!``.

    ``clean_text`` contains the remaining lines, and ``lost_chars`` counts the code points in the removed ones.
    ``base_failed`` flags a text with too few words, or with too many (``n_repeat_words``) covered by its repeated
    word n-grams. A document is ``kept`` unless it has that flag or loses too large a share of its line characters.

    A null or empty text has zero counts, an empty ``clean_text`` and is not kept. Each text is evaluated in full
    and must fit in task memory. Duplicate rows and duplicate texts count as one text and get the same result.
    Other columns are preserved unless their names collide with a result column. Empty input returns no rows.
    """
    df = pack_original_row(
        docs, {"body": "coalesce(text, '')", "row_key": row_hash(docs)}
    )
    df, is_shared = mark_boilerplate(df, rules.shared_lines)
    line_result = struct({"line": "line", "rule": _failed_rule_expr(rules, is_shared)})
    line_results = f"transform(split(body, '\\n'), line -> {line_result})"
    df = with_columns_evaluated_once(
        df,
        {
            "by_word": let(
                "words",
                f"regexp_extract_all(body, {_WORD_PATTERN}, 0)",
                _word_counts_expr(rules.repeat_window),
            ),
            "by_line": let("lines", line_results, _line_counts_expr()),
        },
    ).selectExpr(
        "original",
        "by_word.*",
        "by_line.*",
        f"bigint(regexp_count(body, {_SYMBOL_PATTERN})) AS n_symbols",
    )

    is_failed = f"(n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words)"
    is_kept = (
        f"NOT {is_failed} AND 100 * lost_chars <= {rules.max_loss_percent} * line_chars"
    )
    return unpack_original_row(
        with_columns(df, {"base_failed": is_failed, "kept": is_kept}), RESULT_COLUMNS
    )


def _failed_rule_expr(rules: QualityRules, is_shared: str) -> str:
    """Build a SQL expression for the first rule that ``line`` fails, otherwise ``'blank'`` or ``'none'``."""

    def is_dense_expr(pattern: str, min_count: int, min_density: str) -> str:
        return f"regexp_count(line, {pattern}) >= greatest({min_count}, chars * {min_density})"

    menu_density = f"(1 / {rules.menu_item_chars})"
    label_pattern = text(rf"^\W*(?:{'|'.join(MENU_LABELS)})\W*$")
    rule_expr = f"""CASE
        WHEN NOT line RLIKE {_WORD_PATTERN} THEN 'blank'
        WHEN {is_dense_expr(_SEPARATOR_PATTERN, 2, menu_density)}
          OR chars <= {rules.menu_item_chars} AND lower(line) RLIKE {label_pattern} THEN 'navigation'
        WHEN {is_shared}
          OR chars <= {rules.notice_chars} AND lower(line) RLIKE {text("|".join(NOTICE_PHRASES))} THEN 'boilerplate'
        WHEN NOT line RLIKE {_SENTENCE_END_PATTERN}
          OR {is_dense_expr(_SYMBOL_PATTERN, 3, f"({rules.max_symbol_percent} / 100)")}
          OR {is_dense_expr(_REPEATED_PUNCTUATION_PATTERN, 3, menu_density)} THEN 'punctuation'
        ELSE 'none' END"""
    return let("chars", "length(line)", rule_expr)


def _line_counts_expr() -> str:
    def char_count_expr(lines: str) -> str:
        return f"aggregate({lines}, 0L, (total, l) -> total + length(l.line))"

    is_valid = "l.rule IN ('blank', 'none')"
    counts = {
        "n_dup_lines": "bigint(size(worded) - size(array_distinct(worded.line)))",
        **{
            f"n_{rule}_lines": f"bigint(size(filter(worded, l -> l.rule = '{rule}')))"
            for rule in LINE_RULES
        },
        "line_chars": char_count_expr("worded"),
        "lost_chars": char_count_expr(f"filter(worded, l -> NOT {is_valid})"),
        "clean_text": f"array_join(filter(lines, l -> {is_valid}).line, '\\n')",
    }
    return let("worded", "filter(lines, l -> l.rule != 'blank')", struct(counts))


def _word_counts_expr(width: int) -> str:
    starts = f"sequence(1, size(words) - {width - 1})"
    # Fast path: few texts repeat an n-gram, and distinct hashes rule it out cheaply. Otherwise compare the actual words.
    ngram_hash = (
        "xxhash64("
        + ", ".join(f"hashes[i + {offset - 1}]" for offset in range(width))
        + ")"
    )
    ngram_hashes = let(
        "hashes",
        "transform(words, w -> xxhash64(w))",
        f"transform({starts}, i -> {ngram_hash})",
    )

    ngram = struct({"phrase": f"array_join(slice(words, i, {width}), ' ')", "at": "i"})
    is_duplicate = "(w, k) -> w.phrase = get(windows, k - 1).phrase OR w.phrase = get(windows, k + 1).phrase"
    repeat_starts = let(
        "windows",
        f"sort_array(transform({starts}, i -> {ngram}))",
        f"filter(windows, {is_duplicate}).at",
    )
    newly_covered = (
        f"transform(places, (at, k) -> least({width}, at - get(places, k - 1)))"
    )
    n_covered = let(
        "places",
        f"sort_array({repeat_starts})",
        f"aggregate({newly_covered}, 0L, (total, n) -> total + n)",
    )
    return struct(
        {
            "n_words": "bigint(size(words))",
            "word_chars": "bigint(length(array_join(words, '')))",
            "n_repeat_words": f"""CASE WHEN size(words) <= {width} THEN 0L
                WHEN size(array_distinct({ngram_hashes})) = size(words) - {width - 1} THEN 0L ELSE {n_covered} END""",
        }
    )
