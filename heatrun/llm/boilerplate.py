"""Boilerplate as the corpus shows it: short lines that stand in many unrelated texts. Built-in functions only.

Near copies share their lines too, and counting them would strip a text that is merely popular. So texts are
sorted into kins by how their middle line opens, which a few edits rarely change. A line is boilerplate when it
stands in many kins, and none of them accounts for a large share of its texts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from heatrun.functions.sql import aggregate, text
from heatrun.llm.columns import let
from heatrun.llm.staging import materialize_with_metrics
from heatrun.operators.sizing import skew_safe_join, hash_salt
from heatrun.settings import broadcast_rows

# Up to this many lines become a set inside the plan, and the texts stay where they are.
_MAX_INLINE_KEYS = 10_000
_TRIM_CHARS = text(" \t\r")
_TRIMMED_LINE = f"btrim(line, {_TRIM_CHARS})"
_LINE_KEY = f"xxhash64({_TRIMMED_LINE})"


@dataclass(frozen=True)
class BoilerplateRule:
    """When a line counts as boilerplate. Shorter lines recur by chance, and longer ones are passages."""

    min_chars: int = 20
    max_chars: int = 200
    min_kins: int = 10
    max_kin_percent: int = 25
    opening_chars: int = 24


def mark_boilerplate(rows: DataFrame, rule: BoilerplateRule) -> tuple[DataFrame, str]:
    """Count the lines of every ``body``. Return the rows, and SQL on them for whether a ``line`` is boilerplate.

    Lines are compared by 64-bit hashes, without the blanks around them. If too many are boilerplate to put into the
    plan, each row is joined with its own ones by ``row_key``, a hash that covers its body.
    """
    keys, found = materialize_with_metrics(_find_boilerplate_keys(rows, rule))
    if not found["n"]:
        return rows, "false"
    if found["n"] <= min(_MAX_INLINE_KEYS, broadcast_rows(rows.sparkSession)):
        return (
            rows,
            f"{_LINE_KEY} IN ({', '.join(f'{key}L' for (key,) in keys.collect())})",
        )
    lines = rows.selectExpr("row_key", f"explode({_line_keys_expr(rule)}) AS line_key")
    held = skew_safe_join(lines, keys, ["line_key"], hash_salt("row_key"))
    own = aggregate(held, ["row_key"], {"own_keys": "collect_set(line_key)"})
    return (
        rows.join(own.hint("merge"), "row_key", "left"),
        f"array_contains(own_keys, {_LINE_KEY})",
    )


def _find_boilerplate_keys(rows: DataFrame, rule: BoilerplateRule) -> DataFrame:
    start = "length(half) - length(substring_index(half, '\\n', -1)) + 1"
    opening = let(
        "half",
        "left(body, length(body) div 2)",
        f"substr(body, {start}, {rule.opening_chars})",
    )
    texts = rows.selectExpr(
        "xxhash64(body) AS text_key",
        f"xxhash64({opening}) AS kin",
        f"{_line_keys_expr(rule)} AS keys",
    )
    lines = texts.selectExpr(
        "explode_outer(keys) AS line_key", "kin", "text_key"
    ).where("line_key IS NOT NULL")
    kins = aggregate(lines, ["line_key", "kin"], {"n": "count(DISTINCT text_key)"})
    spread = aggregate(
        kins,
        ["line_key"],
        {"n_kins": "count(1)", "n_texts": "sum(n)", "largest": "max(n)"},
    )
    is_widespread = f"n_kins >= {rule.min_kins} AND 100 * largest <= {rule.max_kin_percent} * n_texts"
    return spread.where(is_widespread).select("line_key")


def _line_keys_expr(rule: BoilerplateRule) -> str:
    short = f"filter(split(body, '\\n'), line -> length({_TRIMMED_LINE}) BETWEEN {rule.min_chars} AND {rule.max_chars})"
    return f"array_distinct(transform({short}, line -> {_LINE_KEY}))"
