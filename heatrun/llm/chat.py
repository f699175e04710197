"""Perspective rotation: render one training example per conversation participant, using only built-in functions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from heatrun.functions.sql import (
    aggregate,
    with_columns_evaluated_once,
    struct,
    text,
    with_columns,
)
from heatrun.llm.staging import materialize_with_metrics, materialize
from heatrun.operators.ordered import OrderedTable, earlier
from heatrun.operators.sizing import skew_safe_join, broadcast_if_small

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"

_NAME_PART_PATTERN = text(r"\S+")
_TURN_ORDER = ("unnumbered", "turn", "speaker", "content")
_SORTED_TURNS = f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)})))"
_PART_KEY = ["conversation", "part"]
_ASSISTANT_HEADER = "assistant"


@dataclass(frozen=True)
class ChatFormat:
    """Message delimiters, and the size limits for splitting a conversation across rows.

    A part ends after ``part_bytes``, with every turn counted as at least ``part_bytes / part_turns``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    part_turns: int = 1024
    part_bytes: int = 4 << 20


def render_perspectives(
    turns: DataFrame, speaker: str = "role", chat: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render ``(conv_id, turn, text)`` once for every participant identified by the SQL expression ``speaker``.

    A message is ``opening + header + "\\n" + text + closing + "\\n"``. The header is ``assistant`` for the
    participant's own turns, ``user name=<speaker>`` for other speakers' turns, and ``system`` for system turns,
    which belong to no participant. Returns ``conv_id``, ``part``, ``participant``, ``n_turns``, the rendered ``text``,
    its ``loss_mask``, ``n_loss_chars`` and ``offset``. The mask lists the ``(start, end)`` code point ranges to train
    on, relative to the whole conversation: the participant's own text, including the closing marker.

    Every participant gets the whole conversation. An oversized conversation is split across rows with increasing
    ``part`` numbers; concatenating their texts and masks restores it, and ``offset`` is the start of each text. A row
    exceeds the part size by less than one turn, and turn length is limited only by task memory.

    Turns are ordered by ``turn`` (nulls last), speaker and text; duplicate rows are kept as repeated turns. A null
    text is treated as empty, a null or blank speaker becomes ``unknown``, and null ids form one conversation. To
    prevent turn injection, markers inside a text are escaped with a space and whitespace in a name becomes ``_``.
    Other columns are ignored. Empty input, or input with only system turns, produces no rows.
    """
    speaker_name = f"array_join(regexp_extract_all(string({speaker}), {_NAME_PART_PATTERN}, 0), '_')"
    speaker_name = _escape_markers(
        f"coalesce(nullif({speaker_name}, ''), {text(UNKNOWN_SPEAKER)})", chat
    )
    content = _escape_markers("coalesce(text, '')", chat)
    turns = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        f"{speaker_name} AS speaker",
        f"{content} AS content",
    )
    views = _build_participant_views(turns, chat)
    header = f"if(t.speaker = participant, {text(_ASSISTANT_HEADER)}, {_other_speaker_header('t.speaker')})"
    message = {
        "head": f"concat({text(chat.opening)}, {header}, '\\n')",
        "body": f"concat(t.content, {text(chat.closing)})",
        "own": "t.speaker = participant",
    }
    return with_columns_evaluated_once(
        views, {"messages": f"transform(turns, t -> {struct(message)})"}
    ).selectExpr(
        "conv_id",
        "part",
        "participant",
        "size(messages) AS n_turns",
        "array_join(transform(messages, m -> concat(m.head, m.body, '\\n')), '') AS text",
        f"{_loss_mask_expr()} AS loss_mask",
        "aggregate(filter(messages, m -> m.own), 0L, (total, m) -> total + length(m.body)) AS n_loss_chars",
        "offset",
    )


def _escape_markers(expr: str, chat: ChatFormat) -> str:
    for marker in (chat.opening, chat.closing):
        expr = f"replace({expr}, {text(marker)}, {text(f'{marker[:1]} {marker[1:]}')})"
    return expr


def _other_speaker_header(speaker: str) -> str:
    return f"if({speaker} = {text(SYSTEM_SPEAKER)}, 'system', concat('user name=', {speaker}))"


def _build_participant_views(turns: DataFrame, chat: ChatFormat) -> DataFrame:
    """Return each part's ``turns`` once per participant, computing running totals only for oversized conversations."""
    weight = f"bigint(greatest(octet_length(content), {max(chat.part_bytes // chat.part_turns, 1)}))"
    sizes = aggregate(turns, ["conv_id"], {"weight": f"sum({weight})"})
    oversized, metrics = materialize_with_metrics(
        sizes.where(f"weight > {chat.part_bytes}").selectExpr("conv_id AS oversized_id")
    )
    if not metrics["n"]:
        return _build_unsplit_views(turns)

    oversized = broadcast_if_small(oversized, metrics["n"])
    join_condition = turns["conv_id"].eqNullSafe(oversized["oversized_id"])
    split_turns = with_columns(
        turns.join(oversized, join_condition, "semi"),
        {"tie": "monotonically_increasing_id()"},
    )
    split_turns = with_columns(split_turns, {"conversation": "struct(conv_id)"})
    split_turns = (
        OrderedTable(split_turns, ["conversation"], [*_TURN_ORDER, "tie"])
        .scan(before=earlier("sum", weight))
        .frame
    )
    split_turns = materialize(
        split_turns.selectExpr(
            *_TURN_ORDER, "conversation", f"before div {chat.part_bytes} AS part"
        )
    )
    return _build_unsplit_views(
        turns.join(oversized, join_condition, "anti")
    ).unionByName(_build_split_views(split_turns, chat))


def _build_unsplit_views(turns: DataFrame) -> DataFrame:
    participants = f"explode(array_except(turns.speaker, array({text(SYSTEM_SPEAKER)}))) AS participant"
    conversations = aggregate(turns, ["conv_id"], {"turns": _SORTED_TURNS})
    return conversations.selectExpr("*", "0L AS part", "0L AS offset", participants)


def _build_split_views(turns: DataFrame, chat: ChatFormat) -> DataFrame:
    """Compute each part's offset per participant from lengths alone, then join the turns back in."""
    header_length = f"length({_other_speaker_header('speaker')})"
    base_length = f"sum({len(chat.opening) + len(chat.closing) + 2}L + {header_length} + length(content))"
    parts = aggregate(turns, _PART_KEY, {"n_chars": base_length})
    header_savings = aggregate(
        turns,
        [*_PART_KEY, "speaker"],
        {"saved": f"sum({header_length} - {len(_ASSISTANT_HEADER)})"},
    )
    header_savings = header_savings.where(
        f"speaker != {text(SYSTEM_SPEAKER)}"
    ).withColumnRenamed("speaker", "participant")

    sizes = skew_safe_join(
        parts,
        header_savings.select("conversation", "participant").distinct(),
        ["conversation"],
        salt="part",
    )
    sizes = OrderedTable(
        sizes.join(header_savings, [*_PART_KEY, "participant"], "left"),
        ["conversation", "participant"],
        ["part"],
    )
    offsets = sizes.scan(offset=earlier("sum", "n_chars - coalesce(saved, 0)")).frame
    views = aggregate(turns, _PART_KEY, {"turns": _SORTED_TURNS}).join(
        offsets.hint("merge"), _PART_KEY
    )
    return views.select(
        "conversation.conv_id", "part", "participant", "turns", "offset"
    )


def _loss_mask_expr() -> str:
    start = "done.at + length(m.head)"
    end = f"{start} + length(m.body)"
    initial_state = struct(
        {
            "at": "offset",
            "spans": "cast(array() AS array<struct<start: bigint, end: bigint>>)",
        }
    )
    spans = f"if(m.own, concat(done.spans, array({struct({'start': start, 'end': end})})), done.spans)"
    return f"aggregate(messages, {initial_state}, (done, m) -> {struct({'at': f'{end} + 1', 'spans': spans})}).spans"
