"""Detection of sharp temperature climbs, heat-ups (sustained climbs) and heating cycles."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from heatrun.functions.sql import double, quote_identifier
from heatrun.operators.ordered import OrderedTable
from heatrun.operators.rolling import lagged_change
from heatrun.operators.stretches import (
    Measure,
    StretchSpec,
    highest,
    lowest,
    mark_stretches,
)
from heatrun.operators.timeline import POSITION, Timeline


class ClimbRule(NamedTuple):
    """A climb is an increase of more than ``threshold`` degrees over the reading ``rows`` rows earlier."""

    rows: int = 60
    threshold: float = 5.0


SHARP_CLIMB = ClimbRule(rows=90, threshold=5.0)
# A sharp climb lasting at least this many rows (one minute) counts as a heat-up.
MIN_HEAT_UP_ROWS = 60


def flag_climbs(
    timeline: Timeline, channels: Sequence[str], rule: ClimbRule = SHARP_CLIMB
) -> Timeline:
    """Add ``<channel>_change``, ``<channel>_event`` and ``<channel>_onset``, leaving the readings unchanged.

    An event is a row that satisfies ``rule``, and an onset is the first of a series of consecutive
    events. Decreases and null readings are not events, and neither flag is ever null.
    """
    event_exprs = {
        f"{name}_event": f"coalesce({quote_identifier(name + '_change')} > {double(rule.threshold)}, false)"
        for name in channels
    }
    onset_exprs = {
        f"{name}_onset": f"{quote_identifier(event_col)} AND NOT lag({quote_identifier(event_col)}, 1, false) {timeline.in_order}"
        for name, event_col in zip(channels, event_exprs)
    }
    change_cols = {f"{name}_change": name for name in channels}
    return (
        lagged_change(timeline, change_cols, rule.rows)
        .step(event_exprs)
        .step(onset_exprs, before=1)
    )


def heat_up_track(channel: str, **values: str) -> StretchSpec:
    """Build the spec for a flagged channel's consecutive events; stretches of ``MIN_HEAT_UP_ROWS`` or more are heat-ups."""
    return StretchSpec(
        {"climbing": quote_identifier(f"{channel}_event")},
        {"reading": quote_identifier(channel), **values},
    )


def nth_reading(n: int) -> Measure:
    """Return a measure selecting a heat-up's ``n``-th reading, for ``n`` from 1 to ``MIN_HEAT_UP_ROWS``."""
    return highest(f"if(row_no = {n}, reading, NULL)")


def find_heat_ups(
    timeline: Timeline, channel: str, measures: Mapping[str, Measure], **values: str
) -> OrderedTable:
    """Return one row per heat-up. ``measures`` may use ``reading``, the given ``values`` and :func:`nth_reading`."""
    timeline = flag_climbs(timeline, [channel])
    latest_onset = f"max(if({quote_identifier(channel + '_onset')}, {POSITION}, NULL)) {timeline.over_rows(None, 0)}"
    timeline = timeline.step(
        {"_row_no": f"{POSITION} - {latest_onset} + 1"}, before=MIN_HEAT_UP_ROWS
    )
    specs = {channel: heat_up_track(channel, row_no="_row_no", **values)}
    return mark_stretches(timeline, specs).summarise(measures, MIN_HEAT_UP_ROWS)


def find_cycles(timeline: Timeline, channel: str, control_channel: str) -> OrderedTable:
    """Return one row per heating cycle, which spans from the start of one heat-up to just before the next."""
    timeline = flag_climbs(timeline, [channel])
    event_col = quote_identifier(f"{channel}_event")
    count_through_lookahead, count_before = (
        f"count_if({event_col}) {timeline.over_rows(None, end)}"
        for end in (MIN_HEAT_UP_ROWS - 1, -1)
    )
    is_heat_up_start = f"{quote_identifier(channel + '_onset')} AND {count_through_lookahead} - {count_before} = {MIN_HEAT_UP_ROWS}"
    values = {
        "reading": quote_identifier(channel),
        "control": quote_identifier(control_channel),
        "climbing": event_col,
    }
    spec = StretchSpec({"cycle": "true"}, values, opens="_heat_up")
    peak_sort_key = f"struct(reading, -{POSITION} AS earliness, {quote_identifier(timeline.order)} AS at)"
    cycles = mark_stretches(
        timeline.step({"_heat_up": is_heat_up_start}, after=MIN_HEAT_UP_ROWS - 1),
        {channel: spec},
    ).summarise(
        {
            "climb_end": lowest(f"if(climbing, NULL, {POSITION})"),
            "top": highest(f"if(reading IS NULL, NULL, {peak_sort_key})"),
            "trough": lowest("reading"),
            "control_peak": highest("control"),
        }
    )
    return cycles.numbered("cycle_no").with_columns(
        heat_rows="coalesce(climb_end - first_position, n_rows)",
        peak="top.reading",
        peak_index="top.at",
        swing="top.reading - trough",
    )
