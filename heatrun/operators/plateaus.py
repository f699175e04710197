"""Steady-state detection: find temperature plateaus that follow a heat-up."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatrun.functions.sql import (
    double,
    quote_identifier,
    quote_identifiers,
    inline_rows,
    text,
)
from heatrun.operators.block_arrays import BlockArrays
from heatrun.operators.ordered import OrderedTable, earlier, scan_group
from heatrun.operators.rolling import (
    WindowFrame,
    centered,
    rolling_mean,
    smoothed_gradient,
    trailing,
)
from heatrun.operators.stretches import (
    Measure,
    StretchSpec,
    first,
    highest,
    last,
    mark_stretches,
)
from heatrun.operators.timeline import BLOCK, POSITION, Timeline

# Aggregates required to classify a stretch defined by ``PlateauDetector.track``.
DETECTION_MEASURES = {
    "had_rise": first("had_rise"),
    "first_temp": first("reading"),
    "last_temp": last("reading"),
}
DRIFT_EXPR = "abs(last_temp - first_temp)"


@dataclass(frozen=True)
class PlateauDetector:
    """Parameters and SQL expressions for plateau detection.

    The slope is the gradient of the channel's rolling mean over ``smoothing``, averaged over ``slope_frame``.
    A plateau is a maximal stretch of at least ``min_rows`` rows whose absolute slope stays below
    ``stable_slope``, with a slope above ``rise_slope`` at most ``lookback_rows`` before it, and first and
    last readings no more than ``max_drift`` apart. A long sensor dropout has slope 0 and can qualify.
    """

    smoothing: WindowFrame = trailing(30)
    slope_frame: WindowFrame = centered(30)
    stable_slope: float = 0.02
    min_rows: int = 120
    rise_slope: float = 0.07
    lookback_rows: int = 600
    max_drift: float | None = 1.8

    def with_slopes(self, timeline: Timeline, channels: Sequence[str]) -> Timeline:
        """Add ``<channel>_slope`` for each channel."""
        slope_cols = {f"{name}_slope": name for name in channels}
        return smoothed_gradient(
            rolling_mean(timeline, slope_cols, self.smoothing),
            list(slope_cols),
            self.slope_frame,
        )

    def prepare(self, timeline: Timeline, channels: Sequence[str]) -> Timeline:
        """Add the slope and ``<channel>_had_rise`` columns required by :meth:`track`."""
        had_rise_exprs = {
            f"{name}_had_rise": self.rose_recently(timeline, name) for name in channels
        }
        on_arrays = partial(self._rises_in, channels=channels)
        return self.with_slopes(timeline, channels).step(
            had_rise_exprs, before=self.lookback_rows, on_arrays=on_arrays
        )

    def is_stable(self, channel: str) -> str:
        """Return a predicate for rows whose absolute slope is below ``stable_slope``."""
        return f"(abs({quote_identifier(channel + '_slope')}) < {double(self.stable_slope)})"

    def is_rising(self, channel: str) -> str:
        """Return a predicate for rows whose slope exceeds ``rise_slope``, indicating a heat-up."""
        return f"({quote_identifier(channel + '_slope')} > {double(self.rise_slope)})"

    def trends(self, channel: str) -> dict[str, str]:
        """Return predicates that assign each row to exactly one of ``stable``, ``rising`` and ``other``."""
        stable = self.is_stable(channel)
        rising = self.is_rising(channel)
        return {
            "stable": stable,
            "rising": f"NOT {stable} AND {rising}",
            "other": f"NOT {stable} AND NOT {rising}",
        }

    def rose_recently(self, timeline: Timeline, channel: str) -> str:
        """Return a predicate that is true when the lookback window contains a rising row."""
        latest_rise = f"max(if({self.is_rising(channel)}, {POSITION}, NULL)) {timeline.over_rows(None, 0)}"
        return f"coalesce({POSITION} - {latest_rise} <= {self.lookback_rows}, false)"

    def track(
        self, channel: str, with_unstable: bool = False, **values: str
    ) -> StretchSpec:
        """Build the spec for a channel's ``stable`` stretches and, optionally, the ``unstable`` ones between them."""
        states = {"stable": self.is_stable(channel)}
        if with_unstable:
            states["unstable"] = f"NOT {self.is_stable(channel)}"
        values = {
            "reading": quote_identifier(channel),
            "had_rise": quote_identifier(f"{channel}_had_rise"),
            **values,
        }
        return StretchSpec(
            states,
            values,
            holds=None if with_unstable else partial(self._stable_in, channel=channel),
        )

    @property
    def verdict(self) -> str:
        """SQL expression giving ``accepted`` or the first failed check of a stretch with ``DETECTION_MEASURES``."""
        exceeds_drift = (
            "false"
            if self.max_drift is None
            else f"{DRIFT_EXPR} > {double(self.max_drift)}"
        )
        return (
            f"CASE WHEN state != 'stable' THEN state WHEN n_rows < {self.min_rows} THEN 'too_short' "
            f"WHEN NOT had_rise THEN 'no_rise' WHEN {exceeds_drift} THEN 'drift' ELSE 'accepted' END"
        )

    @property
    def accepts(self) -> str:
        """SQL predicate that is true when a stretch aggregated with ``DETECTION_MEASURES`` is a plateau."""
        return f"({self.verdict} = 'accepted')"

    def _stable_in(self, block: BlockArrays, channel: str) -> np.ndarray:
        return np.abs(block.numbers(f"{channel}_slope")) < self.stable_slope

    def _rises_in(
        self, block: BlockArrays, channels: Sequence[str]
    ) -> dict[str, pa.Array]:
        # Negate <= to match Spark, which orders NaN above every number.
        rising_masks = {
            name: ~(block.numbers(f"{name}_slope") <= self.rise_slope)
            for name in channels
        }
        lookback = np.minimum(block.n_before, self.lookback_rows)
        return {
            f"{name}_had_rise": pa.array(
                block.rows_since(rising_masks[name]) <= lookback
            )
            for name in channels
        }


# Presets for the steady-state report and for causal (trailing-window) detection.
REPORT_DETECTOR = PlateauDetector(
    trailing(90), centered(120), stable_slope=0.02, min_rows=300, rise_slope=0.15
)
TRAILING_DETECTOR = PlateauDetector(
    trailing(30), trailing(30), stable_slope=0.02, min_rows=120, max_drift=None
)


def find_plateaus(
    timeline: Timeline,
    channels: Mapping[str, str],
    detector: PlateauDetector,
    label_col: str = "coating",
    values: Mapping[str, Mapping[str, str]] | None = None,
    measures: Mapping[str, Measure] | None = None,
) -> OrderedTable:
    """Return one row per plateau for each ``{name: channel}`` entry, with the name in ``label_col``.

    ``measures`` may reference ``reading`` (the channel's value) and any columns that ``values`` defines per name.
    """
    specs = {
        name: detector.track(channel, **(values or {}).get(name, {}))
        for name, channel in channels.items()
    }
    stretches = mark_stretches(
        detector.prepare(timeline, list(channels.values())), specs, label_col
    )
    return stretches.summarise(
        {**DETECTION_MEASURES, **(measures or {})}, detector.min_rows
    ).where(detector.accepts)


def annotate_plateaus(
    timeline: Timeline,
    channels: Mapping[str, str],
    detector: PlateauDetector,
    label_col: str = "coating",
) -> DataFrame:
    """Return one row per sample and channel with ``reading``, ``in_segment``, ``segment_no`` and chart markers.

    ``start_marker`` and ``end_marker`` hold the run's maximum reading on a plateau's first and last rows,
    so that they are drawn above the curve.
    """
    specs = {
        name: detector.track(channel, with_unstable=True)
        for name, channel in channels.items()
    }
    stretches = mark_stretches(
        detector.prepare(timeline, list(channels.values())), specs, label_col
    )
    blocks = stretches.blocks
    classified = (
        stretches.summarise({**DETECTION_MEASURES, "top": highest("reading")})
        .with_columns(accepted=detector.accepts)
        .scan(
            n_before=earlier("sum", "bigint(accepted)"), peak=scan_group("max", "top")
        )
    )

    # Each block overlaps few plateaus, so join them as an array to avoid reshuffling the samples.
    overlapping_blocks = f"explode(sequence(first_position div {blocks.size}, last_position div {blocks.size})) AS {BLOCK}"
    plateau_struct = "if(accepted, struct(first_position, last_position, n_before + 1 AS segment_no), NULL)"
    agg_exprs = []
    for idx, name in enumerate(channels):
        channel_filter = f"FILTER (WHERE {quote_identifier(label_col)} = {text(name)})"
        agg_exprs.append(
            F.expr(
                f"collect_list({plateau_struct}) {channel_filter} AS _plateaus_{idx}"
            )
        )
        agg_exprs.append(F.expr(f"max(peak) {channel_filter} AS _peak_{idx}"))
    block_plateaus_df = (
        classified.frame.selectExpr("*", overlapping_blocks)
        .groupBy(*quote_identifiers(blocks.block_key))
        .agg(*agg_exprs)
    )

    contains_position = (
        f"p -> {POSITION} >= p.first_position AND {POSITION} <= p.last_position"
    )
    sample_key = quote_identifiers([*timeline.keys, timeline.order])
    annotated_df = (
        blocks.owned()
        .join(block_plateaus_df.hint("shuffle_hash"), blocks.block_key)
        .selectExpr(
            *sample_key,
            POSITION,
            inline_rows(
                {
                    label_col: text(name),
                    "reading": quote_identifier(channel),
                    "plateau": f"get(filter(_plateaus_{idx}, {contains_position}), 0)",
                    "peak": f"_peak_{idx}",
                }
                for idx, (name, channel) in enumerate(channels.items())
            ),
        )
    )
    return annotated_df.selectExpr(
        *sample_key,
        quote_identifier(label_col),
        "reading",
        "plateau IS NOT NULL AS in_segment",
        "plateau.segment_no AS segment_no",
        f"if({POSITION} = plateau.first_position, peak, NULL) AS start_marker",
        f"if({POSITION} = plateau.last_position, peak, NULL) AS end_marker",
    )
