"""Detect change points in a run's mean using binary segmentation."""

from pyspark.sql import DataFrame

from heatrun.functions.sql import (
    aggregate,
    double,
    quote_identifier,
    inline_rows,
    with_columns,
)
from heatrun.operators.rolling import running_total
from heatrun.operators.sizing import as_table, skew_safe_join
from heatrun.operators.timeline import BLOCK, POSITION, Timeline
from heatrun.rig import INDEX_COL, RUN_COL

_TIE_TOLERANCE = 1e-9


def segment_by_mean_shift(
    samples: DataFrame, channel: str, n_cuts: int, min_rows: int
) -> DataFrame:
    """Split each run up to ``n_cuts`` times, greedily minimising the squared deviation from the segment means.

    Splits leave at least ``min_rows`` readings on each side, and ties go to the earliest split. Prefix sums let
    each row score the split before it independently, so a split costs two scans and no shuffle of the samples.
    """
    timeline = Timeline(
        samples.selectExpr(
            RUN_COL, INDEX_COL, f"{quote_identifier(channel)} AS reading"
        ).where("reading IS NOT NULL")
    )
    timeline = timeline.step(
        {"previous_index": f"lag({INDEX_COL}) {timeline.in_order}"}, before=1
    )
    prefix_sums_df = as_table(
        running_total(timeline, "through", "reading").selectExpr(
            RUN_COL,
            BLOCK,
            INDEX_COL,
            "previous_index",
            "through",
            f"{POSITION} AS at",
            "through - reading AS before",
        )
    )
    segments_df = aggregate(
        prefix_sums_df,
        [RUN_COL],
        {
            "piece_no": "1",
            "start": "0L",
            "start_sum": "0D",
            "first_index": f"min({INDEX_COL})",
            "stop": "count(1)",
            "stop_sum": "max_by(through, at)",
            "last_index": f"max({INDEX_COL})",
        },
    )
    for _ in range(n_cuts):
        segments_df = _apply_best_split(prefix_sums_df, as_table(segments_df), min_rows)
    return segments_df.selectExpr(
        RUN_COL,
        "piece_no",
        "first_index",
        "last_index",
        "stop - start AS n",
        "(stop_sum - start_sum) / (stop - start) AS mean_temp",
    )


def _apply_best_split(
    prefix_sums_df: DataFrame, segments_df: DataFrame, min_rows: int
) -> DataFrame:
    candidates_df = skew_safe_join(
        prefix_sums_df, segments_df, [RUN_COL], salt=BLOCK
    ).where(f"least(at - start, stop - at) >= {min_rows}")
    mean_shift = "(try_divide(before - start_sum, at - start) - try_divide(stop_sum - before, stop - at))"
    # Treat a shift within the rounding error of the prefix sums as zero, so that constant readings tie exactly.
    error_bound = "(abs(start_sum) + abs(stop_sum)) * (try_divide(1e-15D, least(at - start, stop - at)) + 1e-11D / stop)"
    gain = f"if(abs({mean_shift}) <= {error_bound}, 0D, pow({mean_shift}, 2) * (at - start) * (stop - at) / (stop - start))"
    candidates_df = with_columns(candidates_df, {"gain": gain})

    with_max_gain_df = skew_safe_join(
        candidates_df,
        aggregate(candidates_df, [RUN_COL], {"best": "max(gain)"}),
        [RUN_COL],
        salt=BLOCK,
    )
    splits_df = aggregate(
        with_max_gain_df.where(f"gain >= best * {double(1 - _TIE_TOLERANCE)}"),
        [RUN_COL],
        {"cut": f"min(struct(at, before, {INDEX_COL}, previous_index))"},
    )
    segment_columns = {name: name for name in segments_df.columns}
    is_split = "coalesce(cut.at > start AND cut.at < stop, false)"
    new_segments_expr = inline_rows(
        [
            {
                **segment_columns,
                "piece_no": "piece_no + if(cut.at < start, 1, 0)",
                "applies": f"NOT {is_split}",
            },
            {
                **segment_columns,
                "stop": "cut.at",
                "stop_sum": "cut.before",
                "last_index": "cut.previous_index",
                "applies": is_split,
            },
            {
                **segment_columns,
                "piece_no": "piece_no + 1",
                "start": "cut.at",
                "start_sum": "cut.before",
                "first_index": f"cut.{INDEX_COL}",
                "applies": is_split,
            },
        ]
    )
    return (
        segments_df.join(splits_df, RUN_COL, "left")
        .selectExpr(new_segments_expr)
        .where("applies")
        .drop("applies")
    )
