"""Range joins between samples and manually entered intervals: test phases and fault periods.

An interval references two anchor rows, ``first_row`` and ``last_row``. It covers the rows of its run whose
clock time lies between those of the anchors, including all rows that share a boundary time. Every join here
is an equi-join on the run plus a time or index bucket, which avoids a per-run cross join of rows and intervals.
"""

from pyspark.sql import DataFrame

from heatrun.functions.clocks import clock_seconds
from heatrun.functions.sql import (
    aggregate,
    with_columns_evaluated_once,
    inline_rows,
    with_columns,
)
from heatrun.operators.sizing import prepare_lookup_table
from heatrun.rig import INDEX_COL, RUN_COL, SAMPLE_KEY

SECOND_OF_DAY = "second_of_day"

_BUCKET_SECONDS = 120
# An index bucket spans 2**12 values, and each coarser level of buckets spans 2**4 times as many.
_BUCKET_BITS = 12
_LEVEL_BITS = 4


def with_second_of_day(samples: DataFrame) -> DataFrame:
    """Add ``SECOND_OF_DAY``, the clock time in seconds since midnight, or null if the clock is invalid."""
    return with_columns_evaluated_once(samples, {SECOND_OF_DAY: clock_seconds("clock")})


def resolve_anchor_times(intervals: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the distinct intervals that match an anchor row, with anchor times ``first_second`` and ``last_second``."""
    anchors_df = intervals.selectExpr(
        "*", f"explode(array(first_row, last_row)) AS {INDEX_COL}"
    )
    matched_df = with_second_of_day(
        samples.select(*SAMPLE_KEY, "clock").join(anchors_df, list(SAMPLE_KEY))
    )
    time_exprs = {
        f"{bound}_second": f"max(if({INDEX_COL} = {bound}_row, {SECOND_OF_DAY}, NULL))"
        for bound in ("first", "last")
    }
    return aggregate(matched_df, intervals.columns, time_exprs)


def join_on_time_range(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each sample to every interval that covers its clock time, and add ``SECOND_OF_DAY``."""
    buckets_expr = f"explode(sequence(first_second div {_BUCKET_SECONDS}, last_second div {_BUCKET_SECONDS})) AS _bucket"
    interval_buckets_df = prepare_lookup_table(
        _resolve_valid_intervals(intervals, samples).selectExpr("*", buckets_expr)
    )
    return (
        with_columns(
            with_second_of_day(samples),
            {"_bucket": f"{SECOND_OF_DAY} div {_BUCKET_SECONDS}"},
        )
        .join(interval_buckets_df, [RUN_COL, "_bucket"])
        .where(f"{SECOND_OF_DAY} >= first_second AND {SECOND_OF_DAY} <= last_second")
        .drop("_bucket", "first_row", "last_row", "first_second", "last_second")
    )


def flag_faults(
    df: DataFrame, faults: DataFrame, samples: DataFrame, channels: tuple[str, ...] = ()
) -> DataFrame:
    """Add a ``dropped`` flag and a ``<channel>_masked`` flag per channel. ``df`` must contain ``SECOND_OF_DAY``.

    Anchors are looked up in the uncleaned ``samples``. Faults are first aggregated to one row per run and
    second of the day, so duplicate or overlapping intervals cannot cause join fan-out.
    """
    flag_exprs = {
        "dropped": "any(handling = 'drop')",
        **{
            f"{name}_masked": f"any(handling = 'mask' AND channel <=> '{name}')"
            for name in channels
        },
    }
    fault_seconds_df = _resolve_valid_intervals(faults, samples).selectExpr(
        "*", f"explode(sequence(first_second, last_second)) AS {SECOND_OF_DAY}"
    )
    flagged_df = df.join(
        prepare_lookup_table(
            aggregate(fault_seconds_df, [RUN_COL, SECOND_OF_DAY], flag_exprs)
        ),
        [RUN_COL, SECOND_OF_DAY],
        "left",
    )
    return flagged_df.fillna(False, list(flag_exprs))


def join_on_index_range(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each sample to every interval whose inclusive range ``first_row`` to ``last_row`` contains its index.

    Manually entered bounds may lie far outside the data, so an interval cannot be exploded into all its buckets.
    It is exploded into a few cells at a level suited to its length, and non-empty buckets get a cell at every level.
    """
    bucketed_df = with_columns(
        samples, {"_bucket": f"shiftright({INDEX_COL}, {_BUCKET_BITS})"}
    )
    levels = range(_BUCKET_BITS, 64, _LEVEL_BITS)
    cells_expr = inline_rows(
        {"_level": level, "_cell": f"shiftright(_bucket, {level - _BUCKET_BITS})"}
        for level in levels
    )
    bucket_cells_df = (
        bucketed_df.select(RUN_COL, "_bucket").distinct().selectExpr("*", cells_expr)
    )

    level_predicate = f"level -> shiftright(last_row, level) - shiftright(first_row, level) <= {2**_LEVEL_BITS}"
    interval_levels_df = intervals.where("first_row <= last_row").selectExpr(
        "*",
        f"array_min(filter(array({', '.join(map(str, levels))}), {level_predicate})) AS _level",
    )
    interval_cells_df = interval_levels_df.selectExpr(
        "*",
        "explode(sequence(shiftright(first_row, _level), shiftright(last_row, _level))) AS _cell",
    )
    overlaps_df = bucket_cells_df.join(
        interval_cells_df, [RUN_COL, "_level", "_cell"]
    ).where(
        f"_bucket >= shiftright(first_row, {_BUCKET_BITS}) AND _bucket <= shiftright(last_row, {_BUCKET_BITS})"
    )
    return (
        bucketed_df.join(
            prepare_lookup_table(overlaps_df.drop("_level", "_cell")),
            [RUN_COL, "_bucket"],
        )
        .where(f"{INDEX_COL} >= first_row AND {INDEX_COL} <= last_row")
        .drop("_bucket")
    )


def _resolve_valid_intervals(intervals: DataFrame, samples: DataFrame) -> DataFrame:
    return resolve_anchor_times(intervals, samples).where("first_second <= last_second")
