"""Chart data queries: curves, axis ranges, previews and downsampled versions of long runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.clocks import clock_seconds
from heatrun.functions.sql import aggregate, floor_div, inline_rows, text, with_columns
from heatrun.jobs.report import smoothed
from heatrun.operators.channels import reading_columns
from heatrun.operators.intervals import SECOND_OF_DAY, with_second_of_day
from heatrun.operators.thinning import simplify_curve
from heatrun.rig import (
    CHANNELS,
    COATINGS,
    INDEX_COL,
    MIDDLE_READINGS,
    OUTDOOR_SHEET_HEADERS,
    RUN_COL,
    SAMPLE_KEY,
    get_chart_title,
)
from heatrun.sources.tables import read_table

_AXIS_PADDING_SECONDS = 180
_PREVIEW_ROWS = 20
_ENVELOPE_ROWS = 600
_THINNING_TOLERANCE = 0.5


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed, labelled curves for the two live charts (one per coating) in long format."""
    master_df = with_columns(
        read_table(spark, data_dir, "master_logs"),
        {"clock_seconds": clock_seconds("clock")},
    )
    curves_expr = inline_rows(
        {
            "label": text(label),
            "chart": text(get_chart_title(name)),
            "clock_seconds": "clock_seconds",
            "temperature": channel,
        }
        for name, coating in COATINGS.items()
        for label, channel in (
            (f"{coating.conductor}/{name}", coating.coated),
            (coating.conductor, coating.control),
        )
    )
    return smoothed(master_df).to_frame().selectExpr(*SAMPLE_KEY, curves_expr)


def indoor_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four curves for each indoor study's chart, labelled like their outdoor counterparts."""
    samples_df = with_second_of_day(read_table(spark, data_dir, "indoor_samples"))
    curves_expr = inline_rows(
        {"label": text(OUTDOOR_SHEET_HEADERS[name]), "temperature": name}
        for name in MIDDLE_READINGS
    )
    return samples_df.selectExpr(
        *SAMPLE_KEY, f"{SECOND_OF_DAY} AS clock_seconds", curves_expr
    )


def chart_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each channel into ten-minute buckets, keeping min and max so charts of long runs still show spikes."""
    master_df = with_columns(
        read_table(spark, data_dir, "master_logs"),
        {"bucket_no": floor_div(INDEX_COL, _ENVELOPE_ROWS)},
    )
    bucket_window = f"OVER (PARTITION BY {RUN_COL}, bucket_no)"
    master_df = with_columns(
        master_df,
        {
            f"{c}_{func}": f"{func}({c}) {bucket_window}"
            for c in CHANNELS
            for func in ("min", "max")
        },
    )
    agg_templates = {
        "n": "count({0})",
        "mean_temp": "avg({0})",
        "min_temp": "min({0})",
        "max_temp": "max({0})",
        "min_index": "min(if({0} = {0}_min, {1}, NULL))",
        "max_index": "min(if({0} = {0}_max, {1}, NULL))",
        "first_temp": "min_by({0}, if({0} IS NULL, NULL, {1}))",
        "last_temp": "max_by({0}, if({0} IS NULL, NULL, {1}))",
    }
    buckets_df = aggregate(
        master_df,
        [RUN_COL, "bucket_no"],
        {
            f"{channel}_{name}": template.format(channel, INDEX_COL)
            for channel in CHANNELS
            for name, template in agg_templates.items()
        },
    )
    unpivot_expr = inline_rows(
        {
            "channel": text(channel),
            **{name: f"{channel}_{name}" for name in agg_templates},
        }
        for channel in CHANNELS
    )
    return buckets_df.selectExpr(RUN_COL, "bucket_no", unpivot_expr).where("n > 0")


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's row count, time range and peak reading, for scaling chart axes."""

    def compute_extent(table_name: str) -> DataFrame:
        samples_df = read_table(spark, data_dir, table_name)
        channels = sorted(reading_columns(samples_df))
        peak_expr = f"greatest({', '.join(f'max({name})' for name in channels)})"
        peak_channel_cases = " ".join(
            f"WHEN max({name}) THEN {text(name)}" for name in channels
        )
        return aggregate(
            with_columns(
                with_second_of_day(samples_df), {"source_table": text(table_name)}
            ),
            ["source_table", RUN_COL],
            {
                "n_rows": "count(1)",
                "first_index": f"min({INDEX_COL})",
                "last_index": f"max({INDEX_COL})",
                "min_seconds": f"min({SECOND_OF_DAY})",
                "max_seconds": f"max({SECOND_OF_DAY})",
                "axis_end_seconds": f"max({SECOND_OF_DAY}) + {_AXIS_PADDING_SECONDS}",
                "peak": peak_expr,
                "peak_channel": f"CASE {peak_expr} {peak_channel_cases} END",
            },
        )

    return reduce(
        DataFrame.unionByName,
        map(compute_extent, ("master_logs", "indoor_samples", "outdoor_samples")),
    )


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last twenty samples of each run. Spark applies the limit before the shuffle."""
    master_df = read_table(spark, data_dir, "master_logs")
    head_df, tail_df = (
        master_df.selectExpr(
            RUN_COL,
            f"{text(side)} AS side",
            f"row_number() OVER (PARTITION BY {RUN_COL} ORDER BY {INDEX_COL} {direction}) AS rank_no",
            INDEX_COL,
            "clock",
            *CHANNELS,
        ).where(f"rank_no <= {_PREVIEW_ROWS}")
        for side, direction in (("head", "ASC"), ("tail", "DESC"))
    )
    return head_df.unionByName(tail_df)


def compress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the AA03 curve to a polyline that stays within half a degree of every sample."""
    points_df = simplify_curve(
        read_table(spark, data_dir, "master_logs"), "aa03_temp", _THINNING_TOLERANCE
    )
    return points_df.withColumnRenamed("reading", "temperature")
