"""Plateau queries: the steady-state report and related diagnostics and summaries."""

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import aggregate, inline_rows, text, with_columns
from heatrun.jobs.report import (
    REPORT_SMOOTHING,
    measure_plateaus,
    report_steady_state,
    smoothed,
)
from heatrun.operators.ordered import earlier, scan_group
from heatrun.operators.plateaus import (
    DRIFT_EXPR,
    DETECTION_MEASURES,
    REPORT_DETECTOR,
    TRAILING_DETECTOR,
    annotate_plateaus,
    find_plateaus,
)
from heatrun.operators.rolling import rolling_mean
from heatrun.operators.sizing import prepare_lookup_table
from heatrun.operators.spikes import flag_climbs
from heatrun.operators.stretches import (
    StretchSpec,
    count_where,
    first,
    highest,
    last,
    mark_stretches,
)
from heatrun.operators.timeline import Timeline
from heatrun.rig import COATED_CHANNELS, INDEX_COL, RUN_COL
from heatrun.sources.tables import read_table, get_table_path

_COATED = list(COATED_CHANNELS.values())

# Sweep grid covering every threshold the detectors have used. Slopes are in thousandths of a degree per row.
_STABLE_MILLI = (20, 30)
_MIN_ROWS = (120, 300)
_RISE_MILLI = (70, 150)


def steady_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much cooler the coated specimen is than its control on each plateau after a heat-up."""
    return report_steady_state(spark, get_table_path(data_dir, "master_logs"))


def annotate_stable_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per master sample and coating, with its plateau number and start/end chart markers."""
    timeline = smoothed(read_table(spark, data_dir, "master_logs"))
    return annotate_plateaus(
        timeline, COATED_CHANNELS, REPORT_DETECTOR
    ).withColumnRenamed("reading", "smoothed")


def segment_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plateau's first and last sample, with clock time and temperature, for chart overlays."""
    master_df = read_table(spark, data_dir, "master_logs")
    plateaus = find_plateaus(
        smoothed(master_df), COATED_CHANNELS, REPORT_DETECTOR
    ).numbered("segment_no")
    boundary_rows_expr = inline_rows(
        {
            "boundary": text(label),
            INDEX_COL: f"{prefix}_index",
            "smoothed": f"{prefix}_temp",
        }
        for label, prefix in (("Stable Start", "first"), ("Stable End", "last"))
    )
    # Joining the clock column onto the few boundary rows is cheaper than carrying it through the window stages.
    boundaries_df = prepare_lookup_table(
        plateaus.frame.selectExpr(RUN_COL, "coating", "segment_no", boundary_rows_expr)
    )
    joined_df = master_df.join(boundaries_df, [RUN_COL, INDEX_COL])
    return joined_df.select(
        RUN_COL, "coating", "segment_no", "boundary", INDEX_COL, "clock", "smoothed"
    )


def stable_segments_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect AA03 plateaus with the trailing-window detector, using the run's peak as the chart marker."""
    detector = TRAILING_DETECTOR
    timeline = detector.prepare(
        Timeline(read_table(spark, data_dir, "master_logs")), ["aa03_temp"]
    )
    plateaus = (
        mark_stretches(
            timeline, {"AA03": detector.track("aa03_temp", with_unstable=True)}
        )
        .summarise({**DETECTION_MEASURES, "top": highest("reading")})
        .scan(
            n_before=earlier("sum", f"bigint({detector.accepts})"),
            marker=scan_group("max", "top"),
        )
        .where(detector.accepts)
    )
    return plateaus.frame.selectExpr(
        RUN_COL,
        "n_before + 1 AS segment_no",
        "first_index",
        "last_index",
        "n_rows",
        "marker",
    )


def plateau_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stable stretch with the reason the report accepts or rejects it."""
    detector = REPORT_DETECTOR
    timeline = detector.prepare(
        smoothed(read_table(spark, data_dir, "master_logs")), _COATED
    )
    tracks = {
        coating: detector.track(channel) for coating, channel in COATED_CHANNELS.items()
    }
    candidates = mark_stretches(timeline, tracks, "coating").summarise(
        DETECTION_MEASURES
    )
    return candidates.with_columns(
        drift=DRIFT_EXPR, verdict=detector.verdict
    ).frame.select(
        RUN_COL,
        "coating",
        "first_index",
        "last_index",
        "n_rows",
        "had_rise",
        "drift",
        "verdict",
    )


def trend_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each run into consecutive stable, rising and other stretches, per coating."""
    detector = REPORT_DETECTOR
    timeline = detector.with_slopes(
        smoothed(read_table(spark, data_dir, "master_logs")), _COATED
    )
    tracks = {
        coating: StretchSpec(detector.trends(channel), {"reading": channel})
        for coating, channel in COATED_CHANNELS.items()
    }
    stretches = (
        mark_stretches(timeline, tracks, "coating")
        .summarise({"first_temp": first("reading"), "last_temp": last("reading")})
        .numbered("stretch_no")
    )
    return stretches.frame.selectExpr(
        RUN_COL,
        "coating",
        "stretch_no",
        "state AS trend",
        "first_index",
        "last_index",
        "n_rows",
        "first_temp",
        "last_temp",
    )


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, plateaus, plateau rows and spike onsets per run and coating, including zero counts."""
    detector = REPORT_DETECTOR
    timeline = flag_climbs(
        Timeline(read_table(spark, data_dir, "master_logs")), _COATED
    )
    timeline = detector.prepare(
        rolling_mean(timeline, _COATED, REPORT_SMOOTHING), _COATED
    )
    tracks = {
        coating: detector.track(channel, with_unstable=True, onset=f"{channel}_onset")
        for coating, channel in COATED_CHANNELS.items()
    }
    stretches = mark_stretches(timeline, tracks, "coating").summarise(
        {**DETECTION_MEASURES, "onsets": count_where("onset")}
    )
    return aggregate(
        stretches.with_columns(accepted=detector.accepts).frame,
        [RUN_COL, "coating"],
        {
            "n_rows": "sum(n_rows)",
            "n_plateaus": "count_if(accepted)",
            "n_plateau_rows": "sum(if(accepted, n_rows, 0))",
            "n_onsets": "sum(onsets)",
        },
    )


def plateau_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plateaus found by each combination of detector thresholds, in a single pass over the samples."""
    timeline = REPORT_DETECTOR.with_slopes(
        smoothed(read_table(spark, data_dir, "master_logs")), _COATED
    )
    rise_exprs = {
        f"{channel}_rise_{milli}": replace(
            REPORT_DETECTOR, rise_slope=milli / 1000
        ).rose_recently(timeline, channel)
        for channel, milli in product(_COATED, _RISE_MILLI)
    }
    tracks, param_grid = {}, []
    for (coating, channel), stable_milli in product(
        COATED_CHANNELS.items(), _STABLE_MILLI
    ):
        stable_condition = replace(
            REPORT_DETECTOR, stable_slope=stable_milli / 1000
        ).is_stable(channel)
        value_cols = {
            "reading": channel,
            **{f"rise_{milli}": f"{channel}_rise_{milli}" for milli in _RISE_MILLI},
        }
        tracks[f"{coating} {stable_milli}"] = StretchSpec(
            {"stable": stable_condition}, value_cols
        )
        param_grid += [
            {
                "coating": text(coating),
                "stable_milli": stable_milli,
                "min_rows": min_rows,
                "rise_milli": rise_milli,
            }
            for min_rows, rise_milli in product(_MIN_ROWS, _RISE_MILLI)
        ]
    measures = {f"rise_{milli}": first(f"rise_{milli}") for milli in _RISE_MILLI}
    candidates = mark_stretches(
        timeline.step(rise_exprs, before=REPORT_DETECTOR.lookback_rows), tracks
    ).summarise(
        {**measures, "first_temp": first("reading"), "last_temp": last("reading")},
        min(_MIN_ROWS),
    )
    rise_condition = " OR ".join(
        f"(rise_milli = {milli} AND rise_{milli})" for milli in _RISE_MILLI
    )
    plateaus_df = (
        candidates.frame.where(
            f"coalesce({DRIFT_EXPR} <= {REPORT_DETECTOR.max_drift}D, true)"
        )
        .selectExpr("*", inline_rows(param_grid))
        .where(
            f"track = concat_ws(' ', coating, stable_milli) AND n_rows >= min_rows AND ({rise_condition})"
        )
    )
    param_grid_df = spark.range(1).selectExpr(inline_rows(param_grid))
    return aggregate(
        plateaus_df.unionByName(param_grid_df, allowMissingColumns=True),
        param_grid_df.columns,
        {
            "n_plateaus": "count(n_rows)",
            "n_plateau_rows": "coalesce(sum(n_rows), 0)",
            "n_runs": f"count(DISTINCT {RUN_COL})",
        },
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's AA03 samples classified as steady by both the report and trailing detectors, or by only one."""
    timeline = Timeline(read_table(spark, data_dir, "master_logs"))
    timeline = rolling_mean(timeline, {"smooth": "aa03_temp"}, REPORT_SMOOTHING)
    timeline = TRAILING_DETECTOR.prepare(
        REPORT_DETECTOR.prepare(timeline, ["smooth"]), ["aa03_temp"]
    )
    tracks = {
        "centered": REPORT_DETECTOR.track("smooth"),
        "trailing": TRAILING_DETECTOR.track("aa03_temp"),
    }
    plateaus = (
        mark_stretches(timeline, tracks)
        .summarise(
            DETECTION_MEASURES,
            min(REPORT_DETECTOR.min_rows, TRAILING_DETECTOR.min_rows),
        )
        .where(
            f"if(track = 'centered', {REPORT_DETECTOR.accepts}, {TRAILING_DETECTOR.accepts})"
        )
    )
    # Plateaus from the same detector never overlap, so any overlap must be with the other detector.
    overlaps = (
        plateaus.interleaved("track", len(tracks))
        .scan(reach=earlier("max", "last_position"))
        .with_columns(
            shared="greatest(0, least(last_position, coalesce(reach, -1)) - first_position + 1)"
        )
    )
    return aggregate(
        overlaps.frame.unionByName(
            timeline.samples.select(RUN_COL).distinct(), allowMissingColumns=True
        ),
        [RUN_COL],
        {
            **{f"n_{name}": f"count_if(track = '{name}')" for name in tracks},
            "rows_both": "coalesce(sum(shared), 0)",
            **{
                f"rows_{name}_only": f"sum(if(track = '{name}', n_rows, 0) - coalesce(shared, 0))"
                for name in tracks
            },
        },
    )


def cooling_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plateau cooling across runs by coating, unit and start month, with a subtotal over all months."""
    plateaus = measure_plateaus(
        smoothed(read_table(spark, data_dir, "master_logs"))
    ).where("cooling_pct IS NOT NULL")
    run_stats_df = aggregate(
        plateaus.frame,
        [RUN_COL, "coating"],
        {
            "n": "count(1)",
            "total": "sum(cooling_pct)",
            "least": "min(cooling_pct)",
            "most": "max(cooling_pct)",
        },
    )
    month_expr = "if(started_at IS NULL, 'unknown', format_string('%04d-%02d', year(started_at), month(started_at)))"
    enriched_df = with_columns(
        run_stats_df.join(read_table(spark, data_dir, "test_runs"), RUN_COL, "left"),
        {
            "temp_unit": "coalesce(temp_unit, 'unknown')",
            "start_month": f"explode(array({month_expr}, 'all'))",
        },
    )
    return aggregate(
        enriched_df,
        ["coating", "temp_unit", "start_month"],
        {
            "n_runs": "count(1)",
            "n_plateaus": "sum(n)",
            "cooling_mean": "sum(total) / sum(n)",
            "cooling_min": "min(least)",
            "cooling_max": "max(most)",
        },
    )


def cooling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coating degradation as the least-squares slope of cooling against plateau number."""
    plateaus = measure_plateaus(
        smoothed(read_table(spark, data_dir, "master_logs"))
    ).where("cooling_pct IS NOT NULL")
    return aggregate(
        plateaus.numbered("plateau_no").frame,
        [RUN_COL, "coating"],
        {
            "n_plateaus": "count(1)",
            "first_cooling": "min_by(cooling_pct, plateau_no)",
            "last_cooling": "max_by(cooling_pct, plateau_no)",
            "change_per_plateau": "regr_slope(cooling_pct, plateau_no)",
        },
    )
