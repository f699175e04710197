"""Heat-up and heating-cycle queries for the AA03 specimen."""

from pyspark.sql import DataFrame, SparkSession

from heatrun.jobs.report import REPORT_SMOOTHING
from heatrun.models.anomalies import rank_anomalies
from heatrun.models.clusters import cluster_points
from heatrun.models.forecast import forecast_settled_temperatures
from heatrun.models.heating_curves import fit_heating_curves
from heatrun.operators.ordered import earlier
from heatrun.operators.plateaus import DETECTION_MEASURES, REPORT_DETECTOR
from heatrun.operators.rolling import rolling_mean
from heatrun.operators.spikes import (
    MIN_HEAT_UP_ROWS,
    find_cycles,
    find_heat_ups,
    flag_climbs,
    heat_up_track,
    nth_reading,
)
from heatrun.operators.stretches import mark_stretches, mean
from heatrun.operators.timeline import Timeline
from heatrun.rig import COATINGS, RUN_COL
from heatrun.sources.tables import read_table

_SPECIMEN = COATINGS["AA03"]
_LOAD_LEVELS = 4


def thermal_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index range, heating time, peak and temperature swing of each heating cycle."""
    cycles_df = find_cycles(
        _read_master_timeline(spark, data_dir), _SPECIMEN.coated, _SPECIMEN.control
    ).frame
    return cycles_df.select(
        RUN_COL,
        "cycle_no",
        "first_index",
        "last_index",
        "n_rows",
        "heat_rows",
        "peak",
        "peak_index",
        "swing",
        "control_peak",
    )


def abnormal_cycle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all heating cycles by anomaly score and report the most anomalous feature of each."""
    features = {
        "cycle_length": "ln(n_rows)",
        "heating_time": "ln(heat_rows)",
        "swing": "ln(1 + swing)",
        "gap_to_control": "(control_peak - peak) / (1 + swing)",
    }
    return rank_anomalies(
        thermal_cycles(spark, data_dir),
        features,
        [RUN_COL, "cycle_no"],
        least_spread=0.05,
    )


def time_to_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plateau's row offset and temperature rise from the start of the most recent heat-up."""
    timeline = flag_climbs(_read_master_timeline(spark, data_dir), [_SPECIMEN.coated])
    timeline = rolling_mean(timeline, {"smooth": _SPECIMEN.coated}, REPORT_SMOOTHING)
    timeline = REPORT_DETECTOR.prepare(timeline, ["smooth"])
    # The track name is the tiebreaker, so a heat-up sorts before a plateau that starts on the same row.
    tracks = {
        "heat_up": heat_up_track(_SPECIMEN.coated, had_rise="false"),
        "plateau": REPORT_DETECTOR.track("smooth"),
    }
    plateaus = (
        mark_stretches(timeline, tracks)
        .summarise({**DETECTION_MEASURES, "level": mean("reading")}, MIN_HEAT_UP_ROWS)
        .interleaved("track", len(tracks))
        .scan(
            heat=earlier(
                "max",
                "if(track = 'heat_up', struct(first_position, first_index, first_temp), NULL)",
            )
        )
        .where(f"track = 'plateau' AND {REPORT_DETECTOR.accepts}")
    )
    return plateaus.frame.selectExpr(
        RUN_COL,
        "first_index",
        "heat.first_index AS heat_index",
        "first_position - heat.first_position AS settle_rows",
        "level - heat.first_temp AS rise",
    )


def heating_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each heat-up's thermal time constant and final temperature with a least-squares curve fit."""
    return fit_heating_curves(_read_master_timeline(spark, data_dir), _SPECIMEN.coated)


def settled_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each heat-up's steady-state temperature from its first minute with a model trained on other runs."""
    return forecast_settled_temperatures(
        _read_master_timeline(spark, data_dir), _SPECIMEN.coated
    )


def heat_up_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heat-ups by their first-minute curve to infer the load, which the master table does not record."""
    row_numbers = range(10, MIN_HEAT_UP_ROWS + 1, 10)
    reading_aggs = {f"reading_{n}": nth_reading(n) for n in (1, *row_numbers)}
    feature_cols = [f"rise_{n}" for n in row_numbers]
    features_df = find_heat_ups(
        _read_master_timeline(spark, data_dir), _SPECIMEN.coated, reading_aggs
    ).frame.selectExpr(
        RUN_COL,
        "first_index",
        *(
            f"reading_{n} - reading_1 AS {name}"
            for n, name in zip(row_numbers, feature_cols)
        ),
    )
    clustered_df = cluster_points(
        features_df,
        feature_cols,
        [feature_cols[-1], RUN_COL, "first_index"],
        _LOAD_LEVELS,
    )
    return clustered_df.selectExpr(
        RUN_COL, "first_index", f"{feature_cols[-1]} AS rise", "cluster_no", "distance"
    )


def _read_master_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    return Timeline(read_table(spark, data_dir, "master_logs"))
