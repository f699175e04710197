"""Queries for the indoor and outdoor studies of three treatments at stepped currents."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.clocks import format_clock
from heatrun.functions.sql import aggregate, inline_rows, text, with_columns
from heatrun.jobs.studies import (
    TEST_KEY,
    clean_outdoor,
    compare_phases,
    load_sheets,
    select_outdoor_phase_rows,
    compute_treatment_gaps,
)
from heatrun.operators.bootstrap import bootstrap_mean
from heatrun.operators.change_points import segment_by_mean_shift
from heatrun.operators.channels import blank_faults, unpivot_channels
from heatrun.operators.intervals import (
    SECOND_OF_DAY,
    resolve_anchor_times,
    join_on_time_range,
    join_on_index_range,
)
from heatrun.operators.summaries import serial_t_test
from heatrun.rig import (
    INDEX_COL,
    INDOOR_SHEET_HEADERS,
    OUTDOOR_SHEET_HEADERS,
    RUN_COL,
    SPECIMENS,
    STUDY_CONTROL,
    TREATMENTS,
)
from heatrun.sources.deliveries import restore_folders
from heatrun.sources.shared import create_workspace
from heatrun.sources.tables import read_raw, read_table
from heatrun.sources.workbooks import explode_sheet_readings, extract_sheet_samples

_SETTINGS = ("indoor", "outdoor")
_PHASE_KEY = [RUN_COL, "phase_no"]


def indoor_phase_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics and a paired t-test of each treatment's gap to the control per indoor phase, without cleaning."""
    return compare_phases(
        _load_phase_samples(spark, data_dir, "indoor"),
        create_workspace(spark, "indoor-tests"),
    )


def outdoor_phase_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each treatment with the control per outdoor phase, after removing known faults from the later phases."""
    return compare_phases(
        select_outdoor_phase_rows(*_read_outdoor_tables(spark, data_dir)),
        create_workspace(spark, "outdoor-tests"),
    )


def workbook_phase_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indoor comparison end to end from workbook files."""
    samples_df = _load_workbook_samples(spark, data_dir, INDOOR_SHEET_HEADERS)
    phase_samples_df = join_on_time_range(
        samples_df, read_raw(spark, data_dir, "test_phases")
    )
    return compare_phases(phase_samples_df, create_workspace(spark, "indoor-tests"))


def outdoor_workbook_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outdoor comparison end to end from workbook files."""
    samples_df = _load_workbook_samples(spark, data_dir, OUTDOOR_SHEET_HEADERS)
    phases_df, faults_df = (
        read_raw(spark, data_dir, name) for name in ("test_phases", "workbook_faults")
    )
    return compare_phases(
        select_outdoor_phase_rows(samples_df, phases_df, faults_df),
        create_workspace(spark, "outdoor-tests"),
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all cells of the readable workbooks into typed readings with their sheet row, column and clock time."""
    folders = restore_folders(read_raw(spark, data_dir, "workbooks"))
    return explode_sheet_readings(
        load_sheets(spark, folders, create_workspace(spark, "unreadable-workbooks"))
    )


def clean_outdoor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outdoor samples to the test period and null out or drop known probe faults."""
    return clean_outdoor(*_read_outdoor_tables(spark, data_dir))


def outdoor_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature series of the three treatments and the ambient channel for each outdoor phase's chart."""
    samples_df = with_columns(
        select_outdoor_phase_rows(*_read_outdoor_tables(spark, data_dir)),
        {"clock": format_clock(SECOND_OF_DAY)},
    )
    unpivoted_df = unpivot_channels(
        samples_df,
        [*_PHASE_KEY, INDEX_COL, "amps", "clock"],
        [*TREATMENTS.values(), "ambient"],
        "temperature",
    )
    return unpivoted_df.select(
        *_PHASE_KEY, INDEX_COL, "channel", "amps", "clock", "temperature"
    )


def top_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest signed gaps per outdoor phase and treatment, using uncleaned data to expose faults."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(TEST_KEY)} ORDER BY gap DESC NULLS LAST, {INDEX_COL})"
    gaps_df = compute_treatment_gaps(_load_phase_samples(spark, data_dir, "outdoor"))
    return gaps_df.selectExpr(
        *TEST_KEY, f"{rank_expr} AS rank_no", INDEX_COL, "gap"
    ).where("rank_no <= 10")


def phase_anchor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phase's boundary times and row counts by time and by index; a mismatch indicates an incorrect bound."""
    phases_df = read_raw(spark, data_dir, "test_phases").drop("amps")

    def compute_phase_metrics(setting: str) -> DataFrame:
        samples_df = read_raw(spark, data_dir, f"{setting}_samples").select(
            RUN_COL, INDEX_COL, "clock"
        )
        metric_dfs = [
            phases_df.join(samples_df.select(RUN_COL).distinct(), RUN_COL, "left_semi"),
            resolve_anchor_times(phases_df, samples_df),
            aggregate(
                join_on_time_range(samples_df, phases_df),
                _PHASE_KEY,
                {"n_by_clock": "count(1)"},
            ),
            aggregate(
                join_on_index_range(samples_df, phases_df),
                _PHASE_KEY,
                {"n_by_index": "count(1)"},
            ),
        ]
        unioned_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        )
        return with_columns(unioned_df, {"setting": text(setting)})

    return aggregate(
        reduce(DataFrame.unionByName, map(compute_phase_metrics, _SETTINGS)),
        ["setting", *_PHASE_KEY],
        {
            "first_clock": format_clock("max(first_second)"),
            "last_clock": format_clock("max(last_second)"),
            "n_by_clock": "coalesce(max(n_by_clock), 0)",
            "n_by_index": "coalesce(max(n_by_index), 0)",
        },
    )


def coating_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank treatments by mean gap at each current, weighting every run equally."""

    def compute_run_effects(setting: str) -> DataFrame:
        samples_df = blank_faults(_load_phase_samples(spark, data_dir, setting))
        # Deduplicate so that overlapping phases at the same current do not double-count shared rows.
        deduped_df = samples_df.selectExpr(
            RUN_COL,
            "0 AS phase_no",
            "amps",
            INDEX_COL,
            STUDY_CONTROL,
            *TREATMENTS.values(),
        ).distinct()
        return aggregate(
            compute_treatment_gaps(deduped_df),
            [RUN_COL, "amps", "treatment"],
            {"setting": text(setting), "effect": "avg(gap)"},
        )

    treatment_stats_df = aggregate(
        reduce(DataFrame.unionByName, map(compute_run_effects, _SETTINGS)).where(
            "effect IS NOT NULL"
        ),
        ["setting", "amps", "treatment"],
        {
            "n_runs": "count(1)",
            "effect_mean": "avg(effect)",
            "effect_std": "stddev_samp(effect)",
        },
    )
    rank_expr = "row_number() OVER (PARTITION BY setting, amps ORDER BY effect_mean DESC, treatment)"
    return with_columns(treatment_stats_df, {"rank_no": rank_expr})


def connector_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each connector's temperature above its conductor's midpoint and above ambient, per outdoor phase."""
    connector_rows_expr = inline_rows(
        {
            "specimen": text(specimen),
            "side": text(side),
            "excess": f"{specimen}_{side} - {specimen}_middle",
            "rise": f"{specimen}_{side} - ambient",
        }
        for specimen in SPECIMENS
        for side in ("left", "right")
    )
    connectors_df = blank_faults(
        _load_phase_samples(spark, data_dir, "outdoor")
    ).selectExpr(*_PHASE_KEY, connector_rows_expr)
    return aggregate(
        connectors_df.where("excess IS NOT NULL AND rise IS NOT NULL"),
        [*_PHASE_KEY, "specimen", "side"],
        {
            "n": "count(1)",
            "mean_excess": "avg(excess)",
            "max_excess": "max(excess)",
            "n_hotter": "count_if(excess > 0)",
            "mean_rise": "avg(rise)",
        },
    )


def autocorrelation_adjusted_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indoor paired t-test, excluding missing samples and adjusting for lag-1 autocorrelation."""
    gaps_df = compute_treatment_gaps(_load_phase_samples(spark, data_dir, "indoor"))
    return serial_t_test(gaps_df, TEST_KEY, "gap").withColumnRenamed("mean", "gap_mean")


def bootstrap_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each indoor mean gap by bootstrapping 30-second blocks."""
    gaps_df = compute_treatment_gaps(_load_phase_samples(spark, data_dir, "indoor"))
    intervals_df = bootstrap_mean(
        gaps_df, TEST_KEY, "gap", batch_rows=30, min_batches=5
    )
    return intervals_df.toDF(*TEST_KEY, "n_blocks", "gap_mean", "ci_low", "ci_high")


def detect_phase_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect up to four phases per indoor study from the control's temperature instead of manually entered bounds."""
    return segment_by_mean_shift(
        read_table(spark, data_dir, "indoor_samples"),
        STUDY_CONTROL,
        n_cuts=3,
        min_rows=30,
    )


def _load_phase_samples(spark: SparkSession, data_dir: str, setting: str) -> DataFrame:
    return join_on_time_range(
        read_table(spark, data_dir, f"{setting}_samples"),
        read_raw(spark, data_dir, "test_phases"),
    )


def _load_workbook_samples(
    spark: SparkSession, data_dir: str, headers: Mapping[str, str]
) -> DataFrame:
    folders = restore_folders(read_raw(spark, data_dir, "workbooks"))
    return extract_sheet_samples(
        load_sheets(
            spark, folders, create_workspace(spark, "unusable-workbooks"), headers
        ),
        headers,
    )


def _read_outdoor_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("outdoor_samples", "test_phases", "fault_intervals")
    ]
