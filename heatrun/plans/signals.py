"""Queries that clean, smooth and differentiate temperature curves."""

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.readings import cooling_percent, count_non_null
from heatrun.functions.sql import inline_rows, text
from heatrun.jobs.reviews import (
    INDOOR_CHANNEL,
    flag_spikes,
    remove_outliers,
    review_workbooks,
)
from heatrun.operators.channels import average_probes
from heatrun.operators.exponential import Decay, exponential_average
from heatrun.operators.ordered import OrderedTable
from heatrun.operators.outliers import (
    FINE_RULE,
    SPIKE_RULE,
    nullify_outliers,
    remove_outliers_iteratively,
)
from heatrun.operators.peaks import PeakRule, find_peaks
from heatrun.operators.rates import rate_profile
from heatrun.operators.rolling import (
    centered,
    rolling_mean,
    rolling_median,
    smoothed_gradient,
    trailing,
)
from heatrun.operators.timeline import Timeline
from heatrun.rig import CHANNELS, COATINGS, INDEX_COL, RUN_COL, SAMPLE_KEY
from heatrun.sources.deliveries import restore_folders
from heatrun.sources.shared import create_workspace
from heatrun.sources.tables import read_raw, read_table

# Probe column used for spike detection.
_SPIKE_PROBE = "aa03_1_2_flex"

# Heating-rate analysis settings. The ``uncoated`` pattern matches both controls, so they are averaged together.
_RATE_GROUPS = {
    "aa03": "^aa03",
    "uncoated": "^uncoated",
    "uncoated_2": "^uncoated_2",
    "se02": "^se02",
}
_RATE_SMOOTHING = trailing(30)
_RATE_PASSES = 2
_RATE_PEAKS = PeakRule(height=0.08, distance=300, prominence=0.05)
_ROWS_FROM_ONSET_TO_PEAK = 50


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed gap, absolute gap and cooling percentage for each sample and coating."""
    gaps_expr = inline_rows(
        {
            "coating": text(name),
            "gap": f"{pair.control} - {pair.coated}",
            "abs_gap": f"abs({pair.control} - {pair.coated})",
            "cooling_pct": cooling_percent(pair.control, pair.coated),
        }
        for name, pair in COATINGS.items()
    )
    return read_table(spark, data_dir, "master_logs").selectExpr(*SAMPLE_KEY, gaps_expr)


def centered_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's rolling mean and median over a centered 20-row window, which smooths without lag."""
    timeline = Timeline(read_table(spark, data_dir, "master_logs"))
    timeline = rolling_mean(
        timeline, {f"{name}_mean": name for name in CHANNELS}, centered(20)
    )
    timeline = rolling_median(
        timeline, {f"{name}_median": name for name in CHANNELS}, centered(20)
    )
    unpivot_expr = inline_rows(
        {
            "channel": text(name),
            "centered_mean": f"{name}_mean",
            "centered_median": f"{name}_median",
        }
        for name in CHANNELS
    )
    return timeline.to_frame().selectExpr(*SAMPLE_KEY, unpivot_expr)


def mask_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each master channel's outliers with null and count the masked values per row."""
    timeline = Timeline(read_table(spark, data_dir, "master_logs")).step(
        {"n_present": count_non_null(CHANNELS)}
    )
    masked_df = nullify_outliers(timeline, CHANNELS, FINE_RULE).to_frame()
    return masked_df.selectExpr(
        *SAMPLE_KEY, *CHANNELS, f"n_present - {count_non_null(CHANNELS)} AS n_masked"
    )


def indoor_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indoor rows dropped by outlier removal, with the reason. Also writes out the retained rows."""
    samples_df = read_table(spark, data_dir, "indoor_samples")
    return remove_outliers(
        samples_df, INDOOR_CHANNEL, create_workspace(spark, "indoor-outliers")
    ).selectExpr(
        *SAMPLE_KEY,
        f"{INDOOR_CHANNEL} AS reading",
        f"{INDOOR_CHANNEL}_median AS frame_median",
        f"if({INDOOR_CHANNEL} IS NULL, 'missing', 'outlier') AS reason",
    )


def outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove indoor outliers iteratively to clear whole bursts, labelling readings with the pass that removed them."""
    labelled_df = remove_outliers_iteratively(
        read_table(spark, data_dir, "indoor_samples"), INDOOR_CHANNEL, SPIKE_RULE
    )
    return labelled_df.withColumnRenamed("sweep", "removed_in_round")


def compare_smoothers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a raw indoor channel with its simple and exponential moving averages."""
    samples_df = read_table(spark, data_dir, "indoor_samples").withColumnRenamed(
        INDOOR_CHANNEL, "reading"
    )
    timeline = rolling_mean(
        Timeline(samples_df), {"moving_avg": "reading"}, trailing(20)
    )
    return exponential_average(
        timeline,
        {"ema": "reading"},
        Decay(alpha=0.3),
        keep=["clock", "reading", "moving_avg"],
    )


def workbook_signal_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the indoor workbook files and return raw values, outlier flags, and simple and exponential moving averages."""
    folders = restore_folders(read_raw(spark, data_dir, "workbooks"))
    return review_workbooks(spark, folders, create_workspace(spark, "workbook-review"))


def adjusted_exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each master channel's adjusted exponentially weighted mean over its full history."""
    timeline = Timeline(read_table(spark, data_dir, "master_logs"))
    return exponential_average(timeline, CHANNELS, Decay(alpha=0.3, adjust=True))


def gradient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned channels and AA03's heating rate after each of two cleaning passes."""
    timeline = Timeline(
        average_probes(
            read_table(spark, data_dir, "master_logs"), _RATE_GROUPS, keep=SAMPLE_KEY
        )
    )
    return rate_profile(
        timeline, list(_RATE_GROUPS), "aa03", FINE_RULE, _RATE_SMOOTHING, _RATE_PASSES
    )


def gradient_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks in AA03's heating rate, each with an estimated onset index."""
    timeline = Timeline(read_table(spark, data_dir, "master_logs"))
    for _ in range(_RATE_PASSES):
        timeline = rolling_mean(
            nullify_outliers(timeline, ["aa03_temp"], FINE_RULE),
            ["aa03_temp"],
            _RATE_SMOOTHING,
        )
    timeline = smoothed_gradient(timeline, {"rate": "aa03_temp"}, _RATE_SMOOTHING)
    lagged_index_expr = (
        f"lag({INDEX_COL}, {_ROWS_FROM_ONSET_TO_PEAK}) {timeline.in_order}"
    )
    timeline = timeline.step(
        # Round to nine decimals so rates that differ only by floating-point summation order compare equal.
        {
            "rate": "rint(rate * 1e9D) / 1e9D",
            "onset_index": f"coalesce({lagged_index_expr}, min({INDEX_COL}) {timeline.over_rows(None, 0)})",
        },
        before=_ROWS_FROM_ONSET_TO_PEAK,
    )
    return find_peaks(
        timeline, "rate", _RATE_PEAKS, keep=("onset_index",)
    ).withColumnRenamed(INDEX_COL, "peak_index")


def spike_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the onsets of sharp rises in one compiled-log probe. Also writes out all samples with their flags."""
    flagged_df = flag_spikes(
        read_table(spark, data_dir, "compiled_logs"),
        _SPIKE_PROBE,
        create_workspace(spark, "spikes"),
    )
    onsets_df = (
        OrderedTable(flagged_df.where("reading_onset"), [RUN_COL], [INDEX_COL])
        .numbered("onset_no")
        .frame
    )
    return onsets_df.selectExpr(
        *SAMPLE_KEY, "onset_no", "reading", "reading_change AS window_change"
    )
