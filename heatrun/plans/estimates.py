"""Estimates pooled across all runs: gap distributions, current ratings, imputed readings and probe faults."""

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import (
    aggregate,
    double,
    floor_div,
    inline_rows,
    text,
    with_columns,
)
from heatrun.models.imputation import estimate_channel
from heatrun.models.loose_probes import score_loose_probes
from heatrun.operators.channels import blank_faults
from heatrun.operators.intervals import join_on_index_range
from heatrun.operators.sizing import skew_safe_join
from heatrun.rig import COATINGS, INDEX_COL, RUN_COL, SAMPLE_KEY, SPECIMENS
from heatrun.settings import block_rows
from heatrun.sources.tables import read_raw, read_table

_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 5000
# A conductor's rated current is the one that heats it this many degrees above ambient.
_RATED_RISE = 50.0


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the percentiles of the control-minus-coated gap per coating and unit, using mergeable sketches."""
    units_df = read_raw(spark, data_dir, "test_runs").select(RUN_COL, "temp_unit")
    master_df = read_table(spark, data_dir, "master_logs")
    master_df = skew_safe_join(
        master_df,
        units_df,
        [RUN_COL],
        salt=floor_div(INDEX_COL, block_rows(spark)),
        how="left",
    )
    gaps_df = master_df.selectExpr(
        "coalesce(temp_unit, 'unknown') AS temp_unit",
        inline_rows(
            {"coating": text(name), "gap": f"{pair.control} - {pair.coated}"}
            for name, pair in COATINGS.items()
        ),
    )
    probabilities = ", ".join(double(percent / 100) for percent in _PERCENTILES)
    quantiles_df = aggregate(
        gaps_df.where("gap IS NOT NULL"),
        ["coating", "temp_unit"],
        {
            "n": "count(1)",
            "gaps": f"percentile_approx(gap, array({probabilities}), {_SKETCH_ACCURACY})",
        },
    )
    unpivot_expr = inline_rows(
        {"pct": percent, "n": "n", "gap": f"gaps[{i}]"}
        for i, percent in enumerate(_PERCENTILES)
    )
    return quantiles_df.selectExpr("coating", "temp_unit", unpivot_expr)


def temperature_rise_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each specimen's rise above ambient on the squared current and derive its rated current.

    Only the second half of each outdoor phase is used, when the temperature is close to steady state.
    """
    samples_df = blank_faults(read_table(spark, data_dir, "outdoor_samples"))
    steady_state_df = join_on_index_range(
        samples_df, read_raw(spark, data_dir, "test_phases")
    ).where(f"{INDEX_COL} - first_row >= last_row - {INDEX_COL}")
    rises_df = steady_state_df.selectExpr(
        "pow(amps / 100D, 2) AS load",
        inline_rows(
            {"specimen": text(name), "rise": f"{name}_middle - ambient"}
            for name in SPECIMENS
        ),
    )
    regression_df = aggregate(
        rises_df.where("rise IS NOT NULL"),
        ["specimen"],
        {
            "n": "count(1)",
            "intercept": "regr_intercept(rise, load)",
            "slope": "regr_slope(rise, load)",
            "rmse": "sqrt(greatest(0D, var_pop(rise) - regr_slope(rise, load) * covar_pop(rise, load)))",
            "varies": "min(load) < max(load)",
        },
    )
    headroom_expr = f"{double(_RATED_RISE)} - intercept"
    rated_amps_expr = f"if(slope > 0 AND {headroom_expr} > 0, 100 * sqrt(try_divide({headroom_expr}, slope)), NULL)"
    return with_columns(
        regression_df.where("varies").drop("varies"), {"rated_amps": rated_amps_expr}
    )


def impute_missing_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute SE02's control channel from the other channels, holding out every tenth minute for validation."""
    master_df = blank_faults(read_table(spark, data_dir, "master_logs"))
    master_df = with_columns(master_df, {"held_out": f"pmod({INDEX_COL}, 600) >= 540"})
    imputed_df = estimate_channel(
        master_df,
        "uncoated_temp",
        ["uncoated_2_temp", "se02_temp", "aa03_temp"],
        "NOT held_out",
    )
    return imputed_df.selectExpr(
        *SAMPLE_KEY, "held_out", "uncoated_temp AS actual", "predicted"
    )


def fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loose-probe probability and the manual label for each outdoor mid-conductor reading."""
    return score_loose_probes(
        read_table(spark, data_dir, "outdoor_samples"),
        read_raw(spark, data_dir, "fault_intervals"),
    )
