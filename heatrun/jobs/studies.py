"""Indoor and outdoor studies that compare three treatments with an uncoated control in each phase."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.clocks import format_clock
from heatrun.functions.sql import (
    aggregate,
    double,
    quote_identifier,
    inline_rows,
    text,
    with_columns,
)
from heatrun.functions.statistics import format_test_result
from heatrun.operators.intervals import SECOND_OF_DAY, flag_faults, join_on_time_range
from heatrun.operators.sizing import checkpoint, checkpoint_with_metrics
from heatrun.operators.summaries import describe, with_paired_t_test
from heatrun.rig import (
    FAULT_VALUE,
    FILE_KEY,
    INDEX_COL,
    OUTDOOR_READINGS,
    RUN_COL,
    SAMPLE_KEY,
    STUDY_CONTROL,
    TREATMENTS,
)
from heatrun.sources.folders import read_files
from heatrun.sources.outputs import publish, write_version
from heatrun.sources.workbooks import decode_workbooks, validate_headers

log = logging.getLogger(__name__)

TEST_KEY = (RUN_COL, "phase_no", "treatment")

# This outdoor probe is known to detach, so rows where it reports the fault value are dropped.
_HAS_FAULT_VALUE = f"coated_23_10_middle <=> {double(FAULT_VALUE)}"


def load_sheets(
    spark: SparkSession,
    folders: str | DataFrame,
    problems_location: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decode the workbooks in the run folders and return the valid ones.

    Workbooks that are corrupt or missing one of ``headers`` are reported at ``problems_location``.
    """
    sheets = decode_workbooks(read_files(spark, folders))
    if headers:
        sheets = validate_headers(sheets, headers)
    sheets, metrics = checkpoint_with_metrics(sheets, unusable="count(problem)")
    publish(
        sheets.where("problem IS NOT NULL").select(*FILE_KEY, "problem"),
        problems_location,
    )
    if metrics["unusable"]:
        log.warning(
            "%d of %d workbooks cannot be used; see %s",
            metrics["unusable"],
            metrics["n"],
            problems_location,
        )
    return sheets.where("problem IS NULL")


def compute_treatment_gaps(phase_rows: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and treatment. ``gap`` is control minus treated, or null if either is null."""
    gaps_expr = inline_rows(
        {"treatment": text(name), "gap": f"{STUDY_CONTROL} - {column}"}
        for name, column in TREATMENTS.items()
    )
    return phase_rows.selectExpr(RUN_COL, "phase_no", "amps", INDEX_COL, gaps_expr)


def compare_phases(
    phase_rows: DataFrame, text_location: str, omit_missing: bool = False
) -> DataFrame:
    """Return summary statistics and a paired t-test per phase and treatment, and write one line of text per test."""
    stats_df = with_paired_t_test(
        describe(compute_treatment_gaps(phase_rows), [*TEST_KEY, "amps"], "gap"),
        omit_missing,
    )
    stat_exprs = (
        f"{quote_identifier(name)} AS gap_{name}"
        for name in ("mean", "std", "min", "q1", "median", "q3", "max")
    )
    result = checkpoint(
        stats_df.selectExpr(*TEST_KEY, "amps", "n", *stat_exprs, "t_stat", "p_value")
    )

    label = f"format_string('run %d, phase %d at %d A, %s', {RUN_COL}, phase_no, amps, treatment)"
    lines = result.sortWithinPartitions(*TEST_KEY).selectExpr(
        format_test_result(label, "t_stat", "p_value")
    )
    output_path = write_version(
        result.sparkSession, lines.write.format("text"), text_location
    )
    log.info("The tests are written out in %s", output_path)
    return result


def select_outdoor_phase_rows(
    samples: DataFrame, phases: DataFrame, faults: DataFrame
) -> DataFrame:
    """Return the rows of each outdoor phase.

    After the first phase, rows that have the fault value or fall in a ``drop`` fault interval are excluded.
    """
    flagged_df = flag_faults(
        join_on_time_range(samples, phases), faults.where("handling = 'drop'"), samples
    )
    return flagged_df.where(f"phase_no = 1 OR NOT (dropped OR {_HAS_FAULT_VALUE})")


def clean_outdoor(
    samples: DataFrame, phases: DataFrame, faults: DataFrame
) -> DataFrame:
    """Trim each run to its phases, nullify masked readings, and filter out fault values and ``drop`` intervals."""
    run_bounds = aggregate(
        phases, [RUN_COL], {"first_row": "min(first_row)", "last_row": "max(last_row)"}
    )
    flagged_df = flag_faults(
        join_on_time_range(samples, run_bounds), faults, samples, OUTDOOR_READINGS
    )
    masked_df = with_columns(
        flagged_df,
        {name: f"if({name}_masked, NULL, {name})" for name in OUTDOOR_READINGS},
    )
    return masked_df.where(f"NOT (dropped OR {_HAS_FAULT_VALUE})").selectExpr(
        *SAMPLE_KEY, f"{format_clock(SECOND_OF_DAY)} AS clock", *OUTDOOR_READINGS
    )
