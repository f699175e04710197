"""Outlier and spike checks on individual signals. Each job overwrites its previous output."""

import logging

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.clocks import parse_minute_clock_micros
from heatrun.functions.sql import (
    aggregate,
    quote_identifier,
    quote_identifiers,
    text,
    with_columns,
)
from heatrun.jobs.studies import load_sheets
from heatrun.operators.exponential import Decay, exponential_average
from heatrun.operators.outliers import (
    SPIKE_RULE,
    OutlierRule,
    flag_outliers,
    outlier_count_exprs,
)
from heatrun.operators.rolling import rolling_mean, trailing
from heatrun.operators.sizing import checkpoint
from heatrun.operators.spikes import SHARP_CLIMB, ClimbRule, flag_climbs
from heatrun.operators.timeline import Timeline
from heatrun.rig import FILE_KEY, INDOOR_SHEET_HEADERS, RUN_COL, SAMPLE_KEY
from heatrun.sources.log_text import (
    IS_READABLE,
    select_cells_by_header,
    parse_finite_number,
)
from heatrun.sources.outputs import publish
from heatrun.sources.workbooks import extract_sheet_samples

log = logging.getLogger(__name__)

# The indoor channel to check, the time column's header in every log, and the two probes checked in legacy logs.
INDOOR_CHANNEL = "coated_21_174_middle"
TIME_HEADER = "Time"
LEGACY_PROBES = {"coated": "21.174-1", "uncoated": "Uncoated -2"}

_SMOOTHING = trailing(20)


def remove_outliers(
    samples_df: DataFrame,
    channel: str,
    output_path: str,
    rule: OutlierRule = SPIKE_RULE,
) -> DataFrame:
    """Publish the ``kept`` rows and per-run ``counts``; return the removed rows with their window median."""
    flagged_df = checkpoint(
        flag_outliers(Timeline(samples_df), [channel], rule).to_frame()
    )
    kept_col = quote_identifier(f"{channel}_kept")
    publish(
        flagged_df.where(kept_col).select(*quote_identifiers(samples_df.columns)),
        f"{output_path}/kept",
    )
    publish(
        aggregate(
            flagged_df,
            [RUN_COL],
            {"n_rows": "count(1)", **outlier_count_exprs(channel)},
        ),
        f"{output_path}/counts",
    )
    log.info(
        "The kept rows, and the counts of input, kept and removed rows, are in %s",
        output_path,
    )
    return flagged_df.where(f"NOT {kept_col}")


def flag_spikes(
    samples_df: DataFrame, channel: str, output_path: str, rule: ClimbRule = SHARP_CLIMB
) -> DataFrame:
    """Publish and return every sample's ``reading`` with its change, event flag and onset flag."""
    timeline = Timeline(
        samples_df.selectExpr(*SAMPLE_KEY, f"{quote_identifier(channel)} AS reading")
    )
    log.info("Every sample's change, event flag and onset flag goes to %s", output_path)
    return publish(flag_climbs(timeline, ["reading"], rule).to_frame(), output_path)


def review_legacy_logs(parsed_df: DataFrame, output_path: str) -> DataFrame:
    """Flag outliers and smooth the parsed logs that have both legacy probes; publish outlier counts per file."""
    probe_conditions = (
        f"array_contains(header, {text(header)})" for header in LEGACY_PROBES.values()
    )
    lines_df = with_columns(
        select_cells_by_header(
            parsed_df.where(" AND ".join([IS_READABLE, *probe_conditions])),
            {**LEGACY_PROBES, "micros": TIME_HEADER},
        ),
        {
            "micros": parse_minute_clock_micros("micros"),
            **{probe: parse_finite_number(probe) for probe in LEGACY_PROBES},
        },
    )
    timeline = flag_outliers(
        Timeline(lines_df, FILE_KEY, "line_no", whole=True), ["uncoated"], SPIKE_RULE
    )
    timeline = rolling_mean(
        timeline, {f"{probe}_smooth": probe for probe in LEGACY_PROBES}, _SMOOTHING
    )
    result_df = checkpoint(timeline.to_frame())
    publish(
        aggregate(result_df, FILE_KEY, outlier_count_exprs("uncoated")), output_path
    )
    log.info("Outliers per file are listed in %s", output_path)
    return result_df


def review_workbooks(
    spark: SparkSession, folders: str | DataFrame, output_path: str
) -> DataFrame:
    """Return each indoor workbook row with its window median, ``status``, and simple and exponential moving averages.

    Publishes the ``kept`` and ``removed`` rows, their ``counts`` per run, and the ``problems`` of invalid
    workbooks. The averages include all readings, even outliers.
    """
    headers = {"reading": INDOOR_SHEET_HEADERS[INDOOR_CHANNEL]}
    sheets_df = load_sheets(spark, folders, f"{output_path}/problems", headers)
    timeline = flag_outliers(
        Timeline(extract_sheet_samples(sheets_df, headers), whole=True),
        ["reading"],
        SPIKE_RULE,
    )
    timeline = rolling_mean(timeline, {"moving_avg": "reading"}, _SMOOTHING)
    passthrough_columns = [
        "clock",
        "reading",
        "reading_median",
        "reading_kept",
        "moving_avg",
    ]
    status_expr = "CASE WHEN reading IS NULL THEN 'missing' WHEN reading_kept THEN 'kept' ELSE 'outlier' END"
    result_df = exponential_average(
        timeline, {"ema": "reading"}, Decay(alpha=0.3), passthrough_columns
    ).selectExpr(
        *SAMPLE_KEY,
        "clock",
        "reading",
        "reading_median AS frame_median",
        f"{status_expr} AS status",
        "moving_avg",
        "ema",
    )
    result_df = checkpoint(result_df)

    publish(result_df.where("status = 'kept'"), f"{output_path}/kept")
    publish(result_df.where("status != 'kept'"), f"{output_path}/removed")
    count_exprs = {
        "n_rows": "count(1)",
        "n_kept": "count_if(status = 'kept')",
        "n_removed": "count_if(status != 'kept')",
    }
    workbook_counts_df = (
        sheets_df.select(*FILE_KEY)
        .join(aggregate(result_df, [RUN_COL], count_exprs), RUN_COL, "left")
        .fillna(0)
    )
    publish(workbook_counts_df, f"{output_path}/counts")
    return result_df
