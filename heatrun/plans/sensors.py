"""Sensor health queries: outages, probe disagreement and clock anomalies."""

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.clocks import parse_minute_clock_micros
from heatrun.functions.readings import count_non_null
from heatrun.functions.sql import (
    with_columns_evaluated_once,
    double,
    inline_rows,
    text,
    with_columns,
)
from heatrun.operators.channels import average_probes, blank_faults, columns_matching
from heatrun.operators.rolling import running_total
from heatrun.operators.stretches import StretchSpec, mark_stretches
from heatrun.operators.summaries import count_values, describe_counts
from heatrun.operators.timeline import POSITION, Timeline
from heatrun.rig import (
    CHANNELS,
    COMPILED_GROUPS,
    FAULT_VALUE,
    INDEX_COL,
    PROBES,
    RUN_COL,
    SAMPLE_KEY,
)
from heatrun.sources.tables import read_raw, read_table

# Minimum number of consecutive rows for each outage type.
_OUTAGE_ROWS = {"missing": 5, "fault": 1, "frozen": 30}
_PROBES_APART = 1.0
_MICROS_PER_HOUR = 3_600_000_000


def probe_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each specimen's redundant probes in the compiled logs into a single temperature."""
    samples_df = with_columns(
        read_table(spark, data_dir, "compiled_logs"),
        {"n_probes": count_non_null(PROBES)},
    )
    patterns = {channel: f"^{prefix}" for channel, prefix in COMPILED_GROUPS.items()}
    return average_probes(samples_df, patterns, keep=[*SAMPLE_KEY, "n_probes"]).select(
        *SAMPLE_KEY, *patterns, "n_probes"
    )


def probe_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the absolute difference between each specimen's two probes, as a check before averaging them."""
    samples_df = blank_faults(read_table(spark, data_dir, "compiled_logs"))
    distances_expr = inline_rows(
        {
            "probe_group": text(prefix),
            "distance": f"abs({' - '.join(columns_matching(samples_df, f'^{prefix}'))})",
        }
        for prefix in COMPILED_GROUPS.values()
    )
    keys = [RUN_COL, "probe_group"]
    exceeds_tolerance = f"value > {double(_PROBES_APART)}"
    stats_df = describe_counts(
        count_values(
            samples_df.selectExpr(*SAMPLE_KEY, distances_expr),
            keys,
            "distance",
            first_index=f"min({INDEX_COL})",
        ),
        keys,
        {"median_distance": 0.5, "p95_distance": 0.95},
        n_apart=f"sum(if({exceeds_tolerance}, copies, 0))",
        first_apart_index=f"min(if({exceeds_tolerance}, first_index, NULL))",
    )
    return stats_df.selectExpr(
        *keys,
        "n",
        "median_distance",
        "p95_distance",
        "`max` AS max_distance",
        "n_apart",
        "first_apart_index",
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of missing, fault-value or frozen readings, any of which can be mistaken for a plateau."""
    timeline = Timeline(read_table(spark, data_dir, "master_logs"))
    timeline = timeline.step(
        {
            f"{name}_{func}": f"{func}({name}) {timeline.in_order}"
            for name in CHANNELS
            for func in ("lag", "lead")
        },
        before=1,
        after=1,
    )
    outage_specs = {
        name: StretchSpec(
            {
                "missing": f"{name} IS NULL",
                "fault": f"{name} = {double(FAULT_VALUE)}",
                "frozen": f"{name} != {double(FAULT_VALUE)} AND {name} IN ({name}_lag, {name}_lead)",
            },
            opens=f"{POSITION} = 0 OR NOT ({name} <=> {name}_lag)",
        )
        for name in CHANNELS
    }
    outages = mark_stretches(timeline, outage_specs, "channel").summarise(
        min_rows=_OUTAGE_ROWS
    )
    return outages.frame.selectExpr(
        RUN_COL, "channel", "first_index", "last_index", "n_rows", "state AS kind"
    )


def unwrap_minute_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive elapsed time from the logger clock, which wraps hourly; per-row deltas show stalls and skipped seconds."""
    samples_df = with_columns_evaluated_once(
        read_raw(spark, data_dir, "compiled_logs"),
        {"micros": parse_minute_clock_micros("time_flex")},
    )
    timeline = Timeline(
        samples_df.where("micros IS NOT NULL").select(*SAMPLE_KEY, "micros")
    )
    timeline = timeline.step(
        {"step": f"pmod(micros - lag(micros) {timeline.in_order}, {_MICROS_PER_HOUR})"},
        before=1,
    )
    elapsed_df = running_total(timeline, "elapsed", "step").selectExpr(
        *SAMPLE_KEY, "step / 1e6D AS step_seconds", "elapsed / 1e6D AS elapsed_seconds"
    )
    return elapsed_df.unionByName(
        samples_df.where("micros IS NULL").select(*SAMPLE_KEY), allowMissingColumns=True
    )
