"""Live smoothing and spike alerts. Out-of-order samples are written to the ``late`` table.

Spark's per-key streaming state would send all of a high-volume run's batch to one task. Instead, the last
few rows of each run are stored and prepended to the next batch, which then goes through the same
block-parallel operators as a static table.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatrun.functions.readings import finite_or_null
from heatrun.functions.sql import (
    aggregate,
    quote_identifier,
    inline_rows,
    text,
    with_columns,
)
from heatrun.jobs.report import REPORT_SMOOTHING
from heatrun.operators.channels import nullify_non_finite
from heatrun.operators.exponential import Decay, exponential_average
from heatrun.operators.rolling import WindowFrame, rolling_mean
from heatrun.operators.sizing import (
    skew_safe_join,
    checkpoint,
    hash_salt,
    checkpoint_with_metrics,
)
from heatrun.operators.spikes import SHARP_CLIMB, ClimbRule, flag_climbs
from heatrun.operators.timeline import POSITION, Timeline
from heatrun.rig import INDEX_COL, PROBES, RUN_COL, SAMPLE_KEY
from heatrun.sources.outputs import append_new_rows, read_if_exists
from heatrun.sources.partitions import RevisionTable
from heatrun.streaming.runner import POLL_INTERVAL, start_foreach_batch

log = logging.getLogger(__name__)

_ALERTS_SCHEMA = f"{RUN_COL} bigint, probe string, {INDEX_COL} bigint, reading double, window_change double"
_SMOOTHED_SCHEMA = f"{RUN_COL} bigint, {INDEX_COL} bigint, reading double, moving_avg double, ema double"


def alert_on_spikes(
    samples: DataFrame,
    location: str,
    every: str | None = POLL_INTERVAL,
    climb: ClimbRule = SHARP_CLIMB,
) -> StreamingQuery:
    """Append one alert each time a probe's reading in the compiled logs starts to rise sharply."""

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        state_table = _get_state_table(batch_df.sparkSession, location, PROBES)
        previous_df = _load_previous_state(state_table, batch_df, batch_id).selectExpr(
            RUN_COL, "inline(tail)"
        )
        timeline = _build_batch_timeline(
            previous_df,
            nullify_non_finite(batch_df.select(*SAMPLE_KEY, *PROBES)),
            location,
            batch_id,
        )
        unpivot_expr = inline_rows(
            {
                "probe": text(name),
                INDEX_COL: INDEX_COL,
                "reading": name,
                "window_change": f"{name}_change",
                "onset": f"{name}_onset",
            }
            for name in PROBES
        )
        flagged_df = (
            flag_climbs(timeline, PROBES, climb)
            .to_frame()
            .where("is_new")
            .selectExpr(RUN_COL, unpivot_expr)
        )
        append_new_rows(
            flagged_df.where("onset").drop("onset"),
            f"{location}/alerts/batch={batch_id}",
            [*SAMPLE_KEY, "probe"],
        )
        state_table.append(
            batch_id, _collect_last_rows(timeline.samples, PROBES, climb.rows + 1)
        )

    return start_foreach_batch(samples, write_alerts, location, "alerts", every)


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Read all alerts raised so far."""
    return read_if_exists(spark, f"{location}/alerts", _ALERTS_SCHEMA)


def smooth_samples(
    samples: DataFrame,
    location: str,
    every: str | None = POLL_INTERVAL,
    channel: str = "aa03_temp",
    frame: WindowFrame = REPORT_SMOOTHING,
    alpha: float = 0.3,
) -> StreamingQuery:
    """Append each sample of a channel with its trailing mean and exponential moving average (EMA)."""
    if frame.after:
        raise ValueError("A live average cannot look ahead")

    def smooth_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = _get_state_table(
            batch_df.sparkSession,
            location,
            ["reading"],
            "ema double",
            "idle_rows bigint",
        )
        # Seed the EMA with its stored value as a reading on the last buffered row, aged by any trailing null readings.
        previous_df = _load_previous_state(state_table, batch_df, batch_id).selectExpr(
            "*", "posexplode(tail) AS (place, sample)"
        )
        previous_df = previous_df.selectExpr(
            RUN_COL,
            "sample.*",
            "if(place = size(tail) - 1, ema, NULL) AS blended",
            "idle_rows",
        )
        incoming_df = batch_df.selectExpr(
            *SAMPLE_KEY, f"{finite_or_null(quote_identifier(channel))} AS reading"
        )
        timeline = _build_batch_timeline(
            previous_df,
            with_columns(incoming_df, {"blended": "reading", "idle_rows": "0L"}),
            location,
            batch_id,
        )
        timeline = rolling_mean(timeline, {"moving_avg": "reading"}, frame).step(
            {
                "at": POSITION,
                "read_at": f"if(blended IS NULL, NULL, {POSITION} - idle_rows)",
            }
        )
        passthrough_cols = ["reading", "moving_avg", "is_new", "at", "read_at"]
        smoothed_df = checkpoint(
            exponential_average(
                timeline,
                {"ema": "blended"},
                Decay(alpha),
                passthrough_cols,
                age="idle_rows",
            )
        )

        output_df = smoothed_df.where("is_new").select(
            *SAMPLE_KEY, "reading", "moving_avg", "ema"
        )
        append_new_rows(output_df, f"{location}/smoothed/batch={batch_id}", SAMPLE_KEY)
        ema_state_df = aggregate(
            smoothed_df,
            [RUN_COL],
            {
                "ema": "max_by(ema, at)",
                "idle_rows": "coalesce(max(at) - max(read_at), 0)",
            },
        )
        state_table.append(
            batch_id,
            _collect_last_rows(smoothed_df, ["reading"], max(frame.before, 1)).join(
                ema_state_df, RUN_COL
            ),
        )

    return start_foreach_batch(samples, smooth_batch, location, "smoothed", every)


def read_smoothed(spark: SparkSession, location: str) -> DataFrame:
    """Read all samples smoothed so far."""
    return read_if_exists(spark, f"{location}/smoothed", _SMOOTHED_SCHEMA)


def _get_state_table(
    spark: SparkSession, location: str, reading_cols: Sequence[str], *extra_fields: str
) -> RevisionTable:
    sample_fields = ", ".join(
        [f"{INDEX_COL}: bigint", *(f"{name}: double" for name in reading_cols)]
    )
    return RevisionTable(
        spark,
        f"{location}/state",
        ", ".join(
            [f"{RUN_COL} bigint", f"tail array<struct<{sample_fields}>>", *extra_fields]
        ),
        [RUN_COL],
    )


def _load_previous_state(
    state_table: RevisionTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Load the prior state for this batch's runs, checkpointed so that each consumer does not rescan the batch."""
    return checkpoint(state_table.current(runs=batch_df, before=batch_id))


def _build_batch_timeline(
    previous_df: DataFrame, incoming_df: DataFrame, location: str, batch_id: int
) -> Timeline:
    """Combine buffered rows with incoming rows, which are flagged ``is_new``. Late samples go to the ``late`` table."""
    high_water_marks_df = aggregate(
        previous_df, [RUN_COL], {"_reached": f"max({INDEX_COL})"}
    )
    incoming_df = skew_safe_join(
        incoming_df, high_water_marks_df, [RUN_COL], hash_salt(INDEX_COL), "left"
    )
    incoming_df, metrics = checkpoint_with_metrics(
        incoming_df, late=f"count_if({INDEX_COL} <= _reached)"
    )
    if metrics["late"]:
        append_new_rows(
            incoming_df.where(f"{INDEX_COL} <= _reached").drop("_reached"),
            f"{location}/late/batch={batch_id}",
            SAMPLE_KEY,
        )
        log.warning(
            "%d samples arrived after later ones and were set aside in %s/late",
            metrics["late"],
            location,
        )
    incoming_df = incoming_df.where(f"_reached IS NULL OR {INDEX_COL} > _reached").drop(
        "_reached"
    )
    return Timeline(
        with_columns(incoming_df, {"is_new": "true"}).unionByName(
            with_columns(previous_df, {"is_new": "false"})
        )
    )


def _collect_last_rows(
    df: DataFrame, reading_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Collect each run's last ``n_rows`` rows into a sorted array. Spark applies the limit before the shuffle."""
    ranked_df = with_columns(
        df,
        {
            "_rank": f"row_number() OVER (PARTITION BY {RUN_COL} ORDER BY {INDEX_COL} DESC)"
        },
    )
    tail_expr = (
        f"sort_array(collect_list(struct({', '.join([INDEX_COL, *reading_cols])})))"
    )
    return aggregate(
        ranked_df.where(f"_rank <= {n_rows}"), [RUN_COL], {"tail": tail_expr}
    )
