"""Event-time windows and sessions for streamed logs. The file name gives the start time; each line is one second."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatrun.functions.clocks import add_seconds, seconds_between
from heatrun.functions.file_names import parse_log_start_time
from heatrun.functions.sql import aggregate, inline_rows, text, with_columns
from heatrun.operators.ordered import OrderedTable, earlier
from heatrun.operators.sizing import checkpoint
from heatrun.rig import PROBE_GROUPS, RUN_COL
from heatrun.sources.log_text import IS_READABLE, add_probe_means
from heatrun.sources.partitions import RevisionTable
from heatrun.streaming.arrivals import stream_first_readable_logs
from heatrun.streaming.runner import POLL_INTERVAL, start_file_sink, start_foreach_batch
from heatrun.streaming.summaries import read_summary, summarise_values

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def summarise_windows(
    deliveries: DataFrame,
    location: str,
    every: str | None = POLL_INTERVAL,
    seconds: int = 600,
) -> StreamingQuery:
    """Maintain the mean and max per run, probe group and tumbling window of ``seconds``, with no lateness limit."""
    means_df = add_probe_means(
        _stream_timestamped_logs(deliveries), PROBE_GROUPS, skip_faults=True
    )
    groups_expr = inline_rows(
        {"probe_group": text(prefix), "readings": channel}
        for channel, prefix in PROBE_GROUPS.items()
    )
    # Line offset of each window start. The first window starts at or before the start of the file.
    offsets_expr = f"sequence(-int(pmod({seconds_between(_EPOCH, 'started_at')}, {seconds})), size(readings), {seconds})"
    values_expr = f"slice(readings, greatest(line, 0) + 1, {seconds} + least(line, 0))"
    explode_expr = f"inline(transform({offsets_expr}, line -> struct(line AS line, {values_expr} AS values)))"
    windows_df = means_df.selectExpr(RUN_COL, "started_at", groups_expr).selectExpr(
        RUN_COL, "started_at", "probe_group", explode_expr
    )
    windows_df = windows_df.selectExpr(
        RUN_COL,
        f"{add_seconds('started_at', 'line')} AS window_start",
        "probe_group",
        "values",
    )
    return start_file_sink(summarise_values(windows_df), location, "windows", every)


def read_windows(spark: SparkSession, location: str) -> DataFrame:
    """Read the window aggregates as of the last completed micro-batch."""
    key_schema = f"{RUN_COL} bigint, window_start timestamp_ntz, probe_group string"
    return read_summary(
        spark, f"{location}/windows", key_schema, "mean_temp", "max_temp"
    )


def track_sessions(
    deliveries: DataFrame,
    location: str,
    every: str | None = POLL_INTERVAL,
    max_pause_seconds: int = 60,
) -> StreamingQuery:
    """Incrementally sessionise each run's logs. A late file may extend a session or merge two."""
    table = _get_sessions_table(deliveries.sparkSession, location)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(batch_df)
        existing_df = checkpoint(table.current(runs=new_df, before=batch_id))
        merged_df = merge_sessions(existing_df.unionByName(new_df), max_pause_seconds)
        table.append(
            batch_id,
            merged_df.subtract(existing_df),
            superseded=existing_df.subtract(merged_df),
        )

    file_sessions_df = _stream_timestamped_logs(deliveries).selectExpr(
        RUN_COL,
        "started_at AS session_start",
        f"{add_seconds('started_at', 'n_rows')} AS session_end",
        "1L AS n_files",
        "n_rows",
    )
    return start_foreach_batch(
        file_sessions_df, upsert_sessions, location, "sessions", every
    )


def read_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Read the sessions as of the last completed micro-batch."""
    return _get_sessions_table(spark, location).current()


def merge_sessions(sessions_df: DataFrame, max_pause_seconds: int) -> DataFrame:
    """Merge each run's sessions that overlap or are at most ``max_pause_seconds`` apart."""
    continues_session = (
        f"session_start <= {add_seconds('busy_until', max_pause_seconds)}"
    )
    sessionised = (
        OrderedTable(sessions_df, [RUN_COL], ["session_start"])
        .scan(busy_until=earlier("max", "session_end"))
        .with_columns(opens_at=f"if({continues_session}, NULL, session_start)")
        .scan(opened_at=earlier("max", "opens_at"))
        .with_columns(session_start="coalesce(opens_at, opened_at)")
    )
    agg_exprs = {
        "session_end": "max(session_end)",
        "n_files": "sum(n_files)",
        "n_rows": "sum(n_rows)",
    }
    return aggregate(sessionised.frame, [RUN_COL, "session_start"], agg_exprs)


def _stream_timestamped_logs(deliveries: DataFrame) -> DataFrame:
    """Stream the first readable delivery of each log with a valid timestamp in its name, added as ``started_at``."""
    logs_df = stream_first_readable_logs(
        deliveries.where(f"{parse_log_start_time()} IS NOT NULL")
    )
    return with_columns(
        logs_df.where(IS_READABLE), {"started_at": parse_log_start_time()}
    )


def _get_sessions_table(spark: SparkSession, location: str) -> RevisionTable:
    schema = f"{RUN_COL} bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_files bigint, n_rows bigint"
    return RevisionTable(
        spark, f"{location}/sessions", schema, [RUN_COL, "session_start"]
    )
